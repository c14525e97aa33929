"""Conversation repair against a plain shortest-path search.  All turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from fleetlens.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SPEAKERS = {"u": "user", "a": "assistant"}


def _cheapest(turns):
    """Cost and edits of the cheapest repair, edits first in ASCII order: Dijkstra over (cost, edits)."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        new = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", at, new))
        if at < len(turns):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
            turn, extra = turns[at].lower(), int(turns[at].isupper())
            if turn != "-":
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, new))
                if turn in FOLLOWS[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, turn))


def test_edits_are_the_cheapest_and_first():
    random.seed(3)
    for _ in range(1500):
        turns = "".join(random.choice("-suaxSUAX" + "ua" * 4) for _ in range(random.randint(0, 10)))
        assert conversations.cheapest_edits(turns)[:2] == _cheapest(turns), turns


def _expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = {t for t, _, _ in rows if t is not None}
    letters, seen, faults = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") and role else "x"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, edits = _cheapest(letters)
    lines, at, last = [], 0, ""
    for edit in edits:
        new = "a" if last == "u" else "u"
        if edit != "I":
            _, role, text = rows[at]
            at += 1
        if edit == "D":
            continue
        lines.append({"I": f"{SPEAKERS[new]}:", "K": "", "R": f"{SPEAKERS[new]}:"}[edit] + ("" if edit == "I" else text))
        if edit == "K":
            lines[-1], new = f"{role}:{text}", role[0]
        last = new
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults.values(), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("run", [128, 5])
def test_repairs_equal_those_made_one_by_one(spark, monkeypatch, run):
    monkeypatch.setattr(conversations, "RUN", run)      # conversations longer than a run are searched in several tasks
    random.seed(8)
    talks = {1: [(0, "user", "Hi.")], 2: [(None, "user", "Hi."), (3, "assistant", "So?")], 3: [(0, "system", "Be kind.")],
             4: [(7, " ", " ")], 5: [(0, "user", "x" * 300_000), (1, "assistant", "Yes!\n")], 6: [(2, "user", "A."), (2, "user", "A.")]}
    for key, size in zip(range(10, 40), [*range(1, 29), 150, 400]):
        talks[key] = [(i + i // 9, random.choice(["user", "assistant"] * 4 + ["system", "tool"]), random.choice([f"Well {i}.", f"No {i}", "Yes.", " "]))
                      for i in range(size)]
    rows = [(key, *turn, 0) for key, turns in talks.items() for turn in turns] + [(None, 1, None, None, 0)]
    random.shuffle(rows)
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at int")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repaired(given).collect()}
    assert got == {key: _expected(turns) for key, turns in talks.items()} | {None: _expected([(1, " ", " ")])}


def test_no_turns(spark):
    given = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repaired(given).collect() == []
