"""Repair of conversations whose turns are missing, repeated, cut short or given to the wrong speaker.

A good conversation is empty, or an optional system turn and then user and
assistant in turn, the assistant last.  Every conversation gets the cheapest
edits that make it one:

* ``D`` delete a turn, at a cost of 3 (the only way for blank and repeated turns);
* ``I`` insert an empty turn of the user or the assistant, at 2;
* ``K`` keep a turn as it is, at 0;
* ``R`` give a turn to the user or the assistant, at 2.

A turn that breaks off costs 1 more unless it is deleted.  Among equally cheap
edits the first in ASCII order is taken.  They are found by iterative-deepening
A*: a depth-first search in that order under a growing cost bound, which
remembers from where it failed with how much to spend.

The search sees one letter per turn, in runs of at most ``RUN`` turns.  A
conversation that spans several runs is searched run by run in separate tasks:
first what it costs to pass each run, then, knowing what follows, the edits.  So
no task holds all turns of a long conversation.  Only its digest, which is
sequential by nature, is made by one task, turn by turn.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.ranking import with_global_position

#: Turns that are searched at once, at most.
RUN = 128
DELETE, INSERT, REROLE, BROKEN_OFF = 3, 2, 2, 1

# What was said last: nothing, the system, the user or the assistant; and what each speaker leads to from there.
_AFTER = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
_SPEAKER = {"u": "user", "a": "assistant"}
#: The cost of ending a conversation there: allowed when nothing or the assistant was last.
END = (0, None, None, 0)



def _turn(letter: str) -> tuple[str, int]:
    """The speaker of a turn and what the turn costs unless deleted; capitals broke off."""
    return letter.lower(), BROKEN_OFF if letter.isupper() else 0


@lru_cache(1 << 16)
def cheapest_edits(turns: str, start: int = 0, ends: tuple = END, last: bool = True) -> tuple[int, str, int] | None:
    """Cost, edits and final state of the cheapest way through ``turns``, or None if there is none.

    ``turns`` has one letter per turn: ``-`` must go; ``s``, ``u``, ``a`` and ``x``
    (any other speaker) may stay, as capitals if they broke off.  ``ends`` gives what
    follows each final state costs.  Turns are inserted at the end only if ``last``.
    """
    within = {start, 2, 3} | ({1} if start == 0 and "s" in turns.lower() else set())
    ends = tuple(c if state in within else None for state, c in enumerate(ends))
    reachable = [c for c in ends if c is not None]
    if not reachable:
        return None
    # what the turns from each one on cost at least, whatever was said before
    least = [min(reachable)]
    for letter in reversed(turns):
        speaker, extra = _turn(letter)
        least.append(least[-1] + (DELETE if letter == "-" else min(DELETE, extra + (REROLE if speaker == "x" else 0))))
    least.reverse()
    # deleting everything and inserting what is missing is always possible, unless nothing may be inserted
    most = DELETE * len(turns) + max(reachable) + 3 * INSERT + REROLE
    failed: dict[tuple[int, int], int] = {}

    def moves(at: int, state: int):
        if at < len(turns):
            yield "D", DELETE, at + 1, state
        speaker = "a" if state == 2 else "u"
        if at < len(turns) or last:
            yield "I", INSERT, at, _AFTER[state][speaker]
        if at < len(turns) and turns[at] != "-":
            own, extra = _turn(turns[at])
            if own in _AFTER[state]:
                yield "K", extra, at + 1, _AFTER[state][own]
            yield "R", REROLE + extra, at + 1, _AFTER[state][speaker]

    for bound in range(least[0], most + 1):
        path = [(0, start, bound, "", moves(0, start))]
        while path:
            at, state, budget, _, left = path[-1]
            if at == len(turns) and ends[state] is not None and ends[state] <= budget:
                return bound, "".join(step[3] for step in path), state
            for letter, cost, to, then in left:
                rest = budget - cost
                if rest >= least[to] and rest > failed.get((to, then), -1):
                    path.append((to, then, rest, letter, moves(to, then)))
                    break
            else:
                failed[at, state] = max(budget, failed.get((at, state), -1))
                path.pop()
    return None


def _edited(turns: str, edits: str, state: int) -> list[tuple[str, str | None]]:
    """Per turn: the speakers inserted before it, and its new speaker (empty: its own; None: deleted).

    Speakers inserted after the last turn come with one more entry.
    """
    out, before, at = [], "", 0
    for letter in edits:
        speaker = "a" if state == 2 else "u"
        if letter == "I":
            before += speaker
        else:
            out.append((before, {"D": None, "K": "", "R": speaker}[letter]))
            before = ""
            if letter == "K":
                speaker = _turn(turns[at])[0]
            at += 1
        if letter != "D":
            state = _AFTER[state][speaker]
    return [*out, (before, None)] if before else out


def _passing_cost(turns: str, start: int, end: int) -> int:
    """The cheapest cost of a run from one state to another, -1 if impossible; what leaves no choice is not searched."""
    if end < 2:
        # nothing, or nothing but a system turn, is kept
        kept = [_turn(letter)[1] for letter in turns if letter in "sS"] if end > start else [DELETE]
        return DELETE * (len(turns) - 1) + min(kept) if end >= start and kept else -1
    found = cheapest_edits(turns, start, tuple(0 if state == end else None for state in range(4)), False)
    return found[0]


def _passing_costs(batches):
    """For every run the cheapest cost from each state to each state, row by row; -1 if impossible."""
    for batch in batches:
        costs = [[_passing_cost(turns, start, end) for start in range(4) for end in range(4)] for turns in batch.column("turns").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("begin"), pa.array(costs, pa.list_(pa.int64()))],
                                         names=["conv_id", "begin", "costs"])


def _costs_to_end(batches):
    """What it costs to finish after each run of a conversation, from each state; runs come last to first."""
    key = object()
    for batch in batches:
        out = []
        for conversation, costs in zip(batch.column("conv_id").to_pylist(), batch.column("costs").to_pylist()):
            if conversation != key:
                key, ends = conversation, None
            out.append(ends or END)
            # turns may still be inserted after the last run
            ends = ends or [cheapest_edits("", state)[0] for state in range(4)]
            ends = [min((costs[4 * s + e] + ends[e] for e in range(4) if costs[4 * s + e] >= 0 and ends[e] is not None),
                        default=None) for s in range(4)]
        yield pa.RecordBatch.from_arrays([batch.column("begin"), pa.array(out, pa.list_(pa.int64()))], names=["begin", "ends"])


_FOUND = pa.list_(pa.struct([("cost", pa.int64()), ("edits", pa.string()), ("state", pa.int64())]))


def _searched(batches):
    """For every run the cheapest edits from each state that it may begin in."""
    for batch in batches:
        out = []
        for turns, ends, first, last in zip(*(batch.column(c).to_pylist() for c in ("turns", "ends", "first", "last"))):
            found = [cheapest_edits(turns, state, tuple(ends or END), last) for state in range(1 if first else 4)]
            out.append([f and {"cost": f[0], "edits": f[1], "state": f[2]} for f in found])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "begin", "turns")), pa.array(out, _FOUND)],
                                         names=["conv_id", "begin", "turns", "found"])


def _chosen(batches):
    """Per turn its edits, from the state that the run before it ended in; runs come first to last."""
    key = object()
    for batch in batches:
        out = []
        for conversation, begin, turns, found in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "begin", "turns", "found"))):
            if conversation != key:
                key, state, cost = conversation, 0, found[0]["cost"]     # all that follows is in the first run's cost
            edits, at = found[state]["edits"], 0
            for i, (inserted, speaker) in enumerate(_edited(turns, edits, state)):
                own = i < len(turns)
                size = len(inserted) + own
                out.append({"conv_id": conversation, "at": begin + i, "cost": cost, "edits": edits[at:at + size],
                            "inserted": inserted, "speaker": speaker})
                at, cost = at + size, 0
            state = found[state]["state"]
        yield pa.RecordBatch.from_pylist(out, _EDITS)


_EDITS = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("cost", pa.int64()), ("edits", pa.string()),
                    ("inserted", pa.string()), ("speaker", pa.string())])
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _written(batches):
    """Cost, edits and digest of each repaired conversation; every turn comes just before its edits."""
    key = digest = None

    def closed():
        return pa.RecordBatch.from_pylist([{"conv_id": key, "cost": cost, "audit": "".join(edits),
                                            "repaired_sha256": digest.hexdigest()}], _REPAIRED)

    for batch in batches:
        for row in batch.to_pylist():
            if digest is None or row["conv_id"] != key:
                if digest:
                    yield closed()
                key, digest, cost, edits, between = row["conv_id"], hashlib.sha256(), 0, [], ""
            if row["edits"] is None:
                role, text = row["role"], row["text"]
                continue
            cost += row["cost"]
            edits.append(row["edits"])
            lines = [f"{_SPEAKER[s]}:" for s in row["inserted"]]
            if row["speaker"] is not None:
                lines.append(f"{_SPEAKER.get(row['speaker'], role)}:{text}")
            for line in lines:
                digest.update((between + line).encode())
                between = "\n"
    if digest:
        yield closed()


def repaired(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other columns do not matter.
    Turns count in the order of ``turn``, nulls first, then of role and text.  Output, one row per conversation:

    * ``gaps``: numbers missing between its first and last ``turn``;
    * ``blank``, ``duplicate``, ``truncated``: turns without text, with the role and text of an earlier one, and
      without ``.``, ``!`` or ``?`` at the end, each counted for its first fault;
    * ``illegal``: neighbours other than system-user, user-assistant and assistant-user;
    * ``cost``, ``audit`` and ``repaired_sha256``: the cheapest edits (see the module) and the digest of the
      repaired ``role:text`` lines.

    A null role or text counts as one space.  Rows without ``conv_id`` form one conversation.
    """
    filled = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                          *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = with_global_position(filled, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "at")
    first = (rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
             .select("at", F.lit(True).alias("new")))
    initial = F.substring("role", 1, 1)
    before = rows.select((F.col("at") + 1).alias("at"), F.col("conv_id").alias("__conv"), initial.alias("__initial"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    speaker = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(speaker))
              .otherwise(speaker))
    pair = F.concat("__initial", initial)
    judged = (rows.join(first, "at", "left").join(before, "at", "left")
              .select("conv_id", "turn", "at", "role", fault.alias("fault"),
                      (F.col("__conv").eqNullSafe(F.col("conv_id")) & F.col("__initial").isNotNull()
                       & ~pair.isin("su", "ua", "au")).alias("illegal"))
              .withColumn("letter", letter).drop("role").checkpoint())
    counts = judged.groupBy("conv_id").agg(*(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
                                           F.count_if("illegal").alias("illegal"))
    numbers = judged.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))

    whole = Window.partitionBy("conv_id")
    runs = (judged.groupBy("conv_id", F.floor(F.col("at") / RUN))
            .agg(F.min("at").alias("begin"), F.array_sort(F.collect_list(F.struct("at", "letter"))).alias("turns"))
            .select("conv_id", "begin", F.array_join("turns.letter", "").alias("turns"),
                    (F.col("begin") == F.min("begin").over(whole)).alias("first"),
                    (F.col("begin") == F.max("begin").over(whole)).alias("last")))
    to_end = (runs.where("not (first and last)").mapInArrow(_passing_costs, "conv_id long, begin long, costs array<long>")
              .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("begin"))
              .mapInArrow(_costs_to_end, "begin long, ends array<long>"))
    edits = (runs.join(to_end, "begin", "left")
             .mapInArrow(_searched, "conv_id long, begin long, turns string, found array<struct<cost: long, edits: string, state: long>>")
             .repartition("conv_id").sortWithinPartitions("conv_id", "begin")
             .mapInArrow(_chosen, "conv_id long, at long, cost long, edits string, inserted string, speaker string"))
    repairs = (rows.select("conv_id", "at", "role", "text").unionByName(edits, allowMissingColumns=True)
               .repartition("conv_id").sortWithinPartitions("conv_id", "at", F.col("edits").asc_nulls_first())
               .mapInArrow(_written, "conv_id long, cost long, audit string, repaired_sha256 string"))
    every = counts.unionByName(numbers, allowMissingColumns=True).unionByName(repairs, allowMissingColumns=True)
    return every.groupBy("conv_id").agg(*(F.max(c).alias(c) for c in every.columns[1:])).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
