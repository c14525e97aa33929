"""Document operators against brute-force versions, on small made-up texts with odd rows."""

import contextlib
import io
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from fleetlens.llm import decontamination, line_dedup, near_duplicates
from fleetlens.llm.components import components
from fleetlens.llm.tables import kept, send_package

SCHEMA = "doc_id long, text string, node long, kept boolean, n_lines string, __keepsake int"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdeÉ") for _ in range(r.randint(1, 3)))
    lines = [" ".join(word() for _ in range(r.randint(1, 14))) for _ in range(40)]
    out = ["\n".join(r.choice(lines) for _ in range(r.randint(1, 9))) for _ in range(120)]
    base = [word() for _ in range(60)]
    for _ in range(60):                     # a cloud of near copies of one text
        near = list(base)
        for _ in range(r.randint(0, 5)):
            near[r.randrange(60)] = word()
        out.append(" ".join(near))
    long_text = " ".join(word() for _ in range(40_000))
    return [*out, None, "", "\n\n", "  \t", "a", "A b", long_text, long_text, out[0], out[0].upper(), "x\n" + lines[0] + " "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    send_package(spark)
    return spark.createDataFrame([(i * 3 + 1, t, None, None, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5).cache()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, texts, size, percent):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text or ""))
        runs = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[i * 3 + 1] = set(runs)
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_large_groups_are_compared_block_by_block(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    monkeypatch.setattr(near_duplicates, "_BUCKET_BLOCK", 9)
    monkeypatch.setattr(near_duplicates, "_FAMILY_BLOCK", 7)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()} == whole


def test_repeated_lines(docs, texts):
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    owner, holders = {}, {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
            holders.setdefault(key(line), set()).add(i)
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert set(got[1].asDict()) == {*docs.columns, "n_dropped"}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or owner[key(x)] == i]
        row = got[i * 3 + 1]
        assert (row.text or "", row.n_lines, row.n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))


def test_keep_bitmaps(spark):
    rows = spark.createDataFrame([(1, "a line of text"), (2, "new\nA line of text \nmore")], "doc_id int, text string")
    row, = line_dedup.keep_bitmaps(rows).collect()
    bits = np.unpackbits(np.frombuffer(zlib.decompress(row.keep), np.uint8))
    assert (row.doc_id, row.n_dropped, bits.tolist()) == (2, 1, [1, 0, 1, 1, 1, 1, 1, 1])


def test_benchmark_hits(spark, docs, texts):
    plain = lambda text: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or "").encode())
    items = [(1, texts[0]), (2, " ".join(texts[130].split()[5:25])), (3, "a"), (4, "abc DE"), (5, None), (6, ".,"), (None, texts[2]),
             (7, texts[0]), (8, " ".join(texts[3].split()[:9]))]
    windows = {}
    for item, text in items:
        words = plain(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size and item is not None else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id int, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found.collect()}
    for i, text in enumerate(texts):
        words, hit, seen = plain(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    seen |= windows[tuple(words[k:k + size])]
        assert got[i * 3 + 1] == (len(words), len(hit), sorted(seen))


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id int, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert decontamination.benchmark_hits(none, items).count() == 0
    assert decontamination.benchmark_hits(docs, items).where("n_hit > 0").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3), (101, 100)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_components_are_found_by_small_queries(spark, monkeypatch):
    """A query that spans several steps reads its input many times over, and planning it fills the driver's memory."""
    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    exchanges = []

    def explained(df, name):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        exchanges.append(plan.getvalue().count("Exchange"))
        return kept(df, name)

    monkeypatch.setattr("fleetlens.llm.components.kept", explained)
    assert {r.component for r in components(links).collect()} == {0}
    assert 0 < max(exchanges) <= 12
