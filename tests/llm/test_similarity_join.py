"""The signature-tree join against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from fleetlens.llm import grouped, near_duplicates, similarity_join


def _components(sets, percent):
    root = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    return [root.index(r) for r in root]


@pytest.mark.parametrize("largest", [1, 3, 30, 400])
def test_linked_sets_equal_all_pairs(largest):
    random.seed(largest)
    sets = []
    for _ in range(60):
        base = random.choice(sets) if sets and random.random() < 0.7 else {random.getrandbits(64) for _ in range(random.randint(1, largest))}
        sets.append({x for x in base if random.random() > 0.04} or base)
    root = similarity_join.linked_sets([np.array(sorted(x), np.uint64) for x in sets], 80).tolist()
    assert [root.index(r) for r in root] == _components(sets, 80)


def _shingles(text, size=5):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _texts():
    random.seed(4)
    vocabulary = ["wo" + chr(97 + i) + chr(97 + j) for i in range(20) for j in range(20)]
    base = [random.choice(vocabulary) for _ in range(120)]
    texts = [None, "", " \n", "One", "one", "ONE two three", "one two three", "One two", "x " * 9, "x " * 30]
    for _ in range(60):         # a large group of near copies
        copy = list(base)
        copy[random.randrange(120)] = random.choice(vocabulary)
        texts.append(" ".join(copy))
    chain = list(base[::-1])
    for i in range(12):         # each like the one before, the last unlike the first
        chain[9 * i:9 * i + 3] = [random.choice(vocabulary) for _ in range(3)]
        texts.append("\t".join(chain))
    return texts + [" ".join(random.choice(vocabulary) for _ in range(n)) for n in (4, 5, 6, 50, 20_000)]


@pytest.mark.parametrize("join", [similarity_join.similar_documents, near_duplicates.near_duplicates])
@pytest.mark.parametrize("block", [512, 4])
def test_components_equal_all_pairs(spark, monkeypatch, join, block):
    if block == 4:              # groups of many blocks
        monkeypatch.setattr(similarity_join, "_BLOCK", block)
        monkeypatch.setattr(near_duplicates, "_FAMILY_BLOCK", block)
        monkeypatch.setattr(near_duplicates, "_BUCKET_BLOCK", block)
        monkeypatch.setattr(grouped, "PIVOTS", 2)
    texts = _texts()
    docs = spark.createDataFrame([(i + 7, t, "en", 0) for i, t in enumerate(texts)], "doc_id long, text string, family string, first int")
    sets = [_shingles(t) for t in texts]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join(docs, 5, 80).collect()}
    assert got == {i + 7: (len(s), c + 7) for i, (s, c) in enumerate(zip(sets, _components(sets, 80)))}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_join.similar_documents(docs).collect() == []


def test_texts_without_a_family_are_not_shuffled(spark, monkeypatch, capsys):
    docs = spark.range(1_000).selectExpr("id AS doc_id", "string(id) AS text")
    families = spark.createDataFrame([(3, 1), (1, 1)], "node long, component long")
    monkeypatch.setattr(near_duplicates, "_SENT", 1)
    many = near_duplicates._with_family(docs, families)
    monkeypatch.setattr(near_duplicates, "_SENT", 2)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = near_duplicates._with_family(docs, families)
        few.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(few.collect()) == sorted(many.collect()) == [(1, "1", 1), (3, "3", 1)]


def test_sketches_are_only_added_to_shared_buckets(spark, monkeypatch):
    met = []

    def counted(rows, group, *args):
        met.append(rows.count())
        return grouped.links_within(rows, group, *args)

    monkeypatch.setattr(near_duplicates, "links_within", counted)
    texts = ["one two three four five six", "one two three four five six", *(f"only{i} here{i} and nowhere else" for i in range(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    near_duplicates.candidate_families(docs, 5, 80)
    assert met == [0]
