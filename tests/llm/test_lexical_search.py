"""Ranked search against scores written out for every document."""

import math
import random
import re
from collections import Counter

import pytest

from fleetlens.llm import lexical_search


def _words(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    counts = [(doc, Counter(_words(text))) for doc, text in docs]
    total, full = sum(sum(c.values()) for _, c in counts), sum(bool(c) for _, c in counts)
    having, out = Counter(w for _, c in counts for w in c), set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * full // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * full + 2) / (2 * having[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(_words(text)) if c[w])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("block, terms", [(2_000_000, 200_000), (200, 12)])
def test_ranks_equal_full_scoring(spark, monkeypatch, block, terms):
    monkeypatch.setattr(lexical_search, "_BLOCK", block)
    monkeypatch.setattr(lexical_search, "TERMS", terms)     # questions in several parts
    random.seed(2)
    vocabulary = [chr(97 + i) * (1 + j) for i in range(26) for j in range(8)] + ["É", "é", "ÉÉ", "12"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(random.choices(vocabulary, weights, k=random.randint(1, 60))) for _ in range(400)]
    texts += texts[:40] + [None, "", "?!", texts[0].upper(), "a-b_a\ta", " ".join(random.choices(vocabulary, weights, k=50_000))]
    docs = [(i * 3, text) for i, text in enumerate(texts)] + [(None, "a b c")]
    items = [(i, " ".join(random.choices(vocabulary, k=random.randint(1, 12)))) for i in range(12)] + [(90, None), (91, ""), (92, "nowhere"), (93, "A a")]
    frames = [spark.createDataFrame([(*row, 0) for row in rows], f"{key} long, text string, score int")
              for key, rows in (("doc_id", docs), ("item_id", items))]
    got = {tuple(r) for r in lexical_search.search(*frames, k=7).collect()}
    assert got == _ranked(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, items).collect() == []
    assert lexical_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []
