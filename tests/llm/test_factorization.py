import math
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import factorization
from fleetlens.llm.tables import send_package
from fleetlens.llm.words import PUNCTUATION, texts_of, words_of


def test_scores_equal_the_sum_over_all_pairs_of_words(spark):
    send_package(spark)
    r = np.random.default_rng(6)
    vocabulary = [f"word{i}" for i in range(30)]
    line = texts_of(pa.array([" ".join(vocabulary)]))
    slots, = factorization.hashed_terms(line.data, words_of(line, PUNCTUATION), ())
    terms = np.full(1 << 20, -1, np.int32)
    terms[slots[:25]] = np.arange(25)       # the last five words are unknown
    machine = factorization.Machine(terms, np.zeros((0, 19)), -0.3, r.normal(size=25), r.normal(size=(25, 4)))
    texts = [" ".join(r.choice(vocabulary, n)) for n in (1, 2, 5, 40, 400)] + [None, "", "word29 other", "WORD1, word2! word1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in factorization.score(rows, machine).collect():
        known = sorted({int(n) for n in re.findall(r"word(\d+)", (row.text or "").lower()) if int(n) < 25})
        raw = machine.bias + sum(machine.weights[i] for i in known) + sum(
            machine.vectors[i] @ machine.vectors[j] for i in known for j in known if i < j)
        assert row.score == pytest.approx(1 / (1 + math.exp(-max(-30, min(30, raw)))), rel=1e-9)
