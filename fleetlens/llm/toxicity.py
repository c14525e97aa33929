"""Toxicity scores by a factorization machine over hashed words and word beginnings.

Pairs matter here: an insult alone may be a quotation, and a group's name is
harmless; both together are not.  A machine that only adds up words cannot tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.llm import factorization

#: Bytes at a word's beginning that count as terms of their own.
_PREFIXES = (4, 6)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = factorization.SAMPLE):
    """Learn from up to ``sample`` rows of ``labels`` (``doc_id`` and a 0/1 ``label``) and their texts."""
    return factorization.fit(docs.select("doc_id", "text"), labels, label, _PREFIXES, sample=sample)


def score(docs: DataFrame, machine: factorization.Machine) -> DataFrame:
    """``docs`` with ``score``: 0 harmless, 1 toxic; also for null and empty texts."""
    return factorization.score(docs, machine, _PREFIXES)
