"""Quality scores by a factorization machine over words, structure statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlens.llm import factorization
from fleetlens.llm.words import Words, texts_of


def _shares(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Structure of each text: length, words, repeats, line breaks, capitals, digits and signs."""
    data, offsets = texts_of(batch.column("text"))
    size = np.maximum(np.diff(offsets), 1)
    count = np.diff(words.first)

    def per_text(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[borders])

    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][count > 0]] = False      # a text's first word repeats nothing
    upper = (data >= ord("A")) & (data <= ord("Z"))
    lower = (data >= ord("a")) & (data <= ord("z"))
    digit = (data >= ord("0")) & (data <= ord("9"))
    space = (data == ord(" ")) | (data == ord("\n"))
    sign = (data < 128) & ~(upper | lower | digit | space)
    letters = np.maximum(per_text(upper | lower, offsets), 1)
    return np.column_stack([
        np.log1p(np.diff(offsets)), np.diff(offsets) / np.maximum(count, 1), per_text(again, words.first) / np.maximum(count, 1),
        per_text(data == ord("\n"), offsets) / np.maximum(count, 1), per_text(upper, offsets) / letters,
        per_text(digit, offsets) / size, per_text(sign, offsets) / size,
        per_text((data == ord("|")) | (data == ord("%")) | (data == ord("#")), offsets) / size])


def _statistics(metadata: Sequence[str]):
    def run(batch: pa.RecordBatch, words: Words) -> np.ndarray:
        given = [pc.fill_null(batch.column(c).cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False) for c in metadata]
        return np.column_stack([_shares(batch, words), *given])
    return run


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", metadata: Sequence[str] = (),
        sample: int = factorization.SAMPLE):
    """Learn from up to ``sample`` rows of ``labels`` (``doc_id`` and a 0/1 ``label``), their texts and metadata.

    ``metadata`` names numeric columns of ``docs``; nulls there are a value of their own.
    """
    return factorization.fit(docs.select("doc_id", "text", *metadata), labels, label, statistics=_statistics(metadata),
                             sample=sample, shared=True)


def score(docs: DataFrame, machine: factorization.Machine, metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``score``: 0 poor, 1 good; also for null and empty texts."""
    return factorization.score(docs, machine, statistics=_statistics(metadata), shared=True)
