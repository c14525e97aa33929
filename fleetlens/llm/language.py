"""Language identification of whole texts, including texts that mix languages.

Per language, a table of byte trigrams gives every word a score.  The script of
a word narrows its candidates to the languages that use that script.  Viterbi
then labels all words of a text at once: each takes the language that fits it,
but a change of language costs a penalty, so short words follow their context.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from typing import NamedTuple

from fleetlens.llm.tables import kept
from fleetlens.llm.words import PUNCTUATION, Texts, Words, pieces, texts_of, words_of

#: Texts that training reads at most.
SAMPLE = 12_000
#: What a change of language costs, in natural logarithms of probability.
SWITCH = 12.0
UNKNOWN = "und"
_SLOTS = 1 << 16
_PIECE = 1 << 22
#: First bytes in UTF-8 of the letters of each script.
_SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCD, 0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD5)],
    "hebrew and armenian": [0xD5, 0xD6, 0xD7],
    "arabic": [*range(0xD8, 0xDE)],
    "indic and southeast asian": [0xE0, 0xE1],
    "kana": [0xE3],
    "han": [*range(0xE4, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}


class Languages(NamedTuple):
    names: list[str]
    trigrams: np.ndarray   # per language and trigram slot, the logarithm of its share
    scripts: np.ndarray    # per script and language, whether the language uses it


def _script_bytes() -> np.ndarray:
    scripts = np.full(256, len(_SCRIPTS), np.uint8)
    for i, first in enumerate(_SCRIPTS.values()):
        scripts[first] = i
    return scripts


def _slots(texts: Texts) -> np.ndarray:
    """For each byte the slot of it and its neighbours; ASCII case and the kind of separator do not count."""
    plain = np.arange(256, dtype=np.uint32)
    plain[PUNCTUATION] = 0x20
    plain[0x41:0x5B] += 0x20
    x = plain[texts.data]
    around = np.full(len(x) + 2, 0x20, np.uint32)
    around[1:-1] = x
    codes = (around[:-2] << np.uint32(16)) | (x << np.uint32(8)) | around[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def fit(docs: DataFrame, sample: int = SAMPLE) -> Languages:
    """Learn from up to ``sample`` rows of ``docs`` (``doc_id``, ``text``, ``lang``) whose ``lang`` is known."""
    chosen = (docs.where("lang is not null and doc_id is not null").select(F.col("doc_id").alias("__id"))
              .orderBy(F.xxhash64(F.lit(13), "__id")).limit(sample))
    learned = kept(docs.where("lang is not null").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
                   .select("lang", "text"), "language-sample")

    def counted(batches):
        scripts = _script_bytes()
        for batch in pieces(batches):
            texts = texts_of(batch.column("text"))
            names = batch.column("lang").dictionary_encode()
            lang = np.repeat(names.indices.to_numpy(), np.diff(texts.offsets))
            for column, most in ((_slots(texts), _SLOTS), (scripts[texts.data] + np.uint32(_SLOTS), _SLOTS + len(_SCRIPTS) + 1)):
                slots, counts = np.unique(lang.astype(np.int64) * (2 * _SLOTS) + column, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    names.dictionary.take(pa.array(slots // (2 * _SLOTS))), pa.array(slots % (2 * _SLOTS)),
                    pa.array(counts)], names=["lang", "slot", "n"])

    counts = (learned.mapInArrow(counted, "lang string, slot long, n long").groupBy("lang", "slot")
              .agg(F.sum("n").alias("n")).toArrow())
    found = counts.column("lang").to_pylist()
    names = sorted(set(found))
    table = np.zeros((len(names), _SLOTS + len(_SCRIPTS) + 1))
    table[[names.index(x) for x in found], counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    trigrams, scripts = table[:, :_SLOTS] + 0.5, table[:, _SLOTS:-1]
    used = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return Languages(names, np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).astype(np.float32), used.T)


def _word_scores(texts: Texts, words: Words, model: Languages) -> np.ndarray:
    """Per word and language, the sum of its trigrams' logarithms; languages of other scripts fall far behind."""
    slots = _slots(texts)
    scores = np.empty((len(words.starts), len(model.names)), np.float32)
    for i, row in enumerate(model.trigrams):
        sums = np.concatenate([[0.0], np.cumsum(row[slots], dtype=np.float64)])
        scores[:, i] = sums[words.ends] - sums[words.starts]
    script = _script_bytes()[texts.data[words.starts]]
    uses = np.concatenate([model.scripts, np.ones((1, len(model.names)), bool)])
    uses |= ~uses.any(axis=1, keepdims=True)      # a script that no language uses narrows nothing
    digits = (texts.data[words.starts] >= 0x30) & (texts.data[words.starts] <= 0x39)
    scores[digits] = 0
    return scores - np.where(uses[script], 0, 1000).astype(np.float32)


def label_words(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """The best language of every word by Viterbi, for all texts at once, word position by word position."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")  # texts with a word at this position
    stays = np.ones(scores.shape, bool)
    leader = np.zeros(len(scores), np.int8 if scores.shape[1] < 128 else np.int32)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    for i, n in enumerate(active.tolist()):
        at, so_far = begins[:n] + i, best[:n]
        top = so_far.max(axis=1, keepdims=True)
        stays[at] = so_far >= top - switch
        leader[at] = so_far.argmax(axis=1)
        # only differences matter: keep the leader at zero so that sums stay exact in long texts
        best[:n] = np.maximum(so_far - top, -switch) + scores[at]
    labels = np.zeros(len(scores), leader.dtype)
    now = best.argmax(axis=1)
    for i in range(len(active) - 1, -1, -1):
        n = active[i]
        at = begins[:n] + i
        labels[at] = now[:n]
        now[:n] = np.where(stays[at, now[:n]], now[:n], leader[at])
    return labels


def identify(docs: DataFrame, model: Languages, switch: float = SWITCH) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans`` for the whole ``text``.

    ``spans`` lists the runs of words of one language in order: ``lang`` and
    the number of ``words``.  ``lang_pred`` is the language of most letters and
    ``score`` its share of them.  A text that is null or has no letter is
    ``und`` with score 0 and no spans.  Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.IntegerType())]))

    def run(batches):
        model = shared.value
        names = pa.array([*model.names, UNKNOWN], pa.string())
        for batch in pieces(batches, most=_PIECE):
            texts = texts_of(batch.column("text"))
            words = words_of(texts, PUNCTUATION)
            rows = batch.num_rows
            letters = np.isin(texts.data, _SCRIPTS["latin"][:52])
            known = np.diff(np.concatenate([[0], np.cumsum(letters)])[texts.offsets]) > 0
            for i in np.flatnonzero(~known & (np.diff(texts.offsets) > 0)).tolist():
                known[i] = any(map(str.isalpha, batch.column("text")[i].as_py()))
            known &= bool(model.names)
            labels = (label_words(_word_scores(texts, words, model), words.first, switch).astype(np.int64)
                      if model.names else np.zeros(len(words.starts), np.int64))
            owner = np.repeat(np.arange(rows), np.diff(words.first))
            width = max(1, len(model.names))
            digits = (texts.data[words.starts] >= 0x30) & (texts.data[words.starts] <= 0x39)
            sizes = np.where(digits, 0, words.ends - words.starts)
            shares = np.bincount(owner * width + labels, sizes, rows * width).reshape(rows, width)
            best = np.where(known, shares.argmax(axis=1), len(model.names))
            score = np.where(known, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1), 0.0)
            change = np.ones(len(labels), bool)
            change[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
            begins = np.flatnonzero(change & known[owner])
            ends = np.append(np.flatnonzero(change), len(labels))
            lengths = ends[np.searchsorted(ends, begins, "right")] - begins
            spans = pa.ListArray.from_arrays(
                np.searchsorted(owner[begins], np.arange(rows + 1)).astype(np.int32),
                pa.StructArray.from_arrays([names.take(pa.array(labels[begins])), pa.array(lengths, pa.int32())], ["lang", "words"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(pa.array(best)), pa.array(score), spans],
                                             names=[*batch.schema.names, "lang_pred", "score", "spans"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                                              T.StructField("score", T.DoubleType()), T.StructField("spans", span)]))
