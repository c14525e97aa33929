"""Factorization machines over hashed terms and binned statistics, for labels of 0 and 1.

A text is a sparse vector ``x`` of features.  The machine adds a weight per
feature and, through short vectors, one for every pair that occurs together:
``w0 + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``.  The pair sum equals half of
``|sum v_i x_i|^2 - sum |v_i x_i|^2``, so scoring is linear in the number of features.

A term counts 1 if a text has it.  With ``shared=True`` a text's terms share a
length of 1 instead, so that statistics keep their say in long texts.

Training reads a bounded sample of labelled texts, of which only the features
reach the driver.  Every term of the sample has a weight and a vector.  The terms
that tell the labels apart by themselves are learned first.  All terms follow with
cautious steps, so that rare ones do not learn single texts by heart.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.tables import kept
from fleetlens.llm.words import PUNCTUATION, Words, give_back_memory, pieces, span_hashes, texts_of, words_of

#: Labelled texts that training reads at most.
SAMPLE = 16_000
#: Terms that are learned before the others.
FIRST_TERMS = 1024
#: Texts of a training step; their numbers fit one byte.
_STEP = 256
_SLOTS = 1 << 20
_BINS = 20

#: Statistics of a batch: a matrix of one row per text and one column per statistic.
Statistics = Callable[[pa.RecordBatch, Words], np.ndarray]


class Machine(NamedTuple):
    terms: np.ndarray      # the feature of each hashed term, or -1
    edges: np.ndarray      # per statistic, the inner borders of its bins
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def hashed_terms(data: np.ndarray, words: Words, prefixes: tuple[int, ...]) -> list[np.ndarray]:
    """A slot for each word and for its first bytes, so that inflected and compound forms share terms."""
    found = [words.hashes]
    for size in prefixes:
        found.append(span_hashes(data, words.starts, np.minimum(words.ends, words.starts + size)) + np.uint64(size))
    return [(x >> np.uint64(64 - 20)).astype(np.int32) for x in found]


def _pairs(data: np.ndarray, words: Words, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and term, in the order of the texts."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    keys = np.unique(np.concatenate([owner * _SLOTS + term for term in hashed_terms(data, words, prefixes)]))
    return keys // _SLOTS, keys % _SLOTS


def _values(text: np.ndarray, rows: int, shared: bool) -> np.ndarray:
    """The value of each term feature."""
    return 1 / np.sqrt(np.bincount(text, minlength=rows)[text]) if shared else np.ones(len(text))


def _binned(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One feature per statistic and text; a missing value has a bin of its own."""
    out = np.empty(values.shape, np.int64)
    for k in range(values.shape[1]):
        bins = np.searchsorted(edges[k], values[:, k], "right")
        out[:, k] = k * (_BINS + 1) + np.where(np.isnan(values[:, k]), _BINS, bins)
    return out


def _sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` labelled texts, the same ones on every run."""
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("__id"), F.col(label).cast("double").alias("__label"))
              .orderBy(F.xxhash64(F.lit(11), "__id"), "__label").limit(most))
    return kept(docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).drop("__id"), "labelled-sample")


def fit(docs: DataFrame, labels: DataFrame, label: str, prefixes: tuple[int, ...] = (), factors: int = 8,
        statistics: Statistics | None = None, sample: int = SAMPLE,
        shared: bool = False) -> Machine:
    """Learn to predict ``label`` (a 0/1 column of ``labels``, by ``doc_id``) from ``text``."""
    learned = _sample(docs, labels, label, sample)

    def features(batches):
        for batch in pieces(batches):
            texts = texts_of(batch.column("text"))
            words = words_of(texts, PUNCTUATION)
            text, term = _pairs(texts.data, words, prefixes)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            values = statistics(batch, words) if statistics else np.zeros((batch.num_rows, 0))
            yield pa.RecordBatch.from_arrays([
                batch.column("__label"), pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(term.astype(np.int32))),
                pa.array(values.tolist(), pa.list_(pa.float64()))], names=["label", "terms", "statistics"])

    return _train([learned.mapInArrow(features, "label double, terms array<int>, statistics array<double>").toArrow()],
                  factors, shared)


def _counts(values: np.ndarray, length: int) -> np.ndarray:
    """How often each value occurs; a piece at a time, because ``bincount`` copies what it counts."""
    out = np.zeros(length, np.int64)
    for low in range(0, len(values), 1 << 20):
        out += np.bincount(values[low:low + (1 << 20)], minlength=length)
    return out


def _telling(feature: np.ndarray, sizes: np.ndarray, y: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` terms are among those that the two labels use most differently."""
    ones = _counts(feature[np.repeat(y == 1, sizes)], count)
    both = _counts(feature, count)
    n1 = max(1, int(y.sum()))
    n0 = max(1, len(y) - int(y.sum()))
    apart = np.abs(ones / n1 - (both - ones) / n0) / np.sqrt((both + 1) / (len(y) + 2)) * (both >= 5)
    telling = np.zeros(count, bool)
    telling[np.argsort(-apart, kind="stable")[:FIRST_TERMS]] = True
    return telling


def _train(collected: list[pa.Table], factors: int, shared: bool) -> Machine:
    """Learn the telling terms and the statistics, then everything together.

    Takes the table out of ``collected``, so that it can be freed as soon as its features are numbered: per occurrence
    of a term, training holds its number and little more.
    """
    rows = collected.pop()
    y = rows.column("label").to_numpy().astype(np.float32)
    values = np.array(rows.column("statistics").to_pylist(), np.float64)
    values = values.reshape(len(y), -1) if values.size else np.zeros((len(y), 0))
    edges = np.array([np.quantile(v[~np.isnan(v)], np.arange(1, _BINS) / _BINS) if (~np.isnan(v)).any()
                      else np.zeros(_BINS - 1) for v in values.T]).reshape(values.shape[1], _BINS - 1)
    lists = rows.column("terms")
    slots = np.concatenate([np.zeros(0, np.int32), *(c.flatten().to_numpy() for c in lists.chunks)])
    sizes = np.concatenate([np.zeros(0, np.int32), *(c.value_lengths().to_numpy() for c in lists.chunks)])
    del rows, lists
    give_back_memory()
    seen = np.flatnonzero(_counts(slots, _SLOTS))
    terms = np.full(_SLOTS, -1, np.int32)
    terms[seen] = np.arange(len(seen))
    feature = terms[slots]
    del slots
    first = np.concatenate([_telling(feature, sizes, y, len(seen)), np.ones(values.shape[1] * (_BINS + 1), bool)])
    length = (1 / np.sqrt(np.maximum(sizes, 1)) if shared else np.ones(len(y))).astype(np.float32)
    if values.shape[1]:         # each text's statistics follow its terms
        joined = np.empty(len(feature) + values.size, np.int32)
        own = np.repeat(np.tile([True, False], len(y)), np.column_stack([sizes, np.full(len(y), values.shape[1])]).ravel())
        joined[own], joined[~own] = feature, (len(seen) + _binned(values, edges)).reshape(-1)
        feature, sizes = joined, sizes + values.shape[1]
        del joined, own
    share = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    random = np.random.default_rng(5)
    table = np.column_stack([np.zeros(len(first)), random.normal(0, 0.01, (len(first), factors))]).astype(np.float32)
    bias = float(np.log(share / (1 - share)))
    cuts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    early = first[feature]
    early_cuts = np.concatenate([[0], np.cumsum(early, dtype=np.int32)])[cuts]
    bias = _descend(bias, table, feature[early], early_cuts, length, len(seen), y, rounds=20, caution=1e-8, decay=0)
    del early
    bias = _descend(bias, table, feature, cuts, length, len(seen), y, rounds=16, caution=1e-3, decay=1)
    del feature
    give_back_memory()
    return Machine(terms, edges, bias, table[:, 0], table[:, 1:])


def _descend(bias: float, table: np.ndarray, feature: np.ndarray, cuts: np.ndarray, length: np.ndarray, count: int, y: np.ndarray,
             rounds: int, caution: float, decay: float) -> float:
    """Adagrad on the logistic loss, a few texts a step; changes ``table`` (weight and vector of each feature), returns the bias.

    Text i has the features from ``cuts[i]`` to ``cuts[i + 1]``; the first ``count`` features are terms and count
    ``length[i]`` there, others 1.  ``caution`` is what the squared slopes start from: the larger, the less a feature
    learns from a few texts.
    """
    random = np.random.default_rng(7)

    def places(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = cuts[rows + 1] - cuts[rows]
        begin = np.cumsum(n) - n
        return begin, np.repeat(cuts[rows] - begin, n) + np.arange(n.sum())

    order, steps = random.permutation(len(y)), []
    met = np.zeros(len(table), np.int32)
    for low in range(0, len(y), _STEP):
        rows = order[low:low + _STEP]
        rows = rows[cuts[rows + 1] > cuts[rows]]
        if not len(rows):
            continue
        used = feature[places(rows)[1]]
        by = np.argsort(used, kind="stable")
        ordered = used[by]
        change = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])).astype(np.int32)
        owner = np.repeat(np.arange(len(rows), dtype=np.uint8), cuts[rows + 1] - cuts[rows])[by]
        distinct = ordered[change]
        steps.append((rows, owner, change, distinct))
        met[distinct] += 1
    pull = (decay * len(steps) / np.maximum(met, 1) / max(1, len(y))).astype(np.float32)[:, None]
    squares, bias_square = np.full_like(table, caution), caution
    for _ in range(rounds):
        for k in random.permutation(len(steps)):
            rows, owner, change, distinct = steps[k]
            begin, at = places(rows)
            used = feature[at]
            x = np.where(used < count, np.repeat(length[rows], cuts[rows + 1] - cuts[rows]), np.float32(1))[:, None]
            parts = table[used] * x
            sums = np.add.reduceat(parts, begin)
            own = np.add.reduceat((parts[:, 1:] ** 2).sum(axis=1), begin)
            raw = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - own)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[rows]) / len(rows)
            x = np.where(np.repeat(distinct, np.diff(np.append(change, len(used)))) < count, length[rows][owner], np.float32(1))[:, None]
            slopes = np.column_stack([error, error[:, None] * sums[:, 1:], error]).astype(np.float32)[owner] * x
            slopes[:, -1:] *= x
            slopes = np.add.reduceat(slopes, change)
            now = table[distinct]
            slopes, twice = slopes[:, :-1], slopes[:, -1:]
            slopes[:, 1:] += now[:, 1:] * (pull[distinct] - twice)
            squares[distinct] += slopes ** 2
            table[distinct] = now - 0.05 * slopes / np.sqrt(squares[distinct])
            bias_square += float(error.sum()) ** 2
            bias -= 0.05 * float(error.sum()) / bias_square ** 0.5
    return bias


def score(docs: DataFrame, machine: Machine, prefixes: tuple[int, ...] = (),
          statistics: Statistics | None = None, shared: bool = False) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) from the whole text; a column named ``score`` is replaced.

    An empty or null text is scored by the machine's bias and statistics alone.
    """
    docs = docs.drop("score")
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches):
        model = sent.value
        table = np.column_stack([model.weights, model.vectors, (model.vectors ** 2).sum(axis=1)])
        count = len(model.weights) - len(model.edges) * (_BINS + 1)
        for batch in pieces(batches):
            texts = texts_of(batch.column("text"))
            words = words_of(texts, PUNCTUATION)
            text, term = _pairs(texts.data, words, prefixes)
            known = model.terms[term] >= 0
            value = _values(text, batch.num_rows, shared)[known]
            text, feature = text[known], model.terms[term[known]]
            if statistics:
                bins = count + _binned(statistics(batch, words), model.edges)
                text = np.concatenate([text, np.repeat(np.arange(batch.num_rows), bins.shape[1])])
                feature = np.concatenate([feature, bins.reshape(-1)])
                value = np.concatenate([value, np.ones(bins.size)])
            powers = [value] * (table.shape[1] - 1) + [value ** 2]
            sums = np.column_stack([np.bincount(text, table[feature, k] * x, batch.num_rows) for k, x in enumerate(powers)])
            raw = model.bias + sums[:, 0] + 0.5 * ((sums[:, 1:-1] ** 2).sum(axis=1) - sums[:, -1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))
