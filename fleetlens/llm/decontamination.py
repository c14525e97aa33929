"""Finding benchmark passages in documents by winnowing.

Both sides are cut into overlapping k-grams of words, and of every window of
consecutive k-grams only the one with the smallest hash is kept.  A passage
shared over a whole window of ``window`` words picks the same k-gram on both
sides, so joining these few fingerprints misses none.  A join row carries the
words around its k-gram; the hit is extended over them for as long as both
texts agree, and counts if it covers a full window.

Documents keep only fingerprints that pass a bitmap of the benchmark's ones.
The bitmap has a fixed size, whatever the size of the benchmark: a fuller one
lets more candidates through to the join and changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import kept
from fleetlens.llm.words import PUNCTUATION, Words, pieces, sequence_hashes, texts_of, words_of

WINDOW = 10
_BITS = 26
_BLOCK_BITS = 15
_PRINTS = "fingerprint long, grams int, at int, around binary"


def _fingerprints(words: Words, window: int, shorter: list[int]) -> tuple[np.ndarray, ...]:
    """``text, fingerprint, grams, word`` of the winnowed k-grams, and of all runs of ``shorter`` lengths."""
    grams = window // 2
    found = []
    first, last = words.first[:-1], words.first[1:]
    owner = np.repeat(np.arange(len(first)), last - first)
    hashes = sequence_hashes(words.hashes, grams)
    if len(words.hashes) >= window:
        begins = np.arange(len(words.hashes) - window + 1)
        begins = begins[begins + window <= last[owner[begins]]]
        least = np.lib.stride_tricks.sliding_window_view(hashes, window - grams + 1)[begins].argmin(axis=1)
        at = begins + least
        at = at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at
        found.append((owner[at], hashes[at], np.full(len(at), grams), at))
    for size in shorter:
        runs = sequence_hashes(words.hashes, size)
        at = np.arange(len(runs))
        at = at[at + size <= last[owner[at]]] if len(at) else at
        found.append((owner[at], runs[at], np.full(len(at), size), at))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _around(words: Words, text: np.ndarray, at: np.ndarray, window: int, missing: int) -> pa.Array:
    """The hashes of the words from half a window before each k-gram, as far as a window around it can reach."""
    before = window - window // 2
    places = at[:, None] + np.arange(-before, window)
    outside = (places < words.first[text][:, None]) | (places >= words.first[text + 1][:, None])
    near = words.hashes[np.clip(places, 0, len(words.hashes) - 1)] if len(at) else np.zeros(places.shape, np.uint64)
    near[outside] = missing
    return pa.array([x.tobytes() for x in near], pa.binary())


def _benchmark_prints(window: int):
    def run(batches):
        for batch in pieces(batches):
            words = words_of(texts_of(batch.column("text")), PUNCTUATION)
            counts = np.diff(words.first)
            text, prints, grams, at = _fingerprints(words, window, np.unique(counts[(counts > 0) & (counts < window)]).tolist())
            # a short item is one window as a whole; longer items have no use for runs of that length
            keep = (counts[text] >= window) & (grams == window // 2) | (counts[text] == grams)
            keep &= ~((counts[text] < window) & (counts[text] != grams))
            text, prints, grams, at = (x[keep] for x in (text, prints, grams, at))
            yield pa.RecordBatch.from_arrays([
                batch.column("item_id").take(pa.array(text)), pa.array(np.minimum(counts[text], window), pa.int32()),
                pa.array(prints.view(np.int64)), pa.array(grams, pa.int32()), pa.array(at - words.first[text], pa.int32()),
                _around(words, text, at, window, 1)],
                names=["item_id", "need", "fingerprint", "grams", "at", "around"])
    return run


def _slots(prints: np.ndarray) -> np.ndarray:
    return prints >> np.uint64(64 - _BITS)


def _bitmap(prints: DataFrame) -> np.ndarray:
    """A bitmap of all fingerprints, gathered in blocks of fixed size."""
    slot = F.shiftrightunsigned("fingerprint", 64 - _BITS)

    def pack(batches):
        for batch in batches:
            blocks = []
            for places in batch.column(1).to_pylist():
                bits = np.zeros(1 << _BLOCK_BITS, bool)
                bits[places] = True
                blocks.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blocks, pa.binary())], names=["block", "bits"])

    blocks = (prints.select(F.shiftright(slot, _BLOCK_BITS).alias("block"),
                            slot.bitwiseAND((1 << _BLOCK_BITS) - 1).alias("place"))
              .groupBy("block").agg(F.collect_set("place")).mapInArrow(pack, "block long, bits binary"))
    out = np.zeros((1 << (_BITS - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), np.uint8)
    for row in blocks.toLocalIterator():
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _document_prints(window: int, shorter: list[int], bitmap):
    """One row per document with its number of words, then one per fingerprint that the benchmark may have."""
    def run(batches):
        bits = bitmap.value
        for batch in pieces(batches):
            words = words_of(texts_of(batch.column("text")), PUNCTUATION)
            text, prints, grams, at = _fingerprints(words, window, shorter)
            slots = _slots(prints)
            known = (bits[slots >> np.uint64(3)] >> (np.uint8(7) - (slots & np.uint64(7)).astype(np.uint8))) & 1 == 1
            text, prints, grams, at = (x[known] for x in (text, prints, grams, at))
            blank = len(words.first) - 1

            def joined(head, tail):
                return pa.concat_arrays([pa.nulls(blank, tail.type) if head is None else head,
                                         pa.nulls(len(text), head.type) if tail is None else tail])
            yield pa.RecordBatch.from_arrays([
                joined(batch.column("doc_id"), batch.column("doc_id").take(pa.array(text))),
                joined(pa.array(np.diff(words.first)), None),
                joined(None, pa.array(prints.view(np.int64))), joined(None, pa.array(grams, pa.int32())),
                joined(None, pa.array(at - words.first[text], pa.int32())),
                joined(None, _around(words, text, at, window, 0))],
                names=["doc_id", "n_words", "fingerprint", "grams", "at", "around"])
    return run


def _extend(window: int):
    """Follow each joined k-gram over the words around it and keep what covers a full window."""
    before = window - window // 2

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, items, need, grams, at = (batch.column(i) for i in range(5))
            ours, theirs = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64)
                            .reshape(batch.num_rows, -1) for i in (5, 6))
            same = ours == theirs
            left = np.logical_and.accumulate(same[:, before - 1::-1], axis=1).sum(axis=1)
            right = np.logical_and.accumulate(same[:, before:], axis=1).sum(axis=1)
            full = (right >= grams.to_numpy()) & (left + right >= need.to_numpy())
            begin = at.to_numpy() - left
            yield pa.RecordBatch.from_arrays(
                [doc, items, pa.array(begin, pa.int32()), pa.array(begin + left + right, pa.int32())],
                names=["doc_id", "items", "begin", "end"]).filter(pa.array(full))
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document also stand in a benchmark item, ``window`` or more in a row.

    Returns ``doc_id, n_words, n_hit, spans, items`` for every row of ``docs``
    (``doc_id``, ``text``): ``spans`` are runs of words (``begin``, ``end``,
    possibly overlapping), ``n_hit`` the words inside any of them, ``items``
    the ``item_id`` values found.  Case and punctuation do not count.  An item
    with fewer words than ``window`` must occur as a whole; items without words
    or without ``item_id`` match nothing.  A null text has no words.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    prints = kept(benchmark.where("item_id is not null").select("item_id", "text").mapInArrow(
        _benchmark_prints(window), f"item_id {item_type}, need int, {_PRINTS}"), "benchmark-fingerprints")
    shorter = [r["need"] for r in prints.where(F.col("need") < window).select("need").distinct().collect()]
    bitmap = spark.sparkContext.broadcast(_bitmap(prints))
    found = kept(docs.select("doc_id", "text").mapInArrow(
        _document_prints(window, shorter, bitmap), f"doc_id {doc_type}, n_words long, {_PRINTS}"), "document-fingerprints")
    # items with equal words around a fingerprint meet the documents as one row
    passages = (prints.groupBy("fingerprint", "grams", "need", "around")
                .agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    spans = (found.where("fingerprint is not null").alias("d").join(passages.alias("b"), ["fingerprint", "grams"])
             .select("d.doc_id", "b.items", "b.need", "grams", "d.at",
                     F.col("d.around").alias("ours"), F.col("b.around").alias("theirs"))
             .mapInArrow(_extend(window), f"doc_id {doc_type}, items array<{item_type}>, begin int, end int"))
    hits = spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"),
                                       F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.expr("""aggregate(spans, named_struct('n', 0L, 'reach', 0),
        (s, x) -> named_struct('n', s.n + greatest(0, x.end - greatest(s.reach, x.begin)), 'reach', greatest(s.reach, x.end)),
        s -> s.n)""")
    return (found.where("fingerprint is null").select("doc_id", "n_words").join(hits, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"), "spans",
                    F.coalesce("items", F.array().cast(f"array<{item_type}>")).alias("items")))
