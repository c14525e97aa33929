"""Near-duplicate documents by MinHash, exact confirmation and connected components.

1. Each text becomes its set of word shingles, and the set a signature: the
   minima of many universal hash functions.  Texts with equal sets are one
   class from here on, represented by its smallest id, so copies cost nothing.
2. Signatures are cut into bands.  Documents that agree on a band share a
   bucket; there, sketches of one bit per minimum verify the signatures and
   connect documents that may be similar.  Components of these links are
   families: whatever is similar enough lies within one family.
3. Inside each family full shingle sets are compared.  The confirmed links give
   the final components.

Large buckets and families are compared in blocks (see ``grouped``).
"""

from __future__ import annotations

from math import comb, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.grouped import connected, links_to_first, links_within, sorted_groups
from fleetlens.llm.tables import kept
from fleetlens.llm.words import SPACES, mixed, pieces, sequence_hashes, texts_of, words_of

#: Chance that a pair exactly at the wanted similarity shares no bucket.
_MISS = 1e-6
#: Rows of a bucket, and documents of a family, that meet in one block.
_BUCKET_BLOCK, _FAMILY_BLOCK = 20_000, 256
_COLUMNS = 4096
#: Up to so many ids of documents in families go to every executor, so that the texts of all others stay where they are.
_SENT = 2_000_000


def shingle_sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text has one shingle, an empty text none."""
    words = words_of(texts_of(batch.column("text")), SPACES)
    runs = sequence_hashes(words.hashes, size)
    out = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= size:
            x = np.sort(runs[low:high - size + 1])
            out.append(x[np.concatenate([[True], x[1:] != x[:-1]])])
        else:
            out.append(sequence_hashes(words.hashes[low:high], high - low) if high > low else runs[:0])
    return out


def banding(similarity: float, rows: int = 6) -> tuple[int, int]:
    """Bands and rows per band so that a pair at ``similarity`` is missed once in a million."""
    return int(np.ceil(log(_MISS) / log(1 - similarity ** rows))), rows


def _signatures(size: int, bands: int, rows: int):
    random = np.random.default_rng(97)
    factors = random.integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 2**63, bands * rows, np.uint64)
    order = random.integers(0, 2**63, rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        for batch in pieces(batches):
            sets = shingle_sets(batch, size)
            counts = np.array([len(x) for x in sets], np.int64)
            minima = np.zeros((bands * rows, len(sets)), np.uint64)
            full = np.flatnonzero(counts)
            if len(full):
                shingles, begins = np.concatenate(sets), (np.cumsum(counts) - counts)[full]
                for k in range(bands * rows):
                    minima[k, full] = np.minimum.reduceat(shingles * factors[k] + shifts[k], begins)
                sums = np.zeros((2, len(sets)), np.uint64)
                sums[0, full] = np.add.reduceat(shingles, begins)
                sums[1, full] = np.add.reduceat(mixed(shingles), begins)
            else:
                sums = np.zeros((2, len(sets)), np.uint64)
            # the lowest bits of a product depend on few bits of the shingle, the middle ones on many
            bits = np.packbits((minima >> np.uint64(40)).astype(np.uint8).T & 1, axis=1)
            keys = mixed((minima.reshape(bands, rows, -1) * order[None, :, None]).sum(axis=1, dtype=np.uint64)
                         + np.arange(bands, dtype=np.uint64)[:, None])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(bits.shape[1]), len(bits), [None, pa.py_buffer(bits.tobytes())]).cast(pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.T.reshape(-1).view(np.int64)),
            ], names=["doc_id", "n_shingles", "d1", "d2", "bits", "buckets"])
    return run


def _most_differing(bits: int, similarity: float) -> int:
    """Differing sketch bits that a pair at ``similarity`` exceeds once in 100,000."""
    p = (1 - similarity) / 2
    tail, k = 1.0, -1
    while tail > 1e-5:
        k += 1
        tail -= comb(bits, k) * p**k * (1 - p)**(bits - k)
    return k


def _family_links(percent: int, most: int):
    """Links between documents of a bucket whose sketches and set sizes allow the wanted similarity."""
    def run(batches):
        for group in sorted_groups(batches, "bucket", "pair"):
            ids, sizes = group.column("doc_id").to_numpy(), group.column("n_shingles").to_numpy()
            bits = np.frombuffer(b"".join(group.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)

            def near(a, b):
                differing = np.bitwise_count(bits[a][:, None] ^ bits[b]).sum(axis=2, dtype=np.uint16)
                small, large = np.minimum(sizes[a][:, None], sizes[b]), np.maximum(sizes[a][:, None], sizes[b])
                return (differing <= most) & (100 * small >= percent * large)

            links = links_to_first(ids, connected(len(ids), near, 8))
            if links.num_rows:
                yield links
    return run


def _shingles(size: int):
    def run(batches):
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("family"),
                 pa.array([x.tobytes() for x in shingle_sets(batch, size)], pa.binary())],
                names=["doc_id", "family", "shingles"])
    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(x) for x in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    shared = ~new
    shared[:-1] |= ~new[1:]           # a shingle of one set only adds nothing
    column, owner = (np.cumsum(new) - 1)[shared], owner[shared]
    out = np.zeros((n, n), np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
        cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + _COLUMNS, _COLUMNS))
        for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
            part = np.zeros((n, _COLUMNS), np.float32)
            part[owner[low:high], column[low:high] - i * _COLUMNS] = 1
            out += part @ part.T
    return out.astype(np.int64)


def _confirmed_links(percent: int):
    """Links between documents of a family whose full sets are similar enough."""
    def run(batches):
        for group in sorted_groups(batches, "family", "pair"):
            ids = group.column("doc_id").to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
            sizes, common = np.array([len(x) for x in sets]), common_counts(sets)
            linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
            links = links_to_first(ids, connected(len(ids), lambda a, b: linked[np.ix_(a, b)]))
            if links.num_rows:
                yield links
    return run


class Families(NamedTuple):
    signed: DataFrame     # every document with what identifies its shingle set: EQUAL
    classes: DataFrame    # the documents with equal sets, as EQUAL and the smallest id, ``first``
    families: DataFrame   # node, component: which first documents may be similar


EQUAL = ["n_shingles", "d1", "d2"]


def _shared(members: DataFrame) -> DataFrame:
    """The rows whose ``bucket`` has others.  Most have none, so sketches are only added to what this returns."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes.where("size > 1"), "bucket", "left_semi")


def candidate_families(docs: DataFrame, shingle: int, percent: int) -> Families:
    """Which documents may be linked, directly or over others; similar ones share a family."""
    bands, rows = banding(percent / 100)
    signed = kept(docs.mapInArrow(
        _signatures(shingle, bands, rows),
        "doc_id long, n_shingles long, d1 long, d2 long, bits binary, buckets array<long>"), "signatures")
    classes = signed.where("n_shingles > 0").groupBy(*EQUAL).agg(F.min("doc_id").alias("first"))
    # equal sets have equal signatures
    firsts = (signed.where("n_shingles > 0").groupBy(*EQUAL)
              .agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"), F.first("buckets").alias("buckets")).where("doc_id is not null"))
    buckets = kept(_shared(firsts.select(F.explode("buckets").alias("bucket"), "doc_id"))
                   .join(firsts.select("doc_id", "n_shingles", "bits"), "doc_id"), "buckets")
    near = _family_links(percent, _most_differing(-(-bands * rows // 8) * 8, percent / 100))
    return Families(signed, classes, components(links_within(buckets, "bucket", _BUCKET_BLOCK, near)))


def _with_family(docs: DataFrame, families: DataFrame) -> DataFrame:
    """The documents that have a ``family``; few do, and the texts of the others are not shuffled."""
    families = families.withColumnsRenamed({"node": "doc_id", "component": "family"})
    return docs.join(F.broadcast(families) if families.count() <= _SENT else families, "doc_id")


def family_sets(docs: DataFrame, families: DataFrame, shingle: int) -> DataFrame:
    """The documents that have a family: ``doc_id, family, shingles``, their sets as sorted 64-bit hashes."""
    members = _with_family(docs, families).dropDuplicates(["doc_id"])
    return kept(members.mapInArrow(_shingles(shingle), "doc_id long, family long, shingles binary"), "shingles")


def with_components(found: Families, links: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document, from the confirmed links between first documents."""
    confirmed = components(links)
    reached = found.classes.join(confirmed, found.classes["first"] == confirmed["node"], "left").select(
        *EQUAL, F.coalesce("component", "first").alias("__component"))
    return (found.signed.select("doc_id", *EQUAL).join(reached, EQUAL, "left")
            .select("doc_id", "n_shingles", F.coalesce("__component", "doc_id").alias("component_id")))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``: an integer, ``text``).

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle``-word shingles is at least ``percent`` / 100; ASCII case and
    white space do not count.  ``component_id`` is the smallest ``doc_id``
    reached over links, and ``kept`` marks that one document.  A text of fewer
    words is one shingle.  An empty or null text has none and stands alone, as
    does a row without ``doc_id`` (its ``component_id`` is null).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = candidate_families(docs, shingle, percent)
    members = family_sets(docs, found.families, shingle)
    links = links_within(members, "family", _FAMILY_BLOCK, _confirmed_links(percent))
    return with_components(found, links).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
