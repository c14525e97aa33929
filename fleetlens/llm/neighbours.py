"""Approximate nearest neighbours by inverted lists and an adaptive scan of dimensions.

Every vector belongs to the list of its nearest centre.  A query visits the
lists nearest to it.  Inside a list, vectors are compared a block of randomly
rotated dimensions at a time: after the rotation, the distance over a few
dimensions estimates the whole one, so a hypothesis test can abandon most
candidates early.  What survives is measured exactly on the original vectors.

Only the centres and list sizes are shared with all tasks, and both are bounded.
Long lists are cut into parts, so no task scans a whole hot list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centres are learned from at most, and how many centres there may be.
SAMPLE, CENTRES = 20_000, 2048
#: Share of all vectors that a query looks at, about.  Vectors without clusters need this much
#: for a recall above 0.9; clustered ones do with a fraction.
VISITED = 0.75
_PART = 4096
_COLUMNS = 16
_QUERIES = 128
#: How far above the limit an estimate must lie, in standard errors, to abandon a candidate.
_DOUBT = 2.1


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is present, finite in every component and not zero."""
    x = F.col(column)
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists(x, lambda v: v != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0)


def _centres(sample: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    random = np.random.default_rng(23)
    sample = np.unique(sample, axis=0)
    centres = sample[random.permutation(len(sample))[:count]]
    for _ in range(rounds if len(centres) > 1 else 0):
        own = _distances(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        sizes = np.bincount(own, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _scan(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, row, distance`` of up to ``k`` nearest ``vectors`` per query, never the query's own row."""
    size = vectors.shape[1]
    q, v = queries @ rotation, vectors @ rotation
    own = query_ids[:, None] == ids
    # a distance from products errs in proportion to the squared lengths
    slack = 1e-12 * ((q ** 2).sum(axis=1)[:, None] + (v ** 2).sum(axis=1))
    # the k-th best of some candidates limits what the others may cost
    first = min(len(v), max(4 * k, 64))
    seen = np.where(own[:, :first], np.inf, _distances(q, v[:first]) + slack[:, :first])
    limit = np.partition(seen, k - 1, axis=1)[:, k - 1] * (1 + 1e-9) if first > k else np.full(len(q), np.inf)
    query = row = None
    for low in range(0, size, _COLUMNS):
        high = min(low + _COLUMNS, size)
        if query is None:
            so_far = _distances(q[:, :high], v[:, :high])
            bound = limit * (high / size) * (1 + _DOUBT / np.sqrt(high)) ** 2 if high < size else limit
            query, row = np.nonzero((so_far <= bound[:, None] + slack) & ~own)
            so_far = so_far[query, row]
        else:
            so_far += ((q[query, low:high] - v[row, low:high]) ** 2).sum(axis=1)
            doubt = (high / size) * (1 + _DOUBT / np.sqrt(high)) ** 2 if high < size else 1 + 1e-9
            stay = so_far <= limit[query] * doubt + slack[query, row]
            query, row, so_far = query[stay], row[stay], so_far[stay]
    exact = np.sqrt(((queries[query] - vectors[row]) ** 2).sum(axis=1))
    order = np.lexsort((ids[row], exact, query))
    query, row, exact = query[order], row[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    best = place < k
    return query[best], row[best], exact[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, column: str = "embedding",
            visited: float = VISITED) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` nearest found vectors by Euclidean distance.

    Both inputs have an integer ``vec_id`` and an array ``column``.  A vector
    with the query's own ``vec_id`` is no candidate.  Ties go to the smaller
    ``vec_id``; with fewer than ``k`` candidates, all are returned.  Vectors
    that are null, zero, not finite, or not of the most common length take no
    part.  ``visited`` trades time for recall: 1 looks at every vector.
    """
    spark = vectors.sparkSession
    schema = "list int, part int, query boolean, id long, vector array<double>"
    ready = [usable(x, column).where("vec_id is not null")
             .select(F.col("vec_id").cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
             for x in (vectors, queries)]
    lengths = ready[0].groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = lengths["n"], lengths["count"]
    rows, asked = (x.where(F.size("vector") == size) for x in ready)
    sample = rows.orderBy(F.xxhash64(F.lit(29), "id")).limit(SAMPLE).select("vector").toArrow()
    centres = _centres(_matrix(sample.column(0).combine_chunks()), int(np.clip(np.sqrt(total), 1, CENTRES)))
    rotation = np.linalg.qr(np.random.default_rng(31).normal(size=(size, size)))[0]
    shared = spark.sparkContext.broadcast((centres, rotation))

    def own_lists(batches):
        for batch in batches:
            near = _distances(_matrix(batch.column(1)), shared.value[0]).argmin(axis=1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.int32()), *batch.columns], names=["list", "id", "vector"])

    listed = rows.mapInArrow(own_lists, "list int, id long, vector array<double>")
    sizes = np.zeros(len(centres), np.int64)
    for r in listed.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    parts = np.maximum(1, -(-sizes // _PART))
    wanted = max(visited * total, k + 1)

    def dealt(batches):
        for batch in batches:
            ids = batch.column(1).to_numpy()
            part = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            part %= parts[batch.column(0).to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(part, pa.int32()), pa.array(np.zeros(len(ids), bool)),
                                              *batch.columns[1:]], names=["list", "part", "query", "id", "vector"])

    def visits(batches):
        for batch in (b.slice(i, _QUERIES) for b in batches for i in range(0, b.num_rows, _QUERIES)):
            order = _distances(_matrix(batch.column(1)), shared.value[0]).argsort(axis=1)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            query, place = np.nonzero((before < wanted) & (sizes[order] > 0))
            lists = order[query, place]
            query, lists, n = np.repeat(query, parts[lists]), np.repeat(lists, parts[lists]), parts[lists]
            part = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield pa.RecordBatch.from_arrays([
                pa.array(lists, pa.int32()), pa.array(part, pa.int32()), pa.array(np.ones(len(query), bool)),
                *(c.take(pa.array(query)) for c in batch.columns)], names=["list", "part", "query", "id", "vector"])

    def scan(batches):
        at, held, vectors, ids = None, [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(low, high - low)
                key = (keys[0, low], keys[1, low])
                if key != at:
                    at, held, vectors = key, [], None
                if not keys[2, low]:            # a part's vectors come before the queries that visit it
                    held.append(part)
                    continue
                if vectors is None and held:
                    vectors = np.concatenate([_matrix(x.column(4)) for x in held])
                    ids = np.concatenate([x.column(3).to_numpy() for x in held])
                for i in range(0, part.num_rows if held else 0, _QUERIES):
                    some = part.slice(i, _QUERIES)
                    own = some.column(3).to_numpy()
                    query, row, score = _scan(_matrix(some.column(4)), own, vectors, ids, shared.value[1], k)
                    yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(ids[row]), pa.array(score)],
                                                     names=["query_id", "vec_id", "score"])

    met = (listed.mapInArrow(dealt, schema).union(asked.mapInArrow(visits, schema))
           .repartition("list", "part").sortWithinPartitions("list", "part", "query"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (met.mapInArrow(scan, "query_id long, vec_id long, score double")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
