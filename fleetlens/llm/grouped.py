"""Comparing the members of groups of any size without emitting their pairs.

A group is cut into blocks of bounded size, so no task holds a whole hot group.
Tasks return links that connect what belongs together (at most one per row), never
all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import checkpoint_root
from fleetlens.llm.components import components
from fleetlens.llm.words import give_back_memory

#: Rows of a large group that meet all others, about.
PIVOTS = 32


def _together(rows: DataFrame, group: str) -> DataFrame:
    return rows.repartition(group, "pair").sortWithinPartitions(group, "pair")


def _pair(i: Column, j: Column) -> Column:
    return i.cast("long") * (1 << 31) + j


def links_within(rows: DataFrame, group: str, block: int, find, weight: Column | None = None) -> DataFrame:
    """Links ``a, b`` between ids that connect whatever ``find`` connects within each group.

    ``rows`` (``doc_id``, ``group`` and what ``find`` needs) is read several times.  ``find`` gets rows of
    one ``group, pair`` after the other and returns the links it finds among them.  A group meets there as a whole if it has
    up to ``block`` rows (and, with ``weight``, up to 64 MB of it).

    A larger group is cut into blocks.  First every block meets by itself and with a few rows of the group, its
    pivots, which connects most of a dense group at once.  Only rows outside the largest set of connected rows then meet all
    blocks, so the work on a group of copies grows with its size, not with the square.
    """
    checkpoint_root(rows.sparkSession)
    size = F.count(F.lit(1))
    parts = F.ceil(F.greatest(size / block, (F.sum(weight) if weight is not None else F.lit(0)) / (64 << 20))).cast("int")
    sizes = rows.groupBy(group).agg(size.alias("__size"), parts.alias("__blocks")).where("__size > 1").checkpoint()
    own = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.col("__blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("__blocks") - 1)
    is_pivot = F.pmod(F.xxhash64(F.lit(8), "doc_id"), F.col("__size")) < PIVOTS
    met = rows.join(sizes, group).withColumn(
        "pair", F.explode(F.when((F.col("__blocks") > 1) & is_pivot, every).otherwise(F.array(own)).cast("array<long>")))
    links = _together(met.drop("__size", "__blocks"), group).mapInArrow(find, "a long, b long").checkpoint()
    large = sizes.where("__blocks > 1")
    if large.isEmpty():
        return links
    labels = components(links).withColumnRenamed("node", "doc_id")
    rows = rows.join(large, group)
    ids = rows.select(group, "doc_id", "__blocks").join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = (ids.groupBy(group, "component").agg(size.alias("n")).groupBy(group).agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    apart = ids.join(main, group).where("component <> main").select(group, "doc_id").distinct().checkpoint()
    counts = apart.groupBy(group).agg(F.ceil(size / block).cast("int").alias("__apart"))
    rows = rows.join(counts, group)
    with_all = rows.withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), F.col("__apart") - 1), lambda i: _pair(i, own))))
    mine = F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.col("__apart"))
    ones = rows.join(apart, [group, "doc_id"], "left_semi").withColumn("pair", F.explode(F.transform(every, lambda j: _pair(mine, j))))
    met = with_all.unionByName(ones).drop("__size", "__blocks", "__apart")
    return links.unionByName(_together(met, group).mapInArrow(find, "a long, b long"))


def sorted_groups(batches, *keys: str) -> Iterator[pa.Table]:
    """The groups of batches that are sorted by integer ``keys``, each as one table."""
    held: list[pa.RecordBatch] = []
    at = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            key = tuple(c[low] for c in columns)
            if held and key != at:
                yield pa.Table.from_batches(held)
                held = []
            at = key
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)
    give_back_memory()


def connected(count: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray], at_once: int = 64) -> np.ndarray:
    """For each of ``count`` items the smallest index connected to it.

    ``near(a, b)`` gives a matrix of which items ``a`` are linked to which
    items ``b``.  Every item is compared with the ones not reached yet, so a
    dense group costs few comparisons and no link is missed.
    """
    root = np.full(count, -1)
    rest = np.arange(count)
    while len(rest):
        first, rest = rest[0], rest[1:]
        root[first] = first
        front = np.array([first])
        while len(front) and len(rest):
            now, front = front[:at_once], front[at_once:]
            hit = near(now, rest).any(axis=0)
            root[rest[hit]] = first
            front = np.concatenate([front, rest[hit]])
            rest = rest[~hit]
    return root


def links_to_first(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    """A link ``a > b`` from every item to the smallest id of its set."""
    smallest = ids.copy()
    np.minimum.at(smallest, root, ids)
    to = smallest[root]
    keep = ids != to
    return pa.RecordBatch.from_arrays([pa.array(ids[keep], pa.int64()), pa.array(to[keep], pa.int64())],
                                      names=["a", "b"])
