"""Consecutive row numbers over a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark, each row gets
its partition index and its offset within the partition, and a small table of
per-partition counts (one row per partition) turns those into global
positions.  The sorted rows are checkpointed first: range partitioning
samples its input, and the numbering must refer to one fixed result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row offset in its low 33 bits


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` in ``order`` with ``name`` = 1, 2, 3, ... along that order.

    ``order`` must be total (no ties), or tied rows are numbered in an
    arbitrary but fixed way.  The rows of the result come in position order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (df.orderBy(*order)
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("__mid"), _LOCAL_BITS)
    local = F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select(
        "__part",
        (F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    numbered = (tagged.withColumn("__part", part)
                .join(F.broadcast(offsets), "__part")
                .withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + local + 1)
                .drop("__part", "__offset", "__mid"))
    return numbered.sortWithinPartitions(name)
