"""Per-route speed totals: recompute, incremental merge, reconciliation, quantiles.

The summary keeps, per route, the sum and the count of the speeds counted so
far, and their quotient.  Batches are folded in by adding sums and counts,
never by averaging averages, so merging batches one after another equals
recomputing over their union.  Aggregation is partial (map-side) before the
shuffle by route, so a route carrying a large share of the reports costs no
more than any other.

Null speeds are skipped.  NaN and infinite speeds are values: one NaN makes
the route's total and average NaN, as it does in the stored summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parsing import finite
from fleetlens.schemas import SUMMARY_COLUMNS


def _average(total: Column, count: Column) -> Column:
    return F.when((count > 0) & total.isNotNull(), total / count)


def route_totals(positions: DataFrame) -> DataFrame:
    """Sum, count and mean of non-null speeds per exact route text."""
    agg = positions.groupBy("route_number").agg(F.sum("speed").alias("total_speed"),
                                                F.count("speed").alias("count"))
    return agg.withColumn("average_speed", _average(F.col("total_speed"), F.col("count")))


def batch_totals(positions: DataFrame, *batch: str) -> DataFrame:
    """Per-route sum and count of non-null speeds of a batch, or of each one that the columns ``batch`` tell apart."""
    return (positions.groupBy(*batch, "route_number")
            .agg(F.sum("speed").alias("b_total"), F.count("speed").alias("b_count")))


def merge_route_summary(summary: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of positions into the per-route running totals.

    A route only in the summary keeps its stored row.  Otherwise the batch's
    sum and count are added: a null stored count counts 0; a null stored
    total with counted speeds is spoiled and stays null, while a null total
    with nothing counted yet simply takes the batch's total.  The average is
    recomputed from the new total and count (null when the count is 0).
    """
    return merge_totals(summary, batch_totals(batch))


def merge_totals(summary: DataFrame, totals: DataFrame) -> DataFrame:
    """:func:`merge_route_summary` for batch totals already aggregated by :func:`batch_totals`.

    Both inputs have one row per route, so the full outer join pairs two
    tables of route count size; the history itself is never joined.
    """
    old = summary.select(F.col("route_number"), F.col("total_speed").alias("s_total"),
                         F.col("count").alias("s_count"), F.col("average_speed").alias("s_avg"),
                         F.lit(True).alias("s_present"))
    joined = old.join(totals, "route_number", "full_outer")
    in_batch = F.col("b_count").isNotNull()
    s_count = F.coalesce(F.col("s_count"), F.lit(0))
    spoiled = F.col("s_present") & F.col("s_total").isNull() & (s_count > 0)
    total = (F.when(spoiled, F.lit(None).cast("double"))
             .when(F.col("s_total").isNull(), F.col("b_total"))
             .when(F.col("b_total").isNull(), F.col("s_total"))
             .otherwise(F.col("s_total") + F.col("b_total")))
    count = s_count + F.col("b_count")
    merged = joined.select(
        "route_number",
        F.when(in_batch, total).otherwise(F.col("s_total")).alias("total_speed"),
        F.when(in_batch, count).otherwise(F.col("s_count")).alias("count"),
        F.when(in_batch, _average(total, count)).otherwise(F.col("s_avg")).alias("average_speed"))
    return merged.select(*SUMMARY_COLUMNS)


def read_route_averages(summary: DataFrame) -> DataFrame:
    """route_number and average_speed exactly as stored in a summary."""
    return summary.select("route_number", "average_speed")


def reconcile_route_summary(summary: DataFrame, positions: DataFrame) -> DataFrame:
    """Stored averages next to averages recomputed from history, with their difference."""
    history = route_totals(positions).select("route_number", F.col("average_speed").alias("history_average"))
    stored = summary.select("route_number", F.col("average_speed").alias("summary_average"))
    joined = stored.join(history, "route_number", "full_outer")
    return joined.select("route_number", "summary_average", "history_average",
                         (F.col("summary_average") - F.col("history_average")).alias("difference"))


def route_speed_quantiles(positions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of finite speeds per route, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per route, so it
    aggregates partially before the shuffle.  With the default accuracy a
    quantile's rank is off by at most count / accuracy, and the value returned
    is always one of the route's speeds.
    """
    speeds = positions.where(F.col("speed").isNotNull() & finite(F.col("speed")))
    agg = speeds.groupBy("route_number").agg(
        F.count("speed").alias("count"),
        F.percentile_approx("speed", [0.5, 0.95], accuracy).alias("__q"))
    return agg.select("route_number", "count", F.col("__q")[0].alias("speed_p50"),
                      F.col("__q")[1].alias("speed_p95"))
