"""Visits: the stretches of time that each vehicle spent inside a circle.

Reports are first reduced to parts: all reports of a vehicle within one span as long as the allowed pause lie in the same
visit, so only their first and last moment matter.  Parts and finished visits have the same columns, and joining them
again changes nothing.  Late, repeated and replayed reports therefore lead to the same visits in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VEHICLE = ["route_number", "vehicle_number"]
VISIT_KEYS = [*VEHICLE, "entered_at"]
GAP_S = 600.0


def visit_parts(near: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """Parts of visits from reports inside the circle, which carry their ``distance`` to its centre."""
    span = F.floor(F.unix_micros("timestamp") / max(int(gap_s * 1e6), 1))
    return (near.groupBy(*VEHICLE, span.alias("span"))
            .agg(F.min("timestamp").alias("entered_at"), F.max("timestamp").alias("left_at"),
                 F.max("speed").alias("max_speed"), F.min("distance").alias("closest_m"))
            .drop("span"))


def join_parts(parts: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """One row per visit from parts and earlier visits; a pause of more than ``gap_s`` seconds ends a visit."""
    in_order = Window.partitionBy(*VEHICLE).orderBy("entered_at", "left_at")
    seen_until = F.max("left_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("entered_at") - F.unix_micros("seen_until")
    return (parts.withColumn("seen_until", seen_until)
            .withColumn("begins", F.coalesce(pause > gap_s * 1e6, F.lit(True)).cast("int"))
            .withColumn("visit", F.sum("begins").over(in_order))
            .groupBy(*VEHICLE, "visit")
            .agg(F.min("entered_at").alias("entered_at"), F.max("left_at").alias("left_at"),
                 F.max("max_speed").alias("max_speed"), F.min("closest_m").alias("closest_m"))
            .drop("visit"))


def changed_visits(known: DataFrame, parts: DataFrame, gap_s: float = GAP_S) -> DataFrame:
    """What new parts change in the ``known`` visits: rows that are new or different, and with ``removed`` those gone."""
    touched = known.join(parts.select(*VEHICLE).distinct(), VEHICLE, "left_semi")
    others = [c for c in known.columns if c not in VISIT_KEYS]
    before = touched.select(*VISIT_KEYS, F.struct(*others).alias("before"))
    after = join_parts(touched.unionByName(parts), gap_s).select(*VISIT_KEYS, F.struct(*others).alias("after"))
    return (before.join(after, VISIT_KEYS, "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
            .withColumn("visit", F.coalesce("after", "before"))
            .select(*VISIT_KEYS, "visit.*", F.col("after").isNull().alias("removed")))
