"""Trips: each vehicle's reports cut wherever it was silent for too long.

A vehicle's reports are ordered within chunks of a day or more, each with the
last report before it and the first one after it.  So a vehicle that holds a
large share of all reports is spread over many tasks.  Only the finished parts
of trips, a few per vehicle and chunk, are then put in order per vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.config import checkpoint_root
from fleetlens.functions.geodesy import with_geodesic_distance

VEHICLE = ["route_number", "vehicle_number"]
GAP_S = 600
JUMP_M = 50_000.0


def _in_chunk() -> WindowSpec:
    return Window.partitionBy(*VEHICLE, "chunk").orderBy("timestamp")


def _with_steps(reports: DataFrame, gap_s: float) -> DataFrame:
    """Add ``step``, the metres from the report before; null if that is over ``gap_s`` seconds ago.

    Reports of the neighbouring chunks are returned too, with ``border`` true.
    """
    report = F.struct("timestamp", "latitude", "longitude", "speed")
    ends = reports.groupBy(*VEHICLE, "chunk").agg(F.min(report).alias("first"), F.max(report).alias("last"))
    borders = (ends.select(*VEHICLE, (F.col("chunk") + 1).alias("chunk"), "last.*")
               .unionByName(ends.select(*VEHICLE, (F.col("chunk") - 1).alias("chunk"), "first.*")))
    rows = reports.withColumn("border", F.lit(False)).unionByName(borders.withColumn("border", F.lit(True)))
    at = F.unix_micros("timestamp")
    rows = rows.withColumns({"lat0": F.lag("latitude").over(_in_chunk()), "lon0": F.lag("longitude").over(_in_chunk()),
                             "pause": at - F.lag(at).over(_in_chunk())})
    rows = with_geodesic_distance(rows, F.col("latitude"), F.col("longitude"), F.col("lat0"), F.col("lon0"), out="metres")
    return (rows.withColumn("step", F.when(F.col("pause") <= gap_s * 1e6, F.col("metres")))
            .drop("lat0", "lon0", "pause", "metres"))


def vehicle_trips(positions: DataFrame, *, gap_s: float = GAP_S, jump_m: float = JUMP_M) -> DataFrame:
    """One row per trip with its times, number of reports, length in metres and top speed.

    ``positions`` are clean reports (see ``operators.cleaning``).  A vehicle is
    a route and a number; of its reports at one instant the smallest id counts.
    A report more than ``jump_m`` from each neighbour in time is a false fix and
    left out.  A pause of more than ``gap_s`` seconds ends a trip.
    """
    checkpoint_root(positions.sparkSession)
    chunk_us = int(max(86_400, gap_s) * 1_000_000)
    reports = (positions.groupBy(*VEHICLE, "timestamp")
               .agg(F.min(F.struct("id", "latitude", "longitude", "speed")).alias("r"))
               .select(*VEHICLE, "timestamp", "r.latitude", "r.longitude", "r.speed",
                       F.floor(F.unix_micros("timestamp") / chunk_us).cast("long").alias("chunk")))
    nearest = F.least("step", F.lead("step").over(_in_chunk()))
    true_fixes = (_with_steps(reports, gap_s).withColumn("nearest", nearest)
                  .where(~F.col("border") & (F.col("nearest").isNull() | (F.col("nearest") <= jump_m)))
                  .select(*reports.columns).checkpoint())
    begins = F.col("step").isNull().cast("int")
    parts = (_with_steps(true_fixes, gap_s).where(~F.col("border")).withColumn("begins", begins)
             .withColumn("part", F.sum("begins").over(_in_chunk()))
             .groupBy(*VEHICLE, "chunk", "part")
             .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
                  F.count(F.lit(1)).alias("reports"), F.sum(F.coalesce("step", F.lit(0.0))).alias("length_m"),
                  F.max("speed").alias("max_speed"), F.max("begins").alias("begins")))
    in_order = Window.partitionBy(*VEHICLE).orderBy("started_at")
    return (parts.withColumn("trip", F.sum("begins").over(in_order)).groupBy(*VEHICLE, "trip")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("reports").alias("reports"), F.sum("length_m").alias("length_m"),
                 F.max("max_speed").alias("max_speed"))
            .drop("trip"))
