"""Traffic and average speed per web map tile, from city overview to street level."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZOOMS = range(10, 17)
# Web maps are square, which cuts them off at this latitude.
MAP_EDGE = 85.0511


def speed_tiles(reports: DataFrame, zooms: Iterable[int] = ZOOMS) -> DataFrame:
    """One row per zoom and tile with a report: reports, distinct vehicles and routes, mean speed.

    ``reports`` must be clean.  They are counted once, per vehicle and tile of the deepest zoom; all other zooms are
    made from those counts, so a tile always has the reports of its four tiles one zoom deeper.
    """
    zooms = sorted({int(z) for z in zooms})
    side = 2.0 ** zooms[-1]
    x = F.least(F.floor(side * (F.col("longitude") + 180) / 360), F.lit(int(side) - 1))
    y = F.floor(side * (1 - F.asinh(F.tan(F.radians("latitude"))) / math.pi) / 2)
    deepest = (reports.where(F.abs("latitude") <= MAP_EDGE)
               .groupBy(x.cast("long").alias("x0"), y.cast("long").alias("y0"), "route_number", "vehicle_number")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("speed").alias("total")))
    up = F.lit(zooms[-1]) - F.col("zoom")
    tiles = (deepest.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
             .withColumns({"x": F.call_function("shiftright", "x0", up), "y": F.call_function("shiftright", "y0", up)}))
    return (tiles.groupBy("zoom", "x", "y")
            .agg(F.sum("n").alias("reports"), F.count_distinct("vehicle_number").alias("vehicles"),
                 F.count_distinct("route_number").alias("routes"), (F.sum("total") / F.sum("n")).alias("average_speed")))
