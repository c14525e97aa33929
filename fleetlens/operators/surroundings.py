"""What runs near many places at once: the history stored by place, and each place's routes.

The stored reports lie in folders of a tenth of a degree, sorted along a Z-order curve, so a question about a few places
reads only the folders that their circles touch.  Places then meet reports through small grid cells, never all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geodesy import MIN_CURVATURE_RADIUS, WGS84_A, WGS84_F, with_geodesic_distance
from fleetlens.functions.parsing import utc_date
from fleetlens.functions.places import place_order

BLOCK_DEG = 0.1
# Up to this many folders are named in the scan's filter; a question that touches more reads them by a join.
NAMED_BLOCKS_MAX = 10_000

_ECCENTRICITY_SQUARED = WGS84_F * (2 - WGS84_F)
# In circles up to this radius, and up to this latitude, flat distances differ from exact ones by less than this share.
_FLAT_M, _FLAT_LATITUDE, _FLAT_ERROR = 1_000.0, 80.0, 1e-5
_TASKS_PER_CORE = 8


def _grid(deg: float) -> tuple[int, int]:
    """Rows and columns of a grid whose cells measure at least ``deg`` degrees."""
    return max(int(180 / deg), 1), max(int(360 / deg), 1)


def _row(latitude: Column, rows: int) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(rows - 1), F.floor((latitude + 90) * (rows / 180)))).cast("long")


def _column(longitude: Column, columns: int) -> Column:
    return F.floor((longitude + 180) * (columns / 360)).cast("long")


def cell_of(latitude: Column, longitude: Column, deg: float) -> Column:
    """The grid cell of a valid point; longitudes 180 and -180 share their cells."""
    rows, columns = _grid(deg)
    return _row(latitude, rows) * columns + F.pmod(_column(longitude, columns), F.lit(columns))


def cells_around(latitude: Column, longitude: Column, radius_m: float, deg: float) -> Column:
    """All grid cells that can hold a point within ``radius_m`` metres, as an array."""
    rows, columns = _grid(deg)
    reach = 1.01 * radius_m / MIN_CURVATURE_RADIUS + 1e-9
    edge = F.abs(F.radians(latitude)) + reach
    wide = F.when(edge < math.pi / 2 - 1e-6, F.least(F.degrees(reach / F.cos(edge)), F.lit(180.0))).otherwise(F.lit(180.0))
    high = math.degrees(reach)
    west = _column(longitude - wide, columns)
    east = F.least(_column(longitude + wide, columns), west + columns)
    across = F.array_distinct(F.transform(F.sequence(west, east), lambda x: F.pmod(x, F.lit(columns))))
    up = F.sequence(_row(latitude - high, rows), _row(latitude + high, rows))
    return F.flatten(F.transform(up, lambda y: F.transform(across, lambda x: y * columns + x)))


def store_by_place(reports: DataFrame, folder: str) -> None:
    """Write clean reports into a new folder, neighbours on the map side by side."""
    at = place_order(F.col("latitude"), F.col("longitude"))
    rows = reports.withColumns({"block": cell_of(F.col("latitude"), F.col("longitude"), BLOCK_DEG), "at": at})
    (rows.repartitionByRange("block", "at", "id").sortWithinPartitions("block", "at").drop("at")
     .write.partitionBy("block").parquet(folder))


def read_around(spark: SparkSession, folder: str, reports_schema, points: DataFrame, radius_m: float) -> DataFrame:
    """Stored reports from the blocks that lie within ``radius_m`` of any of the ``points`` (plat, plon)."""
    stored = spark.read.schema(f"{reports_schema.toDDL()}, block long").parquet(folder)
    blocks = points.select(F.explode(cells_around(F.col("plat"), F.col("plon"), radius_m, BLOCK_DEG)).alias("block")).distinct()
    named = [r.block for r in blocks.limit(NAMED_BLOCKS_MAX + 1).collect()]
    if len(named) > NAMED_BLOCKS_MAX:
        return stored.join(blocks, "block", "left_semi").drop("block")
    return stored.where(F.col("block").isin(named)).drop("block")


def _flat_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points that lie close together, as if the ellipsoid were flat around them."""
    middle = F.radians((lat1 + lat2) / 2)
    w = F.sqrt(1 - _ECCENTRICITY_SQUARED * F.sin(middle) ** 2)
    up = F.radians(lat2 - lat1) * WGS84_A * (1 - _ECCENTRICITY_SQUARED) / w ** 3
    across = F.radians(F.pmod(lon2 - lon1 + 540, F.lit(360.0)) - 180) * WGS84_A / w * F.cos(middle)
    return F.sqrt(up * up + across * across)


def _near_pairs(points: DataFrame, reports: DataFrame, radius_m: float) -> DataFrame:
    """Every point with every report within ``radius_m``, and their ``distance``, exact enough to order them.

    Around a busy place very many reports meet very many points.  The flat distance tells for nearly all of these pairs whether
    they are near; only those at the edge of the circle, far north or south, or in a wide circle are measured exactly.
    """
    deg = max(math.degrees(radius_m / MIN_CURVATURE_RADIUS), 0.001)
    around = points.select("plat", "plon", F.explode(cells_around(F.col("plat"), F.col("plon"), radius_m, deg)).alias("cell"))
    # the work lies in the pairs, and most of them in few places: reports are dealt out evenly, not by place
    tasks = _TASKS_PER_CORE * reports.sparkSession.sparkContext.defaultParallelism
    dealt = reports.withColumn("cell", cell_of(F.col("latitude"), F.col("longitude"), deg)).repartition(tasks, "id")
    place = [F.col(c) for c in ("latitude", "longitude", "plat", "plon")]
    met = dealt.join(F.broadcast(around), "cell").select(*reports.columns, "plat", "plon")
    if radius_m > _FLAT_M:
        return with_geodesic_distance(met, *place).where(F.col("distance") <= radius_m)
    slack = _FLAT_ERROR * radius_m + 0.001
    flat, level = _flat_distance(*place), F.abs(F.col("plat")) < _FLAT_LATITUDE
    sure = met.withColumn("distance", flat).where(level & (F.col("distance") <= radius_m - slack))
    edge = met.where(~level | ((flat > radius_m - slack) & (flat <= radius_m + slack)))
    edge = with_geodesic_distance(edge, *place).where(F.col("distance") <= radius_m)
    return sure.unionByName(edge.select(*sure.columns))


def routes_near(points: DataFrame, reports: DataFrame, radius_m: float) -> DataFrame:
    """For each distinct point (plat, plon) and route that passes within ``radius_m``: traffic, mean speed, nearest report.

    ``reports`` must be clean.  Repeated reports count; points without a report nearby have no rows.
    """
    def nearest(distance: str) -> list[Column]:
        return [F.min_by("latitude", distance).alias("latitude"), F.min_by("longitude", distance).alias("longitude"),
                F.min(distance).alias("closest")]

    # one row per vehicle and day first: a busy place then sends little to the task that counts them
    per_day = (_near_pairs(points, reports, radius_m)
               .groupBy("plat", "plon", "route_number", "vehicle_number", utc_date(F.col("timestamp")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("speed").alias("total"), *nearest("distance")))
    route = ["plat", "plon", "route_number"]
    found = (per_day.groupBy(*route)
             .agg(F.sum("n").alias("reports"), F.count_distinct("vehicle_number").alias("vehicles"),
                  F.count_distinct("day").alias("days"), (F.sum("total") / F.sum("n")).alias("average_speed"), *nearest("closest")))
    found = with_geodesic_distance(found, *(F.col(c) for c in ("latitude", "longitude", "plat", "plon")))
    return found.select(*route, "reports", "vehicles", "days", "average_speed", F.col("distance").alias("closest_m"))
