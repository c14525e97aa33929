"""Jobs that answer questions about places: speed map tiles, and the routes near requested points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import work_dir
from fleetlens.operators import cleaning, speed_tiles, surroundings
from fleetlens.operators.requests import validate_proximity_requests
from fleetlens.plans.cleaning_jobs import CLEAN_HISTORY_SQL
from fleetlens.plans.params import GEOFENCE_RADIUS_M
from fleetlens.sources.tables import position_history, proximity_requests

SPEED_MAP_SQL = f"""
SELECT zoom, x, y, count(*) AS reports, count(DISTINCT vehicle_number) AS vehicles,
       count(DISTINCT route_number) AS routes, avg(speed) AS average_speed
FROM (SELECT h.*, CAST(z AS INTEGER) AS zoom,
             CAST(least(floor(2 ** z * (longitude + 180) / 360), 2 ** z - 1) AS BIGINT) AS x,
             CAST(floor(2 ** z * (1 - asinh(tan(radians(latitude))) / pi()) / 2) AS BIGINT) AS y
      FROM ({CLEAN_HISTORY_SQL}) h, range(10, 17) zooms(z) WHERE abs(latitude) <= 85.0511)
GROUP BY zoom, x, y
"""


def speed_map(spark: SparkSession, tables_dir: str, zooms=speed_tiles.ZOOMS) -> DataFrame:
    """Where the network runs fast or slow, as map tiles."""
    return speed_tiles.speed_tiles(cleaning.clean_position_history(position_history(spark, tables_dir)), zooms)


def routes_near_requests(spark: SparkSession, tables_dir: str, radius_m: float = GEOFENCE_RADIUS_M) -> DataFrame:
    """The routes that pass near each requested point, with their traffic and speed; equal points are searched once."""
    valid = validate_proximity_requests(proximity_requests(spark, tables_dir)).where(F.col("error").isNull())
    # adding 0.0 makes -0.0 and 0.0 one point
    asked = valid.select("request_id", (F.col("latitude") + 0.0).alias("plat"), (F.col("longitude") + 0.0).alias("plon"))
    points = asked.select("plat", "plon").distinct()
    reports = cleaning.clean_position_history(position_history(spark, tables_dir))
    folder = work_dir(spark, "history-by-place")
    surroundings.store_by_place(reports, folder)
    stored = surroundings.read_around(spark, folder, reports.schema, points, radius_m)
    return (asked.join(surroundings.routes_near(points, stored, radius_m), ["plat", "plon"])
            .select("request_id", "route_number", "reports", "vehicles", "days", "average_speed", "closest_m"))
