"""Jobs for top speeds, report ages and the metro geofence around the office.

Each ``*_SQL`` constant states the job's result as SQL over ``position_history``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.geodesy import geodesic_distance_sql
from fleetlens.operators import speeds
from fleetlens.plans.params import (AS_OF, GEOFENCE_RADIUS_M, METRO_ROUTES, OFFICE_LATITUDE,
                                    OFFICE_LONGITUDE, sql_timestamp)
from fleetlens.sources.tables import position_history

_ROUTES_SQL = ", ".join(f"'{r}'" for r in METRO_ROUTES)
_AS_OF_US = f"epoch_us({sql_timestamp(AS_OF)})"

MAX_SPEED_PER_OBSERVATION_SQL = """
SELECT route_number, vehicle_number, "timestamp", latitude, longitude, max(speed) AS max_speed
FROM position_history
GROUP BY route_number, vehicle_number, "timestamp", latitude, longitude
"""

MAX_SPEED_PER_VEHICLE_SQL = """
SELECT route_number, vehicle_number, speed AS max_speed, "timestamp", latitude, longitude, id
FROM (SELECT *, row_number() OVER (PARTITION BY route_number, vehicle_number
                                   ORDER BY speed DESC NULLS LAST, "timestamp" DESC NULLS LAST, id) AS rn
      FROM position_history)
WHERE rn = 1
"""

ORDER_BY_MAX_SPEED_SQL = f"""
SELECT row_number() OVER (ORDER BY max_speed DESC NULLS FIRST, route_number ASC NULLS FIRST,
                          vehicle_number ASC NULLS FIRST, "timestamp" ASC NULLS FIRST,
                          latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS position,
       route_number, vehicle_number, "timestamp", latitude, longitude, max_speed
FROM ({MAX_SPEED_PER_OBSERVATION_SQL})
ORDER BY position
"""

FILTER_METRO_ROUTES_SQL = f"SELECT * FROM position_history WHERE route_number IN ({_ROUTES_SQL})"

REPORT_AGE_SQL = f'SELECT id, ({_AS_OF_US} - epoch_us("timestamp")) / 1000.0 AS milliseconds_ago FROM position_history'

_GEOFENCE_ORDER = ("max_speed DESC NULLS FIRST, route_number ASC NULLS FIRST, vehicle_number ASC NULLS FIRST, "
                   "milliseconds_ago DESC NULLS LAST, distance ASC NULLS FIRST, latitude ASC NULLS FIRST, "
                   "longitude ASC NULLS FIRST")


def geofence_sql(source: str = "position_history") -> str:
    """Per-observation metro top speeds near the office, as SQL over ``source`` (a table or sub-query)."""
    metro = f"(SELECT * FROM {source} WHERE route_number IN ({_ROUTES_SQL}))"
    near = (f"(SELECT * FROM ({geodesic_distance_sql(metro, 'latitude', 'longitude', OFFICE_LATITUDE, OFFICE_LONGITUDE)}) "
            f"WHERE distance <= {GEOFENCE_RADIUS_M!r})")
    return f"""
SELECT route_number, vehicle_number, max_speed, milliseconds_ago, distance
FROM (SELECT route_number, vehicle_number, max(speed) AS max_speed,
             ({_AS_OF_US} - epoch_us("timestamp")) / 1000.0 AS milliseconds_ago,
             max(distance) AS distance, latitude, longitude
      FROM {near}
      GROUP BY route_number, vehicle_number, "timestamp", latitude, longitude)
ORDER BY {_GEOFENCE_ORDER}
"""


_METRO_NEAR_OFFICE = (
    f"(SELECT * FROM ({geodesic_distance_sql(f'({FILTER_METRO_ROUTES_SQL})', 'latitude', 'longitude', OFFICE_LATITUDE, OFFICE_LONGITUDE)}) "
    f"WHERE distance <= {GEOFENCE_RADIUS_M!r})")

GEOFENCE_MAX_SPEEDS_SQL = geofence_sql("position_history")

GEOFENCE_VEHICLE_MAX_SPEEDS_SQL = f"""
SELECT route_number, vehicle_number, max_speed, milliseconds_ago, distance
FROM (SELECT route_number, vehicle_number, speed AS max_speed, latitude, longitude, distance,
             ({_AS_OF_US} - epoch_us("timestamp")) / 1000.0 AS milliseconds_ago,
             row_number() OVER (PARTITION BY route_number, vehicle_number
                                ORDER BY speed DESC NULLS LAST, "timestamp" DESC NULLS LAST, id) AS rn
      FROM {_METRO_NEAR_OFFICE})
WHERE rn = 1
ORDER BY {_GEOFENCE_ORDER}
"""


def _geofence(grain: str):
    return {"latitude": OFFICE_LATITUDE, "longitude": OFFICE_LONGITUDE, "radius_m": GEOFENCE_RADIUS_M,
            "routes": METRO_ROUTES, "as_of": AS_OF, "grain": grain}


def max_speed_per_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest speed per observation over the whole history."""
    return speeds.max_speed_per_observation(position_history(spark, tables_dir))


def max_speed_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (route, vehicle)'s fastest report over the whole history."""
    return speeds.max_speed_per_vehicle(position_history(spark, tables_dir))


def order_by_max_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All per-observation top speeds, fastest first, numbered."""
    observations = speeds.max_speed_per_observation(position_history(spark, tables_dir))
    return speeds.order_by_max_speed(observations)


def filter_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports on the metro routes."""
    return speeds.filter_routes(position_history(spark, tables_dir), METRO_ROUTES)


def report_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milliseconds from each stored report to the reference time."""
    return speeds.report_age(position_history(spark, tables_dir), AS_OF)


def geofence_max_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro top speeds per observation within 400 m of the office, with their age."""
    return speeds.geofence_max_speeds(position_history(spark, tables_dir), **_geofence("observation"))


def geofence_vehicle_max_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metro vehicle's top speed within 400 m of the office, with its age."""
    return speeds.geofence_max_speeds(position_history(spark, tables_dir), **_geofence("vehicle"))
