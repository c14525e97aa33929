"""Jobs for distances, geofences and nearest reports or vehicles around the office.

Each ``*_SQL`` constant states the job's result as SQL over the stored tables
(``position_history`` and ``proximity_requests``), for checking the Spark
plan against an independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.geodesy import geodesic_distance_sql
from fleetlens.operators import cleaning, moments
from fleetlens.operators import proximity as prox
from fleetlens.operators import requests as req
from fleetlens.plans.params import (DEFAULT_N, GEOFENCE_RADIUS_M, OFFICE_LATITUDE, OFFICE_LONGITUDE,
                                    WINDOW_END, WINDOW_START, sql_timestamp)
from fleetlens.sources.tables import feed_messages, position_history, proximity_requests

_OFFICE_DISTANCES = geodesic_distance_sql("position_history", "latitude", "longitude",
                                          OFFICE_LATITUDE, OFFICE_LONGITUDE)

DISTANCE_TO_OFFICE_SQL = f"SELECT id, distance FROM ({_OFFICE_DISTANCES})"

WITHIN_OFFICE_RADIUS_SQL = (f"SELECT id, distance FROM ({_OFFICE_DISTANCES}) "
                            f"WHERE distance <= {GEOFENCE_RADIUS_M!r}")

CLOSEST_APPROACH_TO_OFFICE_SQL = f"""
SELECT vehicle_number, id, route_number, latitude, longitude, speed, "timestamp", distance
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_number
                                   ORDER BY distance ASC NULLS LAST, id) AS rn
      FROM ({_OFFICE_DISTANCES}))
WHERE rn = 1
"""

CLOSEST_POSITIONS_TO_OFFICE_SQL = f"""
SELECT route_number, vehicle_number, speed, latitude, longitude, distance
FROM ({_OFFICE_DISTANCES})
ORDER BY distance ASC NULLS LAST, id
LIMIT {DEFAULT_N}
"""

CLOSEST_VEHICLES_TO_OFFICE_SQL = f"""
SELECT route_number, vehicle_number, speed, latitude, longitude, distance
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_number
                                   ORDER BY distance ASC NULLS LAST, id) AS rn
      FROM ({_OFFICE_DISTANCES}))
WHERE rn = 1
ORDER BY distance ASC NULLS LAST, id
LIMIT {DEFAULT_N}
"""

CLOSEST_ROUTE_VEHICLES_TO_OFFICE_SQL = f"""
SELECT route_number, vehicle_number, speed, latitude, longitude, distance
FROM (SELECT *, row_number() OVER (PARTITION BY route_number, vehicle_number
                                   ORDER BY distance ASC NULLS LAST, id) AS rn
      FROM ({_OFFICE_DISTANCES}))
WHERE rn = 1
ORDER BY distance ASC NULLS LAST, id
LIMIT {DEFAULT_N}
"""

_WINDOW_DISTANCES = geodesic_distance_sql(
    f"(SELECT * FROM position_history WHERE \"timestamp\" >= {sql_timestamp(WINDOW_START)} "
    f"AND \"timestamp\" < {sql_timestamp(WINDOW_END)})",
    "latitude", "longitude", OFFICE_LATITUDE, OFFICE_LONGITUDE)

CLOSEST_POSITIONS_IN_WEEK_SQL = f"""
SELECT route_number, vehicle_number, speed, latitude, longitude, distance
FROM ({_WINDOW_DISTANCES})
ORDER BY distance ASC NULLS LAST, id
LIMIT {DEFAULT_N}
"""


_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

VALIDATED_REQUESTS_SQL = f"""
WITH t AS (
  SELECT request_id, endpoint, latitude AS lat_text, longitude AS lon_text,
         regexp_replace(latitude, '^\\s+|\\s+$', '', 'g') AS lat_s,
         regexp_replace(longitude, '^\\s+|\\s+$', '', 'g') AS lon_s,
         nullif(regexp_extract(n, '^\\s*([+-]?[0-9]+)', 1), '') AS n_s
  FROM proximity_requests),
v AS (
  SELECT *,
         CASE WHEN regexp_full_match(lat_s, '{_DECIMAL_RE}') THEN TRY_CAST(lat_s AS DOUBLE) END AS lat_v,
         CASE WHEN regexp_full_match(lon_s, '{_DECIMAL_RE}') THEN TRY_CAST(lon_s AS DOUBLE) END AS lon_v,
         CASE WHEN n_s IS NULL THEN NULL
              ELSE coalesce(TRY_CAST(n_s AS BIGINT),
                            CASE WHEN starts_with(n_s, '-') THEN -9223372036854775808
                                 ELSE 9223372036854775807 END) END AS n_p
  FROM t),
e AS (
  SELECT *,
         CASE WHEN n_p IS NULL OR n_p = 0 THEN 3 ELSE n_p END AS n_v,
         CASE WHEN lat_text IS NULL OR lon_text IS NULL THEN 'missing_coordinates'
              WHEN NOT coalesce(isfinite(lat_v) AND isfinite(lon_v) AND lat_v BETWEEN -90 AND 90
                                AND lon_v BETWEEN -180 AND 180, false) THEN 'bad_coordinates'
              WHEN n_p < 0 OR n_s IS NOT NULL AND TRY_CAST(n_s AS BIGINT) IS NULL THEN 'bad_n'
         END AS error
  FROM v)
SELECT request_id, endpoint,
       CASE WHEN error IS NULL THEN lat_v END AS latitude,
       CASE WHEN error IS NULL THEN lon_v END AS longitude,
       CASE WHEN error IS NULL THEN n_v END AS n,
       error
FROM e
"""


def distance_to_point(spark: SparkSession, tables_dir: str,
                      latitude: float = OFFICE_LATITUDE, longitude: float = OFFICE_LONGITUDE) -> DataFrame:
    """Distance in metres from every stored report to a point, the office by default."""
    return prox.distance_to_point(position_history(spark, tables_dir), latitude=latitude, longitude=longitude)


def within_radius(spark: SparkSession, tables_dir: str,
                  latitude: float = OFFICE_LATITUDE, longitude: float = OFFICE_LONGITUDE, radius_m: float = GEOFENCE_RADIUS_M) -> DataFrame:
    """Stored reports within a radius of a point, by default 400 m of the office."""
    return (prox.within_radius(position_history(spark, tables_dir), radius_m=radius_m, latitude=latitude, longitude=longitude)
            .select("id", "distance"))


def closest_approach_per_vehicle(spark: SparkSession, tables_dir: str,
                                 latitude: float = OFFICE_LATITUDE, longitude: float = OFFICE_LONGITUDE) -> DataFrame:
    """Each vehicle's nearest-ever report to a point, the office by default."""
    rows = prox.closest_approach(position_history(spark, tables_dir), latitude=latitude, longitude=longitude)
    return rows.select("vehicle_number", "id", "route_number", "latitude", "longitude", "speed",
                       "timestamp", "distance")


def closest_positions(spark: SparkSession, tables_dir: str,
                      latitude: float = OFFICE_LATITUDE, longitude: float = OFFICE_LONGITUDE, n: int = DEFAULT_N) -> DataFrame:
    """The stored reports nearest a point, by default three and the office."""
    return prox.closest_positions(position_history(spark, tables_dir), n=n, latitude=latitude, longitude=longitude)


def closest_vehicles(spark: SparkSession, tables_dir: str,
                     latitude: float = OFFICE_LATITUDE, longitude: float = OFFICE_LONGITUDE, n: int = DEFAULT_N) -> DataFrame:
    """The vehicles that ever came nearest a point, by default three and the office."""
    return prox.closest_vehicles(position_history(spark, tables_dir), n=n, latitude=latitude, longitude=longitude)


def closest_route_vehicles(spark: SparkSession, tables_dir: str,
                           latitude: float = OFFICE_LATITUDE, longitude: float = OFFICE_LONGITUDE, n: int = DEFAULT_N) -> DataFrame:
    """The (route, vehicle) pairs that ever came nearest a point, by default three and the office."""
    return prox.closest_route_vehicles(position_history(spark, tables_dir), n=n, latitude=latitude, longitude=longitude)


def closest_positions_in_window(spark: SparkSession, tables_dir: str,
                                latitude: float = OFFICE_LATITUDE, longitude: float = OFFICE_LONGITUDE, n: int = DEFAULT_N,
                                start: dt.datetime = WINDOW_START, end: dt.datetime = WINDOW_END) -> DataFrame:
    """The reports nearest a point among those of a time range, by default one week."""
    return prox.closest_positions_in_window(position_history(spark, tables_dir), start=start,
                                            end=end, n=n, latitude=latitude, longitude=longitude)


def validate_proximity_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw request arguments read into a point and a count, or an error."""
    return req.validate_proximity_requests(proximity_requests(spark, tables_dir))


def answer_closest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid 'closest' request answered with its n nearest reports."""
    valid = req.validate_proximity_requests(proximity_requests(spark, tables_dir))
    return req.answer_requests(valid, position_history(spark, tables_dir), endpoint="closest")


def answer_unique_closest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid 'unique-closest' request answered with its n nearest vehicles."""
    valid = req.validate_proximity_requests(proximity_requests(spark, tables_dir))
    return req.answer_requests(valid, position_history(spark, tables_dir), endpoint="unique-closest")


def answer_requests_at_their_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request answered with the vehicles that stood nearest when it was asked, from the feed as it had arrived."""
    requests = proximity_requests(spark, tables_dir)
    valid = req.validate_proximity_requests(requests).where("error is null")
    asked = valid.join(requests.select("request_id", "requested_at"), "request_id")
    reports = cleaning.clean_feed(feed_messages(spark, tables_dir)).where("reason is null")
    return moments.nearest_at_their_time(asked, reports)
