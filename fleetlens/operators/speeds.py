"""Top speeds: per observation, per vehicle, and inside a geofence.

Spark orders NaN above every number, which is exactly the rule wanted for
speeds spoiled by bad input, so ``max`` and descending sorts need no special
handling.  Null speeds are skipped by ``max`` and sorted last in the
per-vehicle ranking, so they are chosen only when a group has nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.parsing import millis_between
from fleetlens.operators.proximity import within_radius
from fleetlens.operators.ranking import with_global_position

OBSERVATION_KEYS = ["route_number", "vehicle_number", "timestamp", "latitude", "longitude"]

# The office the geofence is drawn around, and its defaults.
OFFICE_LATITUDE = 60.18408281913011
OFFICE_LONGITUDE = 24.960090696148473
GEOFENCE_RADIUS_M = 400.0
METRO_ROUTES = ("M1", "M2")


def as_of_column(as_of=None) -> Column:
    """The reference time as a timestamp column; the query's start time when None."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def filter_routes(positions: DataFrame, routes: Sequence[str] = METRO_ROUTES) -> DataFrame:
    """Reports whose route text equals one of ``routes`` exactly (pushed into the scan)."""
    return positions.where(F.col("route_number").isin(list(routes)))


def with_age(positions: DataFrame, as_of=None, out: str = "milliseconds_ago") -> DataFrame:
    """Add milliseconds from each report's timestamp to ``as_of``; negative for later reports."""
    return positions.withColumn(out, millis_between(as_of_column(as_of), F.col("timestamp")))


def report_age(positions: DataFrame, as_of=None) -> DataFrame:
    """id and milliseconds_ago for every stored report."""
    return with_age(positions.select("id", "timestamp"), as_of).select("id", "milliseconds_ago")


def max_speed_per_observation(positions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Highest speed per (route, vehicle, timestamp, latitude, longitude).

    Reports of one vehicle at the same instant and point are merged; nulls in
    the keys group together.  Partial aggregation runs before the shuffle.
    """
    return positions.groupBy(*OBSERVATION_KEYS).agg(F.max("speed").alias("max_speed"), *extra_aggs)


def vehicle_top_order() -> list[Column]:
    """Largest speed first (NaN above numbers, nulls last), later timestamp, smaller id."""
    return [F.col("speed").desc_nulls_last(), F.col("timestamp").desc_nulls_last(), F.col("id").asc()]


def max_speed_per_vehicle(positions: DataFrame) -> DataFrame:
    """Each (route, vehicle)'s fastest report over all history, with when and where."""
    w = Window.partitionBy("route_number", "vehicle_number").orderBy(*vehicle_top_order())
    top = positions.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
    return top.select("route_number", "vehicle_number", F.col("speed").alias("max_speed"),
                      "timestamp", "latitude", "longitude", "id")


def max_speed_order() -> list[Column]:
    """Fastest first (nulls first, NaN above numbers), then the keys ascending, nulls first."""
    return [F.col("max_speed").desc_nulls_first()] + [F.col(k).asc_nulls_first() for k in OBSERVATION_KEYS]


def order_by_max_speed(observations: DataFrame) -> DataFrame:
    """Per-observation top speeds in a total order, numbered from 1 in ``position``.

    The numbering is computed without moving all rows into one task; see
    :func:`fleetlens.operators.ranking.with_global_position`.
    """
    numbered = with_global_position(observations, max_speed_order(), "position")
    return numbered.select("position", *OBSERVATION_KEYS, "max_speed")


def geofence_order() -> list[Column]:
    """Fastest first (nulls first), then route, vehicle, oldest first, nearest first."""
    return [F.col("max_speed").desc_nulls_first(), F.col("route_number").asc_nulls_first(),
            F.col("vehicle_number").asc_nulls_first(), F.col("milliseconds_ago").desc_nulls_last(),
            F.col("distance").asc_nulls_first(), F.col("latitude").asc_nulls_first(),
            F.col("longitude").asc_nulls_first()]


GEOFENCE_COLUMNS = ["route_number", "vehicle_number", "max_speed", "milliseconds_ago", "distance"]


def geofence_reports(positions: DataFrame, *, latitude=OFFICE_LATITUDE, longitude=OFFICE_LONGITUDE,
                     radius_m=GEOFENCE_RADIUS_M, routes: Sequence[str] = METRO_ROUTES) -> DataFrame:
    """Reports on the listed routes within the circle, with their distance."""
    return within_radius(filter_routes(positions, routes), latitude=latitude, longitude=longitude,
                         radius_m=radius_m)


def geofence_observations(kept: DataFrame) -> DataFrame:
    """Per-observation top speed of geofence reports, with the observation's distance."""
    return max_speed_per_observation(kept, F.max("distance").alias("distance"))


def geofence_max_speeds(positions: DataFrame, *, latitude=OFFICE_LATITUDE, longitude=OFFICE_LONGITUDE,
                        radius_m=GEOFENCE_RADIUS_M, routes: Sequence[str] = METRO_ROUTES,
                        as_of=None, grain: str = "observation") -> DataFrame:
    """Top speeds inside a circle on given routes, with how long ago each was reached.

    ``grain="observation"`` gives one row per (route, vehicle, timestamp,
    point) kept; ``grain="vehicle"`` one row per (route, vehicle), at its
    fastest report (ties to the later timestamp, then the smaller id).  Rows
    come fastest first.
    """
    kept = geofence_reports(positions, latitude=latitude, longitude=longitude,
                            radius_m=radius_m, routes=routes)
    if grain == "observation":
        rows = geofence_observations(kept)
    elif grain == "vehicle":
        w = Window.partitionBy("route_number", "vehicle_number").orderBy(*vehicle_top_order())
        rows = (kept.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
                .withColumnRenamed("speed", "max_speed"))
    else:
        raise ValueError("grain must be 'observation' or 'vehicle'")
    return finish_geofence(rows, as_of)


def finish_geofence(rows: DataFrame, as_of=None) -> DataFrame:
    """Add the age of each row's timestamp, order the rows and keep the result columns."""
    aged = with_age(rows, as_of)
    return aged.orderBy(*geofence_order()).select(*GEOFENCE_COLUMNS)
