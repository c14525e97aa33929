"""Distances to a point, geofences and nearest reports or vehicles.

All distances are WGS84 geodesic metres (see ``functions.geodesy``).  Orders
are total and stated explicitly: ascending distance with null distances
after every number, then the smaller report id.

Plans, for one query point:

* :func:`closest_positions` and :func:`closest_vehicles` read the history once
  and keep the n best of each task, so little is sorted or moved.
* :func:`closest_approach` ranks each vehicle's reports with ``row_number``;
  Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so each map
  task ships at most one row per vehicle and a vehicle holding a large share
  of the history does not overload one task.
* :func:`within_radius` first applies a conservative latitude/longitude box,
  which reaches the Parquet scan as pushed range filters, and computes the
  geodesic distance only for rows inside the box.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geodesy import box_filter, check_point, radius_box, with_geodesic_distance
from fleetlens.operators.nearest import RESULT_COLUMNS

DEFAULT_N = 3


def resolve_n(n) -> int:
    """The number of rows wanted: None or 0 means 3; negative is an error."""
    if n is None or n == 0:
        return DEFAULT_N
    n = int(n)
    if n < 0:
        raise ValueError("n must not be negative")
    return n


def nearest_order(distance: str = "distance", tie: str = "id") -> list[Column]:
    """Ascending distance, null distances last, then the smaller id."""
    return [F.col(distance).asc_nulls_last(), F.col(tie).asc()]


def with_distance(positions: DataFrame, *, latitude, longitude, out: str = "distance") -> DataFrame:
    """Add the geodesic distance in metres from each report to one point."""
    lat, lon = check_point(latitude, longitude)
    return with_geodesic_distance(positions, F.col("latitude"), F.col("longitude"), lat, lon, out=out)


def distance_to_point(positions: DataFrame, *, latitude, longitude) -> DataFrame:
    """id and distance for every stored report."""
    return with_distance(positions.select("id", "latitude", "longitude"),
                         latitude=latitude, longitude=longitude).select("id", "distance")


def within_radius(positions: DataFrame, *, latitude, longitude, radius_m: float = 400.0) -> DataFrame:
    """Reports at most ``radius_m`` metres from the point, with ``distance``; the boundary is inside."""
    lat, lon = check_point(latitude, longitude)
    radius_m = float(radius_m)
    if not radius_m >= 0:
        raise ValueError("radius_m must be at least 0")
    box = radius_box(lat, lon, radius_m)
    inside_box = positions.where(box_filter(F.col("latitude"), F.col("longitude"), box))
    return (with_distance(inside_box, latitude=lat, longitude=lon)
            .where(F.col("distance") <= radius_m))


def _nearest(positions: DataFrame, latitude, longitude, n, key) -> DataFrame:
    n = resolve_n(n)
    if key:
        found = closest_approach(positions, latitude=latitude, longitude=longitude, key=key)
    else:
        found = with_distance(positions, latitude=latitude, longitude=longitude)
    found = found.orderBy(*nearest_order())
    return found.limit(n).select(*RESULT_COLUMNS)


def closest_positions(positions: DataFrame, *, latitude, longitude, n=DEFAULT_N) -> DataFrame:
    """The n reports nearest the point over all history, nearest first.

    Stored duplicates are separate reports, so a vehicle may appear more than
    once.
    """
    return _nearest(positions, latitude, longitude, n, key=None)


def closest_positions_in_window(positions: DataFrame, *, latitude, longitude, start, end,
                                n=DEFAULT_N) -> DataFrame:
    """As :func:`closest_positions`, among reports with start <= timestamp < end."""
    ts = F.col("timestamp")
    window = positions.where((ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp")))
    return closest_positions(window, latitude=latitude, longitude=longitude, n=n)


def closest_approach(positions: DataFrame, *, latitude, longitude,
                     key: Sequence[str] = ("vehicle_number",)) -> DataFrame:
    """Each vehicle's report that came nearest the point, with its distance.

    A vehicle is identified by ``key`` (by default its number alone, whatever
    its route); null key values form one vehicle.  Ties go to the smaller id,
    and a vehicle with no valid point keeps its smallest-id report with a
    null distance.
    """
    ranked = with_distance(positions, latitude=latitude, longitude=longitude)
    w = Window.partitionBy(*key).orderBy(*nearest_order())
    return (ranked.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1).drop("__rank"))


def closest_vehicles(positions: DataFrame, *, latitude, longitude, n=DEFAULT_N,
                     key: Sequence[str] = ("vehicle_number",)) -> DataFrame:
    """The n vehicles that ever came nearest the point, each at its nearest report."""
    return _nearest(positions, latitude, longitude, n, key=tuple(key))


def closest_route_vehicles(positions: DataFrame, *, latitude, longitude, n=DEFAULT_N) -> DataFrame:
    """As :func:`closest_vehicles` with a vehicle identified by route and number together."""
    return closest_vehicles(positions, latitude=latitude, longitude=longitude, n=n,
                            key=("route_number", "vehicle_number"))
