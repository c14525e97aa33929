import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geodesy import with_geodesic_distance
from fleetlens.operators import cleaning, speed_tiles, surroundings
from fleetlens.operators.requests import validate_proximity_requests
from fleetlens.plans import map_jobs
from fleetlens.plans.params import OFFICE_LATITUDE as LAT, OFFICE_LONGITUDE as LON
from fleetlens.sources.tables import position_history, proximity_requests

AT = dt.datetime(2025, 5, 5, 12, tzinfo=dt.timezone.utc)
REPORTS = "id long, route_number string, vehicle_number string, latitude double, longitude double, speed double, timestamp timestamp"


def _plainly(pairs, radius_m):
    """Every point against every report, counted in Python."""
    found = {}
    for r in with_geodesic_distance(pairs, *(F.col(c) for c in ("latitude", "longitude", "plat", "plon"))).collect():
        if r.distance <= radius_m:
            found.setdefault((r.plat, r.plon, r.route_number), []).append(r)
    return {k: (len(v), len({r.vehicle_number for r in v}), len({r.timestamp.date() for r in v}),
                pytest.approx(sum(r.speed for r in v) / len(v)), pytest.approx(min(r.distance for r in v)))
            for k, v in found.items()}


def test_routes_near_requests_equal_all_pairs(spark, odd):
    reports = cleaning.clean_position_history(position_history(spark, odd))
    asked = {r.request_id: (r.latitude, r.longitude) for r in
             validate_proximity_requests(proximity_requests(spark, odd)).where("error is null").collect()}
    points = spark.createDataFrame(sorted(set(asked.values())), "plat double, plon double")
    near = _plainly(reports.crossJoin(points), 400.0)
    want = {(i, route): v for i, point in asked.items() for (*p, route), v in near.items() if tuple(p) == point}
    got = {(r[0], r[1]): tuple(r[2:]) for r in map_jobs.routes_near_requests(spark, odd).collect()}
    assert want and got == want


@pytest.mark.parametrize("radius_m", [0.0, 400.0, 60_000.0, 9_000_000.0])
def test_places_at_the_edges_of_the_map(spark, radius_m):
    spots = [(10.0, 180.0), (10.0, -180.0), (10.001, 179.999), (10.0, -179.998), (90.0, 0.0), (89.999, 120.0), (-90.0, 7.0),
             (-89.9, -60.0), (0.0, 0.0), (0.001, -0.001), (LAT, LON), (LAT + 0.3, LON)]
    reports = spark.createDataFrame([(i, f"R{i % 3}", f"V{i}", *s, float(i), AT) for i, s in enumerate(spots)], REPORTS)
    points = spark.createDataFrame(spots, "plat double, plon double")
    got = {tuple(r[:3]): tuple(r[3:]) for r in surroundings.routes_near(points, reports, radius_m).collect()}
    assert got == _plainly(reports.crossJoin(points), radius_m)


def test_busy_places_need_few_exact_distances(spark, monkeypatch):
    """Only pairs at the edge of a circle, and the nearest report of each route, are measured exactly."""
    measured = []

    def counted(rows, *places):
        measured.append(rows.count())
        return with_geodesic_distance(rows, *places)

    points = spark.createDataFrame([(LAT + i * 1e-4, LON) for i in range(5)], "plat double, plon double")
    reports = spark.range(5_000).select(
        "id", F.lit("M1").alias("route_number"), (F.col("id") % 50).cast("string").alias("vehicle_number"),
        (LAT + (F.col("id") * 7919 % 5003 - 2500) * 2e-6).alias("latitude"), (LON + (F.col("id") * 7907 % 4999 - 2500) * 4e-6).alias("longitude"),
        F.lit(1.5).alias("speed"), F.lit(AT).alias("timestamp")).checkpoint()
    monkeypatch.setattr(surroundings, "with_geodesic_distance", counted)
    got = {tuple(r[:3]): tuple(r[3:]) for r in surroundings.routes_near(points, reports, 400.0).collect()}
    assert got == _plainly(reports.crossJoin(points), 400.0)
    assert sum(measured) < 100


def test_a_small_area_reads_few_folders(spark, sf001, scratch, monkeypatch):
    reports = cleaning.clean_position_history(position_history(spark, sf001))
    folder = os.path.join(scratch, "by-place")
    surroundings.store_by_place(reports, folder)
    office = spark.createDataFrame([(LAT, LON)], "plat double, plon double")
    read = surroundings.read_around(spark, folder, reports.schema, office, 400.0)
    assert len(read.inputFiles()) > 0 and read.select("id").distinct().count() < reports.count()
    assert read.select(F.input_file_name()).distinct().count() < len(spark.read.parquet(folder).inputFiles()) / 2
    monkeypatch.setattr(surroundings, "NAMED_BLOCKS_MAX", 0)
    joined = surroundings.read_around(spark, folder, reports.schema, office, 400.0)
    assert sorted(joined.collect()) == sorted(read.collect())


def test_tiles_add_up(spark, sf001):
    tiles = speed_tiles.speed_tiles(cleaning.clean_position_history(position_history(spark, sf001))).cache()
    assert len({r.n for r in tiles.groupBy("zoom").agg(F.sum("reports").alias("n")).collect()}) == 1
    edges = spark.createDataFrame([(i, "R", "V", lat, lon, 1.0, AT) for i, (lat, lon) in
                                   enumerate([(0.0, 180.0), (85.0511, -180.0), (-85.0511, 0.0), (86.0, 0.0)])], REPORTS)
    got = {(r.zoom, r.x, r.y) for r in speed_tiles.speed_tiles(edges, [0, 1]).collect()}
    assert got == {(0, 0, 0), (1, 1, 1), (1, 0, 0)}
