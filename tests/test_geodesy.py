import math

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import geodesy
from fleetlens.functions.geodesy import radius_box, with_geodesic_distance
from fleetlens.operators import proximity as prox
from fleetlens.plans.params import OFFICE_LATITUDE as LAT, OFFICE_LONGITUDE as LON
from fleetlens.sources.tables import position_history
from golden import GOLDEN, golden_positions


def test_golden_distances(spark):
    got = {r.id: r.distance for r in prox.distance_to_point(golden_positions(spark), latitude=LAT,
                                                             longitude=LON).collect()}
    for row in GOLDEN:
        assert got[row[0]] == pytest.approx(row[-1], abs=5e-4)


def test_published_vincenty_example(spark):
    # Flinders Peak to Buninyong: 54972.271 m in Vincenty's 1975 paper.
    fp = (-(37 + 57 / 60 + 3.72030 / 3600), 144 + 25 / 60 + 29.52440 / 3600)
    bu = (-(37 + 39 / 60 + 10.15610 / 3600), 143 + 55 / 60 + 35.38390 / 3600)
    df = spark.createDataFrame([fp], "la double, lo double")
    d = with_geodesic_distance(df, F.col("la"), F.col("lo"), bu[0], bu[1]).first().distance
    assert d == pytest.approx(54972.271, abs=1e-3)


def test_invalid_points_have_null_distance(spark):
    rows = [(1, None, 1.0), (2, float("nan"), 1.0), (3, 91.0, 0.0), (4, 0.0, 181.0),
            (5, float("inf"), 0.0), (6, LAT, LON), (7, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, latitude double, longitude double")
    got = {r.id: r.distance for r in prox.distance_to_point(df, latitude=LAT, longitude=LON).collect()}
    assert got[1] is None and got[2] is None and got[3] is None and got[4] is None and got[5] is None
    assert got[6] == 0.0
    assert 7.0e6 < got[7] < 7.1e6


def test_symmetry(spark):
    df = spark.createDataFrame([(24.96, 60.18)], "latitude double, longitude double")
    there = with_geodesic_distance(df, F.col("latitude"), F.col("longitude"), LAT, LON).first().distance
    back = spark.createDataFrame([(LAT, LON)], "latitude double, longitude double")
    again = with_geodesic_distance(back, F.col("latitude"), F.col("longitude"), 24.96, 60.18).first().distance
    assert math.isclose(there, again, rel_tol=1e-12)


def test_point_arguments_checked(spark):
    df = golden_positions(spark)
    for lat, lon in [(None, 1.0), (91.0, 0.0), (0.0, 180.5), (float("nan"), 0.0)]:
        with pytest.raises(ValueError):
            prox.distance_to_point(df, latitude=lat, longitude=lon)


def test_box_never_changes_radius_result(spark, sf001):
    history = position_history(spark, sf001)
    for radius in (0.0, 50.0, 400.0, 5000.0, 3.0e6):
        boxed = {r.id for r in prox.within_radius(history, latitude=LAT, longitude=LON,
                                                   radius_m=radius).select("id").collect()}
        plain = {r.id for r in prox.with_distance(history, latitude=LAT, longitude=LON)
                 .where(F.col("distance") <= radius).select("id").collect()}
        assert boxed == plain


def test_box_drops_longitude_bound_near_pole_and_antimeridian():
    assert radius_box(89.999, 0.0, 1000.0)[2] is None
    assert radius_box(0.0, 179.999, 1000.0)[2] is None
    lo, hi, wlo, whi = radius_box(LAT, LON, 400.0)
    assert lo < LAT < hi and wlo < LON < whi


def test_distance_plan_stays_in_one_codegen_stage(spark, sf001):
    plan = prox.within_radius(position_history(spark, sf001), latitude=LAT, longitude=LON)._jdf \
        .queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude" in plan


def test_nearly_antipodal_pairs(spark):
    half_meridian = 20003931.459
    pairs = [((0.0, 0.0), (0.5, 179.5), 19936288.579), ((0.0, 0.0), (0.5, 179.7), 19944127.421),
             ((0.0, 0.0), (0.0, 180.0), half_meridian), ((90.0, 5.0), (-90.0, 70.0), half_meridian),
             ((0.0, 0.0), (0.0, 179.0), math.radians(179) * 6378137.0),
             ((LAT, LON), (-LAT, LON - 180), half_meridian), ((-LAT, LON - 180), (LAT, LON), half_meridian),
             ((30.0, -180.0), (-30.0, 0.0), half_meridian)]
    df = spark.createDataFrame([(*a, *b, metres) for a, b, metres in pairs],
                               "a double, b double, c double, d double, metres double")
    for r in with_geodesic_distance(df, *(F.col(x) for x in "abcd")).collect():
        assert r.distance == pytest.approx(r.metres, rel=1e-8)


def test_both_solvers_agree_where_they_meet(spark, monkeypatch):
    # seven to eleven degrees from the antipode of the office, in several directions
    df = spark.createDataFrame([(-LAT + a, LON - 180 + b) for a, b in [(7.0, 0.0), (-8.0, 1.0), (9.0, 3.0), (1.0, 18.0), (-10.9, 0.5)]],
                               "a double, b double")

    def distances(reach, iterations=geodesy.ITERATIONS):
        monkeypatch.setattr(geodesy, "ANTIPODAL_REACH", reach)
        return [r.distance for r in with_geodesic_distance(df, F.col("a"), F.col("b"), LAT, LON, iterations=iterations).collect()]

    by_direction = distances(0.3)
    assert distances(0.1) == pytest.approx(by_direction, rel=1e-7)
    assert distances(0.01, iterations=9) == pytest.approx(by_direction, rel=1e-9)
