import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.geodesy import with_geodesic_distance
from fleetlens.operators import nearest
from fleetlens.operators import proximity as prox
from fleetlens.operators import requests as req
from fleetlens.sources.tables import position_history, proximity_requests

SCHEMA = "request_id bigint, requested_at timestamp, endpoint string, latitude string, longitude string, n string"


def _requests(spark, rows):
    at = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, at, e, la, lo, n) for i, (e, la, lo, n) in enumerate(rows)], SCHEMA)


def test_validation_rules(spark):
    rows = [("closest", "60.18", "24.96", None), ("closest", " 60.18 ", "24.96 ", "7x"),
            ("closest", "60,17", "24.96", "3"), ("closest", None, "24.96", "3"), ("closest", "", "24.96", "3"),
            ("closest", "60.18", "24.96", "-2"), ("closest", "60.18", "24.96", "4.7"),
            ("closest", "60.18", "24.96", "1e2"), ("closest", "95", "24.96", "1"), ("closest", "abc", "1", "1"),
            ("closest", "60.18", "24.96", "0"), ("closest", "24.96", "60.18", "99999999999999"),
            ("closest", "60.18", "24.96", "99999999999999999999")]
    got = {r.request_id: (r.n, r.error) for r in req.validate_proximity_requests(_requests(spark, rows)).collect()}
    assert got == {0: (3, None), 1: (7, None), 2: (None, "bad_coordinates"), 3: (None, "missing_coordinates"),
                   4: (None, "bad_coordinates"), 5: (None, "bad_n"), 6: (4, None), 7: (1, None),
                   8: (None, "bad_coordinates"), 9: (None, "bad_coordinates"), 10: (3, None),
                   11: (99999999999999, None), 12: (None, "bad_n")}


def _brute(history, lat, lon, n, by_vehicle):
    if by_vehicle:
        return prox.closest_vehicles(history, latitude=lat, longitude=lon, n=n).collect()
    return prox.closest_positions(history, latitude=lat, longitude=lon, n=n).collect()


def _check(spark, requests, history, endpoint):
    validated = req.validate_proximity_requests(requests)
    answers = req.answer_requests(validated, history, endpoint).collect()
    by_request = {}
    for a in answers:
        by_request.setdefault(a.request_id, []).append(a)
    asked = [v for v in validated.collect() if v.endpoint == endpoint and v.error is None]
    assert set(by_request) <= {v.request_id for v in asked}
    for v in asked:
        got = sorted(by_request.get(v.request_id, []), key=lambda a: a.rank)
        assert [a.rank for a in got] == list(range(1, len(got) + 1))
        want = _brute(history, v.latitude, v.longitude, v.n, endpoint == "unique-closest")
        assert [(a.vehicle_number, a.latitude, a.longitude, a.speed) for a in got] == \
            [(w.vehicle_number, w.latitude, w.longitude, w.speed) for w in want], v


def test_bulk_answers_equal_one_by_one(spark, odd):
    history = position_history(spark, odd)
    rows = [("closest", "60.18408281913011", "24.960090696148473", None),
            ("closest", "60.18408281913011", "24.960090696148473", "5"),
            ("closest", "60.17", "24.94", "12"), ("closest", "24.96", "60.18", "2"),
            ("closest", "-60.18", "-155.04", "2"),
            ("unique-closest", "60.18408281913011", "24.960090696148473", "4"),
            ("unique-closest", "60.2", "25.1", "30"), ("unique-closest", "0", "0", "1"),
            ("closest", "60.18", "24.96", "bad"), ("other", "60.18", "24.96", "3")]
    requests = _requests(spark, rows)
    _check(spark, requests, history, "closest")
    _check(spark, requests, history, "unique-closest")


def test_reports_on_the_date_line_are_found(spark, odd):
    # positions made up for the test
    at = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    places = [(10.0, 180.0), (10.0, -180.0), (10.0, 179.99), (10.0, -179.98), (90.0, 180.0), (-90.0, 0.0), (10.0, 0.0)]
    history = spark.createDataFrame([(i, "1", f"v{i}", la, lo, 1.0, at) for i, (la, lo) in enumerate(places)],
                                    position_history(spark, odd).schema)
    rows = [(endpoint, str(la), str(lo), n) for endpoint in ("closest", "unique-closest") for la, lo in places[:5] for n in "2"]
    for endpoint in ("closest", "unique-closest"):
        _check(spark, _requests(spark, rows), history, endpoint)


def test_more_wanted_than_stored_fills_with_invalid_points(spark, odd):
    history = position_history(spark, odd).limit(40)
    history = spark.createDataFrame(history.collect(), history.schema)
    rows = [("closest", "60.18", "24.96", "60"), ("unique-closest", "60.18", "24.96", "60")]
    requests = _requests(spark, rows)
    _check(spark, requests, history, "closest")
    _check(spark, requests, history, "unique-closest")


def test_stored_requests(spark, sf001):
    requests = proximity_requests(spark, sf001)
    history = position_history(spark, sf001)
    _check(spark, requests, history, "closest")
    _check(spark, requests, history, "unique-closest")


def test_crowded_places_cost_no_more_than_the_answers(spark, monkeypatch):
    """A point meets few more reports than it wants, however many lie around it."""
    points = spark.createDataFrame([(60.205, 24.905, 3)], "plat double, plon double, n long")
    met = []

    def counted(rows, *points):
        met.append(rows.count())
        return with_geodesic_distance(rows, *points)

    monkeypatch.setattr(nearest, "with_geodesic_distance", counted)
    for key, n, step, most in ((None, 3, 1e-6, 1_000), (("vehicle_number",), 1_000, 1e-4, 15_000)):
        reports = spark.range(30_000).selectExpr(
            "id", "'M1' AS route_number", "string(id % 200) AS vehicle_number", f"60.2 + (id * 7919 % 10007) * {step}D AS latitude",
            f"24.9 + (id * 104729 % 10009) * {step}D AS longitude", "1D AS speed").localCheckpoint()
        found = nearest.nearest_for_points(points.withColumn("n", F.lit(n)), reports, key).orderBy("rank").collect()
        one = prox.closest_vehicles if key else prox.closest_positions
        wanted = one(reports, latitude=60.205, longitude=24.905, n=n).collect()
        assert [r[3:] for r in found] == [tuple(r) for r in wanted]
        assert met.pop() <= most


def test_spread_vehicles_cost_no_more_than_the_answers(spark, monkeypatch):
    """A point that wants more vehicles than any street corner has does not meet the whole district."""
    met = []

    def counted(rows, *points):
        met.append(rows.count())
        return with_geodesic_distance(rows, *points)

    monkeypatch.setattr(nearest, "with_geodesic_distance", counted)
    reports = spark.range(30_000).selectExpr(
        "id", "'M1' AS route_number", "string(id % 3000) AS vehicle_number", "60.1 + (id * 7919 % 10007) * 2e-5D AS latitude",
        "24.8 + (id * 104729 % 10009) * 2e-5D AS longitude", "1D AS speed").localCheckpoint()
    points = spark.createDataFrame([(60.205, 24.905, 60)], "plat double, plon double, n long")
    found = nearest.nearest_for_points(points, reports, ("vehicle_number",)).orderBy("rank").collect()
    wanted = prox.closest_vehicles(reports, latitude=60.205, longitude=24.905, n=60).collect()
    assert [r[3:] for r in found] == [tuple(r) for r in wanted]
    assert met.pop() <= 120
