import pytest
from pyspark.sql import functions as F

from fleetlens.operators import proximity as prox
from fleetlens.plans.params import OFFICE_LATITUDE as LAT, OFFICE_LONGITUDE as LON
from fleetlens.sources.tables import position_history
from golden import golden_positions


def _ids(rows, frame):
    return [frame.where((F.col("latitude") == r.latitude) & (F.col("longitude") == r.longitude)
                        & (F.col("speed") == r.speed)).first().id for r in rows]


def test_closest_positions_golden(spark):
    df = golden_positions(spark)
    rows = prox.closest_positions(df, latitude=LAT, longitude=LON, n=3).collect()
    assert _ids(rows, df) == [5, 6, 1]
    assert [r.distance for r in rows] == sorted(r.distance for r in rows)


def test_closest_vehicles_golden(spark):
    df = golden_positions(spark)
    rows = prox.closest_vehicles(df, latitude=LAT, longitude=LON, n=3).collect()
    assert _ids(rows, df) == [5, 6, 4]


def test_route_vehicles_may_repeat_a_number(spark):
    df = golden_positions(spark)
    rows = prox.closest_route_vehicles(df, latitude=LAT, longitude=LON, n=3).collect()
    assert [(r.route_number, r.vehicle_number) for r in rows] == [("550", "123"), ("M1B", "77"), ("M1", "123")]


def test_n_defaults_and_errors(spark):
    df = golden_positions(spark)
    assert prox.closest_positions(df, latitude=LAT, longitude=LON, n=None).count() == 3
    assert prox.closest_positions(df, latitude=LAT, longitude=LON, n=0).count() == 3
    assert prox.closest_positions(df, latitude=LAT, longitude=LON, n=50).count() == 9
    with pytest.raises(ValueError):
        prox.closest_positions(df, latitude=LAT, longitude=LON, n=-2)
    with pytest.raises(ValueError):
        prox.closest_positions(df, latitude=None, longitude=LON)


def test_null_distances_come_last_and_ties_by_id(spark):
    rows = [(1, "A", "1", None, None, 1.0, None), (2, "A", "2", LAT, LON, 1.0, None),
            (3, "A", "3", LAT, LON, 2.0, None), (0, "A", "4", float("nan"), 0.0, 3.0, None)]
    df = spark.createDataFrame(rows, "id bigint, route_number string, vehicle_number string, latitude double, "
                                     "longitude double, speed double, timestamp timestamp")
    got = prox.closest_positions(df, latitude=LAT, longitude=LON, n=4).collect()
    assert [r.vehicle_number for r in got] == ["2", "3", "4", "1"]


def test_closest_vehicles_agree_with_brute_force(spark, odd):
    history = position_history(spark, odd)
    got = prox.closest_vehicles(history, latitude=LAT, longitude=LON, n=25).collect()
    rows = prox.with_distance(history, latitude=LAT, longitude=LON).collect()
    best = {}
    for r in rows:
        key = (r.distance is None, r.distance if r.distance is not None else 0.0, r.id)
        if r.vehicle_number not in best or key < best[r.vehicle_number][0]:
            best[r.vehicle_number] = (key, r)
    want = sorted(best.values(), key=lambda kv: kv[0])[:25]
    assert [r.vehicle_number for r in got] == [kv[1].vehicle_number for kv in want]
    assert len({r.vehicle_number for r in got}) == len(got)


def test_window_equals_all_history_without_null_times(spark, sf001):
    history = position_history(spark, sf001)
    inside = prox.closest_positions_in_window(history, latitude=LAT, longitude=LON, n=5,
                                              start="1970-01-01 00:00:00", end="2100-01-01 00:00:00")
    plain = prox.closest_positions(history.where(F.col("timestamp").isNotNull()), latitude=LAT,
                                   longitude=LON, n=5)
    assert inside.collect() == plain.collect()


def test_many_points_equal_a_plain_ranking(spark, sf001):
    from fleetlens.operators.nearest import nearest_for_points
    history = position_history(spark, sf001)
    wanted = [(LAT, LON, 3), (60.2, 25.0, 1001), (24.96, 60.18, 3), (-33.9, 151.2, 2)]
    points = spark.createDataFrame(wanted, "plat double, plon double, n long")
    vehicles = {r.id: r.vehicle_number for r in history.select("id", "vehicle_number").collect()}
    by_report = nearest_for_points(points, history).collect()
    by_vehicle = nearest_for_points(points, history, key=("vehicle_number",)).collect()
    for lat, lon, n in wanted:
        distances = prox.distance_to_point(history, latitude=lat, longitude=lon).collect()
        ranked = sorted(distances, key=lambda r: (r.distance is None, r.distance or 0.0, r.id))
        got = sorted((r for r in by_report if r.plat == lat), key=lambda r: r.rank)
        assert [(r.vehicle_number, r.distance) for r in got] == [(vehicles[r.id], r.distance) for r in ranked[:n]]
        firsts = list({vehicles[r.id]: r.distance for r in reversed(ranked)}.items())
        firsts.sort(key=lambda x: next(i for i, r in enumerate(ranked) if vehicles[r.id] == x[0]))
        got = sorted((r for r in by_vehicle if r.plat == lat), key=lambda r: r.rank)
        assert [(r.vehicle_number, r.distance) for r in got] == firsts[:n]
