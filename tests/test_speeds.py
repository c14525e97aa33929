import pytest
from pyspark.sql import functions as F

from fleetlens.operators import speeds
from fleetlens.plans.params import OFFICE_LATITUDE as LAT, OFFICE_LONGITUDE as LON
from fleetlens.sources.tables import position_history
from golden import AS_OF, golden_positions

EXPECTED = [("M1", "123", 22.0, 9000.0, 102.189), ("M2", "200", 15.0, -2000.0, 399.487),
            ("M1", "123", 10.0, 10000.0, 46.483), ("M2", "0", 0.0, 8000.0, 213.604)]


def _rows(df):
    return [(r.route_number, r.vehicle_number, r.max_speed, r.milliseconds_ago, round(r.distance, 3))
            for r in df.collect()]


def test_geofence_golden(spark):
    got = speeds.geofence_max_speeds(golden_positions(spark), latitude=LAT, longitude=LON, as_of=AS_OF)
    assert _rows(got) == EXPECTED


def test_geofence_per_vehicle_golden(spark):
    got = speeds.geofence_max_speeds(golden_positions(spark), latitude=LAT, longitude=LON, as_of=AS_OF,
                                     grain="vehicle")
    assert _rows(got) == [EXPECTED[0], EXPECTED[1], EXPECTED[3]]


def test_geofence_rejects_unknown_grain(spark):
    with pytest.raises(ValueError):
        speeds.geofence_max_speeds(golden_positions(spark), as_of=AS_OF, grain="route")


def test_max_speed_nan_and_nulls(spark):
    rows = [(1, "A", "1", 1.0, 1.0, 5.0), (2, "A", "1", 1.0, 1.0, float("nan")), (3, "A", "2", 1.0, 1.0, None),
            (4, "A", "2", 1.0, 1.0, None), (5, None, None, None, None, 3.0)]
    df = spark.createDataFrame(rows, "id bigint, route_number string, vehicle_number string, latitude double, "
                                     "longitude double, speed double").withColumn("timestamp", F.lit(None).cast("timestamp"))
    got = {(r.route_number, r.vehicle_number): r.max_speed for r in speeds.max_speed_per_observation(df).collect()}
    assert got[("A", "2")] is None and got[(None, None)] == 3.0
    assert got[("A", "1")] != got[("A", "1")]
    top = {(r.route_number, r.vehicle_number): r.id for r in speeds.max_speed_per_vehicle(df).collect()}
    assert top[("A", "1")] == 2 and top[("A", "2")] == 3


def test_order_by_max_speed_positions(spark, sf001):
    obs = speeds.max_speed_per_observation(position_history(spark, sf001))
    ranked = speeds.order_by_max_speed(obs)
    rows = ranked.collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == obs.count()
    expected = obs.orderBy(*speeds.max_speed_order()).collect()

    def plain(values):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in values)

    assert [plain(tuple(r)[1:]) for r in rows] == [plain((e.route_number, e.vehicle_number, e.timestamp,
                                                          e.latitude, e.longitude, e.max_speed)) for e in expected]


def test_report_age_is_exact_and_signed(spark):
    got = {r.id: r.milliseconds_ago for r in speeds.report_age(golden_positions(spark), AS_OF).collect()}
    assert got[1] == 10000.0 and got[7] == -2000.0
