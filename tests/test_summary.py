import math

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import summary
from fleetlens.schemas import ROUTE_SUMMARY
from fleetlens.sources import snapshots
from fleetlens.sources.tables import position_history, route_summary
from golden import golden_positions


def _as_dict(df):
    return {r.route_number: (r.total_speed, r["count"], r.average_speed) for r in df.collect()}


def _same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            if x is None or y is None:
                assert x is None and y is None, k
            elif isinstance(x, float) and math.isnan(x):
                assert math.isnan(y), k
            else:
                assert x == pytest.approx(y, rel=1e-9), k


def test_golden_averages(spark):
    got = {r.route_number: r.average_speed for r in summary.route_totals(golden_positions(spark)).collect()}
    assert got == {"M1": 25.5, "M2": 11.0, "550": 8.0, "M1B": 30.0}


def test_merging_batches_equals_recompute(spark, odd):
    history = position_history(spark, odd)
    empty = spark.createDataFrame([], ROUTE_SUMMARY)
    state = empty
    for part in range(3):
        batch = history.where(F.pmod(F.col("id"), F.lit(3)) == part)
        state = spark.createDataFrame(summary.merge_route_summary(state, batch).collect(), ROUTE_SUMMARY)
    _same(_as_dict(state), _as_dict(summary.route_totals(history)))


def test_merge_rules(spark):
    stored = spark.createDataFrame([("A", 10.0, 2, 5.0), ("B", None, 7, None), ("C", 1.0, 1, 1.0),
                                    ("D", float("nan"), 3, float("nan")), ("E", None, None, None)], ROUTE_SUMMARY)
    batch = spark.createDataFrame([(1, "A", 2.0), (2, "B", 3.0), (3, "D", 1.0), (4, "E", 4.0), (5, "F", None),
                                   (6, "G", 6.0)], "id bigint, route_number string, speed double")
    got = _as_dict(summary.merge_route_summary(stored, batch))
    assert got["A"] == (12.0, 3, 4.0)
    assert got["B"] == (None, 8, None)
    assert got["C"] == (1.0, 1, 1.0)
    assert math.isnan(got["D"][0]) and got["D"][1] == 4
    assert got["E"] == (4.0, 1, 4.0)
    assert got["F"] == (None, 0, None)
    assert got["G"] == (6.0, 1, 6.0)


def test_reconcile_marks_missing_and_nan(spark, sf001):
    rows = summary.reconcile_route_summary(route_summary(spark, sf001), position_history(spark, sf001)).collect()
    for r in rows:
        if r.summary_average is None or r.history_average is None:
            assert r.difference is None


def test_quantiles_within_rank_tolerance(spark, sf001):
    history = position_history(spark, sf001)
    got = {r.route_number: r for r in summary.route_speed_quantiles(history).collect()}
    speeds = {}
    for r in history.select("route_number", "speed").collect():
        if r.speed is not None and math.isfinite(r.speed):
            speeds.setdefault(r.route_number, []).append(r.speed)
    assert got.keys() == speeds.keys()
    for route, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[route]["count"] == n
        for q, value in ((0.5, got[route].speed_p50), (0.95, got[route].speed_p95)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack


def test_snapshots_are_idempotent_and_newest_wins(spark, scratch):
    first = spark.createDataFrame([("A", 1.0, 1, 1.0)], ROUTE_SUMMARY)
    second = spark.createDataFrame([("A", 3.0, 2, 1.5)], ROUTE_SUMMARY)
    snapshots.write_snapshot(first, scratch, 0)
    snapshots.write_snapshot(second, scratch, 1)
    snapshots.write_snapshot(first, scratch, 1)
    assert snapshots.read_latest(spark, scratch).collect()[0].average_speed == 1.5
    assert snapshots.read_latest(spark, scratch, before=1).collect()[0].average_speed == 1.0
