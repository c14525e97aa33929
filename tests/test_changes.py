import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from fleetlens.operators import visits
from fleetlens.sources.changes import ChangedTable

ROW = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.LongType())])


def _table(scratch, **settings):
    return ChangedTable(os.path.join(scratch, "table"), ROW, ["name"], **settings)


def _publish(spark, table, batch_id, rows, removed=()):
    rows = [(n, v, False) for n, v in rows] + [(n, None, True) for n in removed]
    table.publish(spark.createDataFrame(rows, "name string, value long, removed boolean"), batch_id)


def _read(spark, table):
    return {r.name: r.value for r in table.read(spark).collect()}


def test_newest_row_of_each_key_counts(spark, scratch):
    table = _table(scratch)
    assert _read(spark, table) == {}
    _publish(spark, table, 0, [("a", 1), ("b", 1), (None, 1)])
    _publish(spark, table, 1, [("a", 2)], removed=["b"])
    _publish(spark, table, 1, [("a", 9)])
    assert _read(spark, table) == {"a": 2, None: 1}
    _publish(spark, table, 2, [("b", 3)])
    assert _read(spark, table) == {"a": 2, "b": 3, None: 1}


@pytest.mark.parametrize("keep_s, slow_reader", [(0.0, False), (3600.0, True)])
def test_merges_keep_few_folders(spark, scratch, keep_s, slow_reader):
    table = _table(scratch, merge_every=3, keep_s=keep_s)
    _publish(spark, table, 0, [("a", 0), ("gone", 0)])
    early = table.read(spark)
    for batch_id in range(1, 9):
        _publish(spark, table, batch_id, [("a", batch_id), (f"n{batch_id}", batch_id)], removed=["gone"])
        _publish(spark, _table(scratch), batch_id, [("a", -1)])
    assert _read(spark, table) == {"a": 8} | {f"n{i}": i for i in range(1, 9)}
    if slow_reader:
        assert {r.name for r in early.collect()} == {"a", "gone"}
    else:
        assert len(os.listdir(table.root)) <= 4


def test_unfinished_batch_is_not_read(spark, scratch):
    table = _table(scratch)
    _publish(spark, table, 0, [("a", 1)])
    _publish(spark, table, 1, [("a", 2)])
    os.remove(os.path.join(table.root, "changes=1", "_SUCCESS"))
    assert _read(spark, table) == {"a": 1} and not table.has(spark, 1)
    _publish(spark, table, 1, [("a", 3)])
    assert _read(spark, table) == {"a": 3}


def test_late_report_joins_two_visits(spark):
    def parts(*seconds):
        at = [dt.datetime(2025, 5, 5, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s) for s in seconds]
        near = spark.createDataFrame([("M1", "7", t, float(i), 10.0 - i) for i, t in enumerate(at)],
                                     "route_number string, vehicle_number string, timestamp timestamp, speed double, distance double")
        return visits.visit_parts(near)

    known = visits.join_parts(parts(0, 600, 1201, 1300))
    assert known.count() == 2
    assert visits.changed_visits(known, parts(600)).count() == 0
    changed = {r.removed: r for r in visits.changed_visits(known, parts(900)).collect()}
    assert (changed[False].left_at - changed[False].entered_at).total_seconds() == 1300
    assert (changed[True].left_at - changed[True].entered_at).total_seconds() == 99
