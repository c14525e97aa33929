"""The position store: what readers see while batches come late, are replaced or merged.  All positions are made up."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geodesy import radius_box
from fleetlens.functions.places import place_order
from fleetlens.operators.summary import merge_route_summary
from fleetlens.plans import daily_jobs, ingest_jobs, summary_jobs
from fleetlens.plans.ingest import as_judged
from fleetlens.schemas import POSITIONS, ROUTE_SUMMARY
from fleetlens.sources.store import IngestStore


@pytest.fixture()
def start(spark):
    return spark.createDataFrame([("1", 10.0, 2, 5.0), ("old", 3.0, 1, 3.0)], ROUTE_SUMMARY)


def _batch(spark, number, speed=None):
    day = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=number % 3)
    rows = [(100 * number + i, str(i % 2), "v", 60.0, 25.0, float(number if speed is None else speed), day) for i in range(4)]
    return spark.createDataFrame(rows, POSITIONS)


def _stage(store, positions, number):
    return store.stage(as_judged(positions).withColumn("batch", F.lit(number)), "test")


def _load(store, positions, number, start, replace=False):
    return store.commit(_stage(store, positions, number), "test", [number], start, replace=replace)


def _ids(store, spark):
    return sorted(r.id for r in store.positions(spark).select("id").collect())


def _averages(df):
    return {r.route_number: (r["count"], pytest.approx(r.average_speed)) for r in df.collect()}


def test_batches_count_in_any_order_and_only_once_committed(spark, start, scratch):
    store = IngestStore(scratch)
    loaded = []
    for number in (5, 2, 9, 1):
        part = _stage(store, _batch(spark, number), number)
        assert _ids(store, spark) == sorted(100 * n + i for n in loaded for i in range(4))
        assert store.commit(part, "test", [number], start)
        assert not store.commit(part, "test", [number], start)
        loaded.append(number)
        stored = store.positions(spark)
        assert stored.count() == 4 * len(loaded)
        assert _averages(store.summary_latest(spark)) == _averages(merge_route_summary(start, stored))


def test_a_replaced_batch_changes_rows_and_averages_together(spark, start, scratch):
    store = IngestStore(scratch)
    for number in (1, 2):
        _load(store, _batch(spark, number), number, start)
    with store.reading(spark) as version:
        assert _load(store, _batch(spark, 1, speed=50), 1, start, replace=True)
        store.expire(spark)
        assert store.positions(spark, version=version).where("speed = 50").count() == 0
        assert store.positions(spark, version=version).count() == 8
    stored = store.positions(spark)
    assert stored.count() == 8 and stored.where("speed = 50").count() == 4
    assert _averages(store.summary_latest(spark)) == _averages(merge_route_summary(start, stored))
    assert store.expire(spark) > 0
    assert store.positions(spark).count() == 8


def test_merging_files_changes_no_row_even_if_interrupted(spark, start, scratch, monkeypatch):
    store = IngestStore(scratch)
    for number in range(1, 7):
        _load(store, _batch(spark, number), number, start)
    _load(store, _batch(spark, 3, speed=7), 3, start, replace=True)
    rows, averages = sorted(map(repr, store.positions(spark).collect())), _averages(store.summary_latest(spark))

    def files():
        return sum(len(glob.glob(path + "/*.parquet")) for path in {os.path.dirname(f) for f in store.positions(spark).inputFiles()}
                   for path in [path.removeprefix("file://")])

    def stop(*_):
        raise OSError("stopped before the last step")
    with monkeypatch.context() as patched:
        patched.setattr(store, "_publish", stop)
        with pytest.raises(OSError):
            store.compact(spark)
    assert sorted(map(repr, store.positions(spark).collect())) == rows
    before = files()
    assert store.compact(spark) and not store.compact(spark)
    assert files() == 3 < before
    assert sorted(map(repr, store.positions(spark).collect())) == rows
    assert _averages(store.summary_latest(spark)) == averages
    assert not _load(store, _batch(spark, 4), 4, start)
    assert _load(store, _batch(spark, 4, speed=1), 4, start, replace=True)
    assert store.positions(spark).count() == len(rows)
    assert _averages(store.summary_latest(spark)) == _averages(merge_route_summary(start, store.positions(spark)))


def test_jobs_with_different_sources_share_a_store(spark, odd, scratch):
    fed = ingest_jobs.ingest_feed_batch(spark, odd, scratch).count()
    before = summary_jobs.read_route_averages(spark, odd, scratch).count()
    counted = IngestStore(scratch).summary_latest(spark).agg(F.sum("count")).first()[0]
    summary_jobs.merge_route_summary(spark, odd, scratch)
    assert IngestStore(scratch).summary_latest(spark).agg(F.sum("count")).first()[0] > counted and before
    summary_jobs.rebuild_route_summary(spark, odd, scratch)
    daily_jobs.ingest_feed_by_day(spark, odd, scratch).count()      # all days are there already
    assert IngestStore(scratch).positions(spark).count() == fed


def test_a_small_circle_meets_few_row_groups(spark, scratch):
    points = spark.range(60_000).select((60 + 0.4 * F.rand(1)).alias("latitude"), (24.5 + 0.9 * F.rand(2)).alias("longitude")).coalesce(1)
    south, north, west, east = radius_box(60.184, 24.96, 400.0)

    def met(df, name):
        df.write.option("parquet.block.size", 16_384).option("parquet.page.size", 4096).option(
            "parquet.page.size.row.check.min", 100).option("parquet.block.size.row.check.min", 100).parquet(f"{scratch}/{name}")
        meta = pq.ParquetFile(glob.glob(f"{scratch}/{name}/*.parquet")[0]).metadata
        groups = [[meta.row_group(i).column(c).statistics for c in (0, 1)] for i in range(meta.num_row_groups)]
        return sum(la.min <= north and la.max >= south and lo.min <= east and lo.max >= west for la, lo in groups), len(groups)
    found, groups = met(points.sortWithinPartitions(place_order(F.col("latitude"), F.col("longitude"))), "ordered")
    assert groups > 20 and found <= groups / 5
    found, groups = met(points, "unordered")
    assert found == groups
