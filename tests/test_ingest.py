import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlens.operators import capture, cleaning
from fleetlens.operators.summary import merge_route_summary
from fleetlens.plans import ingest_jobs
from fleetlens.plans.ingest import IngestStore, ingest_batch
from fleetlens.schemas import POSITION_COLUMNS
from fleetlens.sources.feed import capture_window
from fleetlens.sources.history import scan_history_window
from fleetlens.sources.tables import capture_requests, feed_messages, position_history, route_summary
from fleetlens.streaming import queries


def _rows(df):
    return sorted(tuple(r) for r in df.select(*POSITION_COLUMNS).collect())


def _summary(df):
    return {r.route_number: (r.total_speed, r["count"]) for r in df.collect()}


def test_batch_ingest_is_idempotent(spark, odd, scratch):
    msgs, start = feed_messages(spark, odd), route_summary(spark, odd)
    store = IngestStore(scratch)
    assert ingest_batch(msgs, start, store, 1)
    first = _rows(store.positions(spark))
    assert not ingest_batch(msgs, start, store, 1)
    assert _rows(store.positions(spark)) == first
    expected = cleaning.accepted_positions(cleaning.clean_feed(msgs))
    assert first == _rows(expected)
    rejected = store.rejected(spark)
    assert rejected.count() == cleaning.rejected_rows(cleaning.clean_feed(msgs)).count()
    want = _summary(merge_route_summary(start, expected))
    got = _summary(store.summary_latest(spark))
    assert got.keys() == want.keys()


def _split_feed(spark, tables_dir, folder, parts):
    msgs = feed_messages(spark, tables_dir)
    for part in range(parts):
        (msgs.where(F.pmod(F.col("id"), F.lit(parts)) == part).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part={part}")))


def test_stream_restart_equals_batch(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    msgs = feed_messages(spark, odd)
    start = route_summary(spark, odd)
    store = IngestStore(os.path.join(scratch, "out"))
    checkpoint = os.path.join(scratch, "checkpoint")
    staged = os.path.join(scratch, "staged")
    _split_feed(spark, odd, staged, 4)
    files = []
    for part in range(4):
        folder = os.path.join(staged, f"part={part}")
        files += [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    for round_files in (files[:2], files[2:]):
        for path in round_files:
            os.link(path, os.path.join(landing, os.path.basename(path) + ".parquet"))
        stream = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", "1").parquet(landing)
        queries.ingest_stream(stream, start, store, checkpoint).awaitTermination()
    assert _rows(store.positions(spark)) == _rows(cleaning.accepted_positions(cleaning.clean_feed(msgs)))
    want = _summary(merge_route_summary(start, cleaning.accepted_positions(cleaning.clean_feed(msgs))))
    got = _summary(store.summary_latest(spark))
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][1] == want[key][1]


def test_capture_windows_partition_their_union(spark, sf001):
    msgs = feed_messages(spark, sf001)
    begin = dt.datetime(2025, 5, 10, tzinfo=dt.timezone.utc)
    whole = capture_window(msgs, begin, 7200).count()
    halves = capture_window(msgs, begin, 3600).count() + \
        capture_window(msgs, begin + dt.timedelta(seconds=3600), 3600).count()
    assert whole == halves
    assert capture_window(msgs, begin, 0).count() == 0


def test_capture_requests_match_brute_force(spark, sf001):
    msgs = feed_messages(spark, sf001)
    validated = capture.validate_capture_requests(capture_requests(spark, sf001))
    first, last = capture.arrival_range(msgs)
    windows = capture.capture_windows(validated, first, last)
    accepted = cleaning.clean_feed(msgs).where(F.col("reason").isNull())
    got = sorted((r.request_id, r.id) for r in capture.in_windows(accepted, windows).collect())
    want = []
    rows = accepted.select("id", "received_at").collect()
    for v in validated.collect():
        if v.error is None and v.duration_s > 0:
            end = v.requested_at + dt.timedelta(seconds=v.duration_s)
            want += [(v.request_id, r.id) for r in rows if v.requested_at <= r.received_at < end]
    assert got == sorted(want)


def test_capture_job_replays_every_usable_request(spark, odd):
    msgs = feed_messages(spark, odd)
    accepted = cleaning.clean_feed(msgs).where(F.col("reason").isNull()).collect()
    want = []
    for v in capture.validate_capture_requests(capture_requests(spark, odd)).where("error is null").collect():
        want += [(v.request_id, r.id) for r in accepted
                 if 0 <= (r.received_at - v.requested_at).total_seconds() < v.duration_s]
    assert sorted((r.request_id, r.id) for r in ingest_jobs.ingest_capture_requests(spark, odd).collect()) == sorted(want)


def test_duration_rules(spark):
    rows = [(i, dt.datetime(2025, 5, 6), d) for i, d in enumerate(
        ["30s", " 45", "1e2", None, "", "xyz", "NaN", "Infinity", "-30", "0", "82.3"])]
    df = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, duration string")
    got = {r.request_id: (r.duration_s, r.error) for r in capture.validate_capture_requests(df).collect()}
    assert [got[i][0] for i in (0, 1, 2, 9, 10)] == [30.0, 45.0, 100.0, 0.0, 82.3]
    assert all(got[i][1] is not None for i in (3, 4, 5, 6, 7, 8))


def test_history_window_scan(spark, sf001):
    history = position_history(spark, sf001)
    start, end = dt.datetime(2025, 5, 12, tzinfo=dt.timezone.utc), dt.datetime(2025, 5, 13, tzinfo=dt.timezone.utc)
    got = scan_history_window(history, start=start, end=end, vehicles=["19", "5"])
    for r in got.collect():
        assert start <= r.timestamp < end and r.vehicle_number in ("19", "5")
    assert scan_history_window(history).count() == history.count()


def test_a_batch_without_its_summary_is_not_visible(spark, odd, scratch, monkeypatch):
    msgs, start = feed_messages(spark, odd), route_summary(spark, odd)
    store = IngestStore(scratch)
    assert ingest_batch(msgs.where("id % 2 = 0"), start, store, 1)
    first = _rows(store.positions(spark))

    def fail(*_):
        raise OSError("the summary cannot be written")  # made up for the test
    with monkeypatch.context() as patched:
        patched.setattr(store, "_keep_summary", fail)
        try:
            ingest_batch(msgs.where("id % 2 = 1"), start, store, 2)
        except OSError:
            pass
    assert _rows(store.positions(spark)) == first
    assert ingest_batch(msgs.where("id % 2 = 1"), start, store, 2)
    assert len(_rows(store.positions(spark))) == cleaning.accepted_positions(cleaning.clean_feed(msgs)).count()


def test_a_very_long_capture_holds_everything_after_its_start(spark, odd):
    msgs = feed_messages(spark, odd)
    first, last = capture.arrival_range(msgs)
    asked = msgs.selectExpr("1L as request_id", "min(received_at) over () as requested_at", "'1e12' as duration").limit(1)
    windows = capture.capture_windows(capture.validate_capture_requests(asked), first, last)
    assert capture.in_windows(msgs, windows).count() == msgs.count()
