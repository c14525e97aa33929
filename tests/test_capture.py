import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators import capture

START = dt.datetime(2025, 5, 5, 8, tzinfo=dt.timezone.utc)


def test_busy_hour_is_split_without_changing_results(spark, monkeypatch):
    # one hour holds most messages, some of them twice
    seconds = [i % 3600 for i in range(2000)] + [3600 * h for h in range(5)] + [7, 7]
    rows = spark.createDataFrame([(i % 1990, START + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)],
                                 "id long, received_at timestamp")
    requests = spark.createDataFrame([(1, START, "60"), (2, START, "1e5"), (3, START + dt.timedelta(seconds=30), "3600"),
                                      (4, START, "0")], "request_id long, requested_at timestamp, duration string")
    windows = capture.capture_windows(capture.validate_capture_requests(requests), *capture.arrival_range(rows))
    want = sorted(capture.in_windows(rows, windows).collect()), sorted(capture.in_any_window(rows, windows).collect())
    assert len(want[1]) == len(seconds)
    monkeypatch.setattr(capture, "BROADCAST_WINDOWS_MAX", 0)
    monkeypatch.setattr(capture, "PIECE_ROWS", 100)
    assert (sorted(capture.in_windows(rows, windows).collect()), sorted(capture.in_any_window(rows, windows).collect())) == want
    marked, split = capture._prepared(rows, windows)
    sizes = [r["count"] for r in marked.groupBy("bucket", "piece").count().collect()]
    assert max(sizes) < 200 and split.where(F.col("piece") > 0).count() > 0
