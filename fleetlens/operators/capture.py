"""Capture requests: ingest whatever landed during a requested number of seconds.

A request names a start time and a duration as raw text.  Its window holds
the messages that arrived in [start, start + duration).  Windows may overlap
and vary from seconds to days, so matching messages to windows is a range
join.  It is run as an equi-join on hourly arrival buckets (each window
lists the buckets it touches, each message falls in one bucket) followed by
the exact range test, so no message is compared with every request.  With
more windows than can be broadcast, an hour that holds very many messages is
split into pieces, each joined with all windows of that hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parsing import decimal_prefix, finite

BUCKET_MICROS = 3_600 * 1_000_000

# Window lists up to this many rows are broadcast to the message scan.
BROADCAST_WINDOWS_MAX = 2_000_000

# Messages of one hour that a single task should join, when windows are not broadcast.
PIECE_ROWS = 500_000


def validate_capture_requests(requests: DataFrame) -> DataFrame:
    """Each request's duration in seconds, or an error.

    The duration is the longest leading decimal number of its text after
    white space ('30s' is 30, ' 45' is 45, '1e2' is 100).  Errors:
    ``missing_duration`` for null, ``bad_duration`` when there is no number
    or it is not finite, ``negative_duration`` below 0.
    """
    seconds = decimal_prefix(F.col("duration"))
    error = (F.when(F.col("duration").isNull(), F.lit("missing_duration"))
             .when(seconds.isNull() | ~finite(seconds), F.lit("bad_duration"))
             .when(seconds < 0, F.lit("negative_duration")))
    return requests.select("request_id", "requested_at", "duration",
                           F.when(error.isNull(), seconds).alias("duration_s"), error.alias("error"))


def capture_windows(validated: DataFrame, first_arrival, last_arrival) -> DataFrame:
    """Valid, non-empty windows exploded into the hourly buckets they touch.

    Buckets are clipped to the arrival range of the messages, so a window of
    years lists only the hours that can hold messages.
    """
    start_us = F.unix_micros(F.col("requested_at"))
    # a window ends with the last arrival at the latest, so that no duration is too long for a timestamp
    rest_us = F.greatest(F.lit(int(last_arrival)) + 1 - start_us, F.lit(0))
    length_us = F.round(F.least(F.col("duration_s") * F.lit(1e6), rest_us.cast("double"))).cast("long")
    windows = (validated.where(F.col("error").isNull() & (F.col("duration_s") > 0))
               .select("request_id", start_us.alias("start_us"), (start_us + length_us).alias("end_us")))
    lo = F.greatest(F.col("start_us"), F.lit(int(first_arrival)))
    hi = F.least(F.col("end_us") - 1, F.lit(int(last_arrival)))
    windows = windows.where(lo <= hi)
    buckets = F.sequence(F.floor(lo / BUCKET_MICROS).cast("long"), F.floor(hi / BUCKET_MICROS).cast("long"))
    return windows.select("request_id", "start_us", "end_us", F.explode(buckets).alias("bucket"))


def _with_bucket(messages: DataFrame) -> DataFrame:
    arrived = F.unix_micros(F.col("received_at"))
    return messages.withColumns({"__arrived": arrived,
                                 "bucket": F.floor(arrived / BUCKET_MICROS).cast("long")})


def arrival_range(messages: DataFrame):
    """First and last arrival of the messages in epoch microseconds, or (None, None)."""
    arrived = F.unix_micros(F.col("received_at"))
    row = messages.agg(F.min(arrived), F.max(arrived)).first()
    return row[0], row[1]


def _prepared(rows: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides ready to be joined on ``bucket`` and ``piece``."""
    rows = _with_bucket(rows)
    if windows.count() <= BROADCAST_WINDOWS_MAX:
        return rows.withColumn("piece", F.lit(0)), F.broadcast(windows.withColumn("piece", F.lit(0)))
    pieces = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PIECE_ROWS).cast("int").alias("pieces"))
    busy = pieces.where("pieces > 1")
    spread = F.pmod(F.xxhash64("id", "__arrived"), F.coalesce("pieces", F.lit(1))).cast("int")
    rows = rows.join(busy, "bucket", "left").withColumn("piece", spread).drop("pieces")
    each = F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1))
    return rows, windows.join(busy, "bucket", "left").withColumn("piece", each).drop("pieces")


def in_windows(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (with ``id`` and ``received_at``) paired with every window that holds them: adds ``request_id``."""
    marked, w = _prepared(rows, windows)
    joined = marked.join(w, ["bucket", "piece"])
    joined = joined.where((F.col("__arrived") >= F.col("start_us")) & (F.col("__arrived") < F.col("end_us")))
    return joined.drop("bucket", "piece", "__arrived", "start_us", "end_us")


def in_any_window(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows that lie in at least one window, each kept once (copies stay copies)."""
    marked, w = _prepared(rows, windows)
    cond = ((marked["bucket"] == w["bucket"]) & (marked["piece"] == w["piece"])
            & (marked["__arrived"] >= w["start_us"]) & (marked["__arrived"] < w["end_us"]))
    return marked.join(w, cond, "left_semi").drop("bucket", "piece", "__arrived")
