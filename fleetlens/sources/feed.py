"""The landed feed: reading it as a batch or a stream, and bounded captures.

The feed is landed as Parquet files of ``id, topic, payload, received_at``
rows, so a capture is a replayable filter on arrival time instead of a
wall-clock subscription: running it twice gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import FEED_MESSAGES
from fleetlens.sources.tables import parquet_stream


def read_feed_messages(spark: SparkSession, path: str, streaming: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed messages with the fixed schema, as a batch or as a stream of new files."""
    if not streaming:
        return spark.read.schema(FEED_MESSAGES).parquet(path)
    return parquet_stream(spark, path, FEED_MESSAGES, max_files_per_trigger)


def check_duration(duration_s) -> float:
    """A capture length in seconds: finite and at least 0, else ValueError."""
    if duration_s is None or isinstance(duration_s, bool):
        raise ValueError("duration is required")
    value = float(duration_s)
    if not math.isfinite(value) or value < 0:
        raise ValueError("duration must be a finite number of seconds, at least 0")
    return value


def _as_utc(start) -> dt.datetime:
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start.replace("Z", "+00:00"))
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    return start


def capture_window(messages: DataFrame, start, duration_s) -> DataFrame:
    """Messages that arrived in [start, start + duration_s); arrival time decides, not event time.

    ``start`` is a timestamp (naive values are UTC).  Both bounds are
    literals, so the range reaches the Parquet scan as pushed filters.
    """
    seconds = check_duration(duration_s)
    begin = _as_utc(start)
    end = begin + dt.timedelta(seconds=seconds)
    arrived = F.col("received_at")
    return messages.where((arrived >= F.lit(begin)) & (arrived < F.lit(end)))
