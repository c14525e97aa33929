"""Jobs for reading the landed feed and the stored history.

Each ``*_SQL`` constant states the job's result as SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.params import (CAPTURE_SECONDS, CAPTURE_START, WINDOW_END, WINDOW_START,
                                    sql_timestamp)
from fleetlens.sources.feed import capture_window as capture_rows, read_feed_messages as read_feed
from fleetlens.sources.history import scan_history_window as scan_window
from fleetlens.sources.tables import position_history, table_path

FEED_MESSAGES_SQL = "SELECT id, topic, payload, received_at FROM feed_messages"

CAPTURE_WINDOW_SQL = f"""
SELECT id, topic, payload, received_at FROM feed_messages
WHERE received_at >= {sql_timestamp(CAPTURE_START)}
  AND received_at < {sql_timestamp(CAPTURE_START)} + INTERVAL {int(CAPTURE_SECONDS)} SECOND
"""

HISTORY_WEEK_SQL = f"""
SELECT * FROM position_history
WHERE "timestamp" >= {sql_timestamp(WINDOW_START)} AND "timestamp" < {sql_timestamp(WINDOW_END)}
"""


def read_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed with its fixed schema."""
    return read_feed(spark, table_path(tables_dir, "feed_messages"))


def capture_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that arrived during the standard three-day capture window."""
    return capture_rows(read_feed(spark, table_path(tables_dir, "feed_messages")), CAPTURE_START,
                        CAPTURE_SECONDS)


def scan_history_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports of one week of event time."""
    return scan_window(position_history(spark, tables_dir), start=WINDOW_START, end=WINDOW_END)
