"""Jobs that ingest the landed feed: backfill, appends, captures and metro speeds from the feed.

Each ``*_SQL`` constant states the job's result as SQL over the stored tables,
built on the statement of the accepted reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import work_dir
from fleetlens.operators import capture, cleaning, speeds
from fleetlens.plans import cleaning_jobs, speed_jobs, summary_jobs
from fleetlens.plans.ingest import IngestStore, judged, load_days
from fleetlens.plans.params import (AS_OF, GEOFENCE_RADIUS_M, METRO_ROUTES, OFFICE_LATITUDE,
                                    OFFICE_LONGITUDE)
from fleetlens.schemas import POSITION_COLUMNS
from fleetlens.sources.history import with_event_date
from fleetlens.sources.tables import capture_requests, feed_messages, position_history, route_summary

_ACCEPTED = f"({cleaning_jobs.ACCEPTED_REPORTS_SQL})"

GEOFENCE_FROM_FEED_SQL = speed_jobs.geofence_sql(_ACCEPTED)

AVERAGES_AFTER_INGEST_SQL = (f"SELECT route_number, average_speed FROM "
                             f"({summary_jobs.merge_summary_sql(_ACCEPTED)})")

HISTORY_AFTER_APPEND_SQL = f"""
SELECT id, route_number, vehicle_number, latitude, longitude, speed, "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM (SELECT id, route_number, vehicle_number, latitude, longitude, speed, "timestamp" FROM position_history
      UNION ALL SELECT * FROM {_ACCEPTED})
"""

def _backfill(spark: SparkSession, tables_dir: str, store_dir: str | None) -> IngestStore:
    """Ingest the landed feed into the store at ``store_dir``, or into a new one; a store that has it stays as it is."""
    store = IngestStore(store_dir or work_dir(spark, "ingest"))
    load_days(feed_messages(spark, tables_dir), route_summary(spark, tables_dir), store)
    return store


def ingest_feed_batch(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clean the whole landed feed, store it with its rejects and summary; return the stored reports."""
    store = _backfill(spark, tables_dir, store_dir)
    return store.positions(spark).select(*POSITION_COLUMNS)


def route_averages_after_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the landed feed, then serve route averages from the new summary snapshot."""
    store = _backfill(spark, tables_dir, store_dir)
    return store.summary_latest(spark).select("route_number", "average_speed")


def append_to_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The stored history plus the feed's accepted reports, each with its event date."""
    store = _backfill(spark, tables_dir, store_dir)
    stored = with_event_date(position_history(spark, tables_dir))
    appended = store.positions(spark).drop("source", "batch")
    return stored.unionByName(appended)


def geofence_speeds_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro top speeds near the office, cleaned straight from the landed feed."""
    accepted = cleaning.accepted_positions(cleaning.clean_feed(feed_messages(spark, tables_dir)))
    return speeds.geofence_max_speeds(accepted, latitude=OFFICE_LATITUDE, longitude=OFFICE_LONGITUDE,
                                      radius_m=GEOFENCE_RADIUS_M, routes=METRO_ROUTES, as_of=AS_OF)


def ingest_capture_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every capture request: the accepted reports that landed in its window.

    Requests with an unusable duration are written with their reason; the
    messages that lie in at least one window are ingested once (history,
    rejects and summary), however many windows hold them.
    """
    root = work_dir(spark, "capture")
    validated = capture.validate_capture_requests(capture_requests(spark, tables_dir))
    validated.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{root}/refused_requests")
    messages = feed_messages(spark, tables_dir)
    first, last = capture.arrival_range(messages)
    if first is None:
        return spark.createDataFrame([], "request_id bigint, id bigint, route_number string, "
                                         "vehicle_number string, latitude double, longitude double, "
                                         "speed double, timestamp timestamp")
    windows = capture.capture_windows(validated, first, last)
    windows = windows.checkpoint()
    store = IngestStore(f"{root}/ingest")
    # only messages inside a window are parsed, and those once
    classified = judged(capture.in_any_window(messages, windows)).checkpoint()
    store.commit(store.stage(classified.withColumn("batch", F.lit(1)), "capture"), "capture", [1], route_summary(spark, tables_dir))
    captured = capture.in_windows(classified.where(F.col("reason").isNull()), windows)
    return captured.select("request_id", *POSITION_COLUMNS)
