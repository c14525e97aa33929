"""Streaming jobs over a folder of tables, each run until the landed input is consumed.

The landed tables act as the stream sources: new files arriving in their
folders are new input.  Each job runs its stream with an ``availableNow``
trigger (consume everything present, in micro-batches, then stop) and
returns what the stream published, read back.  The live capture instead
listens for a fixed number of wall-clock seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.config import work_dir
from fleetlens.functions.geodesy import geodesic_distance_sql
from fleetlens.operators.speeds import finish_geofence
from fleetlens.operators.summary import merge_totals
from fleetlens.plans.cleaning_jobs import ACCEPTED_REPORTS_SQL
from fleetlens.plans.ingest import IngestStore
from fleetlens.plans.params import (AS_OF, GEOFENCE_RADIUS_M, LIVE_CAPTURE_SECONDS, METRO_ROUTES,
                                    OFFICE_LATITUDE, OFFICE_LONGITUDE)
from fleetlens.schemas import POSITION_COLUMNS
from fleetlens.sources.feed import read_feed_messages
from fleetlens.sources.tables import read_table_stream, route_summary, table_path
from fleetlens.streaming import queries

# Files per micro-batch when replaying landed files; a stream that is kept
# running picks up new files at the same pace.
FILES_PER_TRIGGER = 64


NEWEST_REPORT_PER_VEHICLE_SQL = f"""
SELECT vehicle_number, id, route_number, latitude, longitude, speed, "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_number ORDER BY "timestamp" DESC, id DESC) AS rn
      FROM ({ACCEPTED_REPORTS_SQL}))
WHERE rn = 1
"""


_METRO_DISTANCES = geodesic_distance_sql(f"(SELECT * FROM ({ACCEPTED_REPORTS_SQL}) WHERE route_number IN ('M1', 'M2'))",
                                         "latitude", "longitude", OFFICE_LATITUDE, OFFICE_LONGITUDE)
OFFICE_VISITS_SQL = f"""
WITH near AS (SELECT *, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER v) AS pause
              FROM ({_METRO_DISTANCES}) WHERE distance <= {GEOFENCE_RADIUS_M}
              WINDOW v AS (PARTITION BY route_number, vehicle_number ORDER BY "timestamp")),
numbered AS (SELECT *, count(*) FILTER (pause IS NULL OR pause > 600e6)
                       OVER (PARTITION BY route_number, vehicle_number ORDER BY "timestamp") AS visit FROM near)
SELECT route_number, vehicle_number, min("timestamp") AS entered_at, max("timestamp") AS left_at,
       max(speed) AS max_speed, min(distance) AS closest_m
FROM numbered GROUP BY route_number, vehicle_number, visit
"""


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_messages(spark, table_path(tables_dir, "feed_messages"), streaming=True,
                              max_files_per_trigger=FILES_PER_TRIGGER)


def _history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "position_history", FILES_PER_TRIGGER)


def ingest_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed ingest as a stream; returns the stored reports once the landed feed is consumed."""
    root = work_dir(spark, "ingest-stream")
    store = IngestStore(f"{root}/out")
    query = queries.ingest_stream(_feed_stream(spark, tables_dir), route_summary(spark, tables_dir),
                                  store, f"{root}/checkpoint")
    query.awaitTermination()
    return store.positions(spark).select(*POSITION_COLUMNS)


def _stop_after_commit(query) -> None:
    """Let the micro-batch that is running commit, then stop the stream."""
    def committed() -> int:
        return query.lastProgress["batchId"] if query.lastProgress else -1

    before = committed()
    while query.isActive and query.status["isTriggerActive"] and committed() == before:
        query.awaitTermination(0.1)
    query.stop()


def ingest_capture_live(spark: SparkSession, tables_dir: str, seconds: float = LIVE_CAPTURE_SECONDS) -> DataFrame:
    """Listen to the landed feed for a fixed number of wall-clock seconds, storing clean reports.

    Whatever arrives while the capture runs is ingested; the stored reports
    are returned after it stops.
    """
    root = work_dir(spark, "live-capture")
    store = IngestStore(f"{root}/out")
    query = queries.ingest_stream(_feed_stream(spark, tables_dir), route_summary(spark, tables_dir),
                                  store, f"{root}/checkpoint", trigger={"processingTime": "1 second"})
    query.awaitTermination(seconds)
    _stop_after_commit(query)
    return store.positions(spark).select(*POSITION_COLUMNS)


def stream_route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route totals kept current over the history read as a stream, on top of the stored summary."""
    root = work_dir(spark, "summary-stream")
    table = queries.totals_table(f"{root}/totals")
    queries.route_summary_stream(_history_stream(spark, tables_dir), table, f"{root}/checkpoint").awaitTermination()
    return merge_totals(route_summary(spark, tables_dir), table.read(spark))


def stream_geofence_max_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro top speeds near the office kept current over the history read as a stream."""
    root = work_dir(spark, "geofence-stream")
    table = queries.geofence_table(f"{root}/state")
    queries.geofence_stream(_history_stream(spark, tables_dir), table, f"{root}/checkpoint", latitude=OFFICE_LATITUDE,
                            longitude=OFFICE_LONGITUDE, radius_m=GEOFENCE_RADIUS_M, routes=METRO_ROUTES).awaitTermination()
    return finish_geofence(table.read(spark), AS_OF)


def stream_closest_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's nearest approach to the office, kept current over the history as a stream."""
    root = work_dir(spark, "approach-stream")
    table = queries.approach_table(f"{root}/state")
    queries.closest_approach_stream(_history_stream(spark, tables_dir), table, f"{root}/checkpoint",
                                    latitude=OFFICE_LATITUDE, longitude=OFFICE_LONGITUDE).awaitTermination()
    return table.read(spark)


def live_fleet_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's newest valid position, kept current over the raw feed as a stream."""
    root = work_dir(spark, "fleet-stream")
    table = queries.fleet_table(f"{root}/state")
    queries.fleet_stream(_feed_stream(spark, tables_dir), table, f"{root}/checkpoint").awaitTermination()
    return table.read(spark)


def stream_office_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metro visits to the office area, logged over the raw feed as a stream."""
    root = work_dir(spark, "visit-stream")
    table = queries.visit_table(f"{root}/visits")
    queries.visit_stream(_feed_stream(spark, tables_dir), table, f"{root}/checkpoint", latitude=OFFICE_LATITUDE,
                         longitude=OFFICE_LONGITUDE, radius_m=GEOFENCE_RADIUS_M, routes=METRO_ROUTES).awaitTermination()
    return table.read(spark)
