"""Structured Streaming versions of the ingest, the route summary, the geofence and closest approaches.

Every stream uses the batch operators unchanged and keeps its progress in a
checkpoint folder, so it can be stopped at any point and restarted without
loss or double counting:

* The ingest runs :func:`fleetlens.plans.ingest.ingest_batch` on each
  micro-batch inside ``foreachBatch``.  Spark reuses a micro-batch's number
  when it replays it after a failure, and the batch commit is idempotent on
  that number, so a replay writes nothing twice.
* The route summary, geofence speeds and closest approaches are streaming
  aggregations whose state lives in Spark's state store under the
  checkpoint.  Each micro-batch publishes only the rows (one per route,
  observation or vehicle) that it changed, see
  :class:`fleetlens.sources.changes.ChangedTable`.
* The log of visits needs no state of its own: new reports are joined with
  the visits published so far.

No watermark is set: reports are never dropped as late, however old.  The
state therefore holds one row per group for the life of the stream, which is
bounded by the number of routes, of vehicles, or of observations inside the
geofence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import visits
from fleetlens.operators.cleaning import accepted_positions, clean_feed, may_be_on_routes
from fleetlens.operators.proximity import with_distance
from fleetlens.operators.speeds import OBSERVATION_KEYS, geofence_reports
from fleetlens.operators.summary import batch_totals
from fleetlens.plans.ingest import IngestStore, ingest_batch
from fleetlens.sources.changes import ChangedTable

GEOFENCE_STATE = T.StructType([
    T.StructField("route_number", T.StringType()), T.StructField("vehicle_number", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("max_speed", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
])

APPROACH_COLUMNS = ["vehicle_number", "id", "route_number", "latitude", "longitude", "speed",
                    "timestamp", "distance"]

APPROACH_STATE = T.StructType([
    T.StructField("vehicle_number", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("route_number", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("distance", T.DoubleType()),
])

FLEET_STATE = T.StructType([
    T.StructField("vehicle_number", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("route_number", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])


VISIT_STATE = T.StructType([
    T.StructField("route_number", T.StringType()), T.StructField("vehicle_number", T.StringType()),
    T.StructField("entered_at", T.TimestampType()), T.StructField("left_at", T.TimestampType()),
    T.StructField("max_speed", T.DoubleType()), T.StructField("closest_m", T.DoubleType()),
])

TOTALS_STATE = T.StructType([
    T.StructField("route_number", T.StringType()), T.StructField("b_total", T.DoubleType()),
    T.StructField("b_count", T.LongType()),
])


def totals_table(root: str) -> ChangedTable:
    """Sum and count of the streamed speeds per route; ``merge_totals`` adds them to a summary."""
    return ChangedTable(root, TOTALS_STATE, ["route_number"])


def geofence_table(root: str) -> ChangedTable:
    return ChangedTable(root, GEOFENCE_STATE, OBSERVATION_KEYS)


def approach_table(root: str) -> ChangedTable:
    return ChangedTable(root, APPROACH_STATE, ["vehicle_number"])


def fleet_table(root: str) -> ChangedTable:
    return ChangedTable(root, FLEET_STATE, ["vehicle_number"])


def visit_table(root: str) -> ChangedTable:
    return ChangedTable(root, VISIT_STATE, visits.VISIT_KEYS)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def ingest_stream(messages: DataFrame, initial_summary: DataFrame, store: IngestStore,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean, store and summarise a stream of landed messages, one commit per micro-batch."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, initial_summary, store, batch_id, source="stream")

    return _start(messages.writeStream.foreachBatch(commit), checkpoint, trigger)


def _publish_changes(state: DataFrame, table: ChangedTable, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Run a streaming aggregation and publish the groups that each micro-batch changes."""
    return _start(state.writeStream.outputMode("update").foreachBatch(table.publish), checkpoint, trigger)


def route_summary_stream(positions: DataFrame, table: ChangedTable, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep per-route speed totals current in a :func:`totals_table`."""
    return _publish_changes(batch_totals(positions), table, checkpoint, trigger)


def geofence_stream(positions: DataFrame, table: ChangedTable, checkpoint: str, *, latitude, longitude,
                    radius_m, routes, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-observation top speeds inside the geofence current in a :func:`geofence_table`."""
    kept = geofence_reports(positions, latitude=latitude, longitude=longitude, radius_m=radius_m,
                            routes=routes)
    observed = kept.groupBy(*OBSERVATION_KEYS).agg(F.max("speed").alias("max_speed"),
                                                   F.max("distance").alias("distance"))
    return _publish_changes(observed, table, checkpoint, trigger)


def closest_approach_stream(positions: DataFrame, table: ChangedTable, checkpoint: str, *, latitude,
                            longitude, trigger: dict | None = None) -> StreamingQuery:
    """Keep each vehicle's nearest report to the point current in an :func:`approach_table`.

    The state per vehicle is the smallest (no distance, distance, id) key
    seen so far together with its report, so any arrival order gives the
    same final row: nearest first, null distances last, ties to the smaller id.
    """
    ranked = with_distance(positions, latitude=latitude, longitude=longitude)
    best = F.min(F.struct(F.col("distance").isNull().alias("no_distance"), "distance", "id",
                          "route_number", "latitude", "longitude", "speed", "timestamp")).alias("best")
    nearest = ranked.groupBy("vehicle_number").agg(best).select("vehicle_number", "best.*")
    return _publish_changes(nearest, table, checkpoint, trigger)


def fleet_stream(messages: DataFrame, table: ChangedTable, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep each vehicle's newest accepted report current over the raw feed in a :func:`fleet_table`.

    Event time decides, then the larger id, so late and repeated messages in
    any order give the same map.
    """
    newest = F.max(F.struct("timestamp", "id", "route_number", "latitude", "longitude", "speed")).alias("newest")
    fleet = accepted_positions(clean_feed(messages)).groupBy("vehicle_number").agg(newest)
    return _publish_changes(fleet.select("vehicle_number", "newest.*"), table, checkpoint, trigger)


def visit_stream(messages: DataFrame, table: ChangedTable, checkpoint: str, *, latitude, longitude, radius_m, routes,
                 gap_s: float = visits.GAP_S, trigger: dict | None = None) -> StreamingQuery:
    """Keep the visits of some routes' vehicles to a circle current over the raw feed in a :func:`visit_table`.

    A late report may lengthen a visit or join two; the visit that is then gone is withdrawn.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch.sparkSession, batch_id):
            return
        near = geofence_reports(accepted_positions(clean_feed(may_be_on_routes(batch, routes))), latitude=latitude, longitude=longitude,
                                radius_m=radius_m, routes=routes)
        parts = visits.visit_parts(near, gap_s).persist()
        table.publish(visits.changed_visits(table.read(batch.sparkSession), parts, gap_s), batch_id)
        parts.unpersist()

    return _start(messages.writeStream.foreachBatch(publish), checkpoint, trigger)
