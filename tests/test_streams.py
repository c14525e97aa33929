import datetime as dt
import math
import os

from pyspark.sql import functions as F

from fleetlens.operators import cleaning, proximity, speeds, summary, visits
from fleetlens.plans.params import OFFICE_LATITUDE as LAT, OFFICE_LONGITUDE as LON
from fleetlens.sources.tables import feed_messages, position_history, route_summary
from fleetlens.streaming import queries

AS_OF = dt.datetime(2025, 6, 3, tzinfo=dt.timezone.utc)


def _landed_in_two_rounds(spark, history, scratch):
    """Write the history as four files in random order; yield the landing folder after 2, then 4."""
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    for part in range(4):
        (history.where(F.pmod(F.col("id") * 7 + 3, F.lit(4)) == part).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(staged, f"p{part}")))
    files = []
    for part in (2, 0, 3, 1):
        folder = os.path.join(staged, f"p{part}")
        files += [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    for chunk in (files[:2], files[2:]):
        for path in chunk:
            os.link(path, os.path.join(landing, f"{len(os.listdir(landing))}.parquet"))
        yield landing


def _stream(spark, history, landing):
    return spark.readStream.schema(history.schema).option("maxFilesPerTrigger", "1").parquet(landing)


def _same_rows(a, b):
    def norm(rows):
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else
                             (round(v, 6) if isinstance(v, float) else v) for v in r) for r in rows), key=repr)
    assert norm(a) == norm(b)


def test_route_summary_stream_survives_restart(spark, odd, scratch):
    history, start = position_history(spark, odd), route_summary(spark, odd)
    out, checkpoint = os.path.join(scratch, "summary"), os.path.join(scratch, "checkpoint")
    for landing in _landed_in_two_rounds(spark, history, scratch):
        queries.route_summary_stream(_stream(spark, history, landing), queries.totals_table(out), checkpoint).awaitTermination()
    got = summary.merge_totals(start, queries.totals_table(out).read(spark)).collect()
    _same_rows(got, summary.merge_route_summary(start, history).collect())


def test_geofence_stream_survives_restart(spark, sf001, scratch):
    history = position_history(spark, sf001)
    out, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    for landing in _landed_in_two_rounds(spark, history, scratch):
        queries.geofence_stream(_stream(spark, history, landing), queries.geofence_table(out), checkpoint,
                                latitude=LAT, longitude=LON, radius_m=400.0, routes=("M1", "M2")).awaitTermination()
    state = queries.geofence_table(out).read(spark)
    _same_rows(speeds.finish_geofence(state, AS_OF).collect(),
               speeds.geofence_max_speeds(history, latitude=LAT, longitude=LON, as_of=AS_OF).collect())


def test_closest_approach_stream_survives_restart(spark, odd, scratch):
    history = position_history(spark, odd)
    out, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    for landing in _landed_in_two_rounds(spark, history, scratch):
        queries.closest_approach_stream(_stream(spark, history, landing), queries.approach_table(out), checkpoint,
                                        latitude=LAT, longitude=LON).awaitTermination()
    got = queries.approach_table(out).read(spark).collect()
    want = proximity.closest_approach(history, latitude=LAT, longitude=LON).select(*queries.APPROACH_COLUMNS)
    _same_rows(got, want.collect())


def test_visit_stream_survives_restart(spark, sf001, scratch):
    messages = feed_messages(spark, sf001)
    out, checkpoint = os.path.join(scratch, "visits"), os.path.join(scratch, "checkpoint")
    circle = dict(latitude=LAT, longitude=LON, radius_m=400.0, routes=("M1", "M2"))
    for landing in _landed_in_two_rounds(spark, messages, scratch):
        queries.visit_stream(_stream(spark, messages, landing), queries.visit_table(out), checkpoint, **circle).awaitTermination()
    near = speeds.geofence_reports(cleaning.accepted_positions(cleaning.clean_feed(messages)), **circle)
    want = visits.join_parts(visits.visit_parts(near)).select(*queries.VISIT_STATE.names).collect()
    assert want
    _same_rows(queries.visit_table(out).read(spark).collect(), want)


def test_visit_stream_decodes_only_payloads_that_may_count(spark, sf001, scratch, monkeypatch):
    # some routes are written with an escape, made up for the test
    escaped = F.regexp_replace("payload", '"desi":"M1"', r'"desi":"\\\\u004d1"')
    messages = feed_messages(spark, sf001).withColumn("payload", F.when(F.col("id") % 2 == 0, escaped).otherwise(F.col("payload")))
    assert messages.where(F.col("payload").contains("u004d1")).count() > 0
    circle, landing, decoded = dict(latitude=LAT, longitude=LON, radius_m=400.0, routes=("M1", "M2")), os.path.join(scratch, "landing"), []
    messages.coalesce(1).write.parquet(landing)
    near = speeds.geofence_reports(cleaning.accepted_positions(cleaning.clean_feed(messages)), **circle)
    want = visits.join_parts(visits.visit_parts(near)).select(*queries.VISIT_STATE.names).collect()

    def counted(batch):
        decoded.append(batch.count())
        return cleaning.clean_feed(batch)

    monkeypatch.setattr(queries, "clean_feed", counted)
    table = queries.visit_table(os.path.join(scratch, "visits"))
    queries.visit_stream(_stream(spark, messages, landing), table, os.path.join(scratch, "checkpoint"), **circle).awaitTermination()
    assert want
    _same_rows(table.read(spark).collect(), want)
    assert sum(decoded) < messages.count() / 2
