"""Jobs for the cleaning steps of the feed ingest and for audits of the stored history.

Each ``*_SQL`` constant states the job's result as SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import work_dir
from fleetlens.operators import cleaning
from fleetlens.sources.tables import feed_messages, position_history

JOURNEY_TOPIC_SQL = f"""
SELECT id, topic, payload, received_at
FROM feed_messages
WHERE topic = '{cleaning.JOURNEY_TOPIC}' OR starts_with(topic, '{cleaning.JOURNEY_TOPIC}/')
"""

KEY_WIDTH_SQL = """
WITH d AS (
  SELECT id,
         json_extract_string(payload, '$.VP.desi') AS route_number,
         json_extract_string(payload, '$.VP.veh') AS vehicle_number
  FROM feed_messages
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.VP') = 'OBJECT')
SELECT id, route_number, vehicle_number,
       length(route_number) > 10 OR length(vehicle_number) > 10 AS too_long
FROM d
WHERE route_number IS NOT NULL AND vehicle_number IS NOT NULL
"""

_ISO_RE = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
           r"(\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})?$")

_TIME_EXPR = f"""
       CASE WHEN regexp_full_match(tst, '[0-9]{{1,13}}') THEN make_timestamptz(TRY_CAST(tst AS BIGINT) * 1000)
            WHEN regexp_full_match(tst, '{_ISO_RE}')
                 AND TRY_CAST(g.mo AS INT) BETWEEN 1 AND 12 AND TRY_CAST(g.d AS INT) >= 1
                 AND TRY_CAST(g.d AS INT) <= day(last_day(make_date(TRY_CAST(g.y AS INT), TRY_CAST(g.mo AS INT), 1)))
                 AND TRY_CAST(g.h AS INT) <= 23 AND TRY_CAST(g.mi AS INT) <= 59 AND TRY_CAST(g.s AS INT) <= 59
                 AND (g.zone IN ('', 'Z') OR (TRY_CAST(substr(g.zone, 5, 2) AS INT) <= 59
                      AND TRY_CAST(substr(g.zone, 2, 2) AS INT) * 60 + TRY_CAST(substr(g.zone, 5, 2) AS INT) <= 1080))
                 THEN
              try(make_timestamptz(TRY_CAST(g.y AS INT), TRY_CAST(g.mo AS INT), TRY_CAST(g.d AS INT), TRY_CAST(g.h AS INT),
                                   TRY_CAST(g.mi AS INT), TRY_CAST(g.s AS INT)
                                   + TRY_CAST(rpad(left(g.frac, 3), 3, '0') AS INT) / 1000.0, 'UTC')
                  - CASE WHEN g.zone IN ('', 'Z') THEN INTERVAL 0 MINUTE
                         ELSE (CASE WHEN left(g.zone, 1) = '-' THEN -1 ELSE 1 END)
                              * (TRY_CAST(substr(g.zone, 2, 2) AS INT) * INTERVAL 1 HOUR
                                 + TRY_CAST(substr(g.zone, 5, 2) AS INT) * INTERVAL 1 MINUTE) END)
       END
"""

REPORT_TIME_SQL = f"""
WITH d AS (
  SELECT id, json_extract_string(payload, '$.VP.tst') AS tst
  FROM feed_messages
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.VP') = 'OBJECT'),
p AS (
  SELECT id, tst, regexp_extract(tst, '{_ISO_RE}',
                                 ['y', 'mo', 'd', 'h', 'mi', 's', 'dot', 'frac', 'zone']) AS g
  FROM d WHERE tst IS NOT NULL)
SELECT id, tst, {_TIME_EXPR} AS "timestamp"
FROM p
"""

_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strict(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL_RE}') THEN TRY_CAST({text} AS DOUBLE) END"


_MEASURES = f"""
  SELECT id, sv, lav, lov,
         coalesce(isfinite(sv) AND isfinite(lav) AND isfinite(lov), false) AS numbers_ok
  FROM (SELECT id, {_strict("spd")} AS sv, {_strict("lat")} AS lav, {_strict("long")} AS lov
        FROM texts WHERE spd IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL)
"""

_TEXTS = """
  SELECT id, topic, payload, received_at, src IS NOT NULL AS well_formed,
         coalesce(json_type(src, '$.VP') = 'OBJECT', false) AS vp_present,
         json_extract_string(src, '$.VP.desi') AS desi, json_extract_string(src, '$.VP.veh') AS veh,
         json_extract_string(src, '$.VP.tst') AS tst, json_extract_string(src, '$.VP.spd') AS spd,
         json_extract_string(src, '$.VP.lat') AS lat, json_extract_string(src, '$.VP.long') AS long
  FROM (SELECT *, CASE WHEN json_type(valid_text) = 'OBJECT' THEN valid_text END AS src
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS valid_text FROM feed_messages))
"""

COERCED_MEASURES_SQL = f"""
WITH texts AS (SELECT * FROM ({_TEXTS}) WHERE well_formed AND vp_present),
m AS ({_MEASURES})
SELECT id, CASE WHEN numbers_ok THEN sv END AS speed, CASE WHEN numbers_ok THEN lav END AS latitude,
       CASE WHEN numbers_ok THEN lov END AS longitude,
       CASE WHEN NOT numbers_ok THEN 'bad_number'
            WHEN NOT (lav BETWEEN -90 AND 90 AND lov BETWEEN -180 AND 180) THEN 'bad_coordinate' END AS reason
FROM m
"""

_CLASSIFIED = f"""
WITH texts AS (SELECT * FROM ({_TEXTS})
               WHERE topic = '{cleaning.JOURNEY_TOPIC}' OR starts_with(topic, '{cleaning.JOURNEY_TOPIC}/')),
p AS (SELECT *, regexp_extract(tst, '{_ISO_RE}', ['y', 'mo', 'd', 'h', 'mi', 's', 'dot', 'frac', 'zone']) AS g
      FROM texts),
c AS (SELECT *, CASE WHEN tst IS NOT NULL THEN {_TIME_EXPR} END AS ts,
             {_strict("spd")} AS sv, {_strict("lat")} AS lav, {_strict("long")} AS lov FROM p),
f AS (SELECT *, coalesce(isfinite(sv) AND isfinite(lav) AND isfinite(lov), false) AS numbers_ok FROM c)
SELECT id, topic, payload, received_at, desi AS route_number, veh AS vehicle_number,
       lav AS latitude, lov AS longitude, sv AS speed, ts AS "timestamp",
       CASE WHEN NOT well_formed THEN 'malformed_json'
            WHEN NOT vp_present OR desi IS NULL OR veh IS NULL OR tst IS NULL OR spd IS NULL
                 OR lat IS NULL OR long IS NULL THEN 'missing_field'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN NOT numbers_ok THEN 'bad_number'
            WHEN NOT (lav BETWEEN -90 AND 90 AND lov BETWEEN -180 AND 180) THEN 'bad_coordinate'
            WHEN length(desi) > 10 OR length(veh) > 10 THEN 'key_too_long' END AS reason
FROM f
"""

REJECTED_MESSAGES_SQL = f"SELECT id, payload, reason FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL"

REJECT_REASON_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, reason, count(*) AS messages
FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL
GROUP BY ALL
"""

ACCEPTED_REPORTS_SQL = f"""
SELECT id, route_number, vehicle_number, latitude, longitude, speed, "timestamp"
FROM ({_CLASSIFIED}) WHERE reason IS NULL
"""


_HISTORY_REASON_SQL = """
CASE WHEN route_number IS NULL OR vehicle_number IS NULL OR latitude IS NULL OR longitude IS NULL
          OR speed IS NULL OR "timestamp" IS NULL THEN 'missing_field'
     WHEN NOT (isfinite(speed) AND isfinite(latitude) AND isfinite(longitude)) THEN 'bad_number'
     WHEN NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) THEN 'bad_coordinate'
     WHEN length(route_number) > 10 OR length(vehicle_number) > 10 THEN 'key_too_long'
END
"""

HISTORY_AUDIT_SQL = f"""
SELECT id, reason FROM (SELECT id, {_HISTORY_REASON_SQL} AS reason FROM position_history)
WHERE reason IS NOT NULL
"""

CLEAN_HISTORY_SQL = f"""
SELECT id, route_number, vehicle_number, latitude, longitude, speed, "timestamp"
FROM position_history
WHERE ({_HISTORY_REASON_SQL}) IS NULL
"""


def filter_journey_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages on ongoing-journey vehicle-position topics."""
    return cleaning.filter_journey_topic(feed_messages(spark, tables_dir))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message's payload decoded into the six report texts."""
    return cleaning.decode_payloads(feed_messages(spark, tables_dir))


def drop_incomplete_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-topic decoded reports that carry all six fields."""
    on_topic = cleaning.filter_journey_topic(feed_messages(spark, tables_dir))
    return cleaning.drop_incomplete_reports(cleaning.decode_payloads(on_topic))


def parse_report_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report time texts of all decoded messages parsed into UTC timestamps."""
    return cleaning.parse_report_time(cleaning.decode_payloads(feed_messages(spark, tables_dir)))


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed and coordinate texts of all decoded messages as finite doubles, or a reason."""
    return cleaning.coerce_measures(cleaning.decode_payloads(feed_messages(spark, tables_dir)))


def enforce_key_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route and vehicle texts of all decoded messages checked against the stored width."""
    return cleaning.enforce_key_width(cleaning.decode_payloads(feed_messages(spark, tables_dir)))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-topic messages the ingest refuses, written to a reject table and read back."""
    rejected = cleaning.rejected_rows(cleaning.clean_feed(feed_messages(spark, tables_dir)))
    path = work_dir(spark, "rejects")
    rejected.write.mode("overwrite").parquet(path)
    return (spark.read.schema("id bigint, payload string, reason string, received_at timestamp")
            .parquet(path).select("id", "payload", "reason"))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused messages per UTC arrival date and reason."""
    rejected = cleaning.rejected_rows(cleaning.clean_feed(feed_messages(spark, tables_dir)))
    return cleaning.reject_reason_counts(rejected)


def audit_position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that today's ingest rules would refuse, with the first reason."""
    return cleaning.audit_position_history(position_history(spark, tables_dir))


def clean_position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history without refused rows; the refused ones go to a quarantine table."""
    history = position_history(spark, tables_dir)
    root = work_dir(spark, "clean-history")
    flagged = history.withColumn("reason", cleaning.history_reason())
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    cleaning.clean_position_history(history).write.mode("overwrite").parquet(f"{root}/history")
    return spark.read.schema(history.schema).parquet(f"{root}/history")
