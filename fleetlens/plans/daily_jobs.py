"""Jobs that work day by day, and reports per day: loads, route speeds, feed health, trips.

Each ``*_SQL`` constant states the job's result as SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.config import work_dir
from fleetlens.functions.parsing import utc_date
from fleetlens.operators import cleaning, feed_health, trips
from fleetlens.plans import cleaning_jobs
from fleetlens.plans.ingest import FEED_DAYS, IngestStore, as_judged, days_of, load_days, stage_days
from fleetlens.schemas import POSITION_COLUMNS, ROUTE_SUMMARY
from fleetlens.sources.history import append_positions, read_appended
from fleetlens.sources.tables import feed_messages, position_history, route_summary

_DAY = "CAST(timezone('UTC', {}) AS DATE)"
_ACCEPTED_WITH_ARRIVAL = f"""
SELECT a.*, m.received_at, {_DAY.format("m.received_at")} AS received_date
FROM ({cleaning_jobs.ACCEPTED_REPORTS_SQL}) a JOIN (SELECT DISTINCT id, received_at FROM feed_messages) m ON a.id = m.id
"""


def _averages_sql(stored: str, extra: str = "") -> str:
    """Route averages per date, as SQL, when ``stored`` tells which reports ``a`` the store holds on date ``d``."""
    return f"""
WITH days AS (SELECT DISTINCT {_DAY.format("received_at")} AS received_date FROM feed_messages),
a AS ({_ACCEPTED_WITH_ARRIVAL}),
b AS (SELECT d.received_date, a.route_number, sum(a.speed) AS total, count(*) AS n
      FROM days d JOIN a ON {stored} GROUP BY ALL),
s AS (SELECT * FROM days CROSS JOIN route_summary)
SELECT coalesce(s.received_date, b.received_date) AS received_date,
       coalesce(s.route_number, b.route_number) AS route_number, {extra}
       CASE WHEN b.n IS NULL THEN s.count ELSE coalesce(s.count, 0) + b.n END AS count,
       CASE WHEN b.n IS NULL THEN s.average_speed
            WHEN s.total_speed IS NULL AND s.count > 0 THEN NULL
            ELSE (coalesce(s.total_speed, 0) + b.total) / (coalesce(s.count, 0) + b.n) END AS average_speed
FROM s FULL OUTER JOIN b ON s.received_date = b.received_date AND s.route_number = b.route_number
"""


AVERAGES_BY_DAY_SQL = _averages_sql("a.received_date <= d.received_date")

REPLACED_DAYS_SQL = _averages_sql("a.received_date >= d.received_date OR hour(timezone('UTC', a.received_at)) < 12",
                                  "coalesce(b.n, 0) AS stored_reports,")

DAILY_ROUTE_SPEEDS_SQL = f"""
SELECT {_DAY.format('"timestamp"')} AS event_date, route_number, count(*) AS reports,
       count(DISTINCT vehicle_number) AS vehicles, avg(speed) AS average_speed, max(speed) AS max_speed
FROM (SELECT route_number, vehicle_number, speed, "timestamp" FROM ({cleaning_jobs.CLEAN_HISTORY_SQL})
      UNION ALL SELECT route_number, vehicle_number, speed, "timestamp" FROM ({cleaning_jobs.ACCEPTED_REPORTS_SQL}))
GROUP BY ALL
"""

FEED_HEALTH_SQL = f"""
WITH m AS (SELECT *, {_DAY.format("received_at")} AS received_date,
                  payload IS NOT NULL AND id > min(id) OVER (PARTITION BY topic, payload) AS again
           FROM feed_messages),
a AS (SELECT received_date, count(*) AS accepted, quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.95) AS p95
      FROM (SELECT received_date, (epoch_us(received_at) - epoch_us("timestamp")) / 1000.0 AS delay
            FROM ({_ACCEPTED_WITH_ARRIVAL})) GROUP BY ALL),
r AS (SELECT received_date, sum(messages) AS rejected FROM ({cleaning_jobs.REJECT_REASON_COUNTS_SQL}) GROUP BY ALL)
SELECT m.received_date, count(*) AS messages,
       count(*) FILTER (NOT (topic = '{cleaning.JOURNEY_TOPIC}' OR starts_with(topic, '{cleaning.JOURNEY_TOPIC}/'))) AS off_topic,
       coalesce(any_value(accepted), 0) AS accepted, CAST(coalesce(any_value(rejected), 0) AS BIGINT) AS rejected,
       count(*) - count(DISTINCT id) AS landed_twice, count(DISTINCT id) FILTER (again) AS resent,
       any_value(p50) AS delay_p50_ms, any_value(p95) AS delay_p95_ms
FROM m LEFT JOIN a ON m.received_date = a.received_date LEFT JOIN r ON m.received_date = r.received_date
GROUP BY m.received_date
"""

def _averages_after(spark: SparkSession, found: list[tuple[int, int, str]]) -> DataFrame:
    """The summaries of given versions (number, day since 1970, folder) with their day."""
    if not found:
        return spark.createDataFrame([], T.StructType([*ROUTE_SUMMARY, T.StructField("received_date", T.DateType())]))
    days = spark.createDataFrame([(day, folder.rsplit("/", 1)[1]) for _, day, folder in found], "day int, folder string")
    served = spark.read.schema(ROUTE_SUMMARY).parquet(*(folder for _, _, folder in found))
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return (served.withColumn("folder", folder).join(F.broadcast(days), "folder")
            .withColumn("received_date", F.date_from_unix_date("day")))


def ingest_feed_by_day(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the feed day by day into one store; the route averages that the store served after each day.

    ``store_dir`` is the store's folder; without it a new one is made.  Days that the store got together, from another job,
    have one result: that of the last of them.
    """
    store = IngestStore(store_dir or work_dir(spark, "ingest-by-day"))
    days = load_days(feed_messages(spark, tables_dir), route_summary(spark, tables_dir), store, one_by_one=True)
    found = [x for x in store.summaries_after(spark, FEED_DAYS) if x[1] in days]
    return _averages_after(spark, found).select("received_date", "route_number", "count", "average_speed")


def replace_incomplete_days(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load every feed day up to noon, then deliver each in full, latest first; what the store held after each delivery.

    A delivery replaces the day's reports, refusals and share of the averages in one step.  All deliveries are cleaned
    in one pass, and the versions between them are read in one scan before their files are removed.
    """
    store = IngestStore(store_dir or work_dir(spark, "replaced-days"))
    messages, start = feed_messages(spark, tables_dir), route_summary(spark, tables_dir)
    load_days(messages.where(F.hour("received_at") < 12), start, store)
    days, versions = days_of(messages), []
    full = stage_days(messages, store, days)
    with store.reading(spark):
        first = store.version(spark)
        for day in reversed(days):
            store.commit(full, FEED_DAYS, [day], start, holds=days, replace=True)
            versions.append((store.version(spark), day))
        found = [x for x in store.summaries_after(spark, FEED_DAYS) if x[0] > first]
        averages = _averages_after(spark, found)
        stored = store.route_counts(spark, versions).withColumn("received_date", F.date_from_unix_date(F.col("label").cast("int")))
        result = (averages.join(stored, ["received_date", "route_number"], "left")
                  .select("received_date", "route_number", F.coalesce("stored_reports", F.lit(0)).alias("stored_reports"),
                          "count", "average_speed"))
        path = work_dir(spark, "deliveries")
        result.write.parquet(path)
    store.expire(spark)
    return spark.read.schema(result.schema).parquet(path)


def compact_position_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the history and then the feed day by day, merge the small files, and read all reports back."""
    store = IngestStore(store_dir or work_dir(spark, "compacted"))
    start = route_summary(spark, tables_dir)
    if 1 not in store.committed(spark, "history"):
        part = store.stage(as_judged(position_history(spark, tables_dir)).withColumn("batch", F.lit(1)), "history")
        store.commit(part, "history", [1], start)
    load_days(feed_messages(spark, tables_dir), start, store, one_by_one=True)
    store.compact(spark)
    store.expire(spark)
    return store.positions(spark).drop("source", "batch")


def route_speeds_per_day(positions: DataFrame) -> DataFrame:
    """Reports, distinct vehicles, mean and top speed per event date and route."""
    return positions.groupBy("event_date", "route_number").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("vehicle_number").alias("vehicles"),
        F.avg("speed").alias("average_speed"), F.max("speed").alias("max_speed"))


def load_and_report(positions: DataFrame, history: str, report: str, batch_id: int) -> None:
    """Store a load of clean reports and rewrite the report of the event dates that it touches, no others."""
    append_positions(positions, history, batch_id)
    stored = read_appended(positions.sparkSession, history)
    touched = [r[0] for r in stored.where(F.col("batch") == batch_id).select("event_date").distinct().collect()]
    (route_speeds_per_day(stored.where(F.col("event_date").isin(touched))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(report))


def refresh_daily_route_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed report per day and route after the newest arrival date was loaded on top of all earlier ones."""
    root = work_dir(spark, "daily-speeds")
    history, report = f"{root}/history", f"{root}/report"
    messages = feed_messages(spark, tables_dir)
    accepted = cleaning.clean_feed(messages).where(F.col("reason").isNull())
    newest = messages.agg(F.max(utc_date(F.col("received_at")))).first()[0]
    start = F.lit(newest).cast("timestamp")
    stored = cleaning.clean_position_history(position_history(spark, tables_dir))
    earlier = accepted.where(F.col("received_at") < start).select(*POSITION_COLUMNS)
    load_and_report(stored.unionByName(earlier), history, report, 0)
    load_and_report(accepted.where(F.col("received_at") >= start).select(*POSITION_COLUMNS), history, report, 1)
    schema = "route_number string, reports long, vehicles long, average_speed double, max_speed double, event_date date"
    return spark.read.schema(schema).parquet(report).select("event_date", "route_number", "reports", "vehicles", "average_speed", "max_speed")


def feed_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, refusals, repeats and delays of the feed per arrival date."""
    return feed_health.feed_health(feed_messages(spark, tables_dir))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips of every vehicle in the stored history."""
    return trips.vehicle_trips(cleaning.clean_position_history(position_history(spark, tables_dir)))
