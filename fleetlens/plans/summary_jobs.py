"""Jobs for the per-route speed summary: recompute, merge, serve, reconcile, rebuild, export.

Jobs that write or read a summary take ``store_dir``, the store that ingest jobs
write to.  Without it, readers take the stored table and writers start a new store.

Each ``*_SQL`` constant states the job's result as SQL over ``position_history``
and ``route_summary``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.config import work_dir
from fleetlens.operators import summary as ops
from fleetlens.plans.ingest import IngestStore
from fleetlens.sources.export import export_json, read_json
from fleetlens.sources.tables import position_history, route_summary

#: Source of the batches that fold the stored history into the averages.
HISTORY = "position history"

ROUTE_TOTALS_SQL = """
SELECT route_number, sum(speed) AS total_speed, count(speed) AS count,
       CASE WHEN count(speed) > 0 THEN sum(speed) / count(speed) END AS average_speed
FROM position_history
GROUP BY route_number
"""


def route_totals_sql(source: str = "position_history") -> str:
    """Speed total, count and mean per route of ``source`` (a table or sub-query), as SQL."""
    return ROUTE_TOTALS_SQL.replace("FROM position_history", f"FROM {source}")


def merge_summary_sql(batch: str = "position_history") -> str:
    """The stored summary with ``batch`` folded in, as SQL."""
    return f"""
WITH b AS ({route_totals_sql(batch)}),
m AS (
  SELECT coalesce(s.route_number, b.route_number) AS route_number,
         b.route_number IS NOT NULL AS in_batch,
         s.route_number IS NOT NULL AS in_summary,
         s.total_speed AS s_total, s.count AS s_count, s.average_speed AS s_avg,
         b.total_speed AS b_total, b.count AS b_count
  FROM route_summary s FULL OUTER JOIN b ON s.route_number = b.route_number),
t AS (
  SELECT *,
         CASE WHEN in_summary AND s_total IS NULL AND coalesce(s_count, 0) > 0 THEN NULL
              WHEN s_total IS NULL THEN b_total
              WHEN b_total IS NULL THEN s_total
              ELSE s_total + b_total END AS n_total,
         coalesce(s_count, 0) + coalesce(b_count, 0) AS n_count
  FROM m)
SELECT route_number,
       CASE WHEN in_batch THEN n_total ELSE s_total END AS total_speed,
       CASE WHEN in_batch THEN n_count ELSE s_count END AS count,
       CASE WHEN in_batch THEN (CASE WHEN n_count > 0 AND n_total IS NOT NULL THEN n_total / n_count END)
            ELSE s_avg END AS average_speed
FROM t
"""


MERGE_HISTORY_INTO_SUMMARY_SQL = merge_summary_sql("position_history")

STORED_ROUTE_AVERAGES_SQL = "SELECT route_number, average_speed FROM route_summary"

EXPORTED_ROUTE_AVERAGES_SQL = """
SELECT route_number, CASE WHEN isfinite(average_speed) THEN average_speed END AS average_speed
FROM route_summary
"""

RECONCILE_SUMMARY_WITH_HISTORY_SQL = f"""
SELECT coalesce(s.route_number, h.route_number) AS route_number,
       s.average_speed AS summary_average, h.average_speed AS history_average,
       s.average_speed - h.average_speed AS difference
FROM route_summary s FULL OUTER JOIN ({ROUTE_TOTALS_SQL}) h ON s.route_number = h.route_number
"""


def route_average_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed total, count and mean per route over the whole history."""
    return ops.route_totals(position_history(spark, tables_dir))


def merge_route_summary(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        batch_id: int = 1) -> DataFrame:
    """The newest summary with the stored history folded in as batch ``batch_id``; a batch counts once."""
    store = IngestStore(store_dir or work_dir(spark, "summary"))
    if batch_id not in store.committed(spark, HISTORY):
        part = store.stage_totals(position_history(spark, tables_dir), HISTORY, batch_id)
        store.commit(part, HISTORY, [batch_id], route_summary(spark, tables_dir))
    return store.summary_latest(spark)


def read_route_averages(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Average speed per route from the newest summary; the history is not read."""
    summary = route_summary(spark, tables_dir)
    return ops.read_route_averages(IngestStore(store_dir).summary_latest(spark, summary) if store_dir else summary)


def reconcile_route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored route averages against a recompute over the history."""
    return ops.reconcile_route_summary(route_summary(spark, tables_dir), position_history(spark, tables_dir))


def route_speed_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile speed per route."""
    return ops.route_speed_quantiles(position_history(spark, tables_dir))


def rebuild_route_summary(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Recompute the summary from the whole history, with all committed batches; readers then get this one."""
    store = IngestStore(store_dir or work_dir(spark, "summary"))
    store.rebuild_summary(position_history(spark, tables_dir), HISTORY)
    return store.summary_latest(spark)


def export_results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route averages exported as JSON Lines, read back from the files."""
    path = work_dir(spark, "export")
    export_json(ops.read_route_averages(route_summary(spark, tables_dir)), path)
    return read_json(spark, path)
