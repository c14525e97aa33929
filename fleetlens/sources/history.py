"""The appended position history: writing batches and scanning time windows.

Appended batches are written below one folder, partitioned by the report's
UTC event date and then by batch number (``event_date=.../batch=.../``).
Each batch replaces only its own partitions (dynamic partition overwrite),
so writing the same batch twice leaves one copy, and a scan restricted to a
time range reads only the matching dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.parsing import utc_date
from fleetlens.schemas import POSITION_COLUMNS, POSITIONS
from fleetlens.sources.snapshots import path_exists

APPENDED = T.StructType(POSITIONS.fields + [T.StructField("event_date", T.DateType()),
                                            T.StructField("batch", T.LongType())])


def with_event_date(positions: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC calendar date of the report (null for a null timestamp)."""
    return positions.withColumn("event_date", utc_date(F.col("timestamp")))


def append_positions(positions: DataFrame, root: str, batch_id: int) -> None:
    """Append one batch of positions below ``root``, replacing an earlier copy of the same batch."""
    rows = with_event_date(positions.select(*POSITION_COLUMNS)).withColumn("batch", F.lit(int(batch_id)))
    # Sorting each task's rows by date, route and latitude before writing keeps
    # Parquet row groups narrow in those columns, so route lists and geofence
    # boxes skip most row groups when the history is scanned.
    rows = rows.sortWithinPartitions("event_date", "batch", "route_number", "latitude")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "batch").parquet(root))


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """All appended rows with ``event_date`` and ``batch``; empty when nothing was appended yet."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], APPENDED)
    return spark.read.schema(APPENDED).parquet(root)


def scan_history_window(history: DataFrame, start=None, end=None,
                        vehicles: Sequence[str] | None = None) -> DataFrame:
    """Stored rows with start <= timestamp < end and vehicle_number in ``vehicles``.

    Every bound is optional.  A null timestamp fails any bound and a null
    vehicle number fails any list.  The filters are plain comparisons, so
    they reach the Parquet scan; when the history carries ``event_date``
    partitions, the matching date range prunes partitions as well.
    """
    cond = F.lit(True)
    ts = F.col("timestamp")
    has_dates = "event_date" in history.columns
    if start is not None:
        start_col = F.lit(start).cast("timestamp")
        cond = cond & (ts >= start_col)
        if has_dates:
            cond = cond & (F.col("event_date") >= utc_date(start_col))
    if end is not None:
        end_col = F.lit(end).cast("timestamp")
        cond = cond & (ts < end_col)
        if has_dates:
            cond = cond & (F.col("event_date") <= utc_date(end_col))
    if vehicles is not None:
        cond = cond & F.col("vehicle_number").isin(list(vehicles))
    return history.where(cond)
