"""Snapshots: complete, numbered copies of a small result table such as the route summary.

A snapshot store is a folder of ``snapshot=<n>`` sub-folders, one per
committed batch.  Spark's output committer writes ``_SUCCESS`` into a
sub-folder only once all of its files are in place, so readers take the
highest-numbered sub-folder that has it and never see a half-written
summary; the previous snapshot stays readable while a new one is written.
Reading a snapshot touches only that one folder, so the cost of serving
averages does not grow with the history or with the number of snapshots
kept.

Writing is idempotent: a snapshot that is already complete is left alone, so
a replayed batch changes nothing.  A corrected copy of the newest snapshot is
written beside it as ``snapshot=<n>.<revision>`` and takes its place for
readers and for the batches that follow.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.schemas import ROUTE_SUMMARY, SUMMARY_COLUMNS

_NAME = re.compile(r"^snapshot=(\d+)(?:\.(\d+))?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def snapshot_path(root: str, snapshot_id: int) -> str:
    return f"{root.rstrip('/')}/snapshot={int(snapshot_id)}"


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _latest(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, int, str] | None:
    """Id, revision and path of the newest complete snapshot, optionally only among ids below ``before``.

    Folders are listed once and looked into from the newest down, so older
    snapshots cost nothing more.
    """
    fs, hpath, _ = _fs(spark, root)
    if not fs.exists(hpath):
        return None
    names = (_NAME.match(status.getPath().getName()) for status in fs.listStatus(hpath))
    found = sorted(((int(m[1]), int(m[2] or 0), f"{root.rstrip('/')}/{m[0]}") for m in names if m), reverse=True)
    return next((x for x in found if (before is None or x[0] < before) and is_complete(spark, x[2])), None)


def latest_snapshot_id(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest complete snapshot id, optionally only among ids below ``before``."""
    latest = _latest(spark, root, before)
    return None if latest is None else latest[0]


def read_latest(spark: SparkSession, root: str, initial: DataFrame | None = None,
                before: int | None = None, schema: T.StructType = ROUTE_SUMMARY) -> DataFrame:
    """The newest complete snapshot, or ``initial`` when the store has none yet."""
    latest = _latest(spark, root, before)
    if latest is None:
        if initial is None:
            raise FileNotFoundError(f"no complete snapshot under {root}")
        return initial.select(*schema.names)
    return spark.read.schema(schema).parquet(latest[2])


def write_snapshot(table: DataFrame, root: str, snapshot_id: int,
                   columns: list[str] | None = None) -> str:
    """Write ``table`` as snapshot ``snapshot_id`` unless that snapshot is already complete.

    ``columns`` defaults to the route summary's columns.
    """
    spark = table.sparkSession
    path = snapshot_path(root, snapshot_id)
    if not is_complete(spark, path):
        table.select(*(columns or SUMMARY_COLUMNS)).write.mode("overwrite").parquet(path)
    return path


def write_revision(table: DataFrame, root: str) -> None:
    """Put ``table`` in the place of the newest snapshot; in an empty store it becomes snapshot 0."""
    latest = _latest(table.sparkSession, root)
    if latest is None:
        write_snapshot(table, root, 0)
    else:
        path = f"{snapshot_path(root, latest[0])}.{latest[1] + 1}"
        table.select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(path)
