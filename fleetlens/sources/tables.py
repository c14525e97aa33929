"""Readers for the stored tables, always with their fixed schema.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Column pruning and
filter pushdown reach the scan because the readers add nothing but the
schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLE_SCHEMAS
from fleetlens.sources.snapshots import is_directory


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the stored tables with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a dataset, given as a folder of part files or one file.

    A stream watches a folder; for a single-file dataset it watches the
    file's folder and picks files by the dataset's name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of files arriving in its folder."""
    return parquet_stream(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name], max_files_per_trigger)


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages")


def position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_history")


def route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_summary")


def proximity_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "proximity_requests")


def capture_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "capture_requests")
