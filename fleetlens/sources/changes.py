"""Tables that a stream keeps current by writing only the rows that changed.

Each micro-batch adds a folder ``changes=<n>`` with the new and changed rows, and with those withdrawn.  Readers take
the newest row of each key.  From time to time all rows are merged into a folder ``base=<n>``, so that a read never
has more than a few folders to look at.  A folder counts once Spark has written ``_SUCCESS`` into it; a replayed
micro-batch finds its folder complete and changes nothing.

Folders that a merge has replaced stay for a while, so a reader that began before can finish.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources import files

MERGE_EVERY = 20
KEEP_S = 3600.0

_FOLDER = re.compile(r"(base|changes)=(\d+)")


class ChangedTable:
    """A table with one row per key in the folder ``root``, written by one stream.

    ``merge_every`` is the number of micro-batches between merges; ``keep_s`` tells how many seconds a replaced
    folder stays readable.
    """

    def __init__(self, root: str, schema: T.StructType, keys: list[str], merge_every: int = MERGE_EVERY,
                 keep_s: float = KEEP_S):
        self.root, self.schema, self.keys = root.rstrip("/"), schema, keys
        self.merge_every, self.keep_s = merge_every, keep_s
        self._made: list[str] = []                      # folders that this object wrote and that still count
        self._replaced: list[tuple[float, str]] = []    # and those that a merge replaced, with the time of it

    def _complete(self, spark: SparkSession, folder: str) -> bool:
        return files.exists(spark, f"{self.root}/{folder}/_SUCCESS")

    def _folders(self, spark: SparkSession) -> tuple[int, list[str]]:
        """The newest base's number (-1 if none), and the folders that make up the table."""
        found = [(m[1], int(m[2])) for m in map(_FOLDER.fullmatch, files.names(spark, self.root)) if m]
        bases = sorted((n for kind, n in found if kind == "base"), reverse=True)
        base = next((n for n in bases if self._complete(spark, f"base={n}")), -1)
        later = sorted(n for kind, n in found if kind == "changes" and n > base)
        changes = [f"changes={n}" for n in later if self._complete(spark, f"changes={n}")]
        return base, ([f"base={base}"] if base >= 0 else []) + changes

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether a micro-batch is already part of the table."""
        base, folders = self._folders(spark)
        return batch_id <= base or f"changes={batch_id}" in folders

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest row of each key."""
        folders = self._folders(spark)[1]
        if not folders:
            return spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema, T.StructField("removed", T.BooleanType()), T.StructField("batch", T.LongType())])
        rows = spark.read.schema(stored).parquet(*(f"{self.root}/{folder}" for folder in folders))
        if len(folders) > 1:
            others = [c for c in stored.names if c not in self.keys]
            rows = (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "batch").alias("newest"))
                    .select(*self.keys, "newest.*"))
        return rows.where(~F.col("removed")).select(*self.schema.names)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        folder = f"{self.root}/{kind}={batch_id}"
        rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)
        self._made.append(folder)

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's changed rows; a true ``removed``, where that column exists, withdraws the row of its key."""
        spark = changes.sparkSession
        if self.has(spark, batch_id):
            return
        removed = F.col("removed") if "removed" in changes.columns else F.lit(False)
        self._write(changes.select(*self.schema.names, removed.alias("removed")), "changes", batch_id)
        base, folders = self._folders(spark)
        if len(folders) - (base >= 0) >= self.merge_every:
            self._merge(spark, batch_id)
        self._expire(spark)

    def _merge(self, spark: SparkSession, batch_id: int) -> None:
        """Write all rows into a new base; until it is complete readers use the folders before."""
        old, self._made = self._made, []
        self._write(self.read(spark).withColumn("removed", F.lit(False)), "base", batch_id)
        self._replaced += [(time.monotonic(), folder) for folder in old]

    def _expire(self, spark: SparkSession) -> None:
        """Remove folders that this object wrote and that were replaced more than ``keep_s`` seconds ago."""
        due = [x for x in self._replaced if time.monotonic() - x[0] >= self.keep_s]
        for _, folder in due:
            files.remove(spark, folder)
        self._replaced = [x for x in self._replaced if x not in due]
