"""Dealing rows to numbered shards by jump consistent hashing.

A row's key and the number of shards alone decide its shard; no table of ranges
or ring positions exists.  With one more shard, each row either stays or moves
into the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of all shards together that one part number stands for, about.
_NUMBERED = 8_000_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: follow its jumps to ever higher shards while they exist."""
    keys = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a row with this ``key``; null is a key like any other."""
    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")
    return jump(F.xxhash64(F.lit(17), key))


def with_slots(df: DataFrame, shard: str, key: str, name: str = "slot") -> DataFrame:
    """``df`` with a place from 0 without gaps inside each shard.

    A shard is numbered in parts by hash of ``key``, with as many parts as its
    rows need, so no task sorts a whole shard.  Rows that repeat a key get
    places of their own.
    """
    total = df.count()
    part = F.pmod(F.xxhash64(F.lit(19), key), F.lit(max(1, total // _NUMBERED))).cast("int")
    parts = df.withColumn("__part", part)
    before = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy(shard, "__part").agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n"))
    local = F.row_number().over(Window.partitionBy(shard, "__part").orderBy(key))
    return (parts.withColumn("__local", local).join(starts, [shard, "__part"])
            .withColumn(name, F.col("__start") + F.col("__local") - 1).select(*df.columns, name))
