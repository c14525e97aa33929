"""Feed ingest: clean landed messages, store them, and fold them into the route averages.

Messages are parsed in one pass that writes accepted reports and refused messages.  A commit then makes
them, and the averages that include them, visible together (see ``sources.store``).  The same functions run a
backfill over the whole landed feed, daily loads, and each micro-batch of the streaming ingest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parsing import utc_date
from fleetlens.operators.cleaning import clean_feed
from fleetlens.sources.store import IngestStore

#: Batches of this source are arrival dates of the feed, numbered in days since 1970.
FEED_DAYS = "feed day"


def judged(messages: DataFrame) -> DataFrame:
    """Cleaned messages; only refused ones keep their payload."""
    return clean_feed(messages).withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def as_judged(positions: DataFrame) -> DataFrame:
    """Stored reports in the form of judged messages, all accepted as they are."""
    return positions.withColumns({"payload": F.lit(None).cast("string"), "reason": F.lit(None).cast("string"),
                                  "received_at": F.lit(None).cast("timestamp")})


def ingest_batch(messages: DataFrame, initial_summary: DataFrame, store: IngestStore, batch_id: int,
                 source: str = "batch", replace: bool = False) -> bool:
    """Commit landed messages as one batch; return False when it was already committed and is not to be replaced."""
    if not replace and batch_id in store.committed(messages.sparkSession, source):
        return False
    part = store.stage(judged(messages).withColumn("batch", F.lit(int(batch_id))), source)
    return store.commit(part, source, [batch_id], initial_summary, replace=replace)


def arrival_day(messages: DataFrame) -> DataFrame:
    """``messages`` with ``batch``, the UTC date of their arrival in days since 1970."""
    return messages.withColumn("batch", F.unix_date(utc_date(F.col("received_at"))).cast("long"))


def stage_days(messages: DataFrame, store: IngestStore, days: Iterable[int]) -> str:
    """Clean the messages of all given arrival dates in one pass and write them as one part."""
    chosen = arrival_day(messages).where(F.col("batch").isin(list(days)))
    return store.stage(arrival_day(judged(chosen)), FEED_DAYS)


def days_of(messages: DataFrame) -> list[int]:
    """The arrival dates of ``messages``, oldest first."""
    return sorted(r[0] for r in arrival_day(messages).select("batch").distinct().collect())


def load_days(messages: DataFrame, initial_summary: DataFrame, store: IngestStore, one_by_one: bool = False) -> list[int]:
    """Load the arrival dates that the store lacks, in one commit or one per date; returns all dates of ``messages``."""
    days = days_of(messages)
    new = sorted(set(days) - store.committed(messages.sparkSession, FEED_DAYS))
    if new:
        part = stage_days(messages, store, new)
        for now in [[day] for day in new] if one_by_one else [new]:
            store.commit(part, FEED_DAYS, now, initial_summary, holds=new)
    return days
