"""Health of the feed per arrival date: volume, refusals, repeats and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import checkpoint_root
from fleetlens.functions.parsing import utc_date
from fleetlens.operators.cleaning import clean_feed

_BIN_US = 1_000_000


def _reached(delays: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group the smallest ``value`` at which the running sum of ``n`` reaches ``wanted``, and the sum before it."""
    running = F.sum("n").over(Window.partitionBy(*group).orderBy(value))
    return (delays.withColumn("upto", running).where(F.col("upto") >= F.col("wanted")).groupBy(*group, "wanted")
            .agg(F.min(F.struct(value, (F.col("upto") - F.col("n")).alias("before"))).alias("r"))
            .select(*group, "wanted", f"r.{value}", "r.before"))


def delay_quantiles(delays: DataFrame, percents: tuple[int, ...] = (50, 95)) -> DataFrame:
    """Exact quantiles of ``delay_us`` per ``received_date``, as columns ``p<percent>`` in microseconds.

    A quantile is the smallest delay that at least that share does not exceed.
    Delays are counted by the second first; only those of the one second that
    holds the quantile are then put in order, so no task sorts a whole date.
    """
    delays = delays.withColumn("bin", F.floor(F.col("delay_us") / _BIN_US))
    bins = delays.groupBy("received_date", "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = bins.groupBy("received_date").agg(F.sum("n").alias("total"))
    asked = totals.select("received_date", F.explode(F.array(*map(F.lit, percents))).alias("percent"),
                          "total").withColumn("wanted", F.ceil(F.col("total") * F.col("percent") / 100)).drop("total")
    found = _reached(bins.join(asked, "received_date"), ["received_date", "percent"], "bin")
    inside = (delays.groupBy("received_date", "bin", "delay_us").agg(F.count(F.lit(1)).alias("n"))
              .join(found, ["received_date", "bin"]).withColumn("wanted", F.col("wanted") - F.col("before")).drop("before"))
    exact = _reached(inside, ["received_date", "percent"], "delay_us")
    return exact.groupBy("received_date").agg(*[
        F.max(F.when(F.col("percent") == p, F.col("delay_us"))).alias(f"p{p}") for p in percents])


def feed_health(messages: DataFrame) -> DataFrame:
    """One row per UTC arrival date of the landed messages.

    ``landed_twice`` counts rows beyond the first of their id; ``resent`` counts
    ids whose topic and payload an earlier id already had, on whatever date.
    Delays are milliseconds from event to arrival of accepted reports.
    """
    checkpoint_root(messages.sparkSession)
    date = utc_date(F.col("received_at")).alias("received_date")
    # the length keeps topic and payload apart
    content = F.sha2(F.concat(F.length("topic").cast("string"), F.lit(":"), "topic", "payload"), 256)
    ids = (messages.select(date, "id", content.alias("content")).groupBy("received_date", "id")
           .agg(F.count(F.lit(1)).alias("rows"), F.min("content").alias("content")))
    volume = ids.groupBy("received_date").agg(
        F.sum("rows").alias("messages"), (F.sum("rows") - F.count(F.lit(1))).alias("landed_twice"),
        F.count("content").alias("with_payload"))
    # all ids with a payload, less those that brought theirs first, were sent again
    first = (ids.where("content is not null").groupBy("content").agg(F.min_by("received_date", "id").alias("received_date"))
             .groupBy("received_date").agg(F.count(F.lit(1)).alias("new")))
    judged = clean_feed(messages).select(
        date, F.col("reason").isNull().alias("ok"),
        (F.unix_micros("received_at") - F.unix_micros("timestamp")).alias("delay_us")).checkpoint()
    counts = judged.groupBy("received_date").agg(F.count_if("ok").alias("accepted"), F.count_if(~F.col("ok")).alias("rejected"))
    delays = delay_quantiles(judged.where("ok").select("received_date", "delay_us"))
    joined = volume
    for part in (first, counts, delays):
        joined = joined.join(part, "received_date", "left")
    zero = F.lit(0).cast("long")
    accepted, rejected = F.coalesce("accepted", zero), F.coalesce("rejected", zero)
    return joined.select(
        "received_date", "messages", (F.col("messages") - accepted - rejected).alias("off_topic"),
        accepted.alias("accepted"), rejected.alias("rejected"), "landed_twice",
        (F.col("with_payload") - F.coalesce("new", zero)).alias("resent"),
        (F.col("p50") / 1000).alias("delay_p50_ms"), (F.col("p95") / 1000).alias("delay_p95_ms"))
