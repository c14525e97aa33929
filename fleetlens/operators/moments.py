"""Nearest vehicles at a moment: where every vehicle stood, as far as was known then.

A report counts from the moment when it has both happened and arrived.  From then on its
vehicle stands there until a report of later event time counts.  So each report gets a span of time
in which it tells where its vehicle is; most late reports get none.

To find who stood near a point at a moment without trying all spans, every span is cut into blocks
of 1, 2, 4, ... seconds that start at multiples of their length: two at most of each length, and few in all.
A moment lies in exactly one block of each length, so spans and moments meet by plain equality of
block and map cell.  Requests first look into the small cells around their point and go on to larger ones
only if these may miss one of the nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.config import checkpoint_root, work_dir
from fleetlens.functions.geodesy import MIN_CURVATURE_RADIUS, with_geodesic_distance
from fleetlens.functions.parsing import millis_between

#: Cell sizes in degrees that requests try one after the other; 0 is the whole Earth.
CELLS = [0.02, 0.2, 3.0, 0.0]
_DAY = 86_400_000_000
_REPORT = ["id", "route_number", "vehicle_number", "latitude", "longitude", "timestamp"]
ANSWERS = ["request_id", "rank", "vehicle_number", "route_number", "latitude", "longitude", "distance", "milliseconds_ago"]


def standing_spans(reports: DataFrame) -> DataFrame:
    """The ``reports`` (with ``received_at``) that ever tell where their vehicle stands, from ``since`` until ``until``.

    Both are microseconds since 1970; ``until`` does not belong to the span and is null for a vehicle's last one.  The days of
    a vehicle are handled apart, so one with very many reports does not burden one task; each day learns
    only the newest report before it and the next change after it.
    """
    newness = F.struct("timestamp", "id")
    rows = reports.select(*_REPORT, F.greatest(F.unix_micros("received_at"), F.unix_micros("timestamp")).alias("since"))
    rows = rows.withColumn("day", F.floor(F.col("since") / _DAY))
    key, by_day = ["vehicle_number", "day"], Window.partitionBy("vehicle_number").orderBy("day")
    before = F.max("newest").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before")
    days = rows.groupBy(*key).agg(F.max(newness).alias("newest")).select(*key, before)
    in_day = Window.partitionBy(*key).orderBy("since", "timestamp", "id")
    known = F.greatest("before", F.max(newness).over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    changes = (rows.join(days, key).withColumn("known", known).where(F.col("known").isNull() | (newness > F.col("known")))
               .drop("before", "known").withColumn("next", F.lead("since").over(in_day)))
    firsts = changes.groupBy(*key).agg(F.min("since").alias("first")).select(*key, F.lead("first").over(by_day).alias("later"))
    return (changes.join(firsts, key).withColumn("until", F.coalesce("next", "later"))
            .where(F.col("until").isNull() | (F.col("since") < F.col("until"))).select(*_REPORT, "since", "until"))


def _block(length: Column, number: Column) -> Column:
    """The name of block ``number`` among those of ``2 ** length`` seconds."""
    return number * 64 + length


def _blocks_of_span(first: Column, last: Column) -> Column:
    """The largest blocks that together make up the seconds from ``first`` to ``last``."""
    def of_length(k: Column) -> Column:
        size = F.pow(F.lit(2.0), k)
        low, high = F.ceil(first / size), F.floor((last + 1) / size)
        return F.filter(F.array(F.when((low < high) & (low % 2 == 1), _block(k, low)),
                                F.when((low < high) & (high % 2 == 1), _block(k, high - 1))), lambda x: x.isNotNull())
    longest = F.floor(F.log2((last - first + 1).cast("double"))).cast("int")
    return F.flatten(F.transform(F.sequence(F.lit(0), longest), of_length))


def _cell(latitude: Column, longitude: Column, size: float, up: Column | int = 0, right: Column | int = 0) -> Column:
    """The map cell of a point, or one beside it; columns of cells meet again at the date line."""
    if not size:
        return F.lit(0).cast("long")
    around = round(360 / size)
    column = F.pmod(F.floor((longitude + 180) / size) + right, F.lit(around))
    return ((F.floor((latitude + 90) / size) + up) * around + column).cast("long")


def _sure_metres(latitude: Column, size: float) -> Column:
    """How far around a point at least its own and the eight neighbouring cells reach."""
    reach = MIN_CURVATURE_RADIUS * 0.99 * F.radians(F.lit(size))
    return F.when(F.abs(latitude) + 2 * size < 90, reach * F.cos(F.radians(F.abs(latitude) + size))).otherwise(0.0)


def nearest_at_their_time(asked: DataFrame, reports: DataFrame) -> DataFrame:
    """For each request its ``n`` nearest vehicles as they stood at ``requested_at``, as far as was known then.

    ``asked`` has ``request_id``, ``requested_at``, ``latitude``, ``longitude`` and ``n``; ``reports`` are accepted reports with
    ``received_at``.  Ties go to the smaller report id.  Messages that arrive after a request never change its answer.
    """
    checkpoint_root(asked.sparkSession)
    asked = asked.select("request_id", "requested_at", F.unix_micros("requested_at").alias("moment"),
                         F.col("latitude").alias("plat"), F.col("longitude").alias("plon"), "n").checkpoint()
    last = asked.agg(F.max("moment")).first()[0]
    if last is None:
        last = 0
    second = F.floor(F.col("moment") / 1_000_000)
    lengths = F.sequence(F.lit(0), F.lit(max(1, last // 1_000_000).bit_length()))
    moments = asked.withColumn("block", F.explode(F.transform(lengths, lambda k: _block(k, F.floor(second / F.pow(F.lit(2.0), k))))))
    # stored once: the spans read the reports three times, and cleaning the feed costs more than all the rest
    reports = reports.where(F.greatest(F.unix_micros("received_at"), F.unix_micros("timestamp")) <= last).select(*_REPORT, "received_at")
    path = work_dir(asked.sparkSession, "counting-reports")
    reports.write.parquet(path)
    spans = standing_spans(asked.sparkSession.read.schema(reports.schema).parquet(path))
    until = F.coalesce("until", F.lit(last + 1))
    spans = spans.withColumn("block", F.explode(_blocks_of_span(F.floor(F.col("since") / 1_000_000), F.floor((until - 1) / 1_000_000))))
    # what stood at no moment that anyone asked about is not needed
    spans = spans.join(moments.select("block").distinct(), "block", "left_semi").checkpoint()

    answers, open_ = None, moments
    beside = F.explode(F.array(*[F.struct(F.lit(i).alias("up"), F.lit(j).alias("right")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    for size in CELLS:
        looking = open_.withColumn("to", beside) if size else open_.withColumn("to", F.struct(F.lit(0).alias("up"), F.lit(0).alias("right")))
        looking = looking.withColumn("cell", _cell(F.col("plat"), F.col("plon"), size, F.col("to.up"), F.col("to.right"))).drop("to")
        met = (looking.join(spans.withColumn("cell", _cell(F.col("latitude"), F.col("longitude"), size)), ["block", "cell"])
               .where((F.col("since") <= F.col("moment")) & (F.col("until").isNull() | (F.col("moment") < F.col("until")))))
        met = with_geodesic_distance(met, F.col("latitude"), F.col("longitude"), F.col("plat"), F.col("plon"))
        if size:
            met = met.where(F.col("distance") <= _sure_metres(F.col("plat"), size))
        rank = F.row_number().over(Window.partitionBy("request_id").orderBy("distance", "id"))
        found = met.withColumn("rank", rank.cast("long")).where(F.col("rank") <= F.col("n")).checkpoint()
        full = found.where(F.col("rank") == F.col("n")).select("request_id") if size else asked.select("request_id")
        done = found.join(full, "request_id", "left_semi")
        answers = done if answers is None else answers.unionByName(done)
        open_ = open_.join(full, "request_id", "left_anti")
        if open_.isEmpty():
            break
    return answers.withColumn("milliseconds_ago", millis_between(F.col("requested_at"), F.col("timestamp"))).select(*ANSWERS)
