"""Nearest-report and nearest-vehicle requests answered in bulk.

Requests arrive as raw query-string text.  :func:`validate_proximity_requests`
reads each into a point and a count, or an error.  :func:`answer_requests`
then answers all valid requests of one kind at once, as a distributed
spatial search rather than one scan of the history per request and without
pairing every request with every report:

Requests are first reduced to distinct points, each with the largest count
asked there: requests with equal point and count get equal answers, and a
point asked for by many requests is searched once.  The search itself is
:func:`fleetlens.operators.nearest.nearest_for_points`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import checkpoint_root
from fleetlens.functions.geodesy import valid_point
from fleetlens.functions.parsing import beyond_long, integer_prefix, strict_double
from fleetlens.operators.nearest import RESULT_COLUMNS, nearest_for_points
from fleetlens.operators.proximity import DEFAULT_N

ANSWER_COLUMNS = ["request_id", "rank"] + RESULT_COLUMNS


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def validate_proximity_requests(requests: DataFrame) -> DataFrame:
    """Each request's point and count, or an error.

    Coordinates (white space around them removed) must be plain decimal
    numbers within range.  The count is the leading integer of its text;
    no digits, null or 0 mean 3; a count beyond the long range is an error.  Errors, first match wins: ``missing_coordinates``,
    ``bad_coordinates``, ``bad_n``.  With an error, point and count are null.
    """
    lat = strict_double(_strip(F.col("latitude")))
    lon = strict_double(_strip(F.col("longitude")))
    point_ok = F.coalesce(valid_point(lat, lon), F.lit(False))
    raw_n = integer_prefix(F.col("n"))
    n = F.when(raw_n.isNull() | (raw_n == 0), F.lit(DEFAULT_N)).otherwise(raw_n)
    error = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing_coordinates"))
             .when(~point_ok, F.lit("bad_coordinates"))
             .when((n < 0) | F.coalesce(beyond_long(F.col("n")), F.lit(False)), F.lit("bad_n")))
    return requests.select(
        "request_id", "endpoint",
        F.when(error.isNull(), lat).alias("latitude"),
        F.when(error.isNull(), lon).alias("longitude"),
        F.when(error.isNull(), n).alias("n"),
        error.alias("error"))


def answer_requests(validated: DataFrame, history: DataFrame, endpoint: str) -> DataFrame:
    """Answers to valid requests of one endpoint: one row per request and rank.

    ``endpoint`` is ``closest`` (nearest reports; a vehicle may repeat) or
    ``unique-closest`` (nearest distinct vehicles, each at its nearest
    report).  Requests with an error or another endpoint give no rows.
    """
    if endpoint not in ("closest", "unique-closest"):
        raise ValueError("endpoint must be 'closest' or 'unique-closest'")
    checkpoint_root(validated.sparkSession)
    # kept, so that no filter on the result is rewritten into the rules that made it
    asked = validated.checkpoint().where((F.col("endpoint") == endpoint) & F.col("error").isNull())
    asked = asked.select("request_id", F.col("latitude").alias("plat"), F.col("longitude").alias("plon"), "n")
    points = asked.groupBy("plat", "plon").agg(F.max("n").alias("n")).checkpoint()
    ranked = nearest_for_points(points, history, key=("vehicle_number",) if endpoint == "unique-closest" else None)
    answers = asked.join(ranked, ["plat", "plon"]).where(F.col("rank") <= F.col("n"))
    return answers.select("request_id", F.col("rank").cast("int").alias("rank"), *RESULT_COLUMNS)
