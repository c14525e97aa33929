"""Cleaning of feed messages into position reports, and audits of stored rows.

The ingest rules, in the order in which they reject a message:

1. ``malformed_json``  the payload is not one strict JSON object;
2. ``missing_field``   ``VP`` is not an object, or one of its six members
   (route, vehicle, time, speed, latitude, longitude) is absent or null;
3. ``bad_timestamp``   the time text is not epoch milliseconds or ISO-8601;
4. ``bad_number``      speed, latitude or longitude is not a finite decimal;
5. ``bad_coordinate``  latitude outside [-90, 90] or longitude outside [-180, 180];
6. ``key_too_long``    route or vehicle text longer than ten characters.

Every rule is a column expression, so one projection classifies a message
and a batch or a stream of messages is cleaned in a single pass with no
shuffle.  Nothing is trimmed, case-folded or deduplicated: repeated and
re-sent reports are kept, each judged on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geodesy import valid_point
from fleetlens.functions.parsing import finite, report_time, strict_double, utc_date
from fleetlens.functions.payload import with_decoded
from fleetlens.schemas import POSITION_COLUMNS, REPORT_FIELDS

JOURNEY_TOPIC = "/hfp/v2/journey/ongoing/vp"
KEY_WIDTH = 10

REASONS = ["malformed_json", "missing_field", "bad_timestamp", "bad_number",
           "bad_coordinate", "key_too_long"]


def filter_journey_topic(messages: DataFrame, prefix: str = JOURNEY_TOPIC) -> DataFrame:
    """Messages on the ongoing-journey vehicle-position topic or below it.

    Matching is exact and case-sensitive on the whole topic level, so
    ``.../vpx`` and other journey states are out.  The prefix test is pushed
    into the Parquet scan as a string-prefix filter.
    """
    topic = F.col("topic")
    return messages.where((topic == prefix) | topic.startswith(prefix + "/"))


def decode_payloads(messages: DataFrame) -> DataFrame:
    """One row per message: id, ``malformed``, ``vp_present`` and the six report texts."""
    return with_decoded(messages.select("id", "payload"), "d").select("id", "d.*")


def _complete() -> Column:
    present = ~F.col("malformed") & F.col("vp_present")
    for name in REPORT_FIELDS:
        present = present & F.col(name).isNotNull()
    return present


def drop_incomplete_reports(decoded: DataFrame) -> DataFrame:
    """Decoded reports that are well formed and have all six texts (empty text counts)."""
    return decoded.where(_complete()).select("id", *REPORT_FIELDS)


def parse_report_time(decoded: DataFrame) -> DataFrame:
    """For each report with a time text: the text and its UTC timestamp, or null if invalid."""
    return (decoded.where(F.col("tst").isNotNull())
            .select("id", "tst", report_time(F.col("tst")).alias("timestamp")))


def _measures() -> dict[str, Column]:
    speed, lat, lon = (strict_double(F.col(c)) for c in ("spd", "lat", "long"))
    numbers_ok = speed.isNotNull() & lat.isNotNull() & lon.isNotNull()
    reason = (F.when(~numbers_ok, F.lit("bad_number"))
              .when(~valid_point(lat, lon), F.lit("bad_coordinate")))
    return {"speed": F.when(numbers_ok, speed), "latitude": F.when(numbers_ok, lat),
            "longitude": F.when(numbers_ok, lon), "reason": reason}


def coerce_measures(decoded: DataFrame) -> DataFrame:
    """Speed and coordinates as finite doubles, with ``bad_number`` or ``bad_coordinate``.

    With a bad number all three values are null; with a bad coordinate the
    values are returned along with the reason.
    """
    present = F.col("spd").isNotNull() & F.col("lat").isNotNull() & F.col("long").isNotNull()
    m = _measures()
    return decoded.where(present).select("id", m["speed"].alias("speed"),
                                         m["latitude"].alias("latitude"),
                                         m["longitude"].alias("longitude"),
                                         m["reason"].alias("reason"))


def _too_long(route: Column, vehicle: Column, width: int = KEY_WIDTH) -> Column:
    # length() counts characters, not bytes.
    return (F.length(route) > width) | (F.length(vehicle) > width)


def enforce_key_width(decoded: DataFrame, width: int = KEY_WIDTH) -> DataFrame:
    """Flag reports whose route or vehicle text is longer than the stored width."""
    return (decoded.where(F.col("desi").isNotNull() & F.col("veh").isNotNull())
            .select("id", F.col("desi").alias("route_number"), F.col("veh").alias("vehicle_number"),
                    _too_long(F.col("desi"), F.col("veh"), width).alias("too_long")))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its cleaned position columns and the first rejection reason.

    Output: the four message columns, the seven position columns (``id``
    included once) and ``reason``, null for an accepted report.  Topic
    filtering is left to the caller.
    """
    decoded = with_decoded(messages, "__d")
    cols = {name: F.col("__d")[name] for name in REPORT_FIELDS}
    malformed, vp_present = F.col("__d")["malformed"], F.col("__d")["vp_present"]
    complete = ~malformed & vp_present
    for name in REPORT_FIELDS:
        complete = complete & cols[name].isNotNull()
    # texts are converted once, in a projection of their own, and the results pass through a generator like the decoded report
    numbers = {"__speed": "spd", "__lat": "lat", "__lon": "long"}
    read = decoded.withColumns({"__ts": report_time(cols["tst"]), **{out: strict_double(cols[c]) for out, c in numbers.items()}})
    ts, speed, lat, lon = (F.col(c) for c in ("__ts", *numbers))
    reason = (F.when(malformed, F.lit("malformed_json"))
              .when(~complete, F.lit("missing_field"))
              .when(ts.isNull(), F.lit("bad_timestamp"))
              .when(speed.isNull() | lat.isNull() | lon.isNull(), F.lit("bad_number"))
              .when(~valid_point(lat, lon), F.lit("bad_coordinate"))
              .when(_too_long(cols["desi"], cols["veh"]), F.lit("key_too_long")))
    judged = F.struct(cols["desi"].alias("route_number"), cols["veh"].alias("vehicle_number"), lat.alias("latitude"),
                      lon.alias("longitude"), speed.alias("speed"), ts.alias("timestamp"), reason.alias("reason"))
    return (read.select("id", "topic", "payload", "received_at", F.explode(F.array(judged)).alias("__judged"))
            .select("id", "topic", "payload", "received_at", "__judged.*"))


def accepted_positions(classified: DataFrame) -> DataFrame:
    """Accepted reports of :func:`classify_messages` in the position-history layout."""
    return classified.where(F.col("reason").isNull()).select(*POSITION_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Refused messages of :func:`classify_messages`: id, payload as landed, reason, arrival."""
    return classified.where(F.col("reason").isNotNull()).select("id", "payload", "reason", "received_at")


def clean_feed(messages: DataFrame) -> DataFrame:
    """Topic filter and classification in one step; see :func:`classify_messages`."""
    return classify_messages(filter_journey_topic(messages))


def may_be_on_routes(messages: DataFrame, routes: Sequence[str]) -> DataFrame:
    """``messages`` without those whose payload cannot name any of the ``routes``, found without decoding it.

    A route of letters and digits stands in the payload as it is, unless it is written with escapes; payloads with a
    backslash therefore stay.  What stays may still be on another route.
    """
    if not all(route.isalnum() for route in routes):
        return messages
    named = F.col("payload").contains("\\")
    for route in routes:
        named = named | F.col("payload").contains(route)
    return messages.where(named)


def history_reason(width: int = KEY_WIDTH) -> Column:
    """The first ingest rule a stored position row breaks, or null."""
    required = ["route_number", "vehicle_number", "latitude", "longitude", "speed", "timestamp"]
    missing = F.lit(False)
    for name in required:
        missing = missing | F.col(name).isNull()
    lat, lon, speed = F.col("latitude"), F.col("longitude"), F.col("speed")
    return (F.when(missing, F.lit("missing_field"))
            .when(~(finite(speed) & finite(lat) & finite(lon)), F.lit("bad_number"))
            .when(~valid_point(lat, lon), F.lit("bad_coordinate"))
            .when(_too_long(F.col("route_number"), F.col("vehicle_number"), width), F.lit("key_too_long")))


def audit_position_history(history: DataFrame) -> DataFrame:
    """Stored rows that today's ingest rules would refuse: id and the first reason."""
    return (history.select("id", history_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def clean_position_history(history: DataFrame) -> DataFrame:
    """Stored rows that pass every ingest rule, all seven columns unchanged."""
    return history.where(history_reason().isNull()).select(*POSITION_COLUMNS)


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected messages per UTC arrival date and reason, for feed-quality monitoring."""
    return (rejected.groupBy(utc_date(F.col("received_at")).alias("received_date"), "reason")
            .agg(F.count(F.lit(1)).alias("messages")))
