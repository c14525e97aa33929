"""Strict text-to-value parsing as native Spark expressions.

Reports arrive as text.  These expressions decide exactly which texts are
numbers, timestamps or counts; everything else becomes null so that the
caller can attach a reason.  All of it is regular expressions and casts, so
it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a fraction alone), optional exponent.  No spaces, units, words, NaN or
# Infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Longest leading decimal number, for arguments such as '30s' or ' 45'.
DECIMAL_PREFIX_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"

# Leading integer, for counts such as '7x' or '4.7'.
INTEGER_PREFIX_PATTERN = r"^\s*([+-]?[0-9]+)"

# Epoch milliseconds: one to thirteen ASCII digits.
EPOCH_MILLIS_PATTERN = r"^[0-9]{1,13}\z"

# ISO-8601 date and time: yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional
# fraction of 1 to 9 digits, optional 'Z' or +-HH:mm offset (none means UTC).
ISO_TIME_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
                    r"(\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})?\z")

_INF = float("inf")


def finite(value: Column) -> Column:
    """True when a double is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(value) & (value != _INF) & (value != -_INF)


def strict_double(text: Column) -> Column:
    """The value of a plain decimal text, or null when the text is not one or overflows."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(finite(value), value)


def decimal_prefix(text: Column) -> Column:
    """The longest leading decimal number after white space, as a double (may be infinite)."""
    prefix = F.regexp_extract(text, DECIMAL_PREFIX_PATTERN, 1)
    return F.when(prefix != "", prefix.try_cast("double"))


def integer_prefix(text: Column) -> Column:
    """The leading integer after white space, as a long; null when there are no digits.

    Values beyond the long range saturate at its bounds.
    """
    prefix = F.regexp_extract(text, INTEGER_PREFIX_PATTERN, 1)
    as_long = prefix.try_cast("long")
    saturated = F.when(prefix.startswith("-"), F.lit(-(2 ** 63))).otherwise(F.lit(2 ** 63 - 1))
    return F.when(prefix != "", F.coalesce(as_long, saturated))


def beyond_long(text: Column) -> Column:
    """True when the leading integer of ``text`` does not fit a long."""
    prefix = F.regexp_extract(text, INTEGER_PREFIX_PATTERN, 1)
    return (prefix != "") & prefix.try_cast("long").isNull()


def report_time(text: Column) -> Column:
    """Parse report time text to a UTC timestamp truncated to milliseconds.

    Accepts epoch milliseconds (1 to 13 digits) or ISO-8601 date and time
    (see ``ISO_TIME_PATTERN``).  Anything else, including valid-looking text
    with out-of-range fields such as month 13, gives null.  Sub-millisecond
    digits are cut, never rounded; offsets are whole minutes, so cutting
    before the zone shift gives the same instant as cutting after it.  The
    result does not depend on the session time zone.
    """
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    iso = F.timestamp_millis(F.unix_millis(F.concat(text, F.when(zoned, F.lit("")).otherwise(F.lit("Z"))).try_cast("timestamp")))
    millis = F.timestamp_millis(text.try_cast("long"))
    return (F.when(text.rlike(EPOCH_MILLIS_PATTERN), millis)
            .when(text.rlike(ISO_TIME_PATTERN), iso))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def millis_between(later: Column, earlier: Column) -> Column:
    """Milliseconds from ``earlier`` to ``later``, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)
