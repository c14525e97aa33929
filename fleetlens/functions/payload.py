"""Decoding of the JSON position payload.

A payload is a JSON object whose member ``VP`` is an object holding the
report.  Six of its members are used; they are kept as text and converted
later, so that a number sent as ``12.5`` and a string sent as ``"12.5"``
decode alike and nothing is lost to a type mismatch.

Parsing is strict: single-quoted strings and bare NaN or Infinity are not
JSON.  A payload whose ``VP`` member is something other than an object (a
number, say) is still a well-formed JSON object; the first parse flags such
rows as corrupt, and only those rows are parsed a second time with ``VP``
read as raw text to tell them apart from truly broken JSON.  The reader stops
after the first object, so text after it is looked for separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import REPORT_FIELDS, VP_OBJECT

_CORRUPT = "_corrupt_record"

_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

_ENVELOPE = T.StructType([
    T.StructField("VP", VP_OBJECT),
    T.StructField(_CORRUPT, T.StringType()),
])

_RAW_ENVELOPE = T.StructType([
    T.StructField("VP", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])


_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# A number that belongs to one of the report's members.  Quotes within strings are escaped, so it never lies in one.
_REPORT_NUMBER = rf'"({"|".join(REPORT_FIELDS)})"\s*:\s*({_NUMBER})(?=\s*[,}}])'

# The next number after the last one, with everything between them; strings are passed as wholes.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?=\s*[,}}\]])'

# The usual payload: one object with one member VP, and no other braces even within strings.
_TWO_BRACES = r'^\s*\{\s*"VP"\s*:\s*\{[^{}]*+\}\s*\}\s*\z'

# The same with braces within strings.
_ONE_FLAT_OBJECT = rf'^\s*\{{\s*"VP"\s*:\s*\{{(?:[^{{}}"]++|{_STRING})*+\}}\s*\}}\s*\z'


def _is_alone(payload: Column) -> Column:
    """Whether nothing follows the first JSON value of ``payload``.

    In brackets, it must be an array of one element; and if it has brackets of its own, which could
    close that array early, of two with another one behind it.
    """
    def elements(after: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), payload, F.lit(after)))

    alone = (elements("]") == 1) & (~payload.contains("]") | (elements(",0]") == 2))
    # As branches, the later tests run only for payloads that fail the earlier ones.
    return (F.when(payload.rlike(_TWO_BRACES), F.lit(True)).when(payload.rlike(_ONE_FLAT_OBJECT), F.lit(True))
            .otherwise(F.coalesce(alone, F.lit(False))))


def _with_numbers_quoted(payload: Column) -> Column:
    """The payload with the report's numbers as strings; all numbers, if a letter of a name may be written as an escape."""
    return (F.when(payload.contains(r"\u00"), F.regexp_replace(payload, _NEXT_NUMBER, r'$1"$2"'))
            .otherwise(F.regexp_replace(payload, _REPORT_NUMBER, r'"$1":"$2"')))


def decode(payload: Column) -> Column:
    """A struct of ``malformed``, ``vp_present`` and the six report texts.

    ``malformed`` is true for a null or empty payload and for text that is
    not one strict JSON object.  ``vp_present`` is true when the member named
    exactly ``VP`` is an object.  When either test fails, the six texts are
    null.  A JSON string gives its unescaped value; a JSON number gives its
    numeric literal as text.
    """
    # The JSON reader prints numbers anew (60.190530 becomes 60.19053); as strings they stay as written.
    quoted = _with_numbers_quoted(payload)
    parsed = F.from_json(quoted, _ENVELOPE, _STRICT_JSON)
    corrupt = parsed[_CORRUPT].isNotNull()
    # Only rows flagged corrupt are parsed again, to see whether the object
    # itself is fine and merely its VP member is not an object.
    reparsed = F.from_json(F.when(corrupt, quoted), _RAW_ENVELOPE, _STRICT_JSON)
    malformed = (payload.isNull() | parsed.isNull() | ~_is_alone(payload)
                 | (corrupt & F.when(corrupt, reparsed[_CORRUPT].isNotNull() | reparsed.isNull())))
    vp = parsed["VP"]
    vp_present = ~malformed & ~corrupt & vp.isNotNull()
    fields = {name: F.when(vp_present, vp[name]) for name in REPORT_FIELDS}
    return F.struct(malformed.alias("malformed"), vp_present.alias("vp_present"),
                    *[col.alias(name) for name, col in fields.items()])


def with_decoded(messages: DataFrame, name: str = "decoded") -> DataFrame:
    """Add the :func:`decode` struct of each message's payload as column ``name``.

    The struct is produced by a one-element ``explode``.  Catalyst does not
    push filters through a generator, so a later filter on a report field
    reads the decoded column instead of being rewritten into a fresh JSON
    parse for every field it mentions.
    """
    # The struct is built in a projection (which shares the one JSON parse
    # among all fields) and only then passed through the generator.
    staged = messages.withColumn("__decoded", decode(F.col("payload")))
    return staged.withColumn(name, F.explode(F.array(F.col("__decoded")))).drop("__decoded")
