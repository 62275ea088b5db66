"""JSON encoding and decoding of rows and payloads.

Encoding follows the Kafka sink of the pipeline: one JSON object per row,
NULL fields omitted, timestamps as ISO-8601 UTC strings with milliseconds.
Decoding tells a JSON object apart from cut-off text, plain words, a bare scalar
or an object followed by more text, in one pass and without leaving the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 in UTC with milliseconds, e.g. 2025-03-03T14:34:04.637Z
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

JSON_WRITE_OPTIONS = {"timestampFormat": ISO_MILLIS_FORMAT, "timeZone": "UTC"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_message(*cols: str | Column) -> Column:
    """One JSON object holding the non-NULL fields of ``cols`` under their
    names (``to_json`` drops NULL fields)."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), JSON_WRITE_OPTIONS)


def iso_millis(c: str | Column) -> Column:
    """A TIMESTAMP as ISO-8601 UTC text with milliseconds."""
    from rivulet.functions.time import utc_as_ntz

    return F.date_format(utc_as_ntz(_col(c)), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


# Strict JSON: no single quotes, no NaN or Infinity.
JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _whole(text: Column, kind: str, end_of: Callable[[Column], Column]) -> Column:
    """``text`` read as one JSON object of the type ``kind``, NULL if it is anything
    else.

    Spark's parser stops after the first value, whatever follows.  So the text
    is read as the first element of an array whose second and last element is
    a checksum of the text; more text in between, or an early end of the array,
    would put something else there.
    """
    check = F.xxhash64(text)
    read = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end of text":'), check.cast("string"), F.lit("}]")),
                       f"array<{kind}>", JSON_READ_OPTIONS)
    # Inside a lambda the text is read once, however often the result is used.
    return F.get(F.transform(F.array(read), lambda r: F.when(
        (F.size(r) == 2) & (end_of(F.get(r, F.lit(1))) == check), F.get(r, F.lit(0)))), F.lit(0))


def json_object(text: str | Column, fields: str = "") -> Column:
    """The ``fields`` (DDL text) of ``text`` as a struct when it is one JSON object
    and nothing else, else NULL.  A field that is absent, JSON null or not of its
    type is NULL; of a repeated name the last value counts.  Fields of type VARIANT
    keep any value that repeats no name itself."""
    kind = f"struct<{fields}{', ' if fields else ''}`end of text`: bigint>"
    return _whole(_col(text), kind, lambda last: last["end of text"])


def json_fields(text: str | Column) -> Column:
    """All fields of a JSON object as MAP<STRING, VARIANT>, one per name, else
    NULL; also NULL if an object inside it repeats a name."""
    read = _whole(_col(text), "map<string, variant>", lambda last: F.try_variant_get(last["end of text"], "$", "bigint"))
    names = F.map_keys(read)
    return F.map_from_entries(F.filter(F.map_entries(read), lambda e, i: F.array_position(names, e["key"]) == i + 1))


def flat_message(text: str | Column, constants: Mapping[str, int | float | str | bool]) -> Column:
    """A JSON object with the fields of ``text``, JSON nulls left out, and typed
    ``constants`` in place of fields of their names.  Text that isn't one JSON
    object becomes the single field ``value``; NULL gives none.

    Where an object inside repeats a name, which VARIANT can't hold, the text is
    kept as written and the constants follow it.
    """
    text = _col(text)
    added = json.dumps(dict(constants))[1:-1]
    kept = F.map_filter(json_fields(text), lambda name, value: ~name.isin(*constants) & value.isNotNull() & ~F.is_variant_null(value))
    body = (F.when(kept.isNotNull(), F.to_json(kept))
            .when(json_object(text).isNotNull(), F.trim(F.translate(text, "\t\r\n", "   ")))
            .otherwise(F.to_json(F.struct(text.alias("value")))))
    body = F.regexp_replace(F.coalesce(body, F.lit("{}")), r"\s*\}\z", "")
    return F.concat(body, F.when(body.endswith("{"), "").otherwise(", "), F.lit(added + "}"))


def parse_json_object(text: str | Column) -> Column:
    """VARIANT of ``text`` when it is one JSON object and nothing else, else NULL.
    VARIANT can't hold objects that repeat a name; ``json_object`` reads them."""
    read = _whole(_col(text), "variant", lambda last: F.try_variant_get(last, "$['end of text']", "bigint"))
    return F.when(F.ltrim(F.translate(_col(text), "\t\r\n", "   ")).startswith("{"), read)


def field(v: Column, path: str, type_: str) -> Column:
    """Typed field of a VARIANT; NULL when absent or not convertible."""
    return F.try_variant_get(v, path, type_)


def integer_field(v: Column, path: str) -> Column:
    """INT field only when the JSON value is an integer number in the
    32-bit range ("41" as a string, 41.5 or 1e2 give NULL)."""
    raw = F.variant_get(v, path, "variant")
    kind = F.schema_of_variant(raw)
    return F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(raw, "$", "int"))


def iso_timestamp(text: Column) -> Column:
    """TIMESTAMP from text holding an ISO-8601 date and time, in UTC if it names no
    zone; NULL if it doesn't."""
    zoned = F.when(text.rlike(r"(?:[A-Za-z]|[+-]\d{1,2}(?::?\d{2})?)\s*$"), text).otherwise(F.concat(F.rtrim(text), F.lit("Z")))
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(zoned))


def timestamp_field(v: Column, path: str) -> Column:
    """TIMESTAMP from a JSON string holding an ISO-8601 date and time; NULL when
    absent, unparsable or a value of another kind."""
    raw = F.variant_get(v, path, "variant")
    text = F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(raw, "$", "string"))
    return iso_timestamp(text)
