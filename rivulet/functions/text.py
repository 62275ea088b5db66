"""Text parsing helpers.

These mirror how the declared CSV schema types a field, but stricter and
explicit: an integer is an optional minus sign followed only by ASCII digits,
within the 32-bit range.  Anything else is NULL, never an error, so a bad
field never drops or fails a row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An integer field: optional minus sign, then ASCII digits, nothing else.
INTEGER_TEXT = r"\A-?[0-9]+\z"

# Ages outside this closed range are treated as unusable.
AGE_MIN = 0
AGE_MAX = 150


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column) -> Column:
    """INT from text that is only an optional '-' and digits; NULL otherwise
    (blanks, decimals, words, NULL or values beyond the 32-bit range)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def valid_age(c: str | Column) -> Column:
    """strict_int limited to plausible ages (0 to 150), else NULL."""
    n = strict_int(c)
    return F.when(n.between(AGE_MIN, AGE_MAX), n)


def utf8_text(c: str | Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD.
    NULL stays NULL and empty bytes give the empty string."""
    return F.make_valid_utf8(_col(c).cast("string"))


def _normalize_key(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@F.pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_normalize_key, na_action="ignore")


def name_key(c: str | Column) -> Column:
    """Matching key of a name: Unicode NFC form, surrounding white space
    removed, lower-cased by the Unicode default case mapping.  Empty keys
    become NULL so they never match.

    Spark has no Unicode normalization function, so this one step runs as an
    Arrow-batched pandas UDF; everything around it stays in the JVM.
    """
    k = _name_key_udf(_col(c))
    return F.when(k != "", k)


def with_name_key(df: DataFrame, column: str, alias: str = "name_key") -> DataFrame:
    """``df`` with the name key of ``column`` added as ``alias``.

    The key is computed once per distinct name (names repeat heavily, so
    that is a small frame) and joined back; Spark broadcasts the mapping
    when its measured size allows, and otherwise runs a shuffle join with
    adaptive skew splitting."""
    names = df.select(F.col(column).alias("__name")).filter(F.col("__name").isNotNull()).distinct()
    keys = names.select("__name", name_key("__name").alias(alias))
    return df.join(keys, df[column] == keys["__name"], "left").drop("__name")
