"""As-of lookup: attach to each row the latest version of a keyed record
valid at the row's time.

The lookup side is turned into validity intervals ``[from, next_from)`` per
key (a window over the lookup only), so the lookup becomes an equi-join on
the key plus a range filter that matches at most one version.  The large
side is never sorted or grouped, and Spark broadcasts the interval table
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``,
falling back to a shuffle join (with adaptive skew splitting) beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(lookup: DataFrame, key: str, valid_from: str) -> DataFrame:
    """Distinct versions of ``lookup`` with ``__valid_to``, the next
    version's start for the same key (NULL for the current one)."""
    versions = lookup.dropDuplicates([key, valid_from])
    w = Window.partitionBy(key).orderBy(valid_from)
    return versions.withColumn("__valid_to", F.lead(valid_from).over(w))


def asof_left_join(
    df: DataFrame,
    df_key: str,
    df_time: str,
    lookup: DataFrame,
    key: str,
    valid_from: str,
) -> DataFrame:
    """Every row of ``df`` with the columns of the ``lookup`` version whose
    ``valid_from <= df_time`` is latest for an equal key; lookup columns are
    NULL when no version qualifies (including NULL key or time).  Lookup
    rows equal in (key, valid_from) are one version."""
    iv = validity_intervals(lookup, key, valid_from)
    cond = (
        (df[df_key] == iv[key])
        & (iv[valid_from] <= df[df_time])
        & (iv["__valid_to"].isNull() | (df[df_time] < iv["__valid_to"]))
    )
    return df.join(iv, cond, "left").drop("__valid_to")
