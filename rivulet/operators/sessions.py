"""Activity sessions that stay exact when one key holds a large share of rows.

Spark's ``session_window`` merges a key's events in one task.  Here the key's
events are first split into fixed time buckets and sessionized per (key,
bucket) in parallel; the per-bucket sessions are then merged across bucket
borders with a second ``session_window`` whose gap is each partial session's
own length.  A key has at most ``span / gap + 1`` sessions, so the second
pass is small whatever the key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    gap_seconds: int,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """One row per session: ``keys``, ``session_start`` (first time),
    ``session_end`` (last time plus the gap) and ``rows``.  Two consecutive
    times of a key share a session when the later is less than the gap after
    the earlier.  Rows with a NULL time are ignored."""
    # Spark joins windows that touch; a gap one microsecond short keeps them apart.
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    rows = df.filter(F.col(time).isNotNull())
    bucket = F.floor(F.unix_seconds(F.col(time)) / bucket_seconds)
    partial = (
        rows.groupBy(*keys, bucket.alias("__bucket"), F.session_window(time, gap).alias("s"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(*keys, F.col("s.start").alias("p_start"), F.col("s.end").alias("p_end"), "rows")
    )
    span = F.concat(
        (F.unix_micros("p_end") - F.unix_micros("p_start")).cast("string"), F.lit(" microseconds")
    )
    merged = partial.groupBy(*keys, F.session_window("p_start", span).alias("s")).agg(
        F.sum("rows").alias("rows")
    )
    return merged.select(
        *keys,
        F.col("s.start").alias("session_start"),
        F.timestamp_micros(F.unix_micros("s.end") + 1).alias("session_end"),
        "rows",
    )
