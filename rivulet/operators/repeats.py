"""Repeats of a record within a time span, without pairing records.

A record is a repeat when an earlier record (smaller order value) of its group
has a time at most ``span`` away, before or after.  That is the same as: the
smallest order value among the group's records with such a time is below the
record's own, which a range-framed window computes in one pass over rows sorted
by time, with a frame holding only the records of two spans.

To keep a hot group out of a single task, the group is cut into time buckets
and each record whose time lies within ``span`` of an end of its bucket is also
copied into the bucket next to it as a frame-only "ghost".  Every record's frame
then lies inside its own bucket, so the result stays exact while each bucket
is a separate window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mark_repeats(
    df: DataFrame,
    group: Sequence[str | Column],
    time: str,
    order: str,
    span_seconds: int,
    bucket_seconds: int = 3600,
    flag: str = "is_repeat",
) -> DataFrame:
    """``df`` with a boolean ``flag`` column.  Rows with a NULL time are never
    repeats.  NULL group values are equal to each other (window partitions
    group NULLs together)."""
    if bucket_seconds < span_seconds:
        raise ValueError("bucket must be at least as long as the span")
    span_us = span_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    t = F.unix_micros(F.col(time))
    bucket = F.floor(t / bucket_us)
    before = F.when(t - bucket * bucket_us <= span_us, -1)
    after = F.when((bucket + 1) * bucket_us - t <= span_us, 1)
    steps = F.array_compact(F.array(F.lit(0), before, after))
    # Rows without a time need no frame; a hash deals them out.
    anywhere = F.pmod(F.xxhash64(F.col(order)), F.lit(1024))
    rows = df.select("*", t.alias("__t"), F.explode(steps).alias("__step")).withColumn(
        "__b", F.coalesce(bucket + F.col("__step"), anywhere))
    w = Window.partitionBy(*group, "__b").orderBy("__t").rangeBetween(-span_us, span_us)
    repeat = F.when(F.col("__t").isNull(), False).otherwise(F.min(order).over(w) < F.col(order))
    return rows.withColumn(flag, repeat).filter(F.col("__step") == 0).drop("__t", "__b", "__step")
