"""Versioned history of a value per key (slowly changing dimension, type 2).

A version starts at a key's first row and at every row whose value differs
from the previous row's, in the order of ``order`` columns (the first being
the time).  ``valid_to`` is the next version's start.

Rows are cut into (key, time bucket) partitions, so one key with a large
share of rows is split into many window partitions.  Each bucket's
boundary is fixed with per-bucket summaries (its first and last value, its
first version start), and a key has at most one summary row per bucket.  Rows
are shuffled once; only the summaries, without the order columns, move again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """``keys, value, valid_from, valid_to, is_current``; ``valid_from`` is
    the time (first ``order`` column) of the version's first row.  Rows with
    a NULL time or value must be filtered out first."""
    time = order[0]
    b = F.floor(F.unix_seconds(F.col(time)) / bucket_seconds)
    in_bucket = Window.partitionBy(*keys, "__b").orderBy(*order)
    by_bucket = Window.partitionBy(*keys).orderBy("__b")

    # Each bucket's first row and its changes of value.  A change starts a version; the first row
    # does unless the value was the same before, and the last of them has the bucket's last value.
    rows = df.select(*keys, *order, value).withColumn("__b", b)
    for c in (*keys, "__b"):  # the join below needs them too; said here, both uses of the rows share one shuffle
        rows = rows.filter(F.col(c).isNotNull())
    rows = rows.withColumn("__prev", F.lag(value).over(in_bucket))
    marks = rows.filter(F.col("__prev").isNull() | (F.col("__prev") != F.col(value)))
    marks = marks.withColumn("__next", F.lead(time).over(in_bucket)).withColumn("__first", F.col("__prev").isNull())
    marks = marks.select(*keys, value, time, "__b", "__next", "__first")

    buckets = marks.groupBy(*keys, "__b").agg(
        F.max(F.when(F.col("__first"), F.col(value))).alias("__value"), F.max(F.when(F.col("__first"), F.col(time))).alias("__time"),
        F.max(F.when(F.col("__first"), F.col("__next"))).alias("__change"),
        F.max(F.when(F.col("__next").isNull(), F.col(value))).alias("__last"))
    before = F.lag("__last").over(by_bucket)
    buckets = buckets.withColumn("__new", before.isNull() | (before != F.col("__value")))
    buckets = buckets.withColumn("__start", F.when(F.col("__new"), F.col("__time")).otherwise(F.col("__change")))
    buckets = buckets.filter(F.col("__start").isNotNull()).withColumn("__later", F.lead("__start").over(by_bucket))

    starts = marks.join(buckets.select(*keys, "__b", "__new", "__later"), [*keys, "__b"]).filter(~F.col("__first") | F.col("__new"))
    valid_to = F.coalesce("__next", "__later")
    return starts.select(*keys, value, F.col(time).alias("valid_from"), valid_to.alias("valid_to"),
                         valid_to.isNull().alias("is_current"))
