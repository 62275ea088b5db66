"""Counts over long sliding windows, from counts per pane.

A day's window that slides by a minute would copy each row into 1,440 windows.
Here rows are first counted per key and pane, as long as one step of the slide.
A pane then only changes a window's count twice: when it enters and when it
leaves.  Adding up the changes gives the stretches of time over which a count
stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import utc_floor


def trailing_counts(rows: DataFrame, time: str, step: int, spans: Mapping[str, tuple[int, int]], keys: Sequence[str],
                    weight: str | None = None) -> DataFrame:
    """Rows per key in spans that trail each whole ``step`` (all in seconds).

    ``spans`` maps a column to its (far, near) ends: at the moment ``m`` it counts
    the rows with ``m - far <= time < m - near``, both multiples of the step.
    The result has ``keys``, ``since``, ``until`` (seconds since the epoch) and the
    counts that hold for every ``m`` from ``since`` to before ``until``.  Stretches
    without rows are left out, as are rows without a time.  A row counts once, or as
    often as its column ``weight`` says.

    A key's changes are sorted in one task: two per pane and span, however many
    rows the key has.
    """
    pane = F.unix_seconds(utc_floor(time, step)).alias("pane")
    panes = rows.filter(F.col(time).isNotNull()).groupBy(*keys, pane).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("n"))
    # A fixed number of tasks: Spark would merge small partitions by their packed size, and the changes take far more.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    panes = panes.repartition(tasks, *keys) if keys else panes.coalesce(1)
    changes = []
    for name, (far, near) in spans.items():
        for after, sign in ((near, 1), (far, -1)):
            deltas = [(F.col("n") * sign if other == name else F.lit(0).cast("long")).alias(other) for other in spans]
            changes.append(F.struct((F.col("pane") + after + step).alias("since"), *deltas))
    changed = panes.select(*keys, F.explode(F.array(*changes)).alias("c")).groupBy(*keys, F.col("c.since").alias("since")).agg(
        *[F.sum(f"c.{name}").alias(name) for name in spans])
    order = Window.partitionBy(*keys).orderBy("since")
    counts = changed.select(*keys, "since", F.lead("since").over(order).alias("until"),
                            *[F.sum(name).over(order).alias(name) for name in spans])
    return counts.filter(F.greatest(*spans, F.lit(0)) > 0)


def sliding_counts(rows: DataFrame, time: str, window: int, slide: int, keys: Sequence[str] = ()) -> DataFrame:
    """The counts of ``steps.window_count`` for a batch, with the window and slide in
    seconds, reading each row into one pane instead of ``window / slide`` windows."""
    step = math.gcd(window, slide)
    counts = trailing_counts(rows, time, step, {"count": (window, 0)}, keys)
    earliest = F.col("since") - window
    first = earliest + F.pmod(-earliest, F.lit(slide))
    last = F.col("until") - window - step
    start = F.explode(F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("long")))).alias("start")
    windows = counts.select(start, *keys, "count")
    return windows.select(F.struct(F.timestamp_seconds("start").alias("start"), F.timestamp_seconds(F.col("start") + window).alias("end"))
                          .alias("window"), *keys, "count")
