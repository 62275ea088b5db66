"""Jobs over the shared ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import ntz_as_utc, utc_as_ntz
from rivulet.jobs.tables import stream
from rivulet.operators.joins import interval_join
from rivulet.operators.steps import watermark, window_count
from rivulet.streaming.runner import run_location, stream_to_folder


def events_window_counts(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Events per type in 2-minute windows sliding by 1 minute, emitted in
    append mode behind a 10-minute watermark on ``ts`` (read as UTC).

    The table is streamed into a checkpointed Parquet folder and read back
    with the window flattened to ``window_start``/``window_end``.  Windows
    still open when the input ends (``end > max(ts) - 10 min``) are not
    emitted, as in any append-mode run.
    """
    name = "events_window_counts"
    src = stream(spark, folder, "events").select(ntz_as_utc("ts").alias("ts"), "event_type")
    counts = window_count(watermark(src, "ts", "10 minutes"), "ts", "2 minutes", "1 minute", ["event_type"])
    out = stream_to_folder(counts, name, run_location(spark, name, run_id))
    return out.select(
        utc_as_ntz("window.start").alias("window_start"),
        utc_as_ntz("window.end").alias("window_end"),
        "event_type",
        "count",
    )


def click_purchase_pairs(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Each click paired with the same user's purchases from 0 to 1 hour
    later, as a stream-stream interval join.

    Both sides carry a watermark and the range condition bounds the state, so
    a long-running stream evicts clicks older than an hour behind the
    purchases' event time.  The watermark delay (1 day) is wider than any
    disorder in the input, so no pair is lost to lateness.
    """
    name = "click_purchase_pairs"
    ev = stream(spark, folder, "events").select("event_id", "user_id", "event_type", "ts", ntz_as_utc("ts").alias("t"))
    clicks = ev.filter(F.col("event_type") == "click").select(
        F.col("user_id").alias("c_user"), F.col("event_id").alias("click_id"),
        F.col("ts").alias("click_ts"), F.col("t").alias("click_t"))
    buys = ev.filter(F.col("event_type") == "purchase").select(
        F.col("user_id").alias("p_user"), F.col("event_id").alias("purchase_id"),
        F.col("ts").alias("purchase_ts"), F.col("t").alias("purchase_t"))
    pairs = interval_join(
        watermark(clicks, "click_t", "1 day"), watermark(buys, "purchase_t", "1 day"),
        [("c_user", "p_user")], "click_t", "purchase_t", 0, 3600,
    )
    out = stream_to_folder(
        pairs.select(F.col("c_user").alias("user_id"), "click_id", "click_ts", "purchase_id", "purchase_ts"),
        name, run_location(spark, name, run_id))
    return out
