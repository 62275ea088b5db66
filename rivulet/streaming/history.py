"""A versioned history table maintained from a stream.

Each micro-batch adds its rows to the change log of the keys it touches and
re-derives those keys' versions (``operators.history.change_history``), so a
row arriving late, inside an earlier version, splits that version and closes
it with the right ``valid_to``.  Both tables are kept per hash bucket of the
key (``streaming.upsert.merge_buckets``): a batch rewrites only the buckets
it touches, and a replayed batch rewrites the same versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rivulet.operators.history import change_history
from rivulet.streaming.upsert import DEFAULT_BUCKETS, _bucket, merge_buckets, read_current, remove_superseded, spread


def history_batch(batch: DataFrame, batch_id: int, location: str, keys: Sequence[str],
                  order: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one micro-batch into ``<location>/rows`` and ``<location>/history``."""
    spark = batch.sparkSession
    cols = [*keys, *order, value]
    rows_path, hist_path = f"{location}/rows", f"{location}/history"

    def add_rows(prev, fresh):
        new = fresh.select(*cols, "bucket")
        return spread(new if prev is None else prev.unionByName(new), cols, buckets).drop("_slice")

    merge_buckets(batch.select(*cols), batch_id, rows_path, keys, add_rows, buckets)
    touched = [r.bucket for r in batch.select(_bucket(keys, buckets).alias("bucket")).distinct().collect()]
    log = read_current(spark, rows_path)
    if log is None:  # no rows yet
        return
    log = log.filter(_bucket(keys, buckets).isin(touched))  # no join, so that the history's two uses share one shuffle

    def rebuild(prev, fresh):
        hist = change_history(log, keys, order, value)
        return spread(hist.withColumn("bucket", _bucket(keys, buckets)), hist.columns, buckets).drop("_slice")

    merge_buckets(batch.select(*keys), batch_id, hist_path, keys, rebuild, buckets)


def history_writer(df: DataFrame, location: str, keys: Sequence[str], order: Sequence[str], value: str,
                   buckets: int = DEFAULT_BUCKETS):
    written = {"rows": set(), "history": set()}

    def merge(batch: DataFrame, batch_id: int) -> None:
        history_batch(batch, batch_id, location, keys, order, value, buckets)
        for table, batches in written.items():
            batches.add(batch_id)
            remove_superseded(batch.sparkSession, f"{location}/{table}", batch_id, batches)

    return df.writeStream.outputMode("append").foreachBatch(merge)


def read_history(spark: SparkSession, location: str, schema: StructType | None = None) -> DataFrame | None:
    return read_current(spark, f"{location}/history", schema)
