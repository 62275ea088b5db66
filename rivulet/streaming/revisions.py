"""Counts that late rows correct.

Rows are counted by a key, such as their event hour, and by the period in which
they landed.  Each period that brought rows for a key publishes one revision of
the key's count, once the period is over, that is once a later one has begun.

What outlives a micro-batch is one small row per key.  Batch ``n`` reads the state
that the batches before it left and writes state and revisions to folders of its
own, so a repeated batch publishes nothing twice::

    <location>/published/batch_id=<n>    revisions
    <location>/state/batch_id=<n>        totals, and counts of the newest period
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.streaming.upsert import _fs


def _batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches completely written under ``path``."""
    fs, root = _fs(spark, path)
    found = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(int(p.getName()[9:]) for p in found if p.getName().startswith("batch_id=") and fs.exists(p.suffix("/_SUCCESS")))


def revise(counts: DataFrame, batch_id: int, location: str, key: str, landed: str, end: bool = False) -> None:
    """Publish the revisions that the ``counts`` (``key``, ``landed``, ``new_rows``)
    of one micro-batch complete; with ``end`` also those of the newest period.
    The latter are replaced if a further batch ``batch_id`` comes after all."""
    spark = counts.sparkSession
    kind = {f.name: f.dataType.simpleString() for f in counts.schema}
    schema = f"{key} {kind[key]}, total long, revision int, {landed} {kind[landed]}, new_rows long"
    before = [b for b in _batches(spark, f"{location}/state") if b < batch_id]
    state = spark.read.schema(schema).parquet(f"{location}/state/batch_id={before[-1]}") if before else spark.createDataFrame([], schema)
    state = state.withColumnRenamed(key, "_key")
    waiting = state.filter(f"{landed} IS NOT NULL").select(F.col("_key").alias(key), landed, "new_rows")
    counts = counts.select(key, landed, "new_rows").unionByName(waiting).groupBy(key, landed).agg(F.sum("new_rows").alias("new_rows"))
    newest = counts.agg(F.max(landed).alias("_newest"))
    rows = counts.join(F.broadcast(newest)).withColumn("_over", F.lit(end) | (F.col(landed) < F.col("_newest")))  # newest: one row
    rows = rows.join(state.select("_key", "total", "revision"), F.col(key) == F.col("_key"), "full")
    by_key = Window.partitionBy(F.coalesce(key, "_key"))
    in_order = by_key.orderBy(landed)
    rows = rows.select(
        F.coalesce(key, "_key").alias(key), landed, "new_rows", "_over",
        F.coalesce("total", F.lit(0)).alias("_total"), F.coalesce("revision", F.lit(-1)).alias("_revision"),
        F.sum("new_rows").over(in_order).alias("_sum"), F.row_number().over(in_order).alias("_number")).persist()
    try:
        total, revision = F.col("_total") + F.col("_sum"), (F.col("_revision") + F.col("_number")).cast("int")
        rows.filter("_over").select(
            key, landed, revision.alias("revision"), "new_rows", total.alias("total"),
            F.when(revision > 0, total - F.col("new_rows")).alias("previous_total"),
        ).write.mode("overwrite").parquet(f"{location}/published/batch_id={batch_id}")
        if not end:
            over = F.coalesce("_over", F.lit(False))
            rows.groupBy(key).agg(
                (F.max("_total") + F.coalesce(F.sum(F.when(over, F.col("new_rows"))), F.lit(0))).alias("total"),
                (F.max("_revision") + F.count_if(over)).cast("int").alias("revision"),
                F.max(F.when(~over, F.col(landed))).alias(landed), F.max(F.when(~over, F.col("new_rows"))).alias("new_rows"),
            ).write.mode("overwrite").parquet(f"{location}/state/batch_id={batch_id}")
    finally:
        rows.unpersist()


def read_revisions(spark: SparkSession, location: str, schema: StructType | str) -> DataFrame:
    """All published revisions."""
    paths = [f"{location}/published/batch_id={b}" for b in _batches(spark, f"{location}/published")]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def publish_newest(spark: SparkSession, location: str, key: str, landed: str) -> None:
    """Publish the newest period as it stands, when no more of it is awaited now."""
    batches = _batches(spark, f"{location}/state")
    if batches:
        counts = spark.read.parquet(f"{location}/state/batch_id={batches[-1]}").select(key, landed, "new_rows").limit(0)
        revise(counts, batches[-1] + 1, location, key, landed, end=True)
