"""Late rows of a stream set aside instead of silently dropped.

For each micro-batch the cut-off is the greatest event time of all earlier
micro-batches minus the allowed delay (what a watermark would be).  Rows
before the cut-off go to a side table with their cut-off, the rest to the
main table.  The running maximum is kept as one small row per batch id
(``<location>/seen/batch=<id>``), read back for the next batch, so a batch
replayed after a failure sees the same cut-off and overwrites its own
output partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming.outputs import write_split


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _seen_before(spark: SparkSession, seen: str, batch_id: int):
    fs, root = _fs(spark, seen)
    if not fs.exists(root):
        return None
    ids = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            i = int(name.split("=", 1)[1])
            if i < batch_id:
                ids.append(i)
    if not ids:
        return None
    return spark.read.parquet(f"{seen}/batch={max(ids)}").first()["max_time"]


def late_split_batch(batch: DataFrame, batch_id: int, location: str, time: str, delay_seconds: int,
                     main_columns: Sequence[str], late_columns: Sequence[str]) -> None:
    spark = batch.sparkSession
    seen = f"{location}/seen"
    prev = _seen_before(spark, seen, batch_id)
    cutoff = (F.lit(prev).cast("timestamp") - F.expr(f"INTERVAL {delay_seconds} SECONDS")) if prev is not None \
        else F.lit(None).cast("timestamp")
    rows = batch.withColumn("cutoff", cutoff)
    late = F.coalesce(F.col(time) < F.col("cutoff"), F.lit(False))
    write_split(rows, batch_id, {
        f"{location}/main": (~late, list(main_columns)),
        f"{location}/late": (late, [*late_columns, "cutoff"]),
    })
    batch_max = batch.agg(F.max(time).alias("m")).first()["m"]
    new = max([t for t in (prev, batch_max) if t is not None], default=None)
    (spark.createDataFrame([(new,)], "max_time timestamp").coalesce(1)
     .write.mode("overwrite").parquet(f"{seen}/batch={batch_id}"))


def late_split_writer(df: DataFrame, location: str, time: str, delay_seconds: int,
                      main_columns: Sequence[str], late_columns: Sequence[str]):
    return df.writeStream.outputMode("append").foreachBatch(
        lambda b, i: late_split_batch(b, i, location, time, delay_seconds, main_columns, late_columns))
