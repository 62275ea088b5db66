"""Several outputs from one stream, exactly once.

``split_writer`` routes the rows of each micro-batch to several tables, each
with its own condition and projection (main output and quarantine, on-time
and late rows, ...).  Every table is partitioned by batch id and each batch
is written with dynamic partition overwrite, so a batch replayed after a
failure replaces its own partition instead of adding a second copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Route = tuple[Column, Sequence[str | Column]]


def write_split(batch: DataFrame, batch_id: int, routes: Mapping[str, Route]) -> None:
    """Write each route's rows (``condition``, projected to ``columns``) to
    its path."""
    batch = batch.persist()
    try:
        for path, (cond, cols) in routes.items():
            rows = batch.filter(cond).select(*cols).withColumn("batch_id", F.lit(batch_id).cast("long"))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(path))
    finally:
        batch.unpersist()


def split_writer(df: DataFrame, routes: Mapping[str, Route]):
    return df.writeStream.outputMode("append").foreachBatch(lambda b, i: write_split(b, i, routes))
