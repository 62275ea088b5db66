"""Access to the input tables, stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.sources.files import table_stream


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Streaming read of one table; with no rate limit the whole table is one
    micro-batch."""
    return table_stream(spark, folder, name, **options)
