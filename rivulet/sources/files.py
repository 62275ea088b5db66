"""File stream source.

Watches a directory (or glob) and emits the rows of each new file.  The schema
is declared, as a DDL string or a StructType, and applied to any format; Spark
parses it, so every Spark type is accepted and a malformed schema raises.
Options are passed to the reader as opaque strings (dots allowed, e.g.
``es.nodes`` or ``kafka.*``); when an option appears twice the later wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def merged_options(*blocks: Mapping[str, Any] | Iterable[tuple[str, Any]] | None) -> dict[str, str]:
    """Merge option blocks in order, later settings winning, values as strings."""
    out: dict[str, str] = {}
    for block in blocks:
        if not block:
            continue
        items = block.items() if isinstance(block, Mapping) else block
        for k, v in items:
            out[str(k)] = _option_text(v)
    return out


def _option_text(v: Any) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def parse_schema(schema: str | StructType) -> StructType:
    """Declared schema as a StructType; raises on text Spark cannot parse."""
    if isinstance(schema, StructType):
        return schema
    if not isinstance(schema, str) or not schema.strip():
        raise ValueError(f"declared schema must be DDL text or a StructType, got {schema!r}")
    return StructType.fromDDL(schema)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Settings for folders of many small files, within this block.

    Files are listed in four tasks per core at most: Spark would start up to 10,000,
    nearly one per file, for every micro-batch and every read.  A file counts as
    64 KB more than it holds when files are dealt to reading tasks, not as 4 MB
    more, which would leave a task a handful of files, and one output file for them.
    """
    listing, opening = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "spark.sql.files.openCostInBytes"
    before = {key: spark.conf.get(key) for key in (listing, opening)}
    spark.conf.set(listing, str(min(int(before[listing]), 4 * spark.sparkContext.defaultParallelism)))
    spark.conf.set(opening, "64k")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def file_stream(
    spark: SparkSession,
    path: str,
    format: str,
    schema: str | StructType | None = None,
    options: Mapping[str, Any] | Iterable[tuple[str, Any]] | None = None,
) -> DataFrame:
    """Streaming DataFrame over the files landing in ``path``.

    Without a schema, Spark's streaming schema inference must be enabled
    (``spark.sql.streaming.schemaInference``) or the format must fix its own
    schema (``text``); otherwise Spark refuses the stream.
    """
    reader = spark.readStream.format(format).options(**merged_options(options))
    if schema is not None:
        reader = reader.schema(parse_schema(schema))
    with many_small_files(spark):
        return reader.load(path)


def table_stream(spark: SparkSession, folder: str, table: str, **options: Any) -> DataFrame:
    """Stream one Parquet table stored as ``<folder>/<table>.parquet``.

    The table may be one file or a folder of part files; its schema is taken
    from what is there.
    """
    schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
    return file_stream(spark, f"{folder}/{table}.parquet*", "parquet", schema, options)


def read_source(spark: SparkSession, source: Mapping[str, Any]) -> DataFrame:
    """Streaming DataFrame for one source block of a pipeline spec
    (``type`` file or kafka)."""
    kind = source.get("type")
    if kind == "file":
        return file_stream(
            spark,
            source["path"],
            source.get("format", "parquet"),
            source.get("schema"),
            source.get("options"),
        )
    if kind == "kafka":
        from rivulet.sources.kafka import kafka_stream

        return kafka_stream(spark, source.get("options") or {})
    raise ValueError(f"unknown source type {kind!r}; expected file, kafka or join")
