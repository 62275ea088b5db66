"""Sinks.

Each ``*_writer`` turns a streaming DataFrame into a configured
``DataStreamWriter`` (not yet started); the pipeline adds the query name,
checkpoint and trigger.  The encodings the Kafka and index sinks apply are
separate pure functions (``kafka_messages``, ``es_documents``) so they can be
checked on any frame without a broker or a cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.json import json_message
from rivulet.sources.files import merged_options

# Text formats written by the file sink keep timestamps to the microsecond.
FILE_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Sink types accepted in a pipeline spec.
SINK_TYPES = ("file", "kafka", "es", "console")


def reject_duplicate_columns(df: DataFrame, sink: str) -> None:
    """Files, Kafka and the index cannot round-trip two columns of one name."""
    dup = [n for n, k in Counter(df.columns).items() if k > 1]
    if dup:
        raise ValueError(
            f"{sink} sink: duplicate column names {dup}; rename them (e.g. in a select step)"
        )


def file_writer(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "append",
    options: Mapping[str, Any] | None = None,
    partition_by: list[str] | None = None,
) -> DataStreamWriter:
    """Append each micro-batch to ``path`` in a Spark file format.  The file
    sink writes exactly once: its log in ``path/_spark_metadata`` lists the
    committed files, and readers of ``path`` see only those."""
    reject_duplicate_columns(df, "file")
    opts = merged_options(FILE_TIME_OPTIONS if format in ("json", "csv", "xml") else None, options)
    w = df.writeStream.format(format).outputMode(mode).options(**opts).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def kafka_messages(df: DataFrame) -> DataFrame:
    """``value STRING``: each whole row as one JSON object, NULL fields
    omitted, timestamps ISO-8601 UTC with milliseconds, and no key."""
    return df.select(json_message(*df.columns).alias("value"))


def kafka_writer(
    df: DataFrame,
    topic: str,
    options: Mapping[str, Any],
    mode: str = "append",
) -> DataStreamWriter:
    """Publish rows as keyless JSON messages to ``topic`` (at least once)."""
    reject_duplicate_columns(df, "kafka")
    opts = merged_options(options)
    if "kafka.bootstrap.servers" not in opts:
        raise ValueError("kafka sink needs option 'kafka.bootstrap.servers'")
    return (
        kafka_messages(df).writeStream.format("kafka").outputMode(mode)
        .options(**opts).option("topic", topic)
    )


def es_resource(index: str, type_: str | None = None) -> str:
    """Index resource: ``index/type`` for clusters with mapping types, else
    the bare index."""
    return f"{index}/{type_}" if type_ else index


def es_documents(df: DataFrame, index: str, type_: str | None = None) -> DataFrame:
    """``resource, document``: the index resource and each row as the JSON
    document the connector would index (no document id, so every row is a
    separate document)."""
    return df.select(
        F.lit(es_resource(index, type_)).alias("resource"),
        json_message(*df.columns).alias("document"),
    )


def es_writer(
    df: DataFrame,
    index: str,
    type_: str | None = None,
    options: Mapping[str, Any] | None = None,
    mode: str = "append",
) -> DataStreamWriter:
    """Index each row as a document through the Elasticsearch connector
    (needs its jar for this Spark and Scala version)."""
    reject_duplicate_columns(df, "es")
    return (
        df.writeStream.format("org.elasticsearch.spark.sql").outputMode(mode)
        .options(**merged_options(options)).option("path", es_resource(index, type_))
    )


def console_writer(df: DataFrame, mode: str = "append", options: Mapping[str, Any] | None = None) -> DataStreamWriter:
    """Print the first rows of each micro-batch to standard output, as Spark's console
    sink does (options ``numRows`` and ``truncate``).  That sink first collects the
    whole batch on the driver; here all rows are processed, but each task hands on
    no more than are shown."""
    opts = {k.lower(): v for k, v in merged_options(options).items()}
    shown, truncate = int(opts.get("numrows", 20)), opts.get("truncate", "true").lower() == "true"

    def show(batch: DataFrame, batch_id: int) -> None:
        first = batch.withColumn("__row", F.monotonically_increasing_id()).orderBy("__row").limit(shown + 1).drop("__row")
        line = "-" * 43
        print(f"{line}\nBatch: {batch_id}\n{line}", flush=True)
        first.show(shown, truncate)

    return df.writeStream.outputMode(mode).foreachBatch(show)


def sink_writer(df: DataFrame, sink: Mapping[str, Any]) -> DataStreamWriter:
    """Writer for one sink block of a pipeline spec."""
    kind = sink.get("type")
    mode = sink.get("mode", "append")
    options = sink.get("options") or {}
    if kind == "file":
        return file_writer(df, sink["path"], sink.get("format", "parquet"), mode, options,
                           sink.get("partitionBy"))
    if kind == "kafka":
        return kafka_writer(df, sink["topic"], options, mode)
    if kind == "es":
        return es_writer(df, sink["index"], sink.get("type_name") or sink.get("doc_type"), options, mode)
    if kind == "console":
        return console_writer(df, mode, options)
    raise ValueError(f"unknown sink type {kind!r}; expected one of {SINK_TYPES}")
