"""Start, await and read back streaming queries.

All checkpoints and outputs of a job live under the shared folder that the
session names in ``spark.checkpoint.dir`` (the same setting that
``DataFrame.checkpoint`` uses), so executors on every host see them and a
query can resume after a lost executor or a restart.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.sources.files import many_small_files
from rivulet.streaming.metrics import EventLog


def work_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A ``local[...]`` session runs on
    one machine, so when the setting is unset there, a fresh folder under
    the system temporary directory is named as the session's checkpoint
    folder and used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_location(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """Folder for one run of the job ``name``: ``<root>/rivulet/<name>/<run>``.
    Pass the same ``run_id`` to resume a run's checkpoint."""
    return f"{work_root(spark)}/rivulet/{name}/{run_id or uuid.uuid4().hex}"


def apply_trigger(writer: DataStreamWriter, trigger: Mapping[str, Any] | None) -> DataStreamWriter:
    """Apply a spec trigger: ``{"availableNow": true}`` (process what is there,
    then stop), ``{"processingTime": "30 seconds"}``, ``{"once": true}`` or
    ``{"continuous": "1 second"}``.  None means Spark's default trigger."""
    if not trigger:
        return writer
    if trigger.get("availableNow"):
        return writer.trigger(availableNow=True)
    if trigger.get("processingTime"):
        return writer.trigger(processingTime=str(trigger["processingTime"]))
    if trigger.get("once"):
        return writer.trigger(once=True)
    if trigger.get("continuous"):
        return writer.trigger(continuous=str(trigger["continuous"]))
    raise ValueError(f"unknown trigger {dict(trigger)!r}")


def run_query(
    writer: DataStreamWriter,
    name: str,
    checkpoint: str,
    trigger: Mapping[str, Any] | None = None,
    wait: bool = True,
    on_events: Callable[[list[tuple]], None] | None = None,
) -> StreamingQuery:
    """Start a named, checkpointed query.  With ``wait`` it blocks until the
    query stops (an ``availableNow`` run stops by itself) and re-raises a
    failure.  The query's events are recorded while it runs and given to
    ``on_events`` as they come (see ``streaming.metrics.EventLog``)."""
    writer = apply_trigger(writer.queryName(name).option("checkpointLocation", checkpoint), trigger)
    with many_small_files(writer._spark):  # file sources list with their session's settings at each micro-batch
        query = writer.start()
        query.event_log = EventLog(query, on_events)
        if wait:
            try:
                query.awaitTermination()
            except Exception as failure:
                try:
                    query.event_log.finish()  # the end of the run is recorded before the caller hears of it
                except Exception as e:
                    failure.add_note(f"metrics: {e}")
                raise
            query.event_log.finish()
            err = query.exception()
            if err is not None:
                raise RuntimeError(f"streaming query {name!r} failed: {err}")
    return query


def read_output(spark: SparkSession, path: str, format: str = "parquet",
                schema: Any = None, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Batch read of a file sink's folder; only committed files are seen."""
    reader = spark.read.format(format).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    with many_small_files(spark):
        return reader.load(path)


def stream_to_folder(
    df: DataFrame,
    name: str,
    location: str,
    format: str = "parquet",
    options: Mapping[str, Any] | None = None,
    trigger: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``df`` to completion into ``<location>/output`` (append mode,
    checkpoint ``<location>/checkpoint``) and return the folder as a batch
    DataFrame."""
    from rivulet.sinks.writers import file_writer

    out = f"{location}/output"
    run_query(file_writer(df, out, format, "append", options), name,
              f"{location}/checkpoint", trigger or {"availableNow": True})
    return read_output(df.sparkSession, out, format, df.schema if format != "parquet" else None, options)
