"""Jobs over submitted pipeline specs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.jobs.tables import table
from rivulet.plans.dry_run import dry_run
from rivulet.plans.pipeline import build_frame, checkpoint_of, start_pipeline
from rivulet.plans.restart import check_restart, stored_counts
from rivulet.plans.spec import spec_error_column
from rivulet.streaming.runner import run_location


def validate_specs(spec_table: DataFrame) -> DataFrame:
    """Per spec: whether it may run and the first rule it breaks."""
    err = spec_error_column("spec_json")
    return spec_table.select("spec_id", "spec_name", err.alias("error")).select(
        "spec_id", "spec_name", F.col("error").isNull().alias("valid"), "error")


def validate_flow_specs(spark: SparkSession, folder: str) -> DataFrame:
    return validate_specs(table(spark, folder, "flow_specs"))


def spec_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per submitted spec name (NULL its own group): submissions, distinct
    spec texts, first and last submission, and whether the latest one is
    valid."""
    df = validate_specs(table(spark, folder, "flow_specs")).join(
        table(spark, folder, "flow_specs").select("spec_id", "spec_json", "submitted_at"), "spec_id")
    return df.groupBy("spec_name").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("spec_json").alias("versions"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
        F.max_by("valid", F.struct("submitted_at", "spec_id")).alias("latest_valid"),
    )


def dry_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The columns that each submitted spec would write, one row each, or one row
    that isn't ``ok`` for a spec that can't run.  Nothing is started or written."""
    found = []
    for r in table(spark, folder, "flow_specs").select("spec_id", "spec_json").collect():
        try:
            fields = dry_run(spark, r.spec_json or "").fields
        except ValueError:
            found.append((r.spec_id, False, None, None, None))
        else:
            found += [(r.spec_id, True, i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields, 1)]
    return spark.createDataFrame(found, "spec_id long, ok boolean, position int, column_name string, column_type string")


def counts_open_windows(spark: SparkSession, folder: str, run_id: str | None = None, by: Sequence[str] = ("name",),
                        next_by: Sequence[str] | None = None) -> DataFrame:
    """The windows that a stopped count of people per name still holds open.

    The count runs until it has caught up and stops.  What it published is in its
    output folder; what it will publish later is in its checkpoint, which is read
    and returned here.  Before that the spec of the next start, counting by
    ``next_by``, is held against the checkpoint: a ValueError says what doesn't fit.
    """
    loc = run_location(spark, "people_counts_open_windows", run_id)
    schema = "name string, surname string, process_time timestamp"

    def spec(keys: Sequence[str]) -> dict:
        return {
            "name": "open_counts", "checkpoint": f"{loc}/checkpoints",
            "source": {"type": "file", "format": "parquet", "path": f"{folder}/people_feed.parquet*", "schema": schema},
            "steps": [{"op": "watermark", "column": "process_time", "duration": "10 minutes"},
                      {"op": "count", "time": "process_time", "window": "2 minutes", "slide": "1 minute", "by": list(keys)}],
            "sink": {"type": "file", "format": "parquet", "path": f"{loc}/published"},
        }

    start_pipeline(spark, spec(by), wait=True, trigger={"availableNow": True})
    counted: list[str] = []
    build_frame(spark, spec(by if next_by is None else next_by), counted)
    check_restart(spark, checkpoint_of(spec(by)), counted)
    return stored_counts(spark, checkpoint_of(spec(by))).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *by, "count")
