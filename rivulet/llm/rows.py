"""Helpers shared by the corpus operators: tables, stored intermediate
results, row identity and positions within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.streaming.runner import run_location

#: The characters that separate words, for use inside a regex class.
BLANKS = r"\x20\x09-\x0D"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder of ``spark.checkpoint.dir``
    and read back, so later steps neither repeat its work nor depend on the
    executors that did it."""
    path = f"{run_location(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Identifies a document by id and text; NULL ids and texts are values of
    their own, and rows equal in both share a key."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text"))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct ``row_key`` in ``kept``."""
    columns = [F.col(f"doc.{_quoted(c)}").alias(c) for c in docs.columns]
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    return keyed.join(kept.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(columns)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_position(df: DataFrame, group: str, order: list[str], name: str, blocks: int = 1024) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... without gaps within each ``group``.

    A group is cut into ``blocks`` by a hash of the ``order`` columns; rows
    are numbered within their block and start after the blocks before it, so
    a group of any size is numbered by many tasks.  ``df`` is read twice and
    must give the same rows both times.  Rows equal in ``order`` may swap.
    """
    cut = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(group).alias("_group"), F.col("_block").alias("_b"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)) - 1
    return (cut.withColumn("_rank", rank)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_b")))
            .withColumn(name, (F.col("_start") + F.col("_rank")).cast("long"))
            .drop("_block", "_rank", "_group", "_b", "_start"))
