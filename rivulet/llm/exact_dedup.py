"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of the
normalized text, one row per text ever accepted.  A batch is reduced to one
candidate per digest, the candidates that the index lacks are found by a
sort-merge anti-join and appended, and every document then reads its fate from
the index.  Only digests are shuffled, never texts.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.rows import BLANKS, documents, keep_rows, row_key, stored
from rivulet.streaming.runner import run_location


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text without white space; NULL is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{BLANKS}]+", ""), 256)


class DigestIndex:
    """The table of accepted digests at ``path``, a folder that all executors
    reach.  An index that exists there is opened with its own bucket count;
    otherwise one is created with ``buckets`` (by default the session's
    shuffle partitions)."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path, self.name = spark, path, f"digest_index_{uuid.uuid4().hex}"
        try:
            self.buckets = spark.read.json(f"{path}/layout").first()["buckets"]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.json(f"{path}/layout")
        spark.sql(f"CREATE TABLE {self.name} (digest STRING, keep_id BIGINT, batch STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}/digests'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, candidates: DataFrame) -> None:
        """Appends the candidates whose digest the index lacks."""
        new = candidates.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        new = new.select("digest", "keep_id", "batch").repartition(self.buckets, "digest")
        new.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Decides for every row of ``docs`` whether it stays: ``doc_id, keep_id,
    group_size, kept, text_sha256, row_key``.

    Texts are equal when they match after deleting white space.  Of equal texts
    in the batch, the one with the most characters stays, then the one with the
    smallest id (NULL ids last); of rows that are equal throughout, one stays.
    A text that an earlier batch brought is dropped in favour of that batch's
    document.  ``group_size`` counts the batch's rows with the text.  Give
    ``batch`` a stable name to make a repeated run accept the same documents
    again.  An empty table gives an empty result.
    """
    batch = batch or uuid.uuid4().hex
    digests = stored(docs.select(
        "doc_id", text_digest(F.col("text")).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("length"),
        row_key().alias("row_key"), F.monotonically_increasing_id().alias("row")), "text_digests")
    best = F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = digests.groupBy("digest").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        "digest", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("row"), F.lit(batch).alias("batch"),
        "group_size")
    index.add(groups)
    accepted = index.rows().select("digest", "keep_id", (F.col("batch") == batch).alias("new"))
    fate = groups.select("digest", "group_size", F.col("row").alias("best_row")).join(accepted, "digest")
    return digests.join(fate, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("new") & (F.col("row") == F.col("best_row"))).alias("kept"),
        F.col("digest").alias("text_sha256"), "row_key")


def without_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that ``deduplicate`` keeps, with all columns."""
    return keep_rows(docs, deduplicate(docs, index, batch).filter("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the documents table, found with a new index."""
    index = DigestIndex(spark, run_location(spark, "digest_index"))
    return deduplicate(documents(spark, folder), index).drop("row_key")
