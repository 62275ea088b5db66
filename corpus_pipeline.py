"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of the input tables, and returns a DataFrame; ``run`` writes it as Parquet
and gives it to the next stage.  All stages but the last return documents with
all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.exact_dedup import DigestIndex, without_copies
from rivulet.llm.packing import pack
from rivulet.llm.quality_rules import passing
from rivulet.llm.rows import documents, stored
from rivulet.llm.simhash import without_near_duplicates
from rivulet.llm.source_mix import mixed
from rivulet.llm.tokens import tokenizer_file
from rivulet.streaming.runner import run_location


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no rule rejects."""
    return passing(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, compared without white space."""
    return without_copies(docs, DigestIndex(spark, run_location(spark, "digest_index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return without_near_duplicates(docs, words=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
