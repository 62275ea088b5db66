"""Near-duplicate detection on SimHash fingerprints with covering hash tables.

A document's fingerprint holds the majority of each bit over the XXH64 hashes
of its word shingles.  To find every pair of fingerprints within ``r`` differing
bits, each of the 64 bit positions is given a non-zero vector of ``r + 1`` bits,
and each of the ``2^(r+1) - 1`` tables keys a fingerprint by the positions whose
vector has odd overlap with the table's own.  For any ``r`` positions some table
ignores them all, so every pair within the radius shares a key there: no pair is
missed by chance.

Fingerprints that share a key are then linked without comparing pairs.  Each
one names the values within half the radius of it, changing only bits that the
table ignores; two fingerprints are within the radius exactly when they name a
common value, and all that name it are linked to the smallest of them.  Work is
linear in a bucket's size, so a bucket may hold any number of near copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.rows import documents, keep_rows, row_key, stored
from rivulet.operators.components import component_labels

BITS = 64
SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """The text's fingerprint over shingles of ``words`` words, repeats
    included; a shorter text is one shingle, a text without words gives 0."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    size = min(words, len(parts))
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(parts) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), 8192):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + 8192], ends[i:i + 8192])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, row_key, fingerprint`` (a signed long holding the 64 bits)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", row_key().alias("row_key"), of("text").alias("fingerprint"))


def covering_masks(distance: int) -> list[int]:
    """The bits that each table compares; for any ``distance`` positions, one
    mask at least has none of them."""
    vectors = 2 ** (distance + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((1 + i % vectors) & table).bit_count() % 2)
            for table in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """``src, dst``: links whose connected components are those of all pairs of
    distinct ``fingerprint`` values at most ``distance`` bits apart."""
    masks = covering_masks(distance)
    near, reach = distance // 2, (distance + 1) // 2
    flips = [[(_signed(sum(1 << b for b in bits)), len(bits)) for k in range(reach + 1)
              for bits in combinations([b for b in range(BITS) if not mask >> b & 1], k)] for mask in masks]
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key"))
                       for t, m in enumerate(masks)])
    keyed = prints.select("fingerprint", F.explode(tables).alias("at"))
    shared = keyed.groupBy("at").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    met = keyed.join(shared.filter("a <> b").select("at"), "at", "left_semi")
    changes = F.array(*[F.array(*[F.struct(F.lit(v).alias("bits"), F.lit(n).alias("n")) for v, n in table])
                        for table in flips])
    named = met.select("fingerprint", "at.table", F.explode(F.get(changes, F.col("at.table"))).alias("flip")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseXOR(F.col("flip.bits")).alias("value"), F.col("flip.n").alias("n"))
    centre = named.groupBy("table", "value").agg(
        F.min(F.when(F.col("n") <= near, F.col("fingerprint"))).alias("centre"), F.count(F.lit(1)).alias("size"))
    return (named.join(centre.filter("size > 1 AND centre IS NOT NULL"), ["table", "value"])
            .filter("fingerprint <> centre")
            .select(F.col("fingerprint").alias("src"), F.col("centre").alias("dst")).distinct())


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id, first, row_key`` per row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest id reachable over links (NULL if no
    reachable row has an id).  ``first`` marks the row to keep of each
    component: the one with that id; of rows with equal id and text all are
    marked.  Texts without words have fingerprint 0 and are linked like others.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("least"))
    links = linked_fingerprints(distinct.select("fingerprint"), distance)
    labels = component_labels(links).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("cluster", "fingerprint").alias("cluster"))
    least = grouped.groupBy("cluster").agg(F.min("least").alias("component"))
    members = stored(grouped.join(least, "cluster").select("fingerprint", "component"), "fingerprint_components")
    return prints.join(members, "fingerprint").select(
        "doc_id", "fingerprint", F.col("component.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("component.row_key")).alias("first"), "row_key")


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` per group of near duplicates, with all columns."""
    return keep_rows(docs, near_duplicates(docs, words, distance).filter("first"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table, with fingerprints in hex."""
    found = near_duplicates(documents(spark, folder), words=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
