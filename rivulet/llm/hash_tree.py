"""Sharding by weighted hash draws down a tree of regions, racks and shards.

At each level a document draws a hash for every child and follows the child
whose draw, scaled by the child's weight, is smallest.  The choice depends only
on the document's id and the children's names and weights, so a change of one
weight moves documents only into or out of that child, and everything below the
other children stays where it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.rows import documents, with_position


@dataclass(frozen=True)
class Node:
    """A region, a rack or (with ``shard``) a shard.  A node weighs as much as
    its children, a shard as much as ``own_weight``."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def _shards(first: int, count: int) -> tuple[Node, ...]:
    return tuple(Node(f"shard{n}", shard=n) for n in range(first, first + count))


def even_tree(regions: int, racks: int, shards: int) -> Node:
    """A root over ``regions`` regions of ``racks`` racks of ``shards`` equal shards."""
    return Node("root", tuple(
        Node(f"region{r}", tuple(Node(f"region{r}/rack{k}", _shards((r * racks + k) * shards, shards)) for k in range(racks)))
        for r in range(regions)))


def grown(tree: Node, shard: int) -> Node:
    """``tree`` with one more shard in a region of its own.  No other subtree's
    weight changes, so documents move only into the new shard."""
    region = f"region-of-shard{shard}"
    return Node(tree.name, tree.children + (Node(region, (Node(f"{region}/rack0", _shards(shard, 1)),)),))


def shard_of(doc_id: Column, tree: Node) -> Column:
    """The shard that ``doc_id`` (NULL is a value like others) falls into."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(doc_id, tree.children[0])

    def draw(node: Node) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(node.name), doc_id), 11).cast("double") + 0.5) / float(1 << 53)
        return -F.ln(uniform) / node.weight

    first = F.least(*[draw(c) for c in tree.children])
    chosen = F.when(F.lit(False), F.lit(None).cast("int"))
    for child in tree.children[:-1]:
        chosen = chosen.when(draw(child) == first, shard_of(doc_id, child))
    return chosen.otherwise(shard_of(doc_id, tree.children[-1]))


def place(docs: DataFrame, tree: Node, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``columns`` of ``docs`` with ``shard`` and ``slot``, the document's place
    in its shard, counted from 0 without gaps.

    Rows with equal ids share a shard and take slots of their own, all rows
    without id likewise.  An empty table gives an empty result.
    """
    placed = docs.select(*columns, shard_of(F.col("doc_id"), tree).alias("shard"))
    return with_position(placed, "shard", ["doc_id"], "slot")


def write_shards(docs: DataFrame, tree: Node, path: str) -> None:
    """Writes ``docs`` to ``path`` as Parquet, one folder per shard, each from
    as many tasks as its rows call for."""
    (docs.withColumn("shard", shard_of(F.col("doc_id"), tree)).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table dealt to 16 shards, and where each document would go
    with one shard more."""
    tree = even_tree(regions=2, racks=2, shards=4)
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return place(docs, tree, docs.columns).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), grown(tree, 16)).alias("grown_shard"))
