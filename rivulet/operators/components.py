"""Connected components of an undirected graph given as an edge table.

Every round rewires the edges towards smaller nodes: first each node links
its larger neighbours to the smallest node it sees, then its smaller ones.
Paths shorten geometrically, so the number of rounds grows with the logarithm
of the longest chain, not with its length.  A round is two aggregations and
two joins, never a list of one node's neighbours, so a node with many edges
is split like any other skewed join key.  The edges are checkpointed every
round (to ``spark.checkpoint.dir``), which keeps the plan short and leaves a
lost executor at most one round to repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, cluster``: each node that an edge joins to another node, with
    the smallest node of its component.  Edges with a NULL end are ignored."""
    a, b = F.col(src), F.col(dst)
    links = (edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        links = _link_smaller(_link_larger(links)).checkpoint()
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("cluster")).union(
        roots.select("node", F.col("node").alias("cluster")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, cluster, size``: each node on an edge, the smallest node of
    its component and the component's node count.  A node whose only edges
    lead to itself is its own component."""
    edges = edges.select(src, dst).checkpoint()
    nodes = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
    labels = nodes.join(component_labels(edges, src, dst), "node", "left").select(
        "node", F.coalesce("cluster", "node").alias("cluster"))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("node", "cluster", "size")
