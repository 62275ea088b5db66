"""The tree of shared conversation beginnings.

Conversations that start with the same turns can share the work on them, such as
a model's cached states.  Each distinct beginning is a node; its members are the
conversations that start with it.

In sorted order the members of a node stand side by side, and the length of the
beginning that neighbours share (LCP) never falls below the node's depth between
them.  So each node finds where its members end on either side by a binary search
over a sparse table of LCP minima, independently of all other nodes.  Everything
reported of a node is a sum or minimum over that range of rows.

The sorted conversations are dealt to tasks in blocks.  A node that reaches a
block's border is reported in parts, which are added up afterwards; a block has
at most two such nodes for each turn of its outermost conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.rows import stored

#: Turns sorted and searched together by one task, on average.
BLOCK = 250_000

NODE = pa.schema({
    "key": pa.string(), "parent_key": pa.string(), "block": pa.int32(), "conv_id": pa.int64(), "depth": pa.int64(),
    "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(), "ends": pa.binary()})
NODE_DDL = ("key string, parent_key string, block int, conv_id long, depth long, parent_conv_id long, n_convs long, "
            "n_children long, n_leaves long, saved_tokens long, ends binary")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` per conversation: its turns in order (a NULL turn number
    first, ties in a fixed order) as digests of role and text, each with the text's
    length in characters.  NULL roles and texts count as empty.  Rows without a
    ``conv_id`` belong to no conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))
    step = F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("chars"))
    return turns.filter("conv_id IS NOT NULL").select("conv_id", step.alias("step")).groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list("step")), lambda s: F.struct(s.digest, s.chars)).alias("turns"))


def minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry ``i`` of level ``k`` is the least of ``2**k`` values from ``i`` on."""
    levels = [values]
    while len(levels[-1]) > 2 ** (len(levels) - 1):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def least(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least value from ``left`` to ``right``, both included."""
    level = np.frexp((right - left + 1).astype(float))[1] - 1
    out = np.empty(len(left), np.int64)
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(levels[k][left[at]], levels[k][right[at] - 2**k + 1])
    return out


def extents(shared: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share ``depth`` turns with ``row``.  ``shared`` is
    the sparse table of the turns that each row shares with the row before."""
    left, right, n = row.copy(), row.copy(), len(shared[0])
    for k in reversed(range(len(shared))):
        to = left - 2**k
        ok = to >= 0
        ok[ok] = shared[k][to[ok] + 1] >= depth[ok]
        left[ok] = to[ok]
        ok = right + 2**k < n
        ok[ok] = shared[k][right[ok] + 1] >= depth[ok]
        right[ok] += 2**k
    return left, right


def chain(digests: list[bytes]) -> list[str]:
    """A key for each beginning of a conversation, from none of its turns to all."""
    state = hashlib.sha256()
    keys = [state.hexdigest()]
    for digest in digests:
        state.update(digest)
        keys.append(state.hexdigest())
    return keys


def common(a: list[bytes], b: list[bytes]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def block_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one block of sorted conversations.  ``side`` is -1 for the last
    conversation of the block before, 1 for the first of the block after and 0 for
    the block's own.  Nodes that reach beyond the block have a ``key``."""
    rows = rows.sort_by([("side", "ascending"), ("at", "ascending")])
    side = rows["side"].to_numpy()
    turns = [[t["digest"] for t in conv] for conv in rows["turns"].to_pylist()]
    shared = np.array([common(a, b) for a, b in zip(turns, turns[1:])] or [0], np.int64)
    before, after = side[0] == -1, side[-1] == 1
    own = slice(int(before), len(side) - int(after))
    turns, conv_id = turns[own], rows["conv_id"].to_numpy()[own]
    n = len(turns)
    # lcp[i]: turns shared by rows i-1 and i; -1 where there is no such neighbour.
    lcp = np.full(n + 1, -1, np.int64)
    lcp[int(not before):n + int(after)] = shared[:n - 1 + int(before) + int(after)]

    length = np.array([len(t) for t in turns], np.int64)
    first = np.concatenate([[0], np.cumsum(length)])
    chars = rows["turns"].slice(own.start, n).combine_chunks().flatten().field("chars").to_numpy(zero_copy_only=False)
    sums = np.concatenate([[0], np.cumsum(chars.astype(np.int64))])
    through = np.concatenate([[0], np.cumsum(sums[first[1:]] - sums[first[:-1]])])  # characters of all rows before i
    fresh = sums[first[1:]] - sums[first[:-1] + np.maximum(lcp[:-1], 0)]  # characters of the nodes that begin in a row
    fresh = np.concatenate([[0], np.cumsum(fresh)])
    ending = np.concatenate([[0], np.cumsum(lcp[1:] < length)])
    # Rows where a child of a node of depth lcp[i] begins, ordered by that depth.
    branch = np.flatnonzero((length > lcp[:-1]) & (lcp[:-1] >= 0))
    branches = np.sort(lcp[branch] * (n + 1) + branch)

    # A node is searched from its first row; row 0 also stands for nodes that begin before the block.
    low = lcp[:-1] + 1
    low[0] = 0
    count = length - low + 1
    row = np.repeat(np.arange(n), count)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]
    table, ids = minima(lcp[:-1]), minima(conv_id)
    left, right = extents(table, row, depth)
    members = right - left + 1
    goes_on = (row == 0) & (lcp[0] >= depth)
    reaches_out = goes_on | ((right == n - 1) & (lcp[n] >= depth))
    prefix = sums[first[row] + np.maximum(depth - 1, 0)] - sums[first[row]]
    total = through[right + 1] - through[left] - members * prefix
    nodes = fresh[right + 1] - fresh[left + 1] + np.where(
        goes_on, fresh[left + 1] - fresh[left], sums[first[row + 1]] - sums[first[row]] - prefix)
    children = (np.searchsorted(branches, depth * (n + 1) + right, "right")
                - np.searchsorted(branches, depth * (n + 1) + left, "right")
                + ((length[row] > depth) & (~goes_on | (lcp[0] == depth))))

    up = np.maximum(depth - 1, 0)
    up_left, up_right = extents(table, row, up)
    up_out_left = (up_left == 0) & (lcp[0] >= up)
    up_out = up_out_left | ((up_right == n - 1) & (lcp[n] >= up))
    head, tail = chain(turns[0]), chain(turns[-1])
    key = [(head if r == 0 else tail)[d] if out else None for r, d, out in zip(row.tolist(), depth.tolist(), reaches_out)]
    parent_key = [None if d == 0 or not out else (head if by_left else tail)[d - 1]
                  for d, out, by_left in zip(depth.tolist(), up_out.tolist(), up_out_left.tolist())]

    # Conversations that end at a node are its first members.
    same = (lcp[1:-1] == length[1:]) & (length[1:] == length[:-1])
    run_end = np.append(np.flatnonzero(~same), n - 1)
    run_end = run_end[np.searchsorted(run_end, np.arange(n))]
    ends = [",".join(map(str, conv_id[r:run_end[r] + 1].tolist())).encode() if length[r] == d else b""
            for r, d in zip(row.tolist(), depth.tolist())]
    hashed = [e if out else hashlib.sha256(e).hexdigest().encode() for e, out in zip(ends, reaches_out)]
    return pa.table([
        pa.array(key, pa.string()), pa.array(parent_key, pa.string()), np.full(len(row), rows["block"][0].as_py(), np.int32),
        least(ids, left, right), depth, pa.array(least(ids, up_left, up_right), mask=(depth == 0) | up_out),
        members, children, ending[right + 1] - ending[left], total - nodes, pa.array(hashed, pa.binary())], schema=NODE)


def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes from their parts, which come sorted by key and block.  The list of
    ending conversations is hashed as it passes."""
    node, state, empty = None, None, True

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": state.hexdigest().encode()}], schema=NODE)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                if node is not None:
                    yield done()
                node, state, empty = part, hashlib.sha256(), True
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            if part["ends"]:
                state.update(part["ends"] if empty else b"," + part["ends"])
                empty = False
    if node is not None:
        yield done()


def prefix_tree(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """The nodes of the tree over ``conv_id, turns`` (see ``turn_sequences``).

    Per node: ``conv_id``, its smallest member, and ``depth``, which name it;
    ``parent_conv_id`` (NULL for the root); ``n_convs``, its members;
    ``n_children``; ``n_leaves``, childless nodes in its subtree, itself included;
    ``saved_tokens``, the characters of turns in the subtree that members need
    not repeat; ``ends_sha256`` of the ascending, comma-joined ids of the
    conversations that end there.

    Conversations without turns are members of the root.  Without any
    conversation there is no node.  Each ``conv_id`` must occur once.
    """
    size = conversations.agg(F.sum(F.size("turns") + 1)).first()[0] or 1
    order = ["turns", "conv_id"]
    in_order = (conversations.select("conv_id", "turns").repartitionByRange(-(-size // block), *order).sortWithinPartitions(*order)
                .select("conv_id", "turns", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    rows = stored(in_order, "sorted_conversations").withColumn("side", F.lit(0))
    # One row per block: its outermost conversations, handed to the neighbours.
    borders = rows.groupBy("part").agg(F.min_by(F.struct("conv_id", "turns"), "at").alias("first"),
                                       F.max_by(F.struct("conv_id", "turns"), "at").alias("last"))
    by_part = Window.orderBy("part")
    borders = borders.select(F.lag("part").over(by_part).alias("before"), F.lead("part").over(by_part).alias("after"), "first", "last")

    def ghosts(part: str, conv: str, side: int) -> DataFrame:
        return borders.filter(f"{part} IS NOT NULL").select(
            f"{conv}.conv_id", f"{conv}.turns", F.col(part).alias("part"), F.lit(0).cast("long").alias("at"), F.lit(side).alias("side"))

    rows = rows.unionByName(ghosts("after", "last", -1)).unionByName(ghosts("before", "first", 1))
    nodes = stored(rows.withColumnRenamed("part", "block").groupBy("block").applyInArrow(block_nodes, NODE_DDL), "prefix_nodes")
    parts = nodes.filter("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "block")
    merged = stored(parts.mapInArrow(add_parts, NODE_DDL), "prefix_border_nodes")
    parents = merged.select(F.col("key").alias("above"), F.col("conv_id").alias("above_conv_id"))
    return nodes.filter("key IS NULL").unionByName(merged).join(parents, F.col("parent_key") == F.col("above"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.col("ends").cast("string").alias("ends_sha256"))
