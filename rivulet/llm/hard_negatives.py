"""Hard negatives for contrastive training.

For an anchor and a row of its label (a positive), hard negatives are the rows of
other labels that score almost as high.  Anchors are grouped by direction.  For a
group, all rows are sorted once by an upper bound of their score with any of its
anchors: the row's length times the cosine of its angle to the group's centre less
the group's radius.  Every anchor walks that shared list and stops where the bound
shows that no later row can enter its result, so results are exact.

Rows are read in place by as many tasks as they are stored for, once for the
positives and once for the negatives of each batch of anchors.  A batch is small
enough to be sent to every task, whatever the number of anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.rows import stored, with_position
from rivulet.streaming.runner import run_location

#: Anchors searched for at once, groups of a batch, and rows whose bounds are sorted together.
BATCH, GROUPS, ROWS = 4096, 16, 8192
#: Rows that an anchor looks at before it checks the bound again.
STEP = 512
#: Beyond this, sums of products may not be exact as floating-point numbers.
EXACT = 2.0**53

FOUND = "anchor_id long, query int, id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with whole components ``floor(scale * x)``.  Rows
    without id, label or vector, or with a component that is NULL or not finite,
    are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows, filled up with zeros where their lengths differ."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.asarray(lists.value_lengths().fill_null(0), np.int64)
    width = max(int(sizes.max(initial=0)), width or 0)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros(rows.shape), where=length > 0)


def grouped(directions: np.ndarray, groups: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Groups of similar directions: the group of each row and the groups' centres."""
    centres = directions[np.linspace(0, len(directions) - 1, min(groups, len(directions))).astype(int)]
    for _ in range(rounds):
        group = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros(centres.shape)
        np.add.at(sums, group, directions)
        centres = np.where(np.any(sums, axis=1, keepdims=True), unit(sums), centres)
    return np.argmax(directions @ centres.T, axis=1), centres


class Best:
    """The best ``k`` rows of each query so far, by score and then the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = [np.empty(0, np.int64) for _ in range(queries)]
        self.id = [np.empty(0, np.int64) for _ in range(queries)]

    def least(self, query: int) -> float:
        """A row below this score can't enter."""
        return self.score[query][-1] if len(self.score[query]) == self.k else -np.inf

    def add(self, query: int, score: np.ndarray, ids: np.ndarray) -> None:
        score, ids = np.append(self.score[query], score), np.append(self.id[query], ids)
        order = np.lexsort((ids, -score))[:self.k]
        self.score[query], self.id[query] = score[order], ids[order]


class Queries:
    """A batch of anchors with their queries.  A query takes rows of the anchor's
    own label (``same``) or of others, with scores from ``low`` to ``high``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                 limits: list[list[tuple[float, float]]], same: bool, k: int, groups: int = GROUPS):
        self.ids, self.labels, self.vectors, self.limits, self.same, self.k = ids, labels, vectors, limits, same, k
        self.starts = np.concatenate([[0], np.cumsum([len(x) for x in limits])])
        self.length = np.linalg.norm(vectors, axis=1)
        directions = unit(vectors)
        self.group, self.centres = grouped(directions, groups)
        angle = np.arccos(np.clip(np.sum(directions * self.centres[self.group], axis=1), -1, 1))
        self.radius = np.array([angle[self.group == g].max(initial=0) for g in range(len(self.centres))])

    def walk(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, best: Best) -> None:
        """Let every anchor walk ``rows`` in the order of its group."""
        width = max(rows.shape[1], self.vectors.shape[1])
        rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
        anchors = np.pad(self.vectors, ((0, 0), (0, width - self.vectors.shape[1])))
        centres = np.pad(self.centres, ((0, 0), (0, width - self.centres.shape[1])))
        length = np.linalg.norm(rows, axis=1)
        if length.max(initial=0) * self.length.max(initial=0) < EXACT:
            rows, anchors = rows.astype(float), anchors.astype(float)  # exact, and much faster
        angles = np.arccos(np.clip(unit(rows) @ centres.T, -1, 1))
        for g, radius in enumerate(self.radius):
            bound = length * np.cos(np.clip(angles[:, g] - radius, 0, np.pi)) * (1 + 1e-9) + 1e-6 * length
            order = np.argsort(-bound, kind="stable")
            walking = np.flatnonzero(self.group == g)
            for at in range(0, len(order), STEP):
                reach = bound[order[at]] * self.length
                walking = np.array([a for a in walking if self.open(a, reach[a], best)], np.int64)
                if not len(walking):
                    break
                part = order[at:at + STEP]
                scores = rows[part] @ anchors[walking].T
                for a, score in zip(walking, scores.T):
                    fits = (labels[part] == self.labels[a]) == self.same
                    if self.same:
                        fits &= ids[part] != self.ids[a]
                    for q, (low, high) in enumerate(self.limits[a], self.starts[a]):
                        take = np.flatnonzero(fits & (score >= max(low, best.least(q))) & (score <= high))
                        if len(take):
                            best.add(q, score[take].astype(np.int64), ids[part[take]])

    def open(self, anchor: int, reach: float, best: Best) -> bool:
        """Whether a score up to ``reach`` could still enter a result of ``anchor``."""
        return any(reach >= max(low, best.least(q)) for q, (low, _) in enumerate(self.limits[anchor], self.starts[anchor]))

    def search(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """The best rows among those that a task reads."""
        def best_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(int(self.starts[-1]), self.k)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    self.walk(part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"]), best)
            for a, anchor in enumerate(self.ids.tolist()):
                for q in range(self.starts[a], self.starts[a + 1]):
                    n = len(best.id[q])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([anchor] * n, pa.int64()), pa.array([q - self.starts[a]] * n, pa.int32()),
                         pa.array(best.id[q]), pa.array(best.score[q])], ["anchor_id", "query", "id", "score"])
        return best_of


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each query among the best that each task found."""
    order = Window.partitionBy("anchor_id", "query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, batch: int = BATCH) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` picks among ``rows`` (``vec_id,
    label, vector``, see ``whole_vectors``).

    A score is the inner product with the anchor; higher scores come first, ties by
    smaller ``vec_id``.  For each anchor and each of its best ``positives`` rows of
    the same label, the best ``negatives`` rows of other labels are returned whose
    scores lie between ``low`` and ``high`` percent of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Each ``vec_id`` must occur once and scores must fit into 64 bits.  Vectors of
    different lengths are compared as if filled up with zeros.
    """
    spark = rows.sparkSession
    rows = stored(rows.select("vec_id", "label", "vector"), "whole_vectors")
    anchors = rows.filter(is_anchor).withColumn("all", F.lit(0))
    anchors = stored(with_position(anchors, "all", ["vec_id"], "position").withColumn(
        "batch", F.floor(F.col("position") / batch)), "anchors")
    last = anchors.agg(F.max("batch")).first()[0]
    out = run_location(spark, "hard_negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if last is None:
        return spark.createDataFrame([], schema)
    for number in range(last + 1):
        block = anchors.filter(F.col("batch") == number).orderBy("vec_id").toArrow()
        who = block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"])
        everything = [[(-np.inf, np.inf)]] * len(who[0])
        near = rows.mapInArrow(Queries(*who, everything, True, positives).search(), FOUND)
        near = stored(ranked(near, positives).select("anchor_id", (F.col("rank") - 1).alias("query"), F.col("id").alias("positive_id"),
                                                     F.col("score").alias("positive_score")), "positives")
        scores = {i: [] for i in who[0].tolist()}
        for r in near.orderBy("anchor_id", "query").select("anchor_id", "positive_score").toLocalIterator():
            scores[r[0]].append(r[1])
        # Whole limits: the least score of at least low percent, the greatest of at most high percent.
        limits = [[(-(-low * s // 100), high * s // 100) for s in scores[i]] for i in who[0].tolist()]
        far = ranked(rows.mapInArrow(Queries(*who, limits, False, negatives).search(), FOUND), negatives)
        far.join(near, ["anchor_id", "query"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{out}/batch={number}")
    return spark.read.schema(schema).parquet(*[f"{out}/batch={n}" for n in range(last + 1)])
