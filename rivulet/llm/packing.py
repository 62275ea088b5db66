"""Packing documents into training sequences of bounded length.

Only lengths matter for where a piece goes, and there are at most ``capacity``
different ones.  So Spark counts the pieces of each length, the packing is
worked out on that table of counts, and its result, a short list of runs of
equal placements, is joined back to the pieces.

The counts are packed in two steps.  First Martello and Toth's dominance rules
fix small sets of pieces that are at least as good a filling for a sequence as
any other with the same largest piece: a piece that fills a sequence alone, one
that nothing left fits beside, a pair that fills it, the largest partner
where no two pieces fit beside the first, and where two but not three do, the
largest partner with the largest piece that fits beside both, if no other two
are better.  Each rule that fires shrinks the instance and lets others fire.  What no rule decides is placed by best fit, the
longest pieces first.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.rows import documents, stored, with_position
from rivulet.llm.tokens import encoder, portions, tokenizer_file


class Plan:
    """Where the pieces of each length go.

    ``runs`` has rows ``length, first, count, sequence, offset, each``: of the
    pieces of that length, those numbered from ``first`` on go ``each`` to a
    sequence, side by side from ``offset``, in ``sequence``, ``sequence + 1``
    and so on.  ``sequences`` counts the sequences.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self.placed: dict[int, int] = defaultdict(int)
        self.sequences = 0
        while self._fix_dominant():
            pass
        self._fit_best()

    def _place(self, length: int, count: int, sequence: int, offset: int, each: int = 1) -> None:
        self.runs.append((length, self.placed[length], count, sequence, offset, each))
        self.placed[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]
            self.lengths.remove(length)

    def _others(self, length: int) -> Iterator[int]:
        """Lengths of all pieces but one of ``length``, shortest first."""
        for n in self.lengths:
            yield from [n] * min(3, self.left[n] - (n == length))

    def _third(self, length: int, best: int) -> int | None:
        """What to put beside a piece of ``length`` and its largest partner
        ``best``, where at most two pieces fit beside the first: 0 for nothing,
        None if another two may be better."""
        room = self.capacity - length
        others = [n for n in self._others(length) if n <= room]
        at = others.index(best)
        third = max((n for n in others[:at] + others[at + 1:] if n <= room - best), default=0)
        longer = [n for n in others if n > third]
        low, high = 0, len(longer) - 1
        while low < high:
            both = longer[low] + longer[high]
            if best < both <= room:
                return None
            low, high = (low, high - 1) if both > room else (low + 1, high)
        return third

    def _fix_dominant(self) -> bool:
        """Applies the dominance rules once to every length; whether any fired."""
        before = self.sequences
        for n in self.lengths[::-1]:
            while n in self.left:
                room = self.capacity - n
                at = bisect_right(self.lengths, room) - 1
                if at >= 0 and self.lengths[at] == n and self.left[n] == 1:
                    at -= 1
                if at < 0:  # nothing fits beside it
                    count = self.left[n]
                    self._place(n, count, self.sequences, 0)
                    self.sequences += count
                    continue
                best = self.lengths[at]
                chosen, shortest = Counter([n, best]), list(islice(self._others(n), 3))
                if best != room and len(shortest) > 1 and sum(shortest[:2]) <= room:
                    if len(shortest) > 2 and sum(shortest) <= room:
                        break  # three pieces fit beside it and may fill more than two
                    third = self._third(n, best)
                    if third is None:
                        break
                    chosen.update([third] if third else [])
                count, offset = min(self.left[length] // each for length, each in chosen.items()), 0
                for length, each in chosen.items():
                    self._place(length, count * each, self.sequences, offset, each)
                    offset += length * each
                self.sequences += count
        return self.sequences > before

    def _fit_best(self) -> None:
        """Puts each piece, longest first, where the least room stays."""
        rooms: list[int] = []  # the different amounts of room left, ascending
        open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: first sequence, how many

        def leave(room: int, sequence: int, count: int) -> None:
            if room and count:
                if not open_[room]:
                    insort(rooms, room)
                open_[room].append((sequence, count))

        for n in self.lengths[::-1]:
            while n in self.left:
                at = bisect_left(rooms, n)
                if at == len(rooms):
                    each = self.capacity // n
                    room, sequence, many = self.capacity, self.sequences, -(-self.left[n] // each)
                    self.sequences += many
                else:
                    room = rooms[at]
                    sequence, many = open_[room].pop()
                    if not open_[room]:
                        rooms.pop(at)
                    each = room // n
                full = min(many, self.left[n] // each)
                rest = self.left[n] - full * each if full < many else 0
                if full:
                    self._place(n, full * each, sequence, self.capacity - room, each)
                    leave(room - each * n, sequence, full)
                if rest:
                    self._place(n, rest, sequence + full, self.capacity - room, each)
                    leave(room - rest * n, sequence + full, 1)
                leave(room, sequence + full + bool(rest), many - full - bool(rest))


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``
    (little-endian unsigned 32-bit integers) of each document's pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for batch in portions(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokens.ids_of(batch["text"].to_pylist())):
                ids += struct.pack("<I", end_id)
                start, total = 0, len(ids) // 4
                for piece, end in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                    part = ids[4 * start:4 * end]
                    rows.append((doc_id, piece, start, end - start, crc32(part), part if keep_ids else None))
                    start = end
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.binary()])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    cut_up = docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return cut_up if keep_ids else cut_up.drop("ids")


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Packs the token ids of every text, each followed by ``end_id``, into
    sequences of at most ``capacity`` tokens: per piece ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset`` and, if asked for, ``ids``.

    Only documents longer than ``capacity`` are cut, into pieces of exactly that
    length but for the first, which may be shorter.  A NULL text is empty, rows
    with equal or NULL ids are documents of their own, and an empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    cut = stored(pieces(docs, tokenizer, end_id, capacity, keep_ids), "token_pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most capacity rows
    runs = spark.createDataFrame(
        Plan(counts, capacity).runs, "length long, first long, count long, sequence long, at long, each long")
    numbered = with_position(cut, "length", ["doc_id", "ids_crc32", "piece"], "number")
    within = (F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("count"))
    index = F.col("number") - F.col("first")
    # The runs depend on the capacity, not on the number of documents.
    placed = numbered.join(F.broadcast(runs.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & within)
    return placed.select(
        *cut.columns, (F.col("sequence") + F.floor(index / F.col("each"))).alias("sequence_id"),
        (F.col("at") + index % F.col("each") * F.col("length")).alias("offset"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences of 1024 tokens."""
    return pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)
