"""Erasing rows from a stored table.

The table is kept in hash buckets of a key (``streaming.upsert``).  An erasure looks
for the keys that have rows to go, writes a new version of only their buckets and
switches readers over when all of them are complete.  Versions that still hold
erased rows are then removed, if this process wrote them; the table names the
others, as files of earlier runs are for their owner to remove.

Every rewritten bucket gets a row that isn't ``live``, so that one without any rows
left has a new version too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming.upsert import committed_versions, merge_buckets, read_current, remove_superseded, spread


class ErasableTable:
    """Rows at ``path``, stored by ``key``.  Rows with a NULL key are never erased."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets
        self.written: set[int] = set()

    def _write(self, batch: DataFrame, merge) -> None:
        number = max(committed_versions(self.spark, self.path), default=-1) + 1
        merge_buckets(batch, number, self.path, [self.key], merge, self.buckets)
        self.written.add(number)
        remove_superseded(self.spark, self.path, number + 1, self.written)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return spread(rows, [c for c in rows.columns if c != "bucket"], self.buckets).drop("_slice")

    def append(self, rows: DataFrame) -> None:
        self._write(rows.withColumn("live", F.lit(True)), lambda old, new: self._dealt(new if old is None else old.unionByName(new)))

    def read(self) -> DataFrame | None:
        rows = read_current(self.spark, self.path)
        return None if rows is None else rows.filter("live").drop("live")

    def erase(self, deletions: DataFrame, goes: Column) -> bool:
        """Erase the rows that match a row of ``deletions`` (the key, once each, and
        further columns) and for which ``goes`` is true.  Returns whether there
        were any; if not, nothing is written."""
        rows = self.read()
        if rows is None:
            return False
        hit = rows.join(deletions, self.key).filter(goes).select(self.key).distinct()
        hit = deletions.join(hit, self.key, "left_semi").persist()
        try:
            if hit.isEmpty():
                return False
            self._write(hit, self._without(goes))
        finally:
            hit.unpersist()
        return True

    def _without(self, goes: Column):
        def merge(old: DataFrame, new: DataFrame) -> DataFrame:
            left = old.filter("live").join(new.drop("bucket"), self.key, "left").filter(~F.coalesce(goes, F.lit(False)))
            mark = new.select("bucket").distinct().withColumn("live", F.lit(False))
            return self._dealt(left.select(old.columns).unionByName(mark, allowMissingColumns=True))
        return merge

    def superseded(self) -> list[str]:
        """Folders of older versions, of earlier runs, that readers no longer use."""
        newest, old = set(), []
        for _, buckets in sorted(committed_versions(self.spark, self.path).items(), reverse=True):
            old += [path for b, path in buckets.items() if b in newest]
            newest |= set(buckets)
        return old
