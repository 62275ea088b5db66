"""Versions of a source's declared schema.

Files without a header say nothing of their columns, so a producer may only add
columns at the end.  Each schema under which a source was ever read is kept; rows
of older files read as NULL in the columns they lack.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rivulet.sources.files import parse_schema


class SchemaVersions:
    """The schemas kept at ``path``, oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def all(self) -> list[StructType]:
        try:
            rows = self.spark.read.schema("version int, declared string").json(self.path).collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [StructType.fromDDL(r.declared) for r in sorted(rows)]

    def declare(self, schema: str | StructType) -> StructType:
        """The schema to read with: ``schema``, kept as a new version if it adds
        columns to the latest.  One that drops, renames, retypes or reorders
        columns is refused, as older lines would be read with shifted columns."""
        schema, known = parse_schema(schema), self.all()
        described, latest = _columns(schema), _columns(known[-1]) if known else []
        if described[:len(latest)] != latest:
            raise ValueError(f"a source may only gain columns at its end: it has {', '.join(map(' '.join, latest))}, "
                             f"not {', '.join(map(' '.join, described))}")
        if described != latest:
            version = len(known) + 1
            ddl = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in described)
            self.spark.createDataFrame([(version, ddl)], "version int, declared string").coalesce(1).write.json(f"{self.path}/version={version}")
        return schema


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
