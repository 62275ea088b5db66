"""Helpers to compare a job's result with SQL stating it, run by DuckDB."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["people_feed", "alias_feed", "residence", "kafka_records", "query_events", "flow_specs",
          "events", "orders", "customer", "nation"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def spark_rows(df):
    return df.columns, Counter(tuple(norm(x) for x in r) for r in df.collect())


def assert_same(df, folder, sql):
    cols, got = spark_rows(df)
    ecols, want = duckdb_rows(folder, sql)
    assert cols == ecols
    if got != want:
        extra = list((got - want).items())[:3]
        missing = list((want - got).items())[:3]
        raise AssertionError(f"{sum(got.values())} vs {sum(want.values())} rows; only in Spark {extra}; "
                             f"only in SQL {missing}")
