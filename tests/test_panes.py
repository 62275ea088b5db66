"""Counts over trailing spans against plain Python."""

import datetime as dt
import os
import random
import unicodedata
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.jobs.people import name_surges
from rivulet.operators.panes import sliding_counts, trailing_counts
from rivulet.operators.steps import window_count

MINUTE = dt.timedelta(minutes=1)


@pytest.mark.parametrize("window,slide", [(86_400, 600), (120, 60), (60, 60), (150, 60)])
@pytest.mark.parametrize("keys", [["k"], []])
def test_sliding_counts_equal_those_of_plain_windows(spark, window, slide, keys):
    rnd = random.Random(window)
    start = dt.datetime(1969, 12, 31, 20)
    rows = [(rnd.choice(["a", "a", "a", "b", None]), start + dt.timedelta(seconds=rnd.randrange(90_000), microseconds=rnd.randrange(9)))
            for _ in range(200)]
    rows += rows[:20] + [("a", None), ("b", start)]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    want = window_count(df, "t", f"{window} seconds", f"{slide} seconds", keys)
    got = sliding_counts(df, "t", window, slide, keys)
    assert got.columns == want.columns
    assert Counter(got.collect()) == Counter(want.collect())
    assert sliding_counts(df.limit(0), "t", window, slide, keys).count() == 0


def surges(lines):
    """Minute by minute, as the rule reads."""
    times = defaultdict(list)
    for name, t in {(r["file_name"], r["line_no"]): (r["name"], r["process_time"]) for r in lines}.values():
        key = unicodedata.normalize("NFC", name or "").strip().lower()
        if key and t is not None:
            times[key].append(t.replace(tzinfo=None))
    judged = min(t for ts in times.values() for t in ts) + 25 * 60 * MINUTE
    found = []
    for key, ts in times.items():
        ts.sort()
        near = {t.replace(second=0, microsecond=0) + i * MINUTE for t in ts for i in range(62)}
        run = None
        for m in sorted(m for m in near if m >= judged):
            hour, day, now = bisect_left(ts, m - 60 * MINUTE), bisect_left(ts, m - 1500 * MINUTE), bisect_left(ts, m)
            if now - hour >= 5 and 24 * (now - hour) >= 10 * (hour - day):
                if run and run[1] == m - MINUTE:
                    run[1:] = m, max(run[2], now - hour)
                else:
                    run = [m, m, now - hour]
                    found.append((key, run))
    return sorted((key, *run) for key, run in found)


@pytest.mark.parametrize("source", ["small", "odd"])
def test_name_surges(spark, request, source):
    folder = request.getfixturevalue(source)
    want = surges(pq.read_table(os.path.join(folder, "people_feed.parquet")).to_pylist())
    assert sorted(tuple(r) for r in name_surges(spark, folder).collect()) == want


def test_name_surges_in_made_up_lines(spark, workdir):
    start = dt.datetime(2025, 3, 3, 0, 0, 30)
    times = [("Éva", start)] + [("ÉVA ", start + dt.timedelta(hours=30, seconds=7 * i)) for i in range(9)]
    times += [("éva", start + dt.timedelta(hours=31, minutes=i)) for i in range(20)] + [("early", start)] * 8 + [(None, start), (" ", start)]
    lines = [("f", i, n, t) for i, (n, t) in enumerate(times)]
    spark.createDataFrame(lines + lines[:4], "file_name string, line_no int, name string, process_time timestamp").write.parquet(
        f"{workdir}/people_feed.parquet")
    want = surges([dict(zip(("file_name", "line_no", "name", "process_time"), r)) for r in lines])
    assert want and sorted(tuple(r) for r in name_surges(spark, workdir).collect()) == want


def test_small_counts_are_not_merged_into_one_task(spark):
    rows = spark.range(400).selectExpr("id % 40 AS k", "timestamp_seconds(id * 60) AS t", "2L AS w")
    counts = trailing_counts(rows, "t", 60, {"n": (3600, 0)}, ["k"], "w")
    found = counts.select("n", F.spark_partition_id().alias("task")).collect()
    assert len({r.task for r in found}) > 1
    assert {r.n for r in found} == {2, 4}
