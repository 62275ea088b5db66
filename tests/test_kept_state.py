"""Jobs whose results outlive a micro-batch or a run, against plain Python."""

import datetime as dt
import json
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rivulet.jobs import metrics

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


def same(df, want):
    got = Counter(tuple(naive(v) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect())
    want = Counter(want)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def key(name):
    return unicodedata.normalize("NFC", name).strip().lower() if name is not None else ""


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def revisions(folder):
    def hour(t):
        return naive(t).replace(minute=0, second=0, microsecond=0)

    lines = {(r["file_name"], r["line_no"]): (hour(r["process_time"]), hour(r["landed_at"]))
             for r in rows(folder, "people_feed") if r["process_time"] is not None}
    total, number, found = Counter(), Counter(), []
    for (at, landed), new in sorted(Counter(lines.values()).items(), key=lambda x: x[0][1]):
        before = total[at] if number[at] else None
        total[at] += new
        found.append((at, landed, number[at], new, total[at], before))
        number[at] += 1
    return found


def split_by_landing(spark, folder, path, table, time, parts):
    """The table as several files, in the order in which lines landed."""
    found = spark.read.parquet(f"{folder}/{table}.parquet")
    times = sorted({r[0] for r in found.select(time).distinct().collect()})
    for i in range(parts):
        share = set(times[i * len(times) // parts:(i + 1) * len(times) // parts])
        found.filter(found[time].isin(list(share))).coalesce(1).write.mode("append").parquet(f"{path}/{table}.parquet")


def test_a_repeated_batch_publishes_nothing_twice(spark, workdir):
    from rivulet.streaming.revisions import publish_newest, read_revisions, revise

    def counts(*found):
        return spark.createDataFrame(found, "k string, landed int, new_rows long")

    def published():
        return sorted(tuple(r) for r in read_revisions(spark, workdir, "k string, landed int, revision int, new_rows long, total long").collect())

    batches = [counts(("a", 1, 5), ("b", 1, 1), ("a", 2, 1)), counts(("a", 2, 2)), counts(("a", 3, 4), ("b", 3, 1))]
    for i in (0, 1, 1, 2, 2):
        revise(batches[i], i, workdir, "k", "landed")
    first = [("a", 1, 0, 5, 5), ("a", 2, 1, 3, 8), ("b", 1, 0, 1, 1)]
    assert published() == first
    publish_newest(spark, workdir, "k", "landed")
    assert published() == sorted([*first, ("a", 3, 2, 4, 12), ("b", 3, 1, 1, 2)])
    revise(counts(("a", 3, 1), ("a", 4, 9)), 3, workdir, "k", "landed")
    assert published() == sorted([*first, ("a", 3, 2, 5, 13), ("b", 3, 1, 1, 2)])


def share(a, b, start, end):
    return max(0.0, (min(b, end) - max(a, start)).total_seconds())


def uptime(events):
    """Uptime per query and day, second by second through the borders of its runs."""
    runs, out = defaultdict(dict), []
    for r in events:
        first, last = runs[r["query_id"]].get(r["run_id"], (r["event_time"],) * 2)
        runs[r["query_id"]][r["run_id"]] = min(first, r["event_time"]), max(last, r["event_time"])
    for query, found in runs.items():
        found = sorted(found.values())
        borders = sorted({t for run in found for t in run})
        down = []
        for a, b in zip(borders, borders[1:]):
            if not any(s <= a and b <= e for s, e in found):
                down.append((a, b))
        day = borders[0].date()
        while day <= borders[-1].date():
            start = dt.datetime.combine(day, dt.time())
            end = start + 24 * HOUR
            observed = share(borders[0], borders[-1], start, end)
            up = observed - sum(share(*d, start, end) for d in down)
            own = [(b - a).total_seconds() for a, b in down if a.date() == day]
            out.append((query, day, round(up, 3), round(observed, 3), round(up / observed, 6) if observed else None, len(own),
                        max(own, default=None)))
            day += dt.timedelta(days=1)
    return out


def test_uptime(spark, folder, workdir):
    def rounded(df):
        return Counter((r[0], r[1], round(r[2], 3), round(r[3], 3), None if r[4] is None else round(r[4], 6), r[5], r[6]) for r in df.collect())

    assert rounded(metrics.uptime_daily(spark, folder)) == Counter(uptime([r | {"event_time": naive(r["event_time"])} for r in rows(folder, "query_events")]))
    t = dt.datetime(2025, 3, 3, 22)
    # Runs made up to overlap, to touch, to leave a gap over midnight and to hold a single event.
    made = [("q", "r1", t), ("q", "r1", t + HOUR), ("q", "r2", t + HOUR / 2), ("q", "r2", t + HOUR * 1.5), ("q", "r3", t + HOUR * 1.5),
            ("q", "r3", t + HOUR * 1.75), ("q", "r4", t + 50 * HOUR), ("one", "r", t)]
    spark.createDataFrame(made, "query_id string, run_id string, event_time timestamp").write.parquet(f"{workdir}/query_events.parquet")
    found = rounded(metrics.uptime_daily(spark, workdir))
    assert found == Counter(uptime([dict(zip(("query_id", "run_id", "event_time"), r)) for r in made])) and len(found) == 5
