import datetime as dt
import os
import random
from collections import Counter


from rivulet.operators.sessions import sessions
from rivulet.operators.steps import watermark, window_count
from rivulet.sinks.writers import file_writer
from rivulet.sources.files import file_stream
from rivulet.streaming.metrics import query_events
from rivulet.streaming.runner import read_output, run_query

# Four micro-batches: window borders, NULL time and key, a late row still
# counted (the cut-off lags one batch) and a late row dropped.
BATCHES = [
    "2024-01-01T10:00:30Z,a\n2024-01-01T10:01:00Z,a\n,a\n2024-01-01T10:01:30Z,\n",
    "2024-01-01T10:20:00Z,a\n",
    "2024-01-01T10:00:45Z,a\n2024-01-01T10:21:00Z,a\n",
    "2024-01-01T10:00:50Z,a\n2024-01-01T10:40:00Z,a\n",
]


def _land(folder):
    os.makedirs(folder)
    base = 1_700_000_000
    for i, text in enumerate(BATCHES):
        p = os.path.join(folder, f"b{i}.csv")
        with open(p, "w") as f:
            f.write(text)
        os.utime(p, (base + 10 * i, base + 10 * i))


def _run(spark, workdir, mode):
    land = os.path.join(workdir, "in")
    _land(land)
    src = file_stream(spark, land, "csv", "ts timestamp, k string", {"maxFilesPerTrigger": 1})
    counts = window_count(watermark(src, "ts", "10 minutes"), "ts", "2 minutes", "1 minute", ["k"])
    if mode == "append":
        out = os.path.join(workdir, "out")
        q = run_query(file_writer(counts, out), "late_rows", os.path.join(workdir, "chk"), {"availableNow": True})
        rows = read_output(spark, out).collect()
        return q, Counter({(r.window.start.strftime("%H:%M"), r.k): r["count"] for r in rows})
    got = {}

    def keep(b, i):
        for r in b.collect():
            got[(r.window.start.strftime("%H:%M"), r.k)] = r["count"]

    w = counts.writeStream.outputMode(mode).foreachBatch(keep)
    q = run_query(w, f"late_rows_{mode}", os.path.join(workdir, "chk"), {"availableNow": True})
    return q, Counter(got)


def test_append_mode_drops_late_rows_and_open_windows(spark, workdir):
    q, got = _run(spark, workdir, "append")
    assert got == Counter({("09:59", "a"): 2, ("10:00", "a"): 3, ("10:00", None): 1, ("10:01", "a"): 1,
                           ("10:01", None): 1, ("10:19", "a"): 1, ("10:20", "a"): 2, ("10:21", "a"): 1})
    events = query_events(q)
    dropped = 0
    for e in events:
        if e[0] == "progress":
            import json
            p = json.loads(e[8])
            dropped += sum(s.get("numRowsDroppedByWatermark", 0) for s in p.get("stateOperators", []))
    assert dropped == 2


def test_update_mode_counts(spark, workdir):
    _, got = _run(spark, workdir, "update")
    assert got[("09:59", "a")] == 2 and got[("10:40", "a")] == 1


def test_sessions_match_brute_force_with_hot_key(spark):
    rnd = random.Random(11)
    base = dt.datetime(2025, 3, 3)
    rows = []
    for _ in range(600):
        k = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c"])
        rows.append((k, base + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400, 97))))
    rows += rows[:20] + [("a", None)]
    df = spark.createDataFrame(rows, "name string, t timestamp")
    want = Counter()
    by = {}
    for k, t in rows:
        if t is not None:
            by.setdefault(k, []).append(t)
    gap = dt.timedelta(minutes=30)
    for k, ts in by.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t < last + gap:
                last, n = t, n + 1
            else:
                want[(k, start, last + gap, n)] += 1
                start, last, n = t, t, 1
        want[(k, start, last + gap, n)] += 1
    got = Counter((r.name, r.session_start, r.session_end, r.rows)
                  for r in sessions(df, ["name"], "t", 1800, bucket_seconds=3600).collect())
    assert got == want


def test_change_history_matches_brute_force_across_buckets(spark):
    from rivulet.operators.history import change_history

    rnd = random.Random(2)
    base = dt.datetime(2025, 3, 3)
    rows = []
    for i in range(500):
        k = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b"])
        rows.append((k, base + dt.timedelta(seconds=rnd.randrange(0, 20000, 7)), f"f{rnd.randrange(3)}", i,
                     rnd.choice([30, 30, 31])))
    rows += rows[:15]
    df = spark.createDataFrame(rows, "k string, t timestamp, f string, line int, v int")
    want = Counter()
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3]))
        starts = [r for i, r in enumerate(mine) if i == 0 or mine[i - 1][4] != r[4]]
        for j, r in enumerate(starts):
            nxt = starts[j + 1][1] if j + 1 < len(starts) else None
            want[(k, r[4], r[1], nxt, nxt is None)] += 1
    for bucket in (600, 3600, 86400):
        got = Counter((r.k, r.v, r.valid_from, r.valid_to, r.is_current)
                      for r in change_history(df, ["k"], ["t", "f", "line"], "v", bucket).collect())
        assert got == want


def test_change_history_shuffles_its_rows_once(spark, workdir):
    from rivulet.operators.history import change_history

    spark.range(200).selectExpr("'k' || id % 9 AS k", "timestamp_seconds(id * 600) AS t", "id AS line", "id % 3 AS v").write.parquet(f"{workdir}/rows")
    history = change_history(spark.read.parquet(f"{workdir}/rows"), ["k"], ["t", "line"], "v")
    history.collect()
    plan = history._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    # the rows, the summaries by key, and the summaries on their way back
    assert sum("Exchange hashpartitioning" in line and "ReusedExchange" not in line for line in plan) <= 3
