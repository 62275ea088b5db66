import os
import json

import pytest
from pyspark.sql import functions as F

from rivulet.sinks.writers import console_writer, file_writer
from rivulet.sources.files import file_stream
from rivulet.streaming.metrics import metrics_frame, query_events
from rivulet.streaming.outputs import write_split
from rivulet.streaming.runner import read_output, run_query

# Person rows in these tests are made up (not real persons).
SCHEMA = "name string, surname string, age int"


def _write(folder, name, text, mtime):
    os.makedirs(folder, exist_ok=True)
    p = os.path.join(folder, name)
    with open(p, "w") as f:
        f.write(text)
    os.utime(p, (mtime, mtime))


def test_restart_on_one_checkpoint_keeps_each_row_once(spark, workdir):
    land, out, chk = (os.path.join(workdir, x) for x in ("in", "out", "chk"))
    _write(land, "a.csv", "ada,stone,30\nada,stone,30\n", 1_700_000_000)
    src = file_stream(spark, land, "csv", SCHEMA)
    q1 = run_query(file_writer(src, out), "ingest", chk, {"availableNow": True})
    _write(land, "b.csv", "bob,hill,25\n", 1_700_000_100)
    src = file_stream(spark, land, "csv", SCHEMA)
    q2 = run_query(file_writer(src, out), "ingest", chk, {"availableNow": True})
    assert q1.id == q2.id and q1.runId != q2.runId
    rows = sorted(tuple(r) for r in read_output(spark, out).collect())
    assert rows == [("ada", "stone", 30), ("ada", "stone", 30), ("bob", "hill", 25)]
    m = metrics_frame(spark, query_events(q1) + query_events(q2))
    assert m.filter("event = 'progress'").agg(F.sum("num_input_rows")).first()[0] == 3
    assert {r.event for r in m.collect()} == {"started", "progress", "terminated"}


def test_split_outputs_replace_a_replayed_batch(spark, workdir):
    df = spark.createDataFrame([(1, "ok"), (2, "bad"), (3, "ok")], "id int, label string")
    routes = {os.path.join(workdir, "main"): (F.col("label") == "ok", ["id"]),
              os.path.join(workdir, "side"): (F.col("label") != "ok", ["id", "label"])}
    write_split(df, 0, routes)
    write_split(df, 0, routes)
    write_split(df.filter("id = 1"), 1, routes)
    assert sorted(r.id for r in spark.read.parquet(os.path.join(workdir, "main")).collect()) == [1, 1, 3]
    assert [r.id for r in spark.read.parquet(os.path.join(workdir, "side")).collect()] == [2]


def test_history_merge_closes_versions_across_batches(spark, workdir):
    import datetime as dt

    from rivulet.operators.history import change_history
    from rivulet.streaming.history import history_batch, read_history

    t = dt.datetime(2025, 3, 3, 10)
    h = dt.timedelta(hours=1)
    schema = "name string, surname string, process_time timestamp, file_name string, line_no int, age int"
    b0 = [("ada", "s", t, "f0", 1, 30), ("ada", "s", t + 4 * h, "f0", 2, 31), ("bob", "h", t, "f0", 3, 40)]
    b1 = [("ada", "s", t + 2 * h, "f1", 1, 35), ("cy", "x", t, "f1", 2, 20)]
    b2 = [("ada", "s", t + 2 * h, "f1", 1, 35)]
    loc = os.path.join(workdir, "hist")
    keys, order = ["name", "surname"], ["process_time", "file_name", "line_no"]
    for i, b in enumerate((b0, b1, b2, b1)):
        history_batch(spark.createDataFrame(b, schema), min(i, 2), loc, keys, order, "age", buckets=4)
    got = sorted(tuple(r) for r in read_history(spark, loc).select(
        "name", "surname", "age", "valid_from", "valid_to", "is_current").collect())
    everything = spark.createDataFrame(b0 + b1, schema)
    want = sorted(tuple(r) for r in change_history(everything, keys, order, "age").select(
        "name", "surname", "age", "valid_from", "valid_to", "is_current").collect())
    assert got == want
    assert ("ada", "s", 35, t + 2 * h, t + 4 * h, False) in got


def test_every_batch_is_recorded_in_the_callers_session(spark, workdir):
    for i in range(105):
        spark.range(1).coalesce(1).write.mode("append").json(f"{workdir}/in")
    src = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).json(f"{workdir}/in")
    seen = []
    q = run_query(file_writer(src, f"{workdir}/out"), "many", f"{workdir}/chk", {"availableNow": True}, on_events=seen.extend)
    events = query_events(q)
    assert [e[5] for e in events if e[0] == "progress"] == list(range(105)) and seen == events
    assert events[0][0] == "started" and events[-1][0] == "terminated"


def test_metrics_are_appended_to_a_table(spark, small):
    from rivulet.jobs import metrics

    once = metrics.query_metrics_table(spark, small, run_id="appended").count()
    assert once == metrics.dedup_events(spark, small).count()
    assert metrics.query_metrics_table(spark, small, run_id="appended").count() == 2 * once


def _numbers(spark, workdir, files=3):
    for i in range(files):
        spark.range(i, i + 1).coalesce(1).write.mode("append").json(f"{workdir}/in")
    return spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).json(f"{workdir}/in")


def test_end_of_a_failed_query_is_recorded_before_the_error_is_raised(spark, workdir):
    from rivulet.streaming.metrics import MetricsTable

    def fail(batch, batch_id):
        if batch_id == 1:
            raise OSError("disk is gone")

    metrics = MetricsTable(spark, f"{workdir}/metrics")
    writer = _numbers(spark, workdir).writeStream.foreachBatch(fail)
    with pytest.raises(Exception, match="disk is gone"):
        run_query(writer, "fails", f"{workdir}/chk", {"availableNow": True}, on_events=metrics.append)
    rows = metrics.read().orderBy("event_time", "batch_id").collect()
    assert [(r.event, r.batch_id) for r in rows] == [("started", None), ("progress", 0), ("terminated", None)]
    assert "disk is gone" in rows[2].exception and all(r.recorded_at >= r.event_time for r in rows)


def test_events_wait_for_a_failing_target(spark, workdir, monkeypatch):
    from rivulet.streaming import metrics

    monkeypatch.setattr(metrics, "RETRY_SECONDS", 0.05)
    seen, failures = [], [OSError("busy")] * 3

    def sometimes(rows):
        if failures:
            raise failures.pop()
        seen.extend(rows)

    def never(rows):
        raise OSError("gone for good")

    src = _numbers(spark, workdir)
    q = run_query(file_writer(src, f"{workdir}/out"), "waits", f"{workdir}/chk", {"availableNow": True}, on_events=sometimes)
    assert seen == query_events(q) and len(seen) == 5
    with pytest.raises(RuntimeError, match="gone for good"):
        run_query(file_writer(src, f"{workdir}/out2"), "never", f"{workdir}/chk2", {"availableNow": True}, on_events=never)


def test_memory_of_an_event_log_stays_level():
    import time

    from rivulet.streaming import metrics

    class Query:
        """A made-up query of many quick micro-batches."""

        id = runId = name = "q"
        isActive, at, lastProgress, recentProgress = True, 0, None, []

        def exception(self):
            return None

    query, rows = Query(), 0

    def count(new):
        nonlocal rows
        rows += len(new)

    log = metrics.EventLog(query, count, every_seconds=0)
    for start in range(0, 100_000, 100):
        query.recentProgress = [{"batchId": i, "timestamp": "2025-03-03T00:00:00.000Z", "numInputRows": 1} for i in range(start, start + 100)]
        query.lastProgress = query.recentProgress[-1]
        while log.last[0] < start + 99:
            time.sleep(0)
    query.isActive = False
    log.finish()
    assert (rows, log.batches, log.input_rows) == (100_002, 100_000, 100_000)
    assert len(log.rows) == metrics.KEPT_ROWS and not log.waiting
    with pytest.raises(RuntimeError, match="MetricsTable"):
        metrics.query_events(type("Stopped", (), {"isActive": False, "event_log": log})())


def test_console_shows_the_first_rows_of_a_whole_batch(spark, workdir, capsys):
    spark.range(5000).coalesce(1).write.parquet(f"{workdir}/in")
    q = run_query(console_writer(file_stream(spark, f"{workdir}/in", "parquet", "id long"), options={"numRows": 2}), "shown",
                  f"{workdir}/checkpoint", {"availableNow": True})
    out = capsys.readouterr().out
    assert "Batch: 0" in out and "|  1|" in out and "|  2|" not in out and "top 2 rows" in out
    assert q.event_log.input_rows == 5000


def test_many_files_are_listed_in_few_tasks(spark, tmp_path):
    key, before = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000"
    for i in range(40):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{i}.txt").write_text("x\n")
    seen = []
    src = file_stream(spark, f"{tmp_path}/in", "text")
    writer = src.writeStream.foreachBatch(lambda b, i: seen.append((b.count(), int(spark.conf.get(key)))))
    run_query(writer, "few_tasks", f"{tmp_path}/chk", {"availableNow": True})
    assert seen == [(40, 4 * spark.sparkContext.defaultParallelism)]
    assert spark.conf.get(key) == before
