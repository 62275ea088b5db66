"""Query metrics as a table.

A run's start, the progress of each micro-batch and its termination become
rows of one typed schema (event, ids, name, time, batch id, input rows,
exception text, progress JSON).  They are read from the query's handle while
it runs, so no listener callback server is needed, and only the chosen query is
recorded: the metrics of other queries in the session never mix in.

A ``MetricsTable`` takes the rows within seconds and without a Spark job, so a busy
cluster delays nothing; ``write_metrics`` writes them like any other data, to
files of any format or, as keyless JSON, to a Kafka topic.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import time
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

METRICS_SCHEMA = StructType([
    StructField("event", StringType()),
    StructField("query_id", StringType()),
    StructField("run_id", StringType()),
    StructField("query_name", StringType()),
    StructField("event_time", TimestampType()),
    StructField("batch_id", LongType()),
    StructField("num_input_rows", LongType()),
    StructField("exception", StringType()),
    StructField("progress_json", StringType()),
])


# Event rows held for ``query_events``, and rows that may wait for a target.
KEPT_ROWS = 10_000
# Deliveries tried once the query has ended, and the seconds between them.
LAST_TRIES, RETRY_SECONDS = 5, 1.0


def _now() -> _dt.datetime:
    """The time in whole milliseconds, as progress reports and file times have it."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def _end(report: dict) -> _dt.datetime:
    """When the micro-batch of a progress report ended."""
    start = _dt.datetime.fromisoformat(report["timestamp"].replace("Z", "+00:00"))
    return start + _dt.timedelta(milliseconds=report.get("durationMs", {}).get("triggerExecution", 0))


class EventLog:
    """The events of one running query: started, one per progress, and
    terminated.

    Spark keeps a query's last hundred progress reports only, so one thread reads
    them while the query runs.  Another gives new event rows to ``on_events``
    and tries again, with the same and any further rows, when that fails.  Rows
    are held until they are delivered; after that only the latest ``KEPT_ROWS``
    and the totals ``batches`` and ``input_rows`` stay in memory.  ``finish``
    waits for the last delivery and raises if an event was missed or could not
    be delivered.
    """

    def __init__(self, query: StreamingQuery, on_events: Callable[[list[tuple]], None] | None = None,
                 every_seconds: float = 0.2):
        self.query, self.on_events, self.every_seconds = query, on_events, every_seconds
        self.ids = (str(query.id), str(query.runId), query.name)
        self.rows: deque[tuple] = deque(maxlen=KEPT_ROWS)
        self.waiting: list[tuple] = []
        self.count = self.batches = self.input_rows = self.lost = 0
        self.last = (-1, "")
        self.error: Exception | None = None
        self.changed = threading.Condition()
        self.ended = False
        self._add([("started", *self.ids, _now(), None, None, None, None)])
        self.threads = [threading.Thread(target=t, daemon=True) for t in (self._follow, self._deliver)]
        for t in self.threads:
            t.start()

    def _add(self, rows: list[tuple]) -> None:
        with self.changed:
            self.rows += rows
            self.count += len(rows)
            if self.on_events:
                free = max(0, KEPT_ROWS - len(self.waiting))
                self.waiting += rows[:free]
                self.lost += len(rows[free:])
            self.changed.notify()

    def _read(self) -> None:
        report = self.query.lastProgress
        if report is None or (report["batchId"], report["timestamp"]) <= self.last:
            return
        reports = [json.loads(p.json) if hasattr(p, "json") else dict(p) for p in self.query.recentProgress]
        new = [p for p in reports if (p["batchId"], p["timestamp"]) > self.last]
        if self.last[0] >= 0 and new[0]["batchId"] > self.last[0] + 1:
            missed = f"{self.last[0] + 1} to {new[0]['batchId'] - 1}"
            self.error = self.error or RuntimeError(f"no progress of batches {missed} was seen")
        self.last = (new[-1]["batchId"], new[-1]["timestamp"])
        self.batches += len(new)
        self.input_rows += sum(p.get("numInputRows") or 0 for p in new)
        self._add([("progress", *self.ids, _end(p), p["batchId"], p.get("numInputRows"), None, json.dumps(p, indent=2))
                   for p in new])

    def _follow(self) -> None:
        try:
            while self.query.isActive:
                self._read()
                time.sleep(self.every_seconds)
            self._read()
            err = self.query.exception()
            self._add([("terminated", *self.ids, _now(), None, None, None if err is None else f"{type(err).__name__}: {err}", None)])
        except Exception as e:
            self.error = self.error or e
        with self.changed:
            self.ended = True
            self.changed.notify()

    def _deliver(self) -> None:
        tries = 0
        while True:
            with self.changed:
                self.changed.wait_for(lambda: self.waiting or self.ended)
                rows, ended = list(self.waiting), self.ended
            if not rows:
                if ended:
                    return
                continue
            try:
                self.on_events(rows)
            except Exception as e:
                tries = tries + 1 if ended else 0
                if tries == LAST_TRIES:
                    self.error = self.error or RuntimeError(f"{len(rows)} events of query {self.ids[2]!r} could not be written: {e}")
                    return
                time.sleep(RETRY_SECONDS)
            else:
                with self.changed:
                    self.waiting = self.waiting[len(rows):]

    def finish(self) -> None:
        for t in self.threads:
            t.join()
        if self.lost:
            self.error = self.error or RuntimeError(f"{self.lost} events of query {self.ids[2]!r} found no place while its target failed")
        if self.error:
            raise self.error


def query_events(query: StreamingQuery) -> list[tuple]:
    """Event rows so far of a query started by ``run_query``; all of them once it
    has stopped.  Raises if there were more than ``KEPT_ROWS``: long runs are
    recorded in a table."""
    log = query.event_log
    if not query.isActive:
        log.finish()
    if log.count > len(log.rows):
        raise RuntimeError(f"only the last {len(log.rows)} of {log.count} events are in memory; record them in a MetricsTable")
    return list(log.rows)


class MetricsTable:
    """Event rows as JSON files in one folder, appended by runs while they go on.

    Pass ``append`` to ``run_query`` as ``on_events``.  Each delivery becomes one
    file, which shows up whole; a delivery that is tried again replaces its file.
    """

    def __init__(self, spark: SparkSession, path: str, keep: Callable[[tuple], bool] = lambda row: True):
        self.spark, self.path, self.keep = spark, path, keep
        self.files = 0
        self.run = None

    def append(self, rows: list[tuple]) -> None:
        names = [f.name for f in METRICS_SCHEMA]
        lines = [json.dumps(dict(zip(names, row)), default=lambda t: t.isoformat(timespec="milliseconds"))
                 for row in rows if self.keep(row)]
        if not lines:
            return
        run = rows[0][2]
        self.files = self.files if run == self.run else 0
        self.run = run
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        file = hadoop.Path(f"{self.path}/{run}-{self.files:08d}.json")
        hidden = hadoop.Path(f"{self.path}/.{run}-{self.files:08d}.writing")
        fs = file.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = fs.create(hidden, True)
        out.write(bytearray("\n".join(lines).encode()))
        out.close()
        if fs.exists(file):
            fs.delete(file, False)  # an earlier try of this delivery
        if not fs.rename(hidden, file):
            raise OSError(f"{hidden} could not be renamed")
        self.files += 1

    def read(self) -> DataFrame:
        """The rows with ``recorded_at``, when a reader could first find them."""
        rows = self.spark.read.schema(METRICS_SCHEMA).json(self.path)
        return rows.select("*", F.col("_metadata.file_modification_time").alias("recorded_at"))


def metrics_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, METRICS_SCHEMA)


# Where metrics rows can go.
METRIC_TARGETS = ("file", "kafka")


def check_targets(targets) -> list[dict]:
    """Metric targets as a list; raises on an unknown target type."""
    out = [dict(t) for t in (targets or [])]
    for t in out:
        if t.get("type") not in METRIC_TARGETS:
            raise ValueError(f"unknown metrics target {t.get('type')!r}; expected one of {METRIC_TARGETS}")
    return out


def write_metrics(df: DataFrame, targets) -> None:
    """Append metrics rows to each target: ``{"type": "file", "path": ...,
    "format": "json"}`` or ``{"type": "kafka", "topic": ..., "options":
    {...}}`` (one keyless JSON message per event)."""
    from rivulet.sinks.writers import FILE_TIME_OPTIONS, kafka_messages
    from rivulet.sources.files import merged_options

    for t in check_targets(targets):
        if t["type"] == "file":
            fmt = t.get("format", "json")
            opts = merged_options(FILE_TIME_OPTIONS if fmt in ("json", "csv") else None, t.get("options"))
            df.write.mode("append").format(fmt).options(**opts).save(t["path"])
        else:
            opts = merged_options(t.get("options"))
            kafka_messages(df).write.format("kafka").options(**opts).option("topic", t["topic"]).save()
