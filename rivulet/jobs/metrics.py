"""Jobs over the streaming listener log (``query_events``): one row per query
start, micro-batch progress or termination, with the progress as JSON text.

Exact duplicate deliveries are removed first.  Progress JSON is parsed once
into a VARIANT; a cut-off document parses to NULL, so "parses" is a plain
NULL test and the typed fields come from ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.json import field, json_message, parse_json_object
from rivulet.functions.time import seconds_between, utc_date
from rivulet.jobs.tables import table
from rivulet.streaming.metrics import write_metrics
from rivulet.streaming.runner import run_location

# The phases of a micro-batch reported under durationMs, with output names.
DURATION_PHASES = [
    ("addBatch", "add_batch_ms"),
    ("getBatch", "get_batch_ms"),
    ("latestOffset", "latest_offset_ms"),
    ("queryPlanning", "query_planning_ms"),
    ("walCommit", "wal_commit_ms"),
    ("triggerExecution", "trigger_ms"),
]

EVENT_COLUMNS = ["event", "query_id", "run_id", "query_name", "event_time", "batch_id",
                 "num_input_rows", "exception", "progress_json"]


def events(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "query_events")


def distinct_events(df: DataFrame) -> DataFrame:
    """One row per distinct event (rows equal in every column, NULL equal to
    NULL, are one delivery)."""
    return df.distinct()


def with_progress(df: DataFrame) -> DataFrame:
    """Adds ``p``, the progress JSON as a VARIANT (NULL when it does not
    parse or the row is not a progress event)."""
    return df.withColumn(
        "p", F.when(F.col("event") == "progress", parse_json_object("progress_json")))


def _state_ops(p: Column) -> Column:
    return F.try_variant_get(p, "$.stateOperators", "array<variant>")


def _sum_state(p: Column, name: str) -> Column:
    ops = _state_ops(p)
    vals = F.transform(ops, lambda o: F.coalesce(F.try_variant_get(o, f"$.{name}", "bigint"), F.lit(0).cast("long")))
    return F.when(F.size(ops) > 0, F.aggregate(vals, F.lit(0).cast("long"), lambda a, b: a + b))


def _watermark(p: Column) -> Column:
    return F.try_to_timestamp(F.try_variant_get(p, "$.eventTime.watermark", "string"))


def parsed_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct progress events whose JSON parses, with ``p`` set."""
    df = with_progress(distinct_events(events(spark, folder)).filter(F.col("event") == "progress"))
    return df.filter(F.col("p").isNotNull())


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """The log with events delivered twice kept once."""
    return distinct_events(events(spark, folder))


def metrics_table(df: DataFrame) -> DataFrame:
    """Typed metrics: one row per distinct event with progress fields parsed.
    ``parse_ok`` is NULL for start and termination rows."""
    df = with_progress(distinct_events(df))
    p = F.col("p")
    is_progress = F.col("event") == "progress"
    return df.select(
        "event", "query_id", "run_id", "query_name", "event_time", "batch_id", "exception",
        F.coalesce(field(p, "$.numInputRows", "bigint"), F.col("num_input_rows")).alias("num_input_rows"),
        field(p, "$.processedRowsPerSecond", "double").alias("processed_rows_per_second"),
        field(p, "$.durationMs.triggerExecution", "bigint").alias("trigger_ms"),
        _watermark(p).alias("watermark"),
        _sum_state(p, "numRowsDroppedByWatermark").alias("dropped_by_watermark"),
        F.when(is_progress, p.isNotNull()).alias("parse_ok"),
    )


def query_metrics_table(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Typed metrics appended to a table, which is returned.  Runs with the
    same ``run_id`` append to the same table."""
    path = f"{run_location(spark, 'query_metrics_table', run_id)}/table"
    write_metrics(metrics_table(events(spark, folder)), [{"type": "file", "format": "parquet", "path": path}])
    return spark.read.parquet(path)


def metrics_messages(spark: SparkSession, folder: str, kafka: dict | None = None) -> DataFrame:
    """Each listener event, duplicates included, as one keyless JSON message
    of its non-NULL fields.  With the options of a Kafka cluster the messages
    are published to its topic ``metrics``; they are also written to files,
    one a line, and returned from there."""
    log = events(spark, folder).select(*EVENT_COLUMNS)
    if kafka:
        write_metrics(log, [{"type": "kafka", "topic": "metrics", "options": kafka}])
    path = f"{run_location(spark, 'query_metrics_topic')}/messages"
    write_metrics(log.select(json_message(*EVENT_COLUMNS).alias("message")), [{"type": "file", "format": "text", "path": path}])
    return spark.read.text(path).withColumnRenamed("value", "message")


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: start and end times, distinct batches, input rows and
    outcome (failed, succeeded or open)."""
    df = distinct_events(events(spark, folder))
    is_p = F.col("event") == "progress"
    term = F.col("event") == "terminated"
    return df.groupBy("run_id").agg(
        F.max("query_id").alias("query_id"),
        F.max("query_name").alias("query_name"),
        F.min(F.when(F.col("event") == "started", F.col("event_time"))).alias("started_at"),
        F.max(F.when(term, F.col("event_time"))).alias("ended_at"),
        F.count_distinct(F.when(is_p, F.col("batch_id"))).alias("batches"),
        F.coalesce(F.sum(F.when(is_p, F.col("num_input_rows"))), F.lit(0)).cast("long").alias("input_rows"),
        F.max(F.when(term, F.col("exception").isNotNull().cast("int"))).alias("__failed"),
    ).select(
        "query_id", "run_id", "query_name", "started_at", "ended_at", "batches", "input_rows",
        F.when(F.col("__failed") == 1, "failed").when(F.col("__failed") == 0, "succeeded")
        .otherwise("open").alias("outcome"),
    )


def error_class(exception: Column) -> Column:
    """The exception's first line up to its first ':', trimmed."""
    first_line = F.split(exception, "\n", 2)[0]
    return F.trim(F.split(first_line, ":", 2)[0])


def failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs with the error class and the last batch they reported."""
    df = distinct_events(events(spark, folder))
    failed = df.filter((F.col("event") == "terminated") & F.col("exception").isNotNull()).groupBy("run_id").agg(
        F.max("query_id").alias("query_id"), F.max("query_name").alias("query_name"),
        F.max("event_time").alias("failed_at"), F.max_by("exception", "event_time").alias("exception"))
    last = df.filter(F.col("event") == "progress").groupBy(F.col("run_id").alias("r")).agg(
        F.max("batch_id").alias("last_batch_id"))
    out = failed.join(last, failed["run_id"] == last["r"], "left")
    return out.select("query_id", "run_id", "query_name", "failed_at",
                      error_class(F.col("exception")).alias("error_class"), "last_batch_id")


def restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Per query: runs, restarts, batch ids processed by more than one run,
    and the greatest batch id."""
    df = distinct_events(events(spark, folder))
    per_query = df.groupBy("query_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.max(F.when(F.col("event") == "progress", F.col("batch_id"))).alias("max_batch_id"))
    per_batch = (
        df.filter((F.col("event") == "progress") & F.col("batch_id").isNotNull())
        .groupBy(F.col("query_id").alias("q"), "batch_id").agg(F.count_distinct("run_id").alias("n"))
        .groupBy("q").agg(F.count_if(F.col("n") > 1).alias("repeated_batches"))
    )
    out = per_query.join(per_batch, per_query["query_id"] == per_batch["q"], "left")
    return out.select(
        "query_id", "runs", (F.col("runs") - 1).alias("restarts"),
        F.coalesce("repeated_batches", F.lit(0)).cast("long").alias("repeated_batches"), "max_batch_id")


def watermark_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dropped by the watermark per query and UTC day, with the last
    watermark seen."""
    df = parsed_progress(spark, folder).filter(F.size(_state_ops(F.col("p"))) > 0)
    return df.groupBy("query_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(_sum_state(F.col("p"), "numRowsDroppedByWatermark")).alias("dropped"),
        F.max(_watermark(F.col("p"))).alias("last_watermark"),
    )


def state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per stateful query: state rows of its first and last event and the
    peak state memory."""
    df = parsed_progress(spark, folder).filter(F.size(_state_ops(F.col("p"))) > 0)
    df = df.select("query_id", "event_time", "batch_id",
                   _sum_state(F.col("p"), "numRowsTotal").alias("state_rows"),
                   _sum_state(F.col("p"), "memoryUsedBytes").alias("memory"))
    return df.groupBy("query_id").agg(
        F.min_by("state_rows", F.struct("event_time", "batch_id", "state_rows")).alias("first_state_rows"),
        F.max_by("state_rows", F.struct("event_time", "batch_id", "state_rows")).alias("last_state_rows"),
        F.max("memory").alias("peak_memory"),
    )


def source_progress(spark: SparkSession, folder: str) -> DataFrame:
    """One row per progress event and source, with offsets as JSON text."""
    df = parsed_progress(spark, folder)
    srcs = F.try_variant_get(F.col("p"), "$.sources", "array<variant>")
    df = df.select("run_id", "batch_id", F.posexplode(srcs).alias("source_index", "s"))

    def offset(name: str) -> Column:
        o = F.variant_get(F.col("s"), f"$.{name}", "variant")
        return F.when(~F.is_variant_null(o), F.to_json(o))

    return df.select(
        "run_id", "batch_id", F.col("source_index").cast("int").alias("source_index"),
        field(F.col("s"), "$.description", "string").alias("description"),
        offset("startOffset").alias("start_offset"),
        offset("endOffset").alias("end_offset"),
        field(F.col("s"), "$.numInputRows", "bigint").alias("num_input_rows"),
    )


def _durations(df: DataFrame) -> DataFrame:
    return df.select("*", *[field(F.col("p"), f"$.durationMs.{k}", "bigint").alias(n) for k, n in DURATION_PHASES])


def duration_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per query name (NULL its own group): batches and the summed time of
    each micro-batch phase."""
    df = _durations(parsed_progress(spark, folder))
    return df.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("batches"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for _, n in DURATION_PHASES])


def lower_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``, the smallest ``value`` with at least half of the key's
    values at or below it.  Exact, from a histogram of distinct values, so
    no group's rows are ever sorted in one task."""
    hist = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("__k"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("__cum", F.sum("__k").over(w)).withColumn(
        "__n", F.sum("__k").over(Window.partitionBy(key)))
    return cum.filter(2 * F.col("__cum") >= F.col("__n")).groupBy(key).agg(F.min(value).alias("median"))


def slow_batches(spark: SparkSession, folder: str, factor: int = 10) -> DataFrame:
    """Batches taking at least ``factor`` times their query's lower median
    trigger time."""
    df = _durations(parsed_progress(spark, folder))
    med = lower_median(df, "query_id", "trigger_ms").select(
        F.col("query_id").alias("q"), F.col("median").alias("median_ms"))
    out = df.join(med, df["query_id"] == med["q"])
    return out.filter(F.col("trigger_ms") >= F.col("median_ms") * factor).select(
        "query_id", "run_id", "batch_id", "trigger_ms", "median_ms", "add_batch_ms")


def anomaly_flags(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Per progress event: z-score of its trigger time within its query
    (sample standard deviation) and whether it exceeds ``threshold``."""
    df = _durations(parsed_progress(spark, folder))
    stats = df.groupBy(F.col("query_id").alias("q")).agg(
        F.count("trigger_ms").alias("n"), F.avg("trigger_ms").alias("mean"),
        F.stddev_samp("trigger_ms").alias("sd"))
    out = df.join(stats, df["query_id"] == stats["q"])
    z = F.when((F.col("n") >= 2) & (F.col("sd") > 0), (F.col("trigger_ms") - F.col("mean")) / F.col("sd"))
    return out.select("query_id", "run_id", "batch_id", "trigger_ms", z.alias("z")).withColumn(
        "slow", F.coalesce(F.col("z") > threshold, F.lit(False)))


def duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per query name: least-squares line of trigger time against input rows,
    with its coefficient of determination."""
    df = parsed_progress(spark, folder).filter(F.col("query_name").isNotNull())
    df = df.select("query_name",
                   field(F.col("p"), "$.numInputRows", "double").alias("x"),
                   field(F.col("p"), "$.durationMs.triggerExecution", "double").alias("y"))
    g = df.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        (F.min("x") == F.max("x")).alias("x_const"), (F.min("y") == F.max("y")).alias("y_const"),
    )
    fit = (F.col("n") >= 2) & ~F.col("x_const")
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    return g.select(
        "query_name", "n",
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(fit & ~F.col("y_const"), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def _days(start: str, end: str) -> Column:
    """The UTC days that a time span touches."""
    return F.explode(F.sequence(utc_date(start), utc_date(end))).alias("day")


def _share(start: str, end: str) -> Column:
    """Seconds of ``day`` (UTC) that a time span covers."""
    midnight = F.unix_date("day").cast("long") * 86_400_000_000
    covered = F.least(F.unix_micros(end), midnight + 86_400_000_000) - F.greatest(F.unix_micros(start), midnight)
    return F.greatest(covered, F.lit(0)) / 1_000_000


def uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per query and UTC day from its first event to its last: how long a run was
    up, the availability, and the outages that began that day.

    Runs that overlap or touch become one stretch first; what lies between two
    stretches is an outage.
    """
    runs = events(spark, folder).groupBy("query_id", "run_id").agg(F.min("event_time").alias("start"), F.max("event_time").alias("end"))
    in_order = Window.partitionBy("query_id").orderBy("start", "end")
    so_far = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("begins", F.coalesce(F.col("start") > so_far, F.lit(True)).cast("int"))
    up = runs.withColumn("stretch", F.sum("begins").over(in_order)).groupBy("query_id", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    down = up.select("query_id", F.col("end").alias("from"), F.lead("start").over(
        Window.partitionBy("query_id").orderBy("stretch")).alias("to")).filter("to IS NOT NULL")
    observed = up.groupBy("query_id").agg(F.min("start").alias("start"), F.max("end").alias("end"))

    up_s = up.select("query_id", "start", "end", _days("start", "end")).groupBy("query_id", "day").agg(
        F.sum(_share("start", "end")).alias("up_s"))
    outages = down.groupBy("query_id", utc_date("from").alias("day")).agg(
        F.count(F.lit(1)).alias("outages"), F.max(seconds_between("to", "from")).alias("longest_outage_s"))
    days = observed.select("query_id", "start", "end", _days("start", "end")).withColumn("observed_s", _share("start", "end"))
    return days.join(up_s, ["query_id", "day"], "left").join(outages, ["query_id", "day"], "left").select(
        "query_id", "day", F.coalesce("up_s", F.lit(0.0)).alias("up_s"), "observed_s",
        F.when(F.col("observed_s") > 0, F.coalesce("up_s", F.lit(0.0)) / F.col("observed_s")).alias("availability"),
        F.coalesce("outages", F.lit(0)).cast("long").alias("outages"), "longest_outage_s")


# SQL stating what the jobs above return (DuckDB dialect, tables as views,
# session time zone UTC), used to check them.

_PARSED = """(SELECT *, progress_json::JSON AS j FROM (SELECT DISTINCT * FROM query_events)
  WHERE event = 'progress' AND json_valid(progress_json) AND json_type(progress_json) = 'OBJECT')"""

DEDUP_EVENTS_SQL = "SELECT DISTINCT * FROM query_events"

RUN_SUMMARY_SQL = """
SELECT max(query_id) AS query_id, run_id, max(query_name) AS query_name,
       min(event_time) FILTER (WHERE event = 'started') AS started_at,
       max(event_time) FILTER (WHERE event = 'terminated') AS ended_at,
       count(DISTINCT batch_id) FILTER (WHERE event = 'progress') AS batches,
       CAST(coalesce(sum(num_input_rows) FILTER (WHERE event = 'progress'), 0) AS BIGINT) AS input_rows,
       CASE max(CASE WHEN event = 'terminated' THEN (exception IS NOT NULL)::INT END)
            WHEN 1 THEN 'failed' WHEN 0 THEN 'succeeded' ELSE 'open' END AS outcome
FROM (SELECT DISTINCT * FROM query_events) GROUP BY run_id
"""

FAILED_RUNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM query_events),
f AS (SELECT run_id, max(query_id) AS query_id, max(query_name) AS query_name, max(event_time) AS failed_at,
             arg_max(exception, event_time) AS exception
      FROM d WHERE event = 'terminated' AND exception IS NOT NULL GROUP BY run_id),
l AS (SELECT run_id, max(batch_id) AS last_batch_id FROM d WHERE event = 'progress' GROUP BY run_id)
SELECT f.query_id, f.run_id, f.query_name, f.failed_at,
       trim(split_part(split_part(f.exception, chr(10), 1), ':', 1)) AS error_class, l.last_batch_id
FROM f LEFT JOIN l USING (run_id)
"""

RESTARTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM query_events),
q AS (SELECT query_id, count(DISTINCT run_id) AS runs,
             max(batch_id) FILTER (WHERE event = 'progress') AS max_batch_id FROM d GROUP BY query_id),
b AS (SELECT query_id, count(*) AS repeated_batches FROM (
        SELECT query_id, batch_id FROM d WHERE event = 'progress' AND batch_id IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT run_id) > 1) GROUP BY query_id)
SELECT q.query_id, runs, runs - 1 AS restarts, CAST(coalesce(repeated_batches, 0) AS BIGINT) AS repeated_batches,
       max_batch_id
FROM q LEFT JOIN b USING (query_id)
"""

DURATION_BREAKDOWN_SQL = f"""
SELECT query_name, count(*) AS batches,
       CAST(coalesce(sum((j->>'$.durationMs.addBatch')::BIGINT), 0) AS BIGINT) AS add_batch_ms,
       CAST(coalesce(sum((j->>'$.durationMs.getBatch')::BIGINT), 0) AS BIGINT) AS get_batch_ms,
       CAST(coalesce(sum((j->>'$.durationMs.latestOffset')::BIGINT), 0) AS BIGINT) AS latest_offset_ms,
       CAST(coalesce(sum((j->>'$.durationMs.queryPlanning')::BIGINT), 0) AS BIGINT) AS query_planning_ms,
       CAST(coalesce(sum((j->>'$.durationMs.walCommit')::BIGINT), 0) AS BIGINT) AS wal_commit_ms,
       CAST(coalesce(sum((j->>'$.durationMs.triggerExecution')::BIGINT), 0) AS BIGINT) AS trigger_ms
FROM {_PARSED} GROUP BY query_name
"""

SLOW_BATCHES_SQL = f"""
WITH p AS (SELECT query_id, run_id, batch_id, (j->>'$.durationMs.triggerExecution')::BIGINT AS trigger_ms,
                  (j->>'$.durationMs.addBatch')::BIGINT AS add_batch_ms FROM {_PARSED}),
m AS (SELECT query_id, CAST(quantile_disc(trigger_ms, 0.5) AS BIGINT) AS median_ms FROM p GROUP BY query_id)
SELECT query_id, run_id, batch_id, trigger_ms, median_ms, add_batch_ms
FROM p JOIN m USING (query_id) WHERE trigger_ms >= 10 * median_ms
"""

ANOMALY_FLAGS_SQL = f"""
WITH p AS (SELECT query_id, run_id, batch_id, (j->>'$.durationMs.triggerExecution')::BIGINT AS trigger_ms
           FROM {_PARSED}),
s AS (SELECT query_id, count(trigger_ms) AS n, avg(trigger_ms) AS mean, stddev_samp(trigger_ms) AS sd
      FROM p GROUP BY query_id),
z AS (SELECT p.*, CASE WHEN n >= 2 AND sd > 0 THEN (trigger_ms - mean) / sd END AS z FROM p JOIN s USING (query_id))
SELECT query_id, run_id, batch_id, trigger_ms, z, coalesce(z > 3, false) AS slow FROM z
"""

DURATION_MODEL_SQL = f"""
WITH p AS (SELECT query_name, (j->>'$.numInputRows')::DOUBLE AS x,
                  (j->>'$.durationMs.triggerExecution')::DOUBLE AS y FROM {_PARSED} WHERE query_name IS NOT NULL)
SELECT query_name, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM p GROUP BY query_name
"""


def hourly_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per query name (NULL its own group) and UTC hour of event time:
    distinct progress events, input rows, empty batches and mean processed
    rows per second over the batches that parsed."""
    from rivulet.functions.time import utc_floor

    df = with_progress(distinct_events(events(spark, folder)).filter(F.col("event") == "progress"))
    rate = field(F.col("p"), "$.processedRowsPerSecond", "double")
    return df.groupBy("query_name", utc_floor("event_time", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("num_input_rows"), F.lit(0)).cast("long").alias("input_rows"),
        F.count_if(F.col("num_input_rows") == 0).alias("empty_batches"),
        F.avg(rate).alias("avg_rows_per_second"),
    )


HOURLY_THROUGHPUT_SQL = f"""
SELECT query_name, date_trunc('hour', event_time) AS hour, count(*) AS batches,
       CAST(coalesce(sum(num_input_rows), 0) AS BIGINT) AS input_rows,
       count(*) FILTER (WHERE num_input_rows = 0) AS empty_batches,
       avg(CASE WHEN json_valid(progress_json) AND json_type(progress_json) = 'OBJECT'
                THEN (progress_json::JSON->>'$.processedRowsPerSecond')::DOUBLE END) AS avg_rows_per_second
FROM (SELECT DISTINCT * FROM query_events) WHERE event = 'progress' GROUP BY ALL
"""

_STATE_SUM = "list_sum(CAST(json_extract(j, '$.stateOperators[*].{f}') AS BIGINT[]))"
_HAS_STATE = "coalesce(json_array_length(j, '$.stateOperators'), 0) > 0"

QUERY_METRICS_TABLE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM query_events),
p AS (SELECT *, CASE WHEN event = 'progress' AND json_valid(progress_json) AND json_type(progress_json) = 'OBJECT'
                     THEN progress_json::JSON END AS j FROM d)
SELECT event, query_id, run_id, query_name, event_time, batch_id, exception,
       coalesce((j->>'$.numInputRows')::BIGINT, num_input_rows) AS num_input_rows,
       (j->>'$.processedRowsPerSecond')::DOUBLE AS processed_rows_per_second,
       (j->>'$.durationMs.triggerExecution')::BIGINT AS trigger_ms,
       CAST((j->>'$.eventTime.watermark')::TIMESTAMPTZ AS TIMESTAMPTZ) AS watermark,
       CASE WHEN {_HAS_STATE} THEN {_STATE_SUM.format(f='numRowsDroppedByWatermark')} END AS dropped_by_watermark,
       CASE WHEN event = 'progress' THEN j IS NOT NULL END AS parse_ok
FROM p
"""

WATERMARK_DROPS_SQL = f"""
SELECT query_id, CAST(event_time AS DATE) AS day, count(*) AS batches,
       CAST(sum({_STATE_SUM.format(f='numRowsDroppedByWatermark')}) AS BIGINT) AS dropped,
       max((j->>'$.eventTime.watermark')::TIMESTAMPTZ) AS last_watermark
FROM {_PARSED} WHERE {_HAS_STATE} GROUP BY ALL
"""

STATE_GROWTH_SQL = f"""
WITH e AS (SELECT query_id, event_time, batch_id, {_STATE_SUM.format(f='numRowsTotal')} AS state_rows,
                  {_STATE_SUM.format(f='memoryUsedBytes')} AS memory
           FROM {_PARSED} WHERE {_HAS_STATE})
SELECT query_id, arg_min(state_rows, (event_time, batch_id, state_rows)) AS first_state_rows,
       arg_max(state_rows, (event_time, batch_id, state_rows)) AS last_state_rows, max(memory) AS peak_memory
FROM e GROUP BY query_id
"""
