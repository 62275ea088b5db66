"""Jobs over the people feed (one row per line of the landed CSV files).

The feed's ``age`` is raw text; typed views use ``strict_int`` (an optional
minus sign and digits within the 32-bit range, else NULL) and ``valid_age``
(the same within 0 to 150).  Times are TIMESTAMP instants; "hour" and "day"
are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import name_key, strict_int, valid_age, with_name_key
from rivulet.functions.time import seconds_between, utc_date, utc_floor
from rivulet.jobs.tables import table
from rivulet.operators.history import change_history
from rivulet.operators.panes import trailing_counts
from rivulet.operators.sessions import sessions
from rivulet.operators.steps import (
    add_columns,
    filter_all,
    remove_columns,
    select_exprs,
    stamp_time,
    window_count,
)

HOUR = 3600
DAY = 86400


def people(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "people_feed")


def typed_people(df: DataFrame) -> DataFrame:
    """The feed with ``age`` typed as INT by the declared schema's rule."""
    return df.withColumn("age", strict_int("age"))


def declared_schema_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Lines under the declared schema: text kept as written, age typed,
    no row ever dropped."""
    return typed_people(people(spark, folder)).select(
        "file_name", "line_no", "name", "surname", "age", "process_time")


def bad_row_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason``: 'bad_age' for non-NULL age text that is not an
    integer within 0 to 150, else 'no_time' for a NULL process_time, else
    NULL (a usable row)."""
    bad_age = F.col("age").isNotNull() & valid_age("age").isNull()
    return df.withColumn(
        "reason",
        F.when(bad_age, "bad_age").when(F.col("process_time").isNull(), "no_time"),
    )


def bad_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose age or time cannot be used, with the first reason."""
    df = bad_row_reason(people(spark, folder))
    return df.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "name", "surname", F.col("age").alias("age_text"),
        "process_time", "reason")


def constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """String constants dummyNum1 = '1', dummyNum2 = '2' appended, and
    surname replaced in place by 'n/a'."""
    return add_columns(people(spark, folder), {"dummyNum1": "1", "dummyNum2": "2", "surname": "n/a"})


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """age and landed_at removed; the unknown name 'missing' is ignored."""
    return remove_columns(people(spark, folder), ["age", "missing", "landed_at"])


def projected_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """SQL projection with a key, a cast and a generator: one row per
    '-'-separated part of the surname."""
    return select_exprs(people(spark, folder), [
        "name",
        "upper(trim(name)) AS name_key",
        "date_from_unix_date(CAST(floor(unix_micros(process_time) / 86400000000) AS INT)) AS day",
        "explode(split(surname, '-', -1)) AS surname_part",
    ])


def adults_named_b(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows kept when every predicate is TRUE: name LIKE 'B%' and
    age >= 18."""
    df = typed_people(people(spark, folder))
    return filter_all(df, ["name LIKE 'B%'", "age >= 18"]).select(
        "name", "surname", "age", "process_time")


def run_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with one run timestamp, sparkProcessTime, constant over the run.

    On a batch frame ``current_timestamp()`` is fixed once per query
    execution, so the stamp is a moment of the run itself."""
    df = people(spark, folder).select("name", "surname", "age", "process_time")
    return stamp_time(df, "sparkProcessTime", mode="batch")


def stamped_ka_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp the run time, keep names starting with 'Ka' (case-sensitive, raw
    text), project the stamp and the name."""
    df = stamp_time(people(spark, folder), "sparkProcessTime", mode="batch")
    df = filter_all(df, ["name LIKE 'Ka%'"])
    return select_exprs(df, ["sparkProcessTime", "name"])


def scalar_families(spark: SparkSession, folder: str) -> DataFrame:
    """One string, date, math, array and boolean expression per row, as SQL
    text over the typed feed."""
    df = people(spark, folder).withColumn("age_int", strict_int("age"))
    return select_exprs(df, [
        "file_name",
        "line_no",
        "char_length(name) AS name_len",
        "timestamp_micros(unix_micros(process_time) - pmod(unix_micros(process_time), 3600000000)) AS hour",
        "CAST(floor(age_int / 10) * 10 AS INT) AS age_decade",
        "element_at(split(surname, '-', 2), 1) AS first_part",
        "age_int >= 18 AS is_adult",
    ])


def window_counts_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per name in 2-minute windows sliding by 1 minute, every row
    counted however late (the complete result)."""
    counts = window_count(people(spark, folder), "process_time", "2 minutes", "1 minute", ["name"])
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "name", "count")


def window_counts_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per tumbling one-hour window of process time, no keys."""
    counts = window_count(people(spark, folder), "process_time", "1 hour", "1 hour")
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "count")


def session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's activity sessions, split by gaps of 30 minutes or more."""
    df = people(spark, folder).filter(F.col("name").isNotNull())
    return sessions(df, ["name"], "process_time", 1800)


def age_stats_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per one-hour window: rows, rows with a valid age, and min, max and
    mean of valid ages."""
    df = people(spark, folder).filter(F.col("process_time").isNotNull())
    age = valid_age("age")
    return df.groupBy(utc_floor("process_time", HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(age).alias("aged"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
        F.avg(age).alias("avg_age"),
    )


def distinct_names_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: exact rows and a HyperLogLog++ estimate (1% relative
    standard deviation) of distinct raw names."""
    df = people(spark, folder).filter(F.col("process_time").isNotNull())
    return df.groupBy(utc_floor("process_time", HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("name", 0.01).cast("double").alias("distinct_names_est"),
    )


def age_percentiles_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: exact count of valid ages and approximate median and
    90th percentile (rank error at most n / 10000)."""
    df = people(spark, folder).select(utc_date("process_time").alias("day"), valid_age("age").alias("a"))
    df = df.filter(F.col("day").isNotNull() & F.col("a").isNotNull())
    pct = F.percentile_approx("a", [0.5, 0.9], 10000)
    return df.groupBy("day").agg(F.count(F.lit(1)).alias("n"), pct.alias("p")).select(
        "day", "n", F.col("p")[0].cast("int").alias("p50"), F.col("p")[1].cast("int").alias("p90"))


def heavy_hitter_names(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Names with at least ``share`` of the non-NULL names.  Counts are
    exact: per-name partial counts are combined map-side, so the shuffle
    carries one row per task and name.  The total is one number, counted
    first and used as a literal threshold."""
    df = people(spark, folder).filter(F.col("name").isNotNull())
    total = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = df.groupBy("name").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.filter(F.col("est_rows") >= F.lit(total * share))


def distinct_people_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with name and surname, and a HyperLogLog++ estimate (0.5%
    relative standard deviation) of distinct (name, surname) pairs."""
    df = people(spark, folder).filter(F.col("name").isNotNull() & F.col("surname").isNotNull())
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("name", "surname"), 0.005).cast("double").alias("persons_est"),
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values and the
    longest text in code points (NULL for non-text columns).

    Columns are unpivoted to (column, value) so one aggregation counts
    distinct values of all columns; partial aggregation collapses repeats of
    a hot value before the shuffle.
    """
    df = people(spark, folder)
    text_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    time_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"}
    cells = df.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            (F.unix_micros(c) if c in time_cols else F.col(c)).cast("string").alias("v"),
            (F.char_length(c) if c in text_cols else F.lit(None).cast("int")).alias("chars"),
        )
        for c in df.columns
    ])).alias("cell")).select("cell.*")
    per_value = cells.groupBy("column_name", "v").agg(
        F.count(F.lit(1)).alias("k"), F.max("chars").alias("chars"))
    return per_value.groupBy("column_name").agg(
        F.sum("k").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("k")).otherwise(0)).alias("nulls"),
        F.count("v").alias("distinct_values"),
        F.max("chars").cast("int").alias("max_chars"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings grouped by normalized key: variant count, rows and the
    most frequent spelling (ties: smallest in code point order)."""
    df = people(spark, folder).filter(F.col("name").isNotNull())
    spelled = df.groupBy("name").agg(F.count(F.lit(1)).alias("k")).withColumn("name_key", name_key("name"))
    spelled = spelled.filter(F.col("name_key").isNotNull())
    return spelled.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("k").alias("rows"),
        F.min_by("name", F.struct((-F.col("k")).alias("nk"), F.col("name"))).alias("top_spelling"),
    )


def dedup_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (file_name, line_no): copies of a line are identical."""
    return people(spark, folder).dropDuplicates(["file_name", "line_no"])


def first_delivery_of_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (name, surname, age, process_time), NULL equal
    to NULL: the earliest landing, then smallest file_name and line_no."""
    keys = ["name", "surname", "age", "process_time"]
    first = F.min(F.struct("landed_at", "file_name", "line_no")).alias("m")
    return people(spark, folder).groupBy(*keys).agg(first).select(
        F.col("m.file_name").alias("file_name"), F.col("m.line_no").alias("line_no"),
        *keys, F.col("m.landed_at").alias("landed_at"))


def file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, distinct line numbers, unusable ages, missing
    and late (over 15 minutes before landing) times, and the time range."""
    df = people(spark, folder)
    late = F.col("process_time") < F.col("landed_at") - F.expr("INTERVAL 15 MINUTES")
    bad_age = F.col("age").isNotNull() & valid_age("age").isNull()
    per_line = df.groupBy("file_name", "line_no").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad_age).alias("bad_age"),
        F.count_if(F.col("process_time").isNull()).alias("no_time"),
        F.count_if(late).alias("late"),
        F.min("process_time").alias("min_time"),
        F.max("process_time").alias("max_time"),
    )
    return per_line.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("bad_age").alias("bad_age"),
        F.sum("no_time").alias("no_time"),
        F.sum("late").alias("late"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
    )


def landing_lag(df: DataFrame, time: str, late_seconds: int = 900) -> DataFrame:
    """Per UTC landing day: rows with an event time, rows landing more than
    ``late_seconds`` after it, and mean and maximum lag in seconds."""
    df = df.filter(F.col(time).isNotNull())
    lag = seconds_between("landed_at", time)
    return df.groupBy(utc_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_seconds).alias("late"),
        F.avg(lag).alias("avg_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )


def late_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lag of the people feed per landing day."""
    return landing_lag(people(spark, folder), "process_time")


def alias_late_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lag of the alias feed per landing day."""
    return landing_lag(table(spark, folder, "alias_feed"), "spark_process_time")


def top_names_per_hour(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent raw names per hour (ties: smaller name first).
    Ranking runs over per-(hour, name) counts, not over rows."""
    df = people(spark, folder).filter(F.col("name").isNotNull() & F.col("process_time").isNotNull())
    counts = df.groupBy(utc_floor("process_time", HOUR).alias("hour"), "name").agg(
        F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("hour").orderBy(F.col("rows").desc(), F.col("name").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "hour", F.col("rank").cast("int").alias("rank"), "name", "rows")


def name_surges(spark: SparkSession, folder: str, least: int = 5, factor: int = 10) -> DataFrame:
    """Times at which a name suddenly turns up far more often than before.

    At each whole minute, the lines of the last hour are held against those of the
    24 hours before it.  A name surges while it has at least ``least`` recent lines
    and ``factor`` times as many an hour as before.  One row per name and unbroken
    run of such minutes, with its highest hourly count.  The first 25 hours of the
    feed aren't judged, as too little comes before them.
    """
    lines = people(spark, folder).filter("process_time IS NOT NULL")
    # Lines become counts per spelling and minute before spellings are matched, so a frequent name fills no task.
    minutes = lines.dropDuplicates(["file_name", "line_no"]).groupBy("name", utc_floor("process_time", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("lines"))
    keyed = with_name_key(minutes, "name").filter("name_key IS NOT NULL")
    firsts = lines.groupBy("name").agg(F.min(F.unix_micros("process_time")).alias("first")).filter(name_key("name").isNotNull())
    judged = (firsts.agg(F.ceil(F.min("first") / 60_000_000) * 60).first()[0] or 0) + HOUR + DAY
    spans = {"recent": (HOUR, 0), "before": (HOUR + DAY, HOUR)}
    counts = trailing_counts(keyed, "minute", 60, spans, ["name_key"], "lines")
    surging = counts.filter((F.col("recent") >= least) & (F.col("recent") * 24 >= F.col("before") * factor) & (F.col("until") > judged))
    surging = surging.withColumn("since", F.greatest("since", F.lit(judged)))
    by_name = Window.partitionBy("name_key").orderBy("since")
    starts = F.coalesce(F.col("since") > F.lag("until").over(by_name), F.lit(True))
    runs = surging.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_name))
    return runs.groupBy("name_key", "run").agg(
        F.timestamp_seconds(F.min("since")).alias("surge_start"), F.timestamp_seconds(F.max("until") - 60).alias("surge_end"),
        F.max("recent").alias("peak")).drop("run")


def latest_by_person(df: DataFrame) -> DataFrame:
    """Current row per (name, surname): greatest process_time, then
    landed_at, file_name, line_no.  Age typed."""
    df = df.filter(F.col("name").isNotNull() & F.col("surname").isNotNull() & F.col("process_time").isNotNull())
    best = F.max(F.struct("process_time", "landed_at", "file_name", "line_no", "age")).alias("m")
    return df.groupBy("name", "surname").agg(best).select(
        "name", "surname", strict_int("m.age").alias("age"),
        F.col("m.process_time").alias("process_time"), F.col("m.file_name").alias("file_name"))


def age_history(df: DataFrame) -> DataFrame:
    """Versioned age per (name, surname): a new version starts at the first
    row and at each change of age in (process_time, file_name, line_no)
    order; valid_to is the next version's start."""
    df = df.withColumn("age", strict_int("age")).filter(
        F.col("name").isNotNull() & F.col("surname").isNotNull()
        & F.col("process_time").isNotNull() & F.col("age").isNotNull())
    return change_history(df, ["name", "surname"], ["process_time", "file_name", "line_no"], "age").select(
        "name", "surname", "age", "valid_from", "valid_to", "is_current")


def latest_people(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_person(people(spark, folder))


def people_age_history(spark: SparkSession, folder: str) -> DataFrame:
    return age_history(people(spark, folder))


# SQL stating what the jobs above return (DuckDB dialect, tables as views,
# session time zone UTC), used to check them.

_INT = "CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END"
_AGE = f"CASE WHEN ({_INT}) BETWEEN 0 AND 150 THEN ({_INT}) END"

DECLARED_SCHEMA_PARSE_SQL = f"""
SELECT file_name, line_no, name, surname, {_INT} AS age, process_time FROM people_feed
"""

BAD_ROWS_QUARANTINE_SQL = f"""
SELECT file_name, line_no, name, surname, age AS age_text, process_time,
       CASE WHEN age IS NOT NULL AND ({_AGE}) IS NULL THEN 'bad_age' ELSE 'no_time' END AS reason
FROM people_feed
WHERE (age IS NOT NULL AND ({_AGE}) IS NULL) OR process_time IS NULL
"""

CONSTANT_COLUMNS_SQL = """
SELECT file_name, line_no, name, 'n/a' AS surname, age, process_time, landed_at,
       '1' AS dummyNum1, '2' AS dummyNum2
FROM people_feed
"""

DROP_COLUMNS_SQL = "SELECT file_name, line_no, name, surname, process_time FROM people_feed"

ADULTS_NAMED_B_SQL = f"""
SELECT name, surname, {_INT} AS age, process_time FROM people_feed
WHERE name LIKE 'B%' AND ({_INT}) >= 18
"""

STAMPED_KA_NAMES_COUNT_SQL = "SELECT name FROM people_feed WHERE name LIKE 'Ka%'"

WINDOW_COUNTS_COMPLETE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, process_time) - k * INTERVAL 1 MINUTE AS window_start,
       time_bucket(INTERVAL 1 MINUTE, process_time) + (2 - k) * INTERVAL 1 MINUTE AS window_end,
       name, count(*) AS count
FROM people_feed, (VALUES (0), (1)) AS t(k)
WHERE process_time IS NOT NULL
GROUP BY ALL
"""

WINDOW_COUNTS_TUMBLING_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, process_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, process_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS count
FROM people_feed WHERE process_time IS NOT NULL GROUP BY ALL
"""

SESSION_WINDOWS_SQL = """
WITH t AS (
  SELECT name, process_time,
         CASE WHEN lag(process_time) OVER w IS NULL
                OR process_time >= lag(process_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM people_feed WHERE name IS NOT NULL AND process_time IS NOT NULL
  WINDOW w AS (PARTITION BY name ORDER BY process_time)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY name ORDER BY process_time, new_s DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM t)
SELECT name, min(process_time) AS session_start, max(process_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS rows
FROM s GROUP BY name, sid
"""

AGE_STATS_PER_HOUR_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, process_time) AS window_start, count(*) AS rows,
       count({_AGE}) AS aged, min({_AGE}) AS min_age, max({_AGE}) AS max_age, avg({_AGE}) AS avg_age
FROM people_feed WHERE process_time IS NOT NULL GROUP BY 1
"""

HEAVY_HITTER_NAMES_SQL = """
SELECT name, count(*) AS est_rows FROM people_feed WHERE name IS NOT NULL GROUP BY name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM people_feed WHERE name IS NOT NULL)
"""

COLUMN_PROFILE_SQL = """
SELECT 'file_name' AS column_name, count(*) AS rows, count(*) - count(file_name) AS nulls,
       count(DISTINCT file_name) AS distinct_values, max(length(file_name))::INTEGER AS max_chars FROM people_feed
UNION ALL SELECT 'line_no', count(*), count(*) - count(line_no), count(DISTINCT line_no), NULL FROM people_feed
UNION ALL SELECT 'name', count(*), count(*) - count(name), count(DISTINCT name), max(length(name)) FROM people_feed
UNION ALL SELECT 'surname', count(*), count(*) - count(surname), count(DISTINCT surname), max(length(surname)) FROM people_feed
UNION ALL SELECT 'age', count(*), count(*) - count(age), count(DISTINCT age), max(length(age)) FROM people_feed
UNION ALL SELECT 'process_time', count(*), count(*) - count(process_time), count(DISTINCT process_time), NULL FROM people_feed
UNION ALL SELECT 'landed_at', count(*), count(*) - count(landed_at), count(DISTINCT landed_at), NULL FROM people_feed
"""

SPELLING_VARIANTS_SQL = """
WITH s AS (SELECT name, lower(trim(nfc_normalize(name))) AS name_key, count(*) AS k
           FROM people_feed WHERE name IS NOT NULL GROUP BY name)
SELECT name_key, count(*) AS variants, sum(k) AS rows,
       arg_min(name, (-k, name)) AS top_spelling
FROM s WHERE name_key <> '' GROUP BY name_key
"""

DEDUP_REDELIVERED_LINES_SQL = "SELECT DISTINCT * FROM people_feed"

FIRST_DELIVERY_OF_RECORDS_SQL = """
SELECT file_name, line_no, name, surname, age, process_time, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY name, surname, age, process_time
                               ORDER BY landed_at, file_name, line_no) AS r FROM people_feed)
WHERE r = 1
"""

FILE_AUDIT_SQL = f"""
SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,
       count(*) FILTER (WHERE age IS NOT NULL AND ({_AGE}) IS NULL) AS bad_age,
       count(*) FILTER (WHERE process_time IS NULL) AS no_time,
       count(*) FILTER (WHERE process_time < landed_at - INTERVAL 15 MINUTE) AS late,
       min(process_time) AS min_time, max(process_time) AS max_time
FROM people_feed GROUP BY file_name
"""

LATE_ARRIVAL_LAG_SQL = """
SELECT CAST(landed_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(process_time) > 900000000) AS late,
       avg((epoch_us(landed_at) - epoch_us(process_time)) / 1e6) AS avg_lag_s,
       max((epoch_us(landed_at) - epoch_us(process_time)) / 1e6) AS max_lag_s
FROM people_feed WHERE process_time IS NOT NULL GROUP BY 1
"""

TOP_NAMES_PER_HOUR_SQL = """
SELECT hour, rank, name, rows FROM (
  SELECT hour, name, rows, CAST(row_number() OVER (PARTITION BY hour ORDER BY rows DESC, name) AS INTEGER) AS rank
  FROM (SELECT date_trunc('hour', process_time) AS hour, name, count(*) AS rows FROM people_feed
        WHERE name IS NOT NULL AND process_time IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

LATEST_BY_PERSON_SQL = f"""
SELECT name, surname, {_INT} AS age, process_time, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY name, surname
            ORDER BY process_time DESC, landed_at DESC, file_name DESC, line_no DESC) AS r
  FROM people_feed WHERE name IS NOT NULL AND surname IS NOT NULL AND process_time IS NOT NULL)
WHERE r = 1
"""

AGE_HISTORY_SQL = f"""
WITH t AS (SELECT name, surname, {_INT} AS age, process_time, file_name, line_no FROM people_feed
           WHERE name IS NOT NULL AND surname IS NOT NULL AND process_time IS NOT NULL AND ({_INT}) IS NOT NULL),
s AS (SELECT *, lag(age) OVER (PARTITION BY name, surname ORDER BY process_time, file_name, line_no) AS prev FROM t),
v AS (SELECT * FROM s WHERE prev IS NULL OR prev <> age)
SELECT name, surname, age, process_time AS valid_from,
       lead(process_time) OVER (PARTITION BY name, surname ORDER BY process_time, file_name, line_no) AS valid_to,
       lead(process_time) OVER (PARTITION BY name, surname ORDER BY process_time, file_name, line_no) IS NULL AS is_current
FROM v
"""

SCALAR_FAMILIES_SQL = f"""
SELECT file_name, line_no, CAST(length(name) AS INTEGER) AS name_len, date_trunc('hour', process_time) AS hour,
       CAST(floor(({_INT}) / 10) * 10 AS INTEGER) AS age_decade,
       split_part(surname, '-', 1) AS first_part, ({_INT}) >= 18 AS is_adult
FROM people_feed
"""

PROJECTED_EXPRESSIONS_SQL = """
SELECT name, upper(trim(name, ' ')) AS name_key, CAST(process_time AS DATE) AS day,
       unnest(string_split(surname, '-')) AS surname_part
FROM people_feed WHERE surname IS NOT NULL
"""

ALIAS_LATE_ARRIVAL_LAG_SQL = """
SELECT CAST(landed_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(spark_process_time) > 900000000) AS late,
       avg((epoch_us(landed_at) - epoch_us(spark_process_time)) / 1e6) AS avg_lag_s,
       max((epoch_us(landed_at) - epoch_us(spark_process_time)) / 1e6) AS max_lag_s
FROM alias_feed WHERE spark_process_time IS NOT NULL GROUP BY 1
"""
