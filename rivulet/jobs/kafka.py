"""Jobs over Kafka records (Spark's Kafka source shape: key, value, topic,
partition, offset, timestamp, timestampType).

Payloads are decoded as UTF-8 with invalid sequences replaced by U+FFFD and
parsed as JSON through Spark's VARIANT type, so a cut-off message, plain text
or a bare scalar is recognised without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.json import field, flat_message, integer_field, iso_timestamp, json_object
from rivulet.functions.text import strict_int, utf8_text
from rivulet.functions.time import seconds_between, utc_floor
from rivulet.jobs.tables import stream, table
from rivulet.operators.joins import interval_join
from rivulet.operators.repeats import mark_repeats
from rivulet.sinks.writers import es_documents, kafka_messages
from rivulet.sources.kafka import kafka_payload
from rivulet.streaming.runner import run_location, stream_to_folder

# Fields of a person message; VARIANT where the kind of value matters.
PERSON_FIELDS = ("name variant, surname string, age variant, event_time string, source string, "
                 "tags array<string>, address struct<city: string>")

MINUTE = 60
HOUR = 3600


def records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "kafka_records")


def parsed_payload(df: DataFrame) -> DataFrame:
    """Adds ``payload`` (decoded text), ``ok`` (payload is a JSON object),
    the person fields and ``name_is_text`` (the name is a JSON string); all
    parsed fields are NULL when ``ok`` is false.  The payload is parsed
    once."""
    df = df.withColumn("payload", utf8_text("value")).withColumn("__o", json_object("payload", PERSON_FIELDS))
    o = F.col("__o")
    return df.select(
        "*",
        o.isNotNull().alias("ok"),
        field(o["name"], "$", "string").alias("name"),
        (F.schema_of_variant(o["name"]) == "STRING").alias("name_is_text"),
        o["surname"].alias("surname"),
        integer_field(o["age"], "$").alias("age"),
        iso_timestamp(o["event_time"]).alias("event_time"),
        o["source"].alias("source"),
        o["tags"].alias("tags"),
        o["address"]["city"].alias("city"),
    ).drop("__o")


def value_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every record reduced to ``value STRING``, the decoded payload."""
    return kafka_payload(records(spark, folder))


def payload_to_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its payload parsed into typed person columns and
    ``ok`` flagging payloads that are not a JSON object."""
    return parsed_payload(records(spark, folder)).select(
        "topic", "partition", "offset", "ok", "name", "surname", "age", "event_time",
        "source", "tags", "city")


def quarantine_reason(df: DataFrame) -> Column:
    """First reason a record's payload is unusable, NULL when it is a JSON
    object: null_value, empty, bad_utf8, not_json."""
    raw = F.col("value").cast("string")
    return (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.octet_length("value") == 0, "empty")
        .when(~F.is_valid_utf8(raw), "bad_utf8")
        .when(json_object(utf8_text("value")).isNull(), "not_json")
    )


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose payload is not a JSON object, with the reason."""
    df = records(spark, folder).withColumn("reason", quarantine_reason(records(spark, folder)))
    return df.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", utf8_text("value").alias("payload"))


def payload_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed person messages of the ingestion topics per source in
    10-minute windows of event time; every record counts, however late."""
    df = parsed_payload(records(spark, folder).filter(F.col("topic").isin("ingestion", "ingestion-retry")))
    df = df.filter(F.col("ok") & F.col("event_time").isNotNull())
    start = utc_floor("event_time", 600)
    return df.groupBy(start.alias("window_start"), "source").agg(F.count(F.lit(1)).alias("count")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end"),
        "source", "count")


def duplicate_free(spark: SparkSession, folder: str) -> DataFrame:
    """Records that do not repeat an earlier record of their partition: a
    repeat has a lower offset, equal key and value (NULL equal to NULL) and
    a timestamp at most 60 seconds away, earlier or later, as create times may
    run out of order.

    Repeats are found with a time-range window per (topic, partition, key,
    value) and hour, never by pairing records, so a message sent many times
    (a heartbeat, a tombstone) costs one sorted pass, not a quadratic join.
    """
    rec = records(spark, folder).select("topic", "partition", "offset", "key", "value", "timestamp")
    marked = mark_repeats(rec, ["topic", "partition", "key", "value"],
                          "timestamp", "offset", 60)
    return marked.filter(~F.col("is_repeat")).select(
        "topic", "partition", "offset", utf8_text("value").alias("value_text"))


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, records and missing offsets."""
    return records(spark, folder).groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
    ).withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))


def topic_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records and payload bytes per topic and UTC minute of record time."""
    return records(spark, folder).groupBy("topic", utc_floor("timestamp", MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
    )


def latest_by_key(df: DataFrame) -> DataFrame:
    """Latest record per (topic, partition, key) by offset; keys whose
    latest value is NULL (a tombstone) are removed."""
    df = df.filter(F.col("key").isNotNull())
    last = F.max_by(F.struct("offset", "value"), "offset").alias("m")
    out = df.groupBy("topic", "partition", "key").agg(last)
    return out.filter(F.col("m.value").isNotNull()).select(
        "topic", "partition", "key", F.col("m.offset").alias("offset"),
        utf8_text("m.value").alias("value_text"))


def latest_records(spark: SparkSession, folder: str) -> DataFrame:
    return latest_by_key(records(spark, folder))


def event_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC hour of record time: records with a parseable
    event_time, and mean and maximum of record time minus event time."""
    df = parsed_payload(records(spark, folder)).filter(F.col("ok") & F.col("event_time").isNotNull())
    lag = seconds_between("timestamp", "event_time")
    return df.groupBy("topic", utc_floor("timestamp", HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.avg(lag).alias("avg_lag_s"), F.max(lag).alias("max_lag_s"))


def top_keys_per_hour(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent keys per UTC hour (ties: smaller key bytes)."""
    df = records(spark, folder).filter(F.col("key").isNotNull())
    counts = df.groupBy(utc_floor("timestamp", HOUR).alias("hour"), "key").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("hour").orderBy(F.col("records").desc(), F.col("key").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "hour", F.col("rank").cast("int").alias("rank"), utf8_text("key").alias("key_text"), "records")


def people_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed person messages joined to alias rows with the same name whose
    time falls from 0 to 1 hour after the message's event time."""
    msgs = parsed_payload(records(spark, folder)).filter(
        F.col("ok") & F.col("event_time").isNotNull() & F.col("name_is_text"))
    msgs = msgs.select("topic", "partition", "offset", "name", "event_time")
    alias = table(spark, folder, "alias_feed").select(
        "namerino", F.col("surname").alias("alias_surname"), "spark_process_time")
    pairs = interval_join(msgs, alias, [("name", "namerino")], "event_time", "spark_process_time", 0, 3600)
    return pairs.select("topic", "partition", "offset", "name", "event_time", "alias_surname", "spark_process_time")


def people_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each typed people row as one keyless JSON message, NULL fields
    omitted."""
    df = table(spark, folder, "people_feed").select(
        "name", "surname", strict_int("age").alias("age"), "process_time")
    return kafka_messages(df).select(F.col("value").alias("message"))


def people_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Typed people rows as documents for the index resource spark/people."""
    df = table(spark, folder, "people_feed").select(
        "name", "surname", strict_int("age").alias("age"), "process_time")
    return es_documents(df, "spark", "people")


def ingestion_to_enriched(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Topic ``ingestion`` streamed, reduced to its payload string, and each
    row encoded as the keyless JSON message published to topic
    ``enriched``.

    The record stream is replayed from the stored records (same shape as
    Spark's Kafka source); the messages land in a checkpointed folder that
    is returned.  ``sinks.kafka_writer`` publishes the same frame to a broker.
    """
    name = "kafka_ingestion_to_enriched"
    src = stream(spark, folder, "kafka_records").filter(F.col("topic") == "ingestion")
    msgs = kafka_messages(kafka_payload(src)).select(F.col("value").alias("message"))
    return stream_to_folder(msgs, name, run_location(spark, name, run_id))


def ingestion_flattened(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Topic ``ingestion`` streamed and published to topic ``enriched`` with the
    fields of each payload at top level, whatever they are called, and two typed
    constants.  As in ``ingestion_to_enriched``, the messages land in a
    checkpointed folder that is returned."""
    name = "kafka_flatten_to_enriched"
    src = stream(spark, folder, "kafka_records").filter(F.col("topic") == "ingestion")
    msgs = src.select(flat_message(utf8_text("value"), {"dummyNum1": 1, "dummyNum2": 2}).alias("message"))
    return stream_to_folder(msgs, name, run_location(spark, name, run_id))


def ingestion_to_folder(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Topic ``ingestion`` streamed and its payload strings appended to a
    checkpointed folder, read back after the stream has caught up."""
    name = "kafka_ingestion_to_folder"
    src = stream(spark, folder, "kafka_records").filter(F.col("topic") == "ingestion")
    return stream_to_folder(kafka_payload(src), name, run_location(spark, name, run_id))


# SQL stating what the jobs above return (DuckDB dialect, tables as views,
# session time zone UTC), used to check them.

PARTITION_OFFSET_GAPS_SQL = """
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing
FROM kafka_records GROUP BY topic, partition
"""

TOPIC_RATE_PER_MINUTE_SQL = """
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM kafka_records GROUP BY ALL
"""


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC hour: JSON payloads, and how many use the wrong
    key spelling 'Name', lack a string name, carry age as text, or lack a
    parseable event_time - a schema-drift report for the producers."""
    o, text = F.col("__o"), utf8_text("value")
    df = records(spark, folder).withColumn("__o", json_object(text, PERSON_FIELDS)).filter(o.isNotNull())
    return df.groupBy("topic", utc_floor("timestamp", HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(json_object(text, "Name variant")["Name"].isNotNull()).alias("capitalized_name"),
        F.count_if(F.coalesce(F.schema_of_variant(o["name"]) != "STRING", F.lit(True))).alias("no_text_name"),
        F.count_if(F.schema_of_variant(o["age"]) == "STRING").alias("age_as_text"),
        F.count_if(iso_timestamp(o["event_time"]).isNull()).alias("no_event_time"),
    )

TOP_KEYS_PER_HOUR_SQL = """
SELECT hour, rank, decode(key) AS key_text, records FROM (
  SELECT hour, key, records, CAST(row_number() OVER (PARTITION BY hour ORDER BY records DESC, key) AS INTEGER) AS rank
  FROM (SELECT date_trunc('hour', "timestamp") AS hour, key, count(*) AS records FROM kafka_records
        WHERE key IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""
