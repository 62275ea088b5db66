"""Physical plans: filters and column pruning reach the Parquet scan, and no
Python evaluation appears outside the one Unicode normalization step."""

from rivulet.jobs import kafka, people


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scan(spark, small):
    plan = _plan(people.adults_named_b(spark, small))
    assert "PushedFilters: [IsNotNull(name), StringStartsWith(name,B)]" in plan
    assert "ReadSchema: struct<name:string,surname:string,age:string,process_time:timestamp>" in plan
    plan = _plan(kafka.payload_window_counts(spark, small))
    assert "In(topic, [ingestion,ingestion-retry])" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_hot_aggregations_combine_before_the_shuffle(spark, small):
    plan = _plan(people.heavy_hitter_names(spark, small))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


# Global aggregates end in one partition holding one partial row per task.
GLOBAL_AGGREGATES = {"distinct_people_estimate"}
# Jobs that normalize names (Unicode NFC) in an Arrow-batched pandas UDF.
NAME_KEY_JOBS = {"spelling_variants", "normalized_name_pairs"}
