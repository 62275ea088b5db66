import datetime as dt
import os
import warnings

import pytest

from rivulet.operators.steps import STEPS, add_columns, apply_steps, filter_all, remove_columns, select_exprs, stamp_time
from rivulet.sources.files import file_stream, merged_options, parse_schema
from rivulet.streaming.runner import stream_to_folder

# People rows made up for the test (not real persons).
PEOPLE_CSV = "ada,stone,30\nadam,reed,x\nbob,hill,25\n,ford,41\n"
PEOPLE_SCHEMA = "name string, surname string, age int"


@pytest.fixture()
def people_dir(workdir):
    d = os.path.join(workdir, "people")
    os.makedirs(d)
    with open(os.path.join(d, "p1.csv"), "w") as f:
        f.write(PEOPLE_CSV)
    return d


def _batch(spark, d):
    return spark.read.schema(PEOPLE_SCHEMA).csv(d)


def test_read_declared_schema_keeps_bad_age_as_null(spark, people_dir, workdir):
    s = file_stream(spark, people_dir, "csv", PEOPLE_SCHEMA, {"sep": ","})
    out = stream_to_folder(s, "read_people", os.path.join(workdir, "run"))
    rows = sorted(out.collect(), key=lambda r: (r.name or ""))
    assert len(rows) == 4
    assert [r.age for r in rows if r.name == "adam"] == [None]
    assert [r.surname for r in rows if r.name is None] == ["ford"]


def test_filter_predicates_all_must_hold(spark, people_dir):
    df = _batch(spark, people_dir)
    assert sorted(r.name for r in filter_all(df, ["name LIKE 'ada%'"]).collect()) == ["ada", "adam"]
    assert [r.name for r in filter_all(df, ["name LIKE 'ada%'", "age > 18"]).collect()] == ["ada"]
    assert filter_all(df, []).count() == 4


def test_add_replaces_in_place_and_appends_in_order(spark, people_dir):
    df = add_columns(_batch(spark, people_dir), {"dummyNum1": "1", "surname": "n/a", "dummyNum2": 2})
    assert df.columns == ["name", "surname", "age", "dummyNum1", "dummyNum2"]
    assert dict(df.dtypes)["dummyNum2"] == "string"
    assert {r.surname for r in df.collect()} == {"n/a"}
    typed = add_columns(_batch(spark, people_dir), {"k": {"value": 7, "type": "int"}})
    assert dict(typed.dtypes)["k"] == "int"


def test_remove_ignores_unknown_and_empty(spark, people_dir):
    df = _batch(spark, people_dir)
    assert remove_columns(df, ["age", "missing"]).columns == ["name", "surname"]
    assert remove_columns(df, []).columns == df.columns


def test_select_generator_and_cast(spark, people_dir):
    df = select_exprs(_batch(spark, people_dir), ["name", "CAST(age AS string) AS a", "explode(array(1, 2)) AS k"])
    assert df.columns == ["name", "a", "k"]
    assert df.count() == 8


def test_stamp_is_one_value_per_run(spark, people_dir):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    df = stamp_time(_batch(spark, people_dir), "t")
    vals = {r.t for r in df.collect()}
    assert len(vals) == 1
    v = vals.pop()
    assert before - dt.timedelta(seconds=1) <= v <= dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fixed = stamp_time(_batch(spark, people_dir), "t", value="2024-01-01 00:00:00")
    assert {r.t for r in fixed.collect()} == {dt.datetime(2024, 1, 1)}


def test_unknown_step_raises_and_registry_is_complete(spark, people_dir):
    assert set(STEPS) == {"add", "remove", "select", "filter", "date", "watermark", "count"}
    with pytest.raises(ValueError):
        apply_steps(_batch(spark, people_dir), [{"op": "fitler", "predicates": []}])


def test_window_on_run_stamp_warns(spark, people_dir):
    df = _batch(spark, people_dir)
    with warnings.catch_warnings(record=True) as w:
        warnings.simplefilter("always")
        apply_steps(df, [{"op": "date", "column": "t"},
                         {"op": "count", "time": "t", "window": "1 minute", "slide": "1 minute"}])
    assert any("constant run stamp" in str(x.message) for x in w)


def test_steps_agree_in_batch_and_stream(spark, people_dir, workdir):
    steps = [{"op": "filter", "predicates": ["age IS NOT NULL"]},
             {"op": "select", "exprs": ["upper(name) AS n", "age + 1 AS a"]},
             {"op": "add", "columns": {"k": "1"}},
             {"op": "remove", "columns": ["a"]}]
    batch = apply_steps(_batch(spark, people_dir), steps)
    stream = apply_steps(file_stream(spark, people_dir, "csv", PEOPLE_SCHEMA), steps)
    out = stream_to_folder(stream, "steps_stream", os.path.join(workdir, "run"))
    assert sorted(map(tuple, batch.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_options_later_wins_and_schema_errors():
    assert merged_options({"sep": ","}, [("sep", ";"), ("header", True)]) == {"sep": ";", "header": "true"}
    assert parse_schema("user_id bigint, col1 decimal(10,2)").simpleString() == \
        "struct<user_id:bigint,col1:decimal(10,2)>"
    with pytest.raises(Exception):
        parse_schema("name strang,,")
