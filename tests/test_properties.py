"""Random step lists give the same rows on a batch frame and on a stream."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators.steps import apply_steps
from rivulet.sources.files import file_stream
from rivulet.streaming.runner import stream_to_folder

# Person rows made up for the test (not real persons).
SCHEMA = "name string, surname string, age int"
ROWS = "ada,stone,30\nadam,reed,x\nbob,hill,25\n,ford,41\nbob,hill,25\n Bea ,lake,17\n"

PREDICATES = ["age > 20", "name IS NOT NULL", "name LIKE 'b%'", "surname <> 'hill'", "age IS NULL OR age < 40"]

step = st.one_of(
    st.builds(lambda ps: {"op": "filter", "predicates": ps}, st.lists(st.sampled_from(PREDICATES), max_size=2)),
    st.builds(lambda k, v: {"op": "add", "columns": {k: v}}, st.sampled_from(["c1", "surname"]),
              st.sampled_from(["1", "x"])),
    st.just({"op": "remove", "columns": ["c1", "missing"]}),
    st.just({"op": "select", "exprs": ["upper(name) AS name", "surname", "age", "length(surname) AS n"]}),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(step, min_size=1, max_size=4))
def test_batch_and_stream_agree(spark, steps):
    land = tempfile.mkdtemp(prefix="rivulet-prop-")
    with open(os.path.join(land, "a.csv"), "w") as f:
        f.write(ROWS)
    batch = apply_steps(spark.read.schema(SCHEMA).csv(land), steps)
    stream = apply_steps(file_stream(spark, land, "csv", SCHEMA), steps)
    out = stream_to_folder(stream, "property", tempfile.mkdtemp(prefix="rivulet-prop-run-"))
    assert out.columns == batch.columns
    assert sorted(map(repr, out.collect())) == sorted(map(repr, batch.collect()))
