"""State of stopped counts, and specs held against it or run dry."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rivulet.jobs import specs

MINUTE = dt.timedelta(minutes=1)


@pytest.mark.parametrize("source", ["small", "odd"])
def test_published_and_open_windows_are_all_windows(spark, request, source):
    folder = request.getfixturevalue(source)
    want, latest = Counter(), dt.datetime.min
    for r in pq.read_table(os.path.join(folder, "people_feed.parquet")).to_pylist():
        if r["process_time"] is not None:
            t = r["process_time"].replace(tzinfo=None)
            minute, latest = t.replace(second=0, microsecond=0), max(latest, t)
            want.update({(minute, r["name"]): 1, (minute - MINUTE, r["name"]): 1})
    run = f"open-{source}-{os.getpid()}"
    still_open = specs.counts_open_windows(spark, folder, run)
    found = {(r.window_start, r.name): r["count"] for r in still_open.collect()}
    assert found == {k: n for k, n in want.items() if k[0] + 2 * MINUTE > latest - 10 * MINUTE}
    from rivulet.streaming.runner import run_location

    published = spark.read.parquet(f"{run_location(spark, 'people_counts_open_windows', run)}/published").collect()
    assert len(published) + len(found) == len(want)
    assert found | {(r.window.start, r.name): r["count"] for r in published} == dict(want)
    if source == "odd":
        with pytest.raises(ValueError, match=r"counts by \(window .*, name string\), but the spec counts by \(.*, surname string\)"):
            specs.counts_open_windows(spark, folder, run, next_by=["surname"])


FILE = {"type": "file", "format": "csv", "schema": "name string, age int, t timestamp"}


def test_dry_runs_of_submitted_specs(spark, small):
    found = specs.dry_runs(spark, small).collect()
    invalid = {r.spec_id for r in specs.validate_flow_specs(spark, small).collect() if not r.valid}
    assert {r.spec_id for r in found if not r.ok} == invalid
    assert len({(r.spec_id, r.position) for r in found}) == len(found) > len(invalid)
    assert not spark.streams.active
