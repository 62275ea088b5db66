"""Ingests of landed files whose output outlives schemas, checkpoints and small
files.  All lines are made up."""

import datetime as dt
import os

import pytest
from rivulet.sources.versions import SchemaVersions

T = dt.datetime(2025, 3, 3, 12)


def land(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("".join(f"{line}\n" for line in lines))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("changed", ["a int, `b c` string", "`b c` int, a int", "a int, x int, `b c` int"])
def test_schemas_that_would_shift_columns_are_refused(spark, workdir, changed):
    versions = SchemaVersions(spark, f"{workdir}/schemas")
    assert versions.all() == []
    versions.declare("a int, `b c` int")
    with pytest.raises(ValueError, match="may only gain columns"):
        versions.declare(changed)
    assert len(versions.all()) == 1
