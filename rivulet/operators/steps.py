"""The seven pipeline steps.

Each step takes a DataFrame (batch or streaming) and keyword parameters named
as in a pipeline spec, and returns a new DataFrame.  ``STEPS`` maps the spec's
``op`` names to these functions; ``apply_steps`` folds a step list over a frame
in order.  Nothing here collects data or touches the driver: every step is a
plan node that Catalyst can push down, prune and fuse.
"""

from __future__ import annotations

import datetime as _dt
import warnings
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_columns(df: DataFrame, columns: Mapping[str, Any]) -> DataFrame:
    """Add constant columns in declaration order.

    A value is either a plain constant, added as a STRING, or a mapping
    ``{"value": v, "type": "int"}`` that casts the constant.  A column that
    already exists is replaced in place; new ones are appended.
    """
    consts: dict[str, Column] = {}
    for name, spec in columns.items():
        if isinstance(spec, Mapping):
            value, type_ = spec.get("value"), spec.get("type", "string")
        else:
            value, type_ = spec, "string"
        consts[name] = F.lit(None if value is None else str(value)).cast(type_)
    return df.withColumns(consts) if consts else df


def remove_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns by name; unknown names and an empty list do nothing."""
    return df.drop(*columns) if columns else df


def select_exprs(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Project SQL expressions in order (columns, aliases, casts, ``*``,
    nested fields and generators such as ``explode``)."""
    if not exprs:
        raise ValueError("select needs at least one expression")
    return df.selectExpr(*exprs)


def filter_all(df: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Keep rows for which every SQL predicate is TRUE; NULL drops the row.
    An empty list keeps everything."""
    for p in predicates:
        df = df.filter(F.expr(p))
    return df


def stamp_time(
    df: DataFrame,
    column: str,
    mode: str = "run",
    value: _dt.datetime | str | None = None,
) -> DataFrame:
    """Add or replace a TIMESTAMP column.

    ``mode="run"`` (the default) stamps one constant taken when the plan is
    built, so every row of a run carries the same value.  ``mode="batch"``
    stamps ``current_timestamp()``: one value per query execution on a batch
    frame, a new value per micro-batch on a stream.  ``value`` fixes the
    stamp, for reproducible runs.
    """
    if value is not None:
        stamp = F.lit(value).cast("timestamp")
    elif mode == "run":
        now = _dt.datetime.now(_dt.timezone.utc)
        stamp = F.timestamp_micros(F.lit(int(now.timestamp() * 1_000_000)))
    elif mode == "batch":
        stamp = F.current_timestamp()
    else:
        raise ValueError(f"unknown date mode {mode!r}; use 'run' or 'batch'")
    return df.withColumn(column, stamp)


def watermark(df: DataFrame, column: str, duration: str) -> DataFrame:
    """Declare ``column`` as event time with a lateness bound.  It removes no
    row itself; later stateful steps use it to close windows, evict state and
    drop rows that arrive too late."""
    return df.withWatermark(column, duration)


def window_count(
    df: DataFrame,
    time: str,
    window: str,
    slide: str | None = None,
    by: Iterable[str] = (),
    stamped_columns: Iterable[str] = (),
) -> DataFrame:
    """Count rows per time window and key columns.

    Windows are half-open ``[start, end)`` aligned to the epoch; equal window
    and slide give tumbling windows.  The result has ``window`` (a struct of
    ``start`` and ``end``), the keys and ``count``.  Partial counts are
    combined map-side before the shuffle, so a hot key costs one row per
    task, not one per input row.
    """
    if time in set(stamped_columns):
        warnings.warn(
            f"window on {time!r}, a constant run stamp: its watermark never "
            "advances, so append mode emits nothing",
            stacklevel=2,
        )
    slide = slide or window
    return df.groupBy(F.window(F.col(time), window, slide), *[F.col(c) for c in by]).count()


def _step_add(df, columns, **_):
    return add_columns(df, columns)


def _step_remove(df, columns=(), **_):
    return remove_columns(df, columns)


def _step_select(df, exprs, **_):
    return select_exprs(df, exprs)


def _step_filter(df, predicates=(), **_):
    return filter_all(df, predicates)


def _step_date(df, column, mode="run", value=None, **_):
    return stamp_time(df, column, mode=mode, value=value)


def _step_watermark(df, column, duration, **_):
    return watermark(df, column, duration)


def _step_count(df, time, window, slide=None, by=(), **_):
    return window_count(df, time, window, slide, by)


# Step names accepted in a pipeline spec, in the order they are documented.
STEPS: dict[str, Callable[..., DataFrame]] = {
    "add": _step_add,
    "remove": _step_remove,
    "select": _step_select,
    "filter": _step_filter,
    "date": _step_date,
    "watermark": _step_watermark,
    "count": _step_count,
}


def apply_steps(df: DataFrame, steps: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Apply spec steps in order; an unknown ``op`` raises."""
    stamped: set[str] = set()
    for step in steps or ():
        op = step.get("op")
        if op not in STEPS:
            raise ValueError(f"unknown step op {op!r}; expected one of {sorted(STEPS)}")
        params = {k: v for k, v in step.items() if k != "op"}
        if op == "date" and params.get("mode", "run") == "run":
            stamped.add(params["column"])
        if op == "count":
            df = window_count(df, params["time"], params["window"], params.get("slide"),
                              params.get("by", ()), stamped_columns=stamped)
        else:
            df = STEPS[op](df, **params)
    return df
