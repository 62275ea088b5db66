"""Pipeline steps and joins: each is a ``DataFrame -> DataFrame`` function."""

from rivulet.operators.steps import (
    STEPS,
    add_columns,
    apply_steps,
    filter_all,
    remove_columns,
    select_exprs,
    stamp_time,
    watermark,
    window_count,
)

__all__ = [
    "STEPS", "add_columns", "apply_steps", "filter_all", "remove_columns",
    "select_exprs", "stamp_time", "watermark", "window_count",
    
]
