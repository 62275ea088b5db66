"""Running streaming queries: locations, triggers, awaiting, reading back."""

from rivulet.streaming.runner import (
    apply_trigger,
    read_output,
    run_location,
    run_query,
    stream_to_folder,
    work_root,
)

__all__ = [
    "apply_trigger", "read_output", "run_location", "run_query",
    "stream_to_folder", "work_root",
]
