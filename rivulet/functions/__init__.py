"""Column expressions shared by steps and jobs; all are built-in Spark SQL
functions except the Unicode normalization helper, which Spark lacks."""

from rivulet.functions.text import (
    strict_int,
    valid_age,
    utf8_text,
    name_key,
)
from rivulet.functions.time import (
    utc_floor,
    utc_date,
    ntz_as_utc,
    utc_as_ntz,
    seconds_between,
)
from rivulet.functions.json import (
    json_message,
    iso_millis,
    parse_json_object,
)

__all__ = [
    "strict_int", "valid_age", "utf8_text", "name_key",
    "utc_floor", "utc_date", "ntz_as_utc", "utc_as_ntz", "seconds_between",
    "json_message", "iso_millis", "parse_json_object",
]
