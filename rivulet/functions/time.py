"""Time helpers that do not depend on the session time zone.

Truncation and day extraction go through epoch microseconds, so "hour" and
"day" always mean UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_floor(c: str | Column, seconds: int) -> Column:
    """Truncate a TIMESTAMP to a whole multiple of ``seconds`` since the epoch
    (whole UTC minutes, hours or days)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def ntz_as_utc(c: str | Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant (TIMESTAMP)."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(c))
    return F.timestamp_micros(micros)


def utc_as_ntz(c: str | Column) -> Column:
    """Wall-clock UTC value of a TIMESTAMP, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.expr(_EPOCH_NTZ))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, as a DOUBLE with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
