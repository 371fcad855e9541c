"""Calendar helpers over timestamps without time zone.

All arithmetic works on wall-clock values, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(col: str | Column) -> Column:
    """Calendar date of a timestamp as stored."""
    return F.to_date(_c(col))


def month_start(col: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(col)), "month")


def week_start(col: str | Column) -> Column:
    """Monday on or before the date of a timestamp."""
    d = F.to_date(_c(col))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` with microsecond precision."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("bigint")


_EPOCH = "1970-01-01 00:00:00"


def wall_clock_instant(col: str | Column) -> Column:
    """The instant whose UTC wall clock is this timestamp without time zone.

    Event-time features of streaming (watermarks, windows) need instants; this
    conversion is independent of the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _c(col))
    return F.timestamp_micros(micros)


def instant_wall_clock(col: str | Column) -> Column:
    """The UTC wall clock of an instant, as a timestamp without time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(col)), F.lit(_EPOCH).cast("timestamp_ntz"))
