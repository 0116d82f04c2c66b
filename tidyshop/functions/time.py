"""Time spans between timestamps, computed exactly in microseconds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``, both without time zone, so every day has 24 hours.

    The difference is taken as an interval: ``timestamp_diff`` would read both in the time
    zone of the session, where days can be longer or shorter."""
    span = _c(end) - _c(start)
    part = lambda unit: F.extract(F.lit(unit), span)
    seconds = part("DAY") * 86_400 + part("HOUR") * 3_600 + part("MINUTE") * 60 + part("SECOND")
    return (seconds * 1_000_000).cast("bigint")


def timestamp_literal(value: datetime | None) -> Column:
    """A timestamp without time zone as a column; passing the value itself would shift it
    by the difference between the time zones of Python and the session."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The start of the hour of a timestamp without time zone."""
    return F.concat(F.substring(_c(ts).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def days_between_floor(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored: 23:00 to 01:00 next day is 0,
    one hour backwards is -1. Null when either side is null."""
    return F.floor(micros_between(start, end) / F.lit(_MICROS_PER_DAY)).cast("bigint")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed days as a real number."""
    return micros_between(start, end) / F.lit(float(_MICROS_PER_DAY))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours as a real number; negative when ``end`` is earlier."""
    return micros_between(start, end) / F.lit(float(_MICROS_PER_HOUR))


def month_key(ts: Column | str) -> Column:
    """``yyyy-MM`` text of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM")
