"""Exact time arithmetic on TIMESTAMP_NTZ columns (no time-zone conversion)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _c(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def days_between(start, end) -> Column:
    """Elapsed days from ``start`` to ``end`` as a double."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def hours_between(start, end) -> Column:
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(ts))


def ntz(value: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(value).cast("timestamp_ntz")


def month_index(ano="ano", mes="mes") -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return _c(ano) * 12 + _c(mes) - 1
