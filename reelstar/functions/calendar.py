"""Month calendar generators.

The calendar is bounded by the span of the data in months (twelve rows a
year), so it is the one table that is always small: it is numbered with a
single-partition window and broadcast into the fact joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.time import ntz


def month_series(lo: str = "lo", hi: str = "hi") -> Column:
    """Array of the first days of every month from month(lo) to month(hi)."""
    return F.sequence(
        F.trunc(F.col(lo), "month"), F.trunc(F.col(hi), "month"), F.expr("interval 1 month")
    )


def rental_bounds(rental: DataFrame, ts: str = "rental_date") -> DataFrame:
    """One row (lo, hi): the first and last timestamp, in one pass."""
    return rental.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))


def complete_months(rental: DataFrame, ts: str = "rental_date") -> DataFrame:
    """(ano, mes) of every month from the first to the last rental, empty ones too.

    Empty input gives no rows (the bounds are NULL and the sequence is NULL).
    """
    b = rental_bounds(rental, ts)
    m = b.select(F.explode(month_series()).alias("d"))
    return m.select(F.year("d").alias("ano"), F.month("d").alias("mes"))


def stepped_months(rental: DataFrame, ts: str = "rental_date") -> DataFrame:
    """(ano, mes) as the source system's month-stepping loop emits them.

    A cursor starts at the first rental's timestamp and advances one calendar
    month at a time, keeping the time of day; when a month is shorter than the
    day, the day drops to that month's last day and stays there.  Months are
    emitted while the cursor is not after the last rental, so the final month
    is lost when the last rental falls before the cursor's day and time.

    Cursor k's day is the least of the starting day and the lengths of months
    1..k, so every step is computed at once instead of looping.
    """
    b = rental_bounds(rental, ts)
    m = b.select(
        "lo", "hi", F.posexplode(month_series()).alias("k", "d")
    ).withColumn("len", F.when(F.col("k") == 0, F.dayofmonth("lo")).otherwise(F.dayofmonth(F.last_day("d"))))
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = m.withColumn("day", F.least(F.dayofmonth("lo"), F.min("len").over(w)))
    cursor = F.expr(
        "to_timestamp_ntz(make_date(year(d), month(d), day)) + (lo - to_timestamp_ntz(to_date(lo)))"
    )
    return (
        m.withColumn("cursor", cursor)
        .where(F.col("cursor") <= F.col("hi"))
        .select(F.year("d").alias("ano"), F.month("d").alias("mes"))
    )


def number_months(months: DataFrame, start: int = 0) -> DataFrame:
    """Give months ids start+1, start+2, ... in chronological order (bounded, small)."""
    w = Window.orderBy("ano", "mes")
    return months.select(
        (F.row_number().over(w) + F.lit(start)).cast("bigint").alias("id"),
        F.col("mes").cast("int").alias("mes"),
        F.col("ano").cast("int").alias("ano"),
    )


def extend_calendar(existing: DataFrame, months: DataFrame) -> DataFrame:
    """Add the months not yet present, numbered after the largest stored id.

    Stored ids never move; new months are numbered in chronological order.
    """
    last = existing.agg(F.max("id")).first()[0] or 0
    new = months.join(existing.select("ano", "mes"), ["ano", "mes"], "left_anti")
    return existing.select("id", "mes", "ano").unionByName(number_months(new, int(last)))


def with_month(df: DataFrame, ts: str = "rental_date") -> DataFrame:
    """Add ``ano`` and ``mes`` of a timestamp column."""
    return df.withColumn("ano", F.year(ts)).withColumn("mes", F.month(ts))


def in_month(ts: str, year: int, month: int) -> Column:
    """Whether a timestamp column lies in a month, as a range that file statistics can answer."""
    start, end = (f"{m // 12:04d}-{m % 12 + 1:02d}-01 00:00:00" for m in (12 * year + month - 1, 12 * year + month))
    return (F.col(ts) >= ntz(start)) & (F.col(ts) < ntz(end))


def attach_calendar(rows: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Replace (ano, mes) by the calendar id ``id_tempo``.

    The calendar is bounded by the data's span in months, so it is broadcast.
    """
    cal = F.broadcast(calendar.select(F.col("id").alias("id_tempo"), "ano", "mes"))
    if how == "calendar":
        return cal.join(rows, ["ano", "mes"], "left")
    return rows.join(cal, ["ano", "mes"], how)


def add_month(ts: str | Column) -> Column:
    """One calendar month later, keeping the time of day and clamping the day
    to the target month's length (31 January becomes 28 or 29 February)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MONTH", F.lit(1), col)
