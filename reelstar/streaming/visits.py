"""Visits of customers: runs of rentals with no long gap between them.

Times are microseconds since 1970.  Each customer's rentals are split into
visits day by day, so that a customer who rents all the time is spread over
many tasks; visits that go on past midnight are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_VISITS = "customer_id long, start_us long, last_us long, rentals long"


def merge_visits(starts, lasts, counts, events, gap: int):
    """Merge sorted-or-not visits and new event times; returns three lists."""
    items = sorted(
        [(s, l, c) for s, l, c in zip(starts, lasts, counts)] + [(t, t, 1) for t in events]
    )
    out_s, out_l, out_c = [], [], []
    for s, l, c in items:
        if out_s and s - out_l[-1] <= gap:
            out_l[-1] = max(out_l[-1], l)
            out_c[-1] += c
        else:
            out_s.append(s)
            out_l.append(l)
            out_c.append(c)
    return out_s, out_l, out_c


def visits_of_days(gap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Splits rows of ``customer_id`` and ``times``, one customer's rentals of one day, into a row per visit."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            customers, starts, lasts, counts = [], [], [], []
            for customer, times in zip(batch["customer_id"].to_pylist(), batch["times"].to_pylist()):
                s, l, c = merge_visits([], [], [], times, gap)
                customers += [customer] * len(s)
                starts += s
                lasts += l
                counts += c
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (customers, starts, lasts, counts)],
                ["customer_id", "start_us", "last_us", "rentals"])

    return split


def across_days(visits: DataFrame, gap: int) -> DataFrame:
    """Joins the visits of neighbouring days that are at most ``gap`` apart.

    The window holds one customer's visits, not rentals: with gaps of two
    hours, a dozen a day at most, however much the customer rents.
    """
    in_order = Window.partitionBy("customer_id").orderBy("start_us")
    before = F.lag("last_us").over(in_order)
    starts = F.coalesce(F.col("start_us") - before > gap, F.lit(True)).cast("int")
    return (
        visits.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(in_order))
        .groupBy("customer_id", "visit")
        .agg(F.min("start_us").alias("start_us"), F.max("last_us").alias("last_us"), F.sum("rentals").alias("rentals"))
    )
