"""Ingest and physical layout jobs.

``ingest`` writes the clean current tables (and a quarantine of rows that
fail the declared schema's required columns); the clustering jobs rewrite a
table range-partitioned and sorted on one column, so that Parquet row-group
statistics let a range filter skip most files (the role the source
database's secondary indexes played).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.functions.time import ntz
from reelstar.operators.store import WarehouseStore
from reelstar.schemas import SOURCE_REQUIRED
from reelstar.sources.clean import RENTAL_COLUMNS, current_rentals, distinct_payments, payments_per_rental


def split_by_schema(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows carrying every required column, rows that do not)."""
    ok = F.lit(True)
    for c in SOURCE_REQUIRED.get(table, []):
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


def ingest_rentals(store: WarehouseStore, rental: DataFrame) -> DataFrame:
    """Write the current rental table (one row per rental) and the quarantine."""
    good, bad = split_by_schema(rental, "rental")
    store.publish("rental_quarantine", bad)
    store.publish("rental_current", current_rentals(good), key=["rental_id"])
    return store.read("rental_current").select(*RENTAL_COLUMNS)


def ingest_payments(store: WarehouseStore, payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Write the clean payment table, flagging and setting aside orphan payments."""
    good, bad = split_by_schema(payment, "payment")
    store.publish("payment_quarantine", bad)
    once = distinct_payments(good)
    known = rental.where(F.col("rental_id").isNotNull()).select("rental_id").distinct().withColumn("_known", F.lit(True))
    flagged = once.join(known, "rental_id", "left").withColumn(
        "orphan", F.col("_known").isNull()
    ).drop("_known")
    cols = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date", "last_update", "orphan"]
    store.publish("payment_clean", flagged.select(*cols), key=["payment_id"])
    clean = store.read("payment_clean")
    store.publish("payment_orphans", clean.where("orphan"))
    return clean.select(*cols)


def cluster_by(store: WarehouseStore, name: str, df: DataFrame, *columns: str, partitions: int | None = None) -> DataFrame:
    """Rewrite ``df`` ordered by ``columns`` across and within files.

    A global sort range-partitions on the columns (sampling their distribution
    first) and sorts inside each partition, so every output file covers a
    narrow range.  A unique last column lets rows that share the first one
    spread over several files.
    """
    out = df.repartitionByRange(partitions, *columns) if partitions else df
    store.publish(name, out, sort_by=[*columns])
    return store.read(name)


def interleaved(columns: list[str], bits: int) -> Column:
    """The lowest ``bits`` bits of each column, taken in turns: the place on a Z-order curve."""
    place = F.lit(0).cast("long")
    for bit in range(bits):
        for i, name in enumerate(columns):
            digit = F.shiftright(F.col(name).cast("long"), bit).bitwiseAND(F.lit(1))
            place = place.bitwiseOR(F.shiftleft(digit, bit * len(columns) + i))
    return place


def cluster_by_all(
    store: WarehouseStore, name: str, df: DataFrame, columns: list[str], key: str, partitions: int | None = None, bits: int = 8
) -> DataFrame:
    """Rewrite ``df`` so that a filter on any of ``columns``, or on several, skips most files.

    Each column is cut into at most 2^bits ranges of about as many rows each,
    and rows are ordered by the interleaved bits of their ranges (a Z-order
    curve), then by ``key``, which lets rows of one very common value spread
    over several files.  Nulls come first.  ``columns`` are numbers or times.
    """
    values = [f"_value_{c}" for c in columns]
    ranges = [f"_range_{c}" for c in columns]
    kinds = dict(df.dtypes)
    numbers = df
    for c, value in zip(columns, values, strict=True):
        number = F.unix_micros(F.col(c).cast("timestamp")) if kinds[c].startswith("timestamp") else F.col(c)
        numbers = numbers.withColumn(value, number.cast("double"))
    shares = [i / 2**bits for i in range(1, 2**bits)]
    lowest = float("-inf")
    for value, place, cuts in zip(values, ranges, numbers.approxQuantile(values, shares, 0.25 / 2**bits), strict=True):
        splits = [lowest, *sorted(set(cuts or [0.0])), float("inf")]
        numbers = Bucketizer(splits=splits, inputCol=value, outputCol=place).transform(
            numbers.withColumn(value, F.coalesce(F.nanvl(value, F.lit(None)), F.lit(lowest))))
    placed = numbers.withColumn("_place", interleaved(ranges, bits))
    parts = placed.repartitionByRange(partitions, "_place", key) if partitions else placed.repartitionByRange("_place", key)
    store.publish(name, parts.sortWithinPartitions("_place", key).select(*df.columns))
    return store.read(name)


def rentals_in_date_range(
    rentals: DataFrame, payment: DataFrame, lo: str = "2025-03-01 00:00:00", hi: str = "2025-04-01 00:00:00"
) -> DataFrame:
    """Rentals and revenue per day for rental_date in [lo, hi).

    The range filter is on the raw timestamp column, so it reaches the
    Parquet scan and, on the date-clustered table, skips whole files.
    """
    r = rentals.where((F.col("rental_date") >= ntz(lo)) & (F.col("rental_date") < ntz(hi)))
    pay = payments_per_rental(payment.join(r.select("rental_id"), "rental_id", "left_semi"))
    j = r.select("rental_id", "rental_date").join(pay, "rental_id", "left")
    return j.groupBy(F.to_date("rental_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("paid").cast("decimal(18,2)").alias("revenue")
    )


def payments_in_amount_range(payments: DataFrame, lo: str = "4.99", hi: str = "9.99") -> DataFrame:
    """Payments with amount in [lo, hi], counted and summed per month of payment.

    ``payments`` holds each payment once, as the amount-ordered table does.
    """
    p = payments.where(
        (F.col("amount") >= F.lit(lo).cast("decimal(5,2)")) & (F.col("amount") <= F.lit(hi).cast("decimal(5,2)"))
    )
    return p.groupBy(F.year("payment_date").alias("ano"), F.month("payment_date").alias("mes")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("total")
    )
