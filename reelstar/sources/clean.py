"""Cleaned views of the raw extracts.

The rental extract carries change capture (a rental appears unreturned and
later returned), exact repeats and late arrivals; the payment extract carries
repeated deliveries.  These views reduce both to one row per key with hash
aggregates (partial aggregation before the shuffle, no sort), so they stay
cheap when the tables are huge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RENTAL_COLUMNS = [
    "rental_id", "rental_date", "inventory_id", "customer_id",
    "return_date", "staff_id", "last_update",
]


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order``.

    Rows equal in (key, order) must be copies, so ties are harmless.  Uses
    ``max_by`` per column, which runs as a hash aggregate with map-side
    combining.
    """
    others = [c for c in df.columns if c not in (key, order)]
    aggs = [F.max_by(c, order).alias(c) for c in others] + [F.max(order).alias(order)]
    return df.groupBy(key).agg(*aggs).select(*df.columns)


def current_rentals(rental: DataFrame) -> DataFrame:
    """One row per rental_id, taken from its latest extract (by last_update)."""
    return latest_per_key(rental.where(F.col("rental_id").isNotNull()), "rental_id", "last_update")


def current_renters(renter: DataFrame) -> DataFrame:
    """One row per customer_id, the latest by last_update (the current row)."""
    return latest_per_key(renter.where(F.col("customer_id").isNotNull()), "customer_id", "last_update")


def distinct_payments(payment: DataFrame) -> DataFrame:
    """One row per payment_id; repeated deliveries are identical and collapse."""
    return payment.dropDuplicates(["payment_id"])


def payments_per_rental(payment: DataFrame) -> DataFrame:
    """Per rental_id: number of distinct payments and their amount sum.

    Payments without a rental are left out.  The rows are shuffled once on
    rental_id; repeats share a rental_id, so the de-duplication by payment_id
    and the per-rental sum both run inside that one partitioning, and the
    result is already partitioned for the join with the rentals.
    """
    p = payment.where(F.col("rental_id").isNotNull()).select("rental_id", "payment_id", "amount")
    once = (
        p.repartition("rental_id")
        .groupBy("rental_id", "payment_id")
        .agg(F.any_value("amount").alias("amount"))
    )
    return once.groupBy("rental_id").agg(
        F.count("payment_id").alias("n_payments"),
        F.sum("amount").cast("decimal(18,2)").alias("paid"),
    )


def rental_measures(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Current rentals with their payment measures, one row per rental.

    Adds ``ano``/``mes`` of rental_date, ``n_payments`` (0 when unpaid),
    ``pairs`` (rental-payment pairs, at least 1: a rental paid in two parts
    counts twice, as the source reports do), ``paid`` (NULL when unpaid) and
    ``unpaid`` (no payment row at all; a 0.00 payment counts as paid).
    """
    return with_payments(current_rentals(rental), payment)


def with_payments(rentals: DataFrame, payment: DataFrame) -> DataFrame:
    """The measures of ``rental_measures`` for rentals that are already current."""
    j = rentals.join(payments_per_rental(payment), "rental_id", "left")
    n = F.coalesce(F.col("n_payments"), F.lit(0)).cast("bigint")
    return j.select(
        *RENTAL_COLUMNS,
        F.year("rental_date").alias("ano"),
        F.month("rental_date").alias("mes"),
        n.alias("n_payments"),
        F.greatest(n, F.lit(1).cast("bigint")).alias("pairs"),
        F.col("paid"),
        (n == 0).alias("unpaid"),
    )
