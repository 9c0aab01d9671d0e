"""Approximate and sampled answers for quick exploration.

Distinct counts use one HyperLogLog sketch per month; quantiles use Spark's mergeable percentile sketch; the sample is a hash of the key, so
it is reproducible and is taken before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.time import hours_between
from reelstar.plans.facts import RentalBase
from reelstar.session import new_work_dir
from reelstar.sources.clean import current_rentals


def approx_distinct_customers_per_month(rental: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct renting customers per month, from one mergeable sketch each.

    With the default size the standard error is about 0.8%, and sets of a few
    hundred customers are counted exactly.
    """
    m = rental.select(F.year("rental_date").alias("ano"), F.month("rental_date").alias("mes"), "customer_id")
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log2_size))
    return m.groupBy("ano", "mes").agg(sketch.cast("bigint").alias("customers"))


def customer_sketches(base: RentalBase, log2_size: int = 14) -> DataFrame:
    """One stored theta sketch of the renting customers per month (``yyyymm``) and per store.

    Every rental is read once: the sketches of a month in one store are merged
    into those of the month and of the store.  Sketches stay under 128 KB at the default size, and
    can be kept and merged with later ones without reading old rentals again.
    """
    month = (F.year("rental_date") * 100 + F.month("rental_date")).cast("long")
    stores = base.src.inventory.select("inventory_id", F.col("store_id").cast("long").alias("store"))
    parts = (
        base.rentals.select("inventory_id", "customer_id", month.alias("month")).join(stores, "inventory_id", "left")
        .groupBy("month", "store").agg(F.theta_sketch_agg("customer_id", log2_size).alias("sketch")))
    sides = F.explode(F.array(
        F.struct(F.lit("month").alias("kind"), F.col("month").alias("id")),
        F.struct(F.lit("store").alias("kind"), F.col("store").alias("id")))).alias("side")
    merged = parts.select("sketch", sides).where("side.id is not null").groupBy("side.kind", "side.id").agg(
        F.theta_union_agg("sketch", log2_size).alias("sketch"))
    path = new_work_dir(base.rentals.sparkSession, "customer-sketches")
    merged.write.parquet(path)
    return base.rentals.sparkSession.read.schema(merged.schema).parquet(path)


def customers_in_common(sketches: DataFrame) -> DataFrame:
    """Estimated customers that two months, or two stores, have in common; pairs without any are left out.

    Only sketches are compared, so the work depends on the number of months
    and stores, not on rentals.  Up to 16,384 customers are counted exactly at
    the default size; beyond that the error is about 0.8% of both sides' customers together.
    """
    sized = sketches.withColumn("n", F.theta_sketch_estimate("sketch"))
    one, two = (sized.select("kind", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "sketch", "n"))) for side in ("first", "second"))
    shared = F.theta_sketch_estimate(F.theta_intersection("first_sketch", "second_sketch"))
    return one.join(two, "kind").where("first_id < second_id").select(
        "kind", "first_id", "second_id", F.col("first_n").alias("first_customers"), F.col("second_n").alias("second_customers"),
        shared.alias("shared_customers")).where("shared_customers > 0")


def approx_rental_duration_quantiles(base: RentalBase, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of hours held, per film category (rank error 1/accuracy)."""
    r = base.rentals.where(F.col("return_date").isNotNull()).select(
        "inventory_id", hours_between("rental_date", "return_date").alias("hours")
    )
    inv = base.src.inventory.select("inventory_id", "film_id")
    j = r.join(inv, "inventory_id").join(base.film_categories(), "film_id")
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return j.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "category_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_top_films(base: RentalBase, k: int = 20) -> DataFrame:
    """The k most rented films.

    Counts are summed per copy and then per film with map-side combining, so
    the shuffle carries one partial count per copy and partition; the counts
    are exact, well inside the allowed error.
    """
    per_copy = base.rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    inv = base.src.inventory.select("inventory_id", "film_id")
    per_film = per_copy.join(inv, "inventory_id").groupBy("film_id").agg(F.sum("n").cast("bigint").alias("rentals"))
    return per_film.orderBy(F.desc("rentals"), "film_id").limit(k)


def sample_rentals_by_month(rental: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample: each rental kept with probability ``fraction``.

    The decision hashes (rental_id, seed), so every extract row of a rental
    gets the same decision and the filter runs before de-duplication.
    """
    scale = 1_000_000
    keep = F.pmod(F.xxhash64(F.col("rental_id"), F.lit(seed)), F.lit(scale)) < F.lit(int(fraction * scale))
    return current_rentals(rental.where(keep))
