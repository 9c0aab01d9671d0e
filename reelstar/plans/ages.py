"""How long rentals stay out, and how long they stay unpaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.time import MICROS_PER_DAY, micros_between, month_index
from reelstar.plans.facts import RentalBase


def return_time_curves(base: RentalBase) -> DataFrame:
    """Per film category, the chance that a rental is still out after each number of days (Kaplan-Meier).

    A rental not yet returned was out at least until the latest extract, and
    counts as being at risk up to then.  Rentals are counted per copy and
    number of days before any lookup is joined.
    """
    latest = base.src.rental.agg(F.max("last_update")).first()[0]
    end = F.coalesce("return_date", F.lit(latest).cast("timestamp_ntz"))
    days = F.greatest(F.lit(0), F.floor(micros_between("rental_date", end) / MICROS_PER_DAY)).cast("int")
    counted = base.rentals.groupBy("inventory_id", days.alias("days")).agg(
        F.count("*").alias("ended"), F.count("return_date").alias("returned"))
    by_category = (
        counted.join(base.copies_of_known_films(), "inventory_id").groupBy("film_id", "days")
        .agg(F.sum("ended").alias("ended"), F.sum("returned").alias("returned"))
        .join(base.film_categories(), "film_id").groupBy("category_id", "days")
        .agg(F.sum("ended").alias("ended"), F.sum("returned").alias("returned")))
    # One row for each category and day by now, so both windows are short.
    later = Window.partitionBy("category_id").orderBy(F.desc("days"))
    so_far = Window.partitionBy("category_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        by_category.withColumn("at_risk", F.sum("ended").over(later)).where("returned > 0")
        .withColumn("still_out", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
        .select("category_id", "days", "at_risk", "returned", "still_out"))


def unpaid_rentals_aging(base: RentalBase) -> DataFrame:
    """At each month's end, the rentals still unpaid by age in months, and their value at the film's rate.

    A rental is unpaid from its own month until the month of its first payment.
    Rentals that agree in both months are counted together before they are
    spread over the months between.
    """
    payment = base.src.payment
    month = month_index(F.year("rental_date"), F.month("rental_date"))
    paid_month = month_index(F.year("payment_date"), F.month("payment_date"))
    last_rental = base.rentals.agg(F.max(month)).first()[0]
    last_payment = payment.agg(F.max(paid_month)).first()[0]
    last = max((m for m in (last_rental, last_payment) if m is not None), default=0)
    first_paid = payment.where("rental_id is not null").groupBy("rental_id").agg(F.min(paid_month).alias("paid"))
    rates = base.src.inventory.join(base.src.film.select("film_id", "rental_rate"), "film_id").select("inventory_id", "rental_rate")
    counted = (
        base.rentals.select("rental_id", "inventory_id", month.alias("rented")).join(first_paid, "rental_id", "left")
        .withColumn("until", F.coalesce(F.col("paid") - 1, F.lit(last))).where("until >= rented")
        .groupBy("inventory_id", "rented", "until").agg(F.count("*").alias("n"))
        .join(rates, "inventory_id", "left").groupBy("rented", "until")
        .agg(F.sum("n").alias("n"), F.sum(F.col("rental_rate") * F.col("n").cast("decimal(18,0)")).alias("worth")))
    return (
        counted.withColumn("at", F.explode(F.sequence("rented", "until"))).groupBy("at", "rented")
        .agg(F.sum("n").alias("unpaid"), F.sum("worth").cast("decimal(18,2)").alias("valor"))
        .select(F.floor(F.col("at") / 12).cast("int").alias("ano"), (F.col("at") % 12 + 1).cast("int").alias("mes"),
                (F.col("at") - F.col("rented")).cast("int").alias("age_months"), "unpaid", "valor"))
