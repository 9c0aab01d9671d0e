"""What the copies in stock earn, and when a store runs out of a film."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.time import ntz
from reelstar.plans.facts import RentalBase
from reelstar.sources.clean import distinct_payments

#: Stands for a copy that never comes back.
_NEVER = "9999-12-31 00:00:00"


def copy_payback(base: RentalBase) -> DataFrame:
    """Per copy: its film's replacement cost, what it earned, and when that first covered the cost.

    Refunds count, but one that comes after the cost was covered takes nothing
    back.  Payments are summed per copy and moment before they are added up in
    order of time, so a window holds the payment times of one copy only.
    """
    rentals = base.rentals.select("rental_id", "inventory_id")
    paid = (
        distinct_payments(base.src.payment.where(F.col("rental_id").isNotNull()))
        .select("rental_id", "payment_date", "amount").join(rentals, "rental_id")
        .groupBy("inventory_id", "payment_date").agg(F.sum("amount").alias("amount"))
    )
    films = base.src.film.select("film_id", F.col("replacement_cost").alias("cost"))
    copies = base.src.inventory.select("inventory_id", "store_id", "film_id").join(films, "film_id", "left")
    so_far = F.sum("amount").over(Window.partitionBy("inventory_id").orderBy("payment_date"))
    earned = (
        paid.join(copies.select("inventory_id", "cost"), "inventory_id").withColumn("so_far", so_far)
        .groupBy("inventory_id").agg(
            F.sum("amount").alias("earned"),
            F.min(F.when(F.col("so_far") >= F.col("cost"), F.col("payment_date"))).alias("paid_back_at"))
    )
    counts = rentals.groupBy("inventory_id").agg(F.count("*").alias("rentals"))
    return copies.join(counts, "inventory_id", "left").join(earned, "inventory_id", "left").select(
        "inventory_id", "store_id", "film_id", "cost", F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
        F.coalesce("earned", F.lit(0)).cast("decimal(18,2)").alias("earned"), "paid_back_at")


def film_stockouts(base: RentalBase) -> DataFrame:
    """The stretches of time in which a store had no copy of a film left to rent.

    A copy is out until it is returned; one without a return is out until its
    next rental.  Each copy's rentals are first joined into stretches that
    don't overlap.  Then the starts and ends of all copies of a film in a store
    are counted up and down in order of time.
    """
    by_copy = Window.partitionBy("inventory_id").orderBy("out_from")
    # One row for each moment at which a copy was rented.
    starts = base.rentals.where(F.col("inventory_id").isNotNull()).groupBy("inventory_id", F.col("rental_date").alias("out_from")).agg(
        F.max("return_date").alias("returned"), F.bool_or(F.col("return_date").isNull()).alias("missing"))
    next_rental = F.coalesce(F.lead("out_from").over(by_copy), ntz(_NEVER))
    out = starts.withColumn("next_rental", next_rental).select(
        "inventory_id", "out_from", F.greatest("returned", F.when(F.col("missing"), F.col("next_rental"))).alias("back")
    ).where("back > out_from")
    before = F.max("back").over(by_copy.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        out.withColumn("new", F.coalesce(F.col("out_from") > before, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("new").over(by_copy))
        .groupBy("inventory_id", "stretch").agg(F.min("out_from").alias("out_from"), F.max("back").alias("back"))
    )

    copies = base.src.inventory.select("inventory_id", "store_id", "film_id")
    held = copies.groupBy("store_id", "film_id").agg(F.count("*").alias("copies"))
    changes = (
        stretches.join(copies, "inventory_id")
        .select("store_id", "film_id", F.explode(F.array(
            F.struct(F.col("out_from").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("back").alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("store_id", "film_id", "c.at").agg(F.sum("c.change").alias("change")).where("change <> 0")
    )
    in_order = Window.partitionBy("store_id", "film_id").orderBy("at")
    levels = changes.withColumn("out", F.sum("change").over(in_order)).withColumn("until", F.lead("at").over(in_order))
    return levels.join(held, ["store_id", "film_id"]).where("out = copies").select(
        "store_id", "film_id", "copies", F.col("at").alias("out_from"),
        F.when(F.col("until") < ntz(_NEVER), F.col("until")).alias("out_until"))
