"""Why figures differ: between fact grains, and between yesterday's and today's month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions.time import month_index
from reelstar.plans import dimensions as D
from reelstar.plans.facts import RentalBase
from reelstar.sources.clean import current_renters, distinct_payments


def _month(time: str | Column) -> Column:
    return month_index(F.year(time), F.month(time))


def month_restatements(base: RentalBase) -> DataFrame:
    """Each month's rentals and revenue as known at its end and at the end of every later month.

    Rentals and payments are counted once, by the number of months after which
    they became known; the running sums over those counts see one row a month.
    """
    rentals = base.src.rental.where(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        _month(F.max_by("rental_date", "last_update")).alias("month"), _month(F.min("last_update")).alias("known"))
    payments = distinct_payments(base.src.payment).select(
        "rental_id", "amount", _month(F.coalesce("last_update", "payment_date")).alias("paid"))
    last = F.greatest(
        rentals.agg(F.max("known")).scalar(), payments.agg(F.max("paid")).scalar())

    def later(known: Column) -> Column:
        return F.greatest(known - F.col("month"), F.lit(0)).alias("k")

    counted = rentals.groupBy("month", later(F.col("known"))).agg(F.count("*").alias("rentals"))
    earned = payments.join(rentals, "rental_id").groupBy("month", later(F.greatest("known", "paid"))).agg(
        F.sum("amount").alias("revenue"))
    months = D.calendar_months(base.src.rental).select("ano", "mes", month_index().alias("month"))
    grid = months.withColumn("last", last).where("month <= last").select(
        "ano", "mes", "month", F.explode(F.sequence(F.lit(0), (F.col("last") - F.col("month")).cast("int"))).alias("k"))
    so_far = Window.partitionBy("month").orderBy("k")
    return grid.join(counted, ["month", "k"], "left").join(earned, ["month", "k"], "left").select(
        "ano", "mes", "k",
        F.coalesce(F.sum("rentals").over(so_far), F.lit(0)).cast("long").alias("rentals"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def _verdicts(rows: DataFrame, *grains: tuple[str, Column, Column]) -> DataFrame:
    """(grain, reason, rentals, qty) of pre-summed rentals, for each (grain, missing link or null, qty)."""
    each = F.explode(F.array(*(
        F.struct(F.lit(name).alias("grain"), F.coalesce(missing, F.lit("counted")).alias("reason"),
                 F.col("n").alias("rentals"), F.when(missing.isNull(), qty).otherwise(0).cast("long").alias("qty"))
        for name, missing, qty in grains))).alias("v")
    return rows.select(each).select("v.*").groupBy("grain", "reason").agg(
        F.sum("rentals").alias("rentals"), F.sum("qty").alias("qty"))


def reconcile_grains(base: RentalBase) -> DataFrame:
    """Per fact grain: how many rentals it counts, how many it leaves out, and for which missing link.

    Rentals are summed per copy, customer and clerk first; the links are then
    looked up once for each of those.
    """
    def first_missing(*links: tuple[str, Column]) -> Column:
        return F.coalesce(*(F.when(~found, name) for name, found in links))

    none, n, pairs = F.lit(None).cast("string"), F.col("n"), F.col("pairs")
    films = (
        base.films().withColumn("known", F.lit(True))
        .join(base.film_categories().groupBy("film_id").agg(F.count("*").alias("categories")), "film_id", "left")
        .join(base.film_actors().groupBy("film_id").agg(F.count("*").alias("actors")), "film_id", "left")
    )
    copies = base.src.inventory.select("inventory_id", "film_id", F.lit(True).alias("in_stock")).join(films, "film_id", "left")
    per_copy = base.measures.groupBy("inventory_id").agg(F.count("*").alias("n"), F.sum("pairs").alias("pairs"))
    stocked = per_copy.join(copies, "inventory_id", "left")
    inventory, film = ("inventory", F.col("in_stock").isNotNull()), ("film", F.col("known").isNotNull())
    category, actor = ("category", F.col("categories").isNotNull()), ("actor", F.col("actors").isNotNull())
    by_copy = _verdicts(
        stocked,
        ("fact_film_month", first_missing(inventory), n),
        ("fact_film_category_month", first_missing(inventory, film, category), n * F.col("categories")),
        ("fact_actor_category_month", first_missing(inventory, film, category, actor), n * F.col("categories") * F.col("actors")),
        ("fact_film_category_location", none, n * F.coalesce("categories", F.lit(1))),
        ("fact_month", none, pairs),
        ("fact_paid_unpaid", none, pairs),
    )

    addresses = base.src.address.select("address_id", "city_id", F.lit(True).alias("has_address"))
    cities = base.src.city.select("city_id", F.lit(True).alias("has_city"))
    customers = current_renters(base.src.renter).select("customer_id", "address_id", F.lit(True).alias("is_customer"))
    placed = customers.join(addresses, "address_id", "left").join(cities, "city_id", "left")
    by_customer = _verdicts(
        base.rentals.groupBy("customer_id").agg(F.count("*").alias("n")).join(placed, "customer_id", "left"),
        ("fact_customer_location_month", first_missing(
            ("customer", F.col("is_customer").isNotNull()), ("address", F.col("has_address").isNotNull()),
            ("city", F.col("has_city").isNotNull())), n))

    clerks = base.src.staff.select("staff_id", F.lit(True).alias("is_clerk")).distinct()
    by_clerk = _verdicts(
        base.measures.groupBy("staff_id").agg(F.count("*").alias("n"), F.sum("pairs").alias("pairs")).join(clerks, "staff_id", "left"),
        ("fact_staff", first_missing(("staff", F.col("is_clerk").isNotNull())), pairs))
    return by_copy.unionByName(by_customer).unionByName(by_clerk)
