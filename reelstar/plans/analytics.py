"""Management analyses beyond the eight stored grains.

All of them are DataFrame plans over the cleaned rental views: aggregate on
the narrowest key first, then join lookups, then apply windows over
already-aggregated rows (months, staff, actors), never over raw rentals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstar.functions.calendar import attach_calendar, number_months
from reelstar.functions.labels import coalesce_zero, concat_label
from reelstar.functions.time import days_between, epoch_micros, month_index, ntz
from reelstar.operators.ranking import top_k_per_group
from reelstar.plans import dimensions as D
from reelstar.plans.facts import RentalBase
from reelstar.sources.clean import current_renters, distinct_payments


def calendar_of(base: RentalBase) -> DataFrame:
    return number_months(D.calendar_months(base.src.rental))


def monthly_distinct(base: RentalBase) -> DataFrame:
    """(id, ano, mes, rentals, revenue) for every calendar month, empty ones as 0."""
    per = base.measures.groupBy("ano", "mes").agg(F.count(F.lit(1)).alias("rentals"), F.sum("paid").alias("revenue"))
    rows = attach_calendar(per, calendar_of(base), how="calendar")
    return rows.select(
        F.col("id_tempo").alias("id"), "ano", "mes",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        coalesce_zero("revenue").alias("revenue"),
    )


def monthly_revenue_rollup(base: RentalBase) -> DataFrame:
    """Rentals and revenue per month, per year and overall (a rollup of the calendar)."""
    m = monthly_distinct(base)
    r = m.rollup("ano", "mes").agg(
        F.sum("rentals").alias("rentals"), F.sum("revenue").alias("revenue"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "year").otherwise("total")
    return r.select(
        level.alias("level"),
        F.col("ano").cast("int"), F.col("mes").cast("int"),
        F.col("rentals").cast("bigint"),
        F.col("revenue").cast("decimal(18,2)"),
    )


def monthly_revenue_growth(base: RentalBase) -> DataFrame:
    """Month-over-month revenue change across the calendar (bounded window)."""
    m = monthly_distinct(base)
    w = Window.orderBy("id")
    prev = F.lag("revenue").over(w)
    out = m.withColumn("prev_revenue", prev).withColumn(
        "revenue_change", (F.col("revenue") - F.col("prev_revenue")).cast("decimal(18,2)")
    )
    growth = F.when(
        F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)
    ).otherwise(F.col("revenue_change").cast("double") / F.col("prev_revenue").cast("double"))
    return out.select(
        "ano", "mes", "rentals", "revenue",
        F.col("prev_revenue").cast("decimal(18,2)"), "revenue_change", growth.cast("double").alias("growth"),
    )


def actor_month_rentals(base: RentalBase) -> DataFrame:
    """(actor_id, ano, mes, m): distinct rentals credited to each actor per month."""
    r = base.rentals.select("inventory_id", F.year("rental_date").alias("ano"), F.month("rental_date").alias("mes"))
    per_copy = r.groupBy("inventory_id", "ano", "mes").agg(F.count(F.lit(1)).alias("n"))
    per_film = per_copy.join(base.copies_of_known_films(), "inventory_id").groupBy("film_id", "ano", "mes").agg(
        F.sum("n").alias("n")
    )
    return per_film.join(base.film_actors(), "film_id").groupBy("actor_id", "ano", "mes").agg(
        F.sum("n").cast("bigint").alias("m")
    )


def top_actors_running_totals(base: RentalBase) -> DataFrame:
    """Per month the ten most rented actors, with running totals and averages."""
    cal = calendar_of(base)
    am = attach_calendar(actor_month_rentals(base), cal)
    w_run = Window.partitionBy("actor_id").orderBy("id_tempo").rowsBetween(Window.unboundedPreceding, 0)
    am = am.withColumn("running_rentals", F.sum("m").over(w_run))
    top = top_k_per_group(am, ["ano", "mes"], [F.desc("m"), F.asc("actor_id")], 10, "actor_id")
    return top.select(
        F.col("ano").cast("int"), F.col("mes").cast("int"), F.col("rank").cast("int"),
        "actor_id", F.col("m").alias("rentals"),
        F.col("running_rentals").cast("bigint"),
        (F.col("running_rentals") / F.col("id_tempo")).cast("double").alias("avg_monthly"),
    )


def copy_out_flags(base: RentalBase) -> DataFrame:
    """inventory_id -> out: its latest rental (by rental_date) has no return.

    One hash aggregate: the maximum of (rental time * 2 + unreturned) picks
    the latest rental and, on a tie, prefers an unreturned one.
    """
    key = epoch_micros("rental_date") * 2 + F.col("return_date").isNull().cast("long")
    per = base.rentals.groupBy("inventory_id").agg(F.max(key).alias("k"))
    return per.select("inventory_id", (F.pmod(F.col("k"), F.lit(2)) == 1).alias("out"))


def stock_per_store(base: RentalBase) -> DataFrame:
    """Copies per store and category, and how many are out on rental now."""
    inv = base.src.inventory.select("inventory_id", "film_id", "store_id")
    inv = inv.join(copy_out_flags(base), "inventory_id", "left")
    cats = base.film_categories()
    j = inv.join(cats, "film_id", "left")
    return j.groupBy("store_id", "category_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(F.coalesce("out", F.lit(False))).alias("out")
    )


def unreturned_rentals(base: RentalBase, as_of: str = "2025-12-31 00:00:00") -> DataFrame:
    """Rentals never returned, with days outstanding and replacement cost at risk."""
    r = base.rentals.where(F.col("return_date").isNull())
    inv = base.src.inventory.select("inventory_id", "film_id")
    film = base.src.film.select("film_id", "replacement_cost")
    j = r.join(inv, "inventory_id", "left").join(film, "film_id", "left")
    days = F.floor(days_between("rental_date", ntz(as_of)))
    return j.select(
        "rental_id", "customer_id", "film_id", "rental_date",
        days.cast("int").alias("days_out"), "replacement_cost",
    )


def overdue_returns(base: RentalBase) -> DataFrame:
    """Per month and store: returned rentals, overdue ones, and their excess days."""
    r = base.rentals.where(F.col("return_date").isNotNull()).select(
        "inventory_id", "rental_date", "return_date"
    )
    inv = base.src.inventory.select("inventory_id", "film_id", "store_id")
    film = base.src.film.select("film_id", "rental_duration")
    j = r.join(inv, "inventory_id").join(film, "film_id")
    held = days_between("rental_date", "return_date")
    j = j.withColumn("held", held).withColumn("over", F.col("held") > F.col("rental_duration"))
    return j.groupBy(
        F.year("rental_date").alias("ano"), F.month("rental_date").alias("mes"), "store_id"
    ).agg(
        F.count(F.lit(1)).alias("returned"),
        F.count_if("over").alias("overdue"),
        F.coalesce(F.sum(F.when(F.col("over"), F.col("held") - F.col("rental_duration"))), F.lit(0.0))
        .cast("double").alias("excess_days"),
    )


def customer_lifetime_summary(base: RentalBase) -> DataFrame:
    """Per renting customer: rentals, distinct films, amount paid, first and last rental."""
    per_copy = base.rentals.groupBy("customer_id", "inventory_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("rental_date").alias("lo"), F.max("rental_date").alias("hi")
    )
    inv = base.src.inventory.select("inventory_id", "film_id")
    per_film = per_copy.join(inv, "inventory_id", "left").groupBy("customer_id", "film_id").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    per_customer = per_film.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("rentals"),
        F.count("film_id").alias("films"),
        F.min("lo").alias("first_rental"),
        F.max("hi").alias("last_rental"),
    )
    paid = distinct_payments(base.src.payment).groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("paid")
    )
    return per_customer.join(paid, "customer_id", "left").select(
        "customer_id", "rentals", "films", "paid", "first_rental", "last_rental"
    )


def film_revenue_rank_in_category(base: RentalBase, k: int = 5) -> DataFrame:
    """Top films by revenue within each category (salted two-stage ranking)."""
    m = base.measures.groupBy("inventory_id").agg(F.sum("paid").alias("v"))
    per_film = m.join(base.copies_of_known_films(), "inventory_id").groupBy("film_id").agg(F.sum("v").alias("v"))
    films = base.src.film.select("film_id", "title").join(per_film, "film_id", "left")
    films = films.withColumn("revenue", coalesce_zero("v"))
    j = films.join(base.film_categories(), "film_id")
    top = top_k_per_group(j, ["category_id"], [F.desc("revenue"), F.asc("film_id")], k, "film_id")
    return top.select("category_id", F.col("rank").cast("int"), "film_id", "title", "revenue")


def customer_cohort_retention(base: RentalBase) -> DataFrame:
    """Customers by month of first rental, and how many rent again k months later."""
    r = base.src.rental.where(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull())
    month = month_index(F.year("rental_date"), F.month("rental_date"))
    cm = r.select("customer_id", month.alias("mi")).distinct()
    first = cm.groupBy("customer_id").agg(F.min("mi").alias("cohort"))
    active = cm.join(first, "customer_id").groupBy("cohort", (F.col("mi") - F.col("cohort")).alias("k")).agg(
        F.count(F.lit(1)).alias("active")
    )
    last = r.agg(F.max(month)).first()[0]
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(int(last or 0)) - F.col("cohort"))))
    out = grid.join(active, ["cohort", "k"], "left")
    return out.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_ano"),
        (F.pmod(F.col("cohort"), F.lit(12)) + 1).cast("int").alias("cohort_mes"),
        F.col("k").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
    )


def customer_countries(base: RentalBase) -> DataFrame:
    """customer_id -> country_id of the current row's city."""
    cur = current_renters(base.src.renter).select("customer_id", "address_id")
    addr = base.src.address.select("address_id", "city_id")
    city = base.src.city.select("city_id", "country_id")
    return cur.join(addr, "address_id").join(city, "city_id").select("customer_id", "country_id")


def revenue_by_country_month(base: RentalBase) -> DataFrame:
    """Rentals and revenue per customer country and month."""
    per = base.measures.groupBy("customer_id", "ano", "mes").agg(
        F.count(F.lit(1)).alias("n"), F.sum("paid").alias("v")
    )
    per = per.join(customer_countries(base), "customer_id", "left").groupBy("country_id", "ano", "mes").agg(
        F.sum("n").cast("bigint").alias("rentals"), F.sum("v").cast("decimal(18,2)").alias("revenue")
    )
    names = base.src.city.where(F.col("country").isNotNull()).groupBy("country_id").agg(
        F.max("country").alias("country")
    )
    return per.join(names, "country_id", "left").select("country_id", "country", "ano", "mes", "rentals", "revenue")


def staff_monthly_productivity(base: RentalBase) -> DataFrame:
    """Per employee and month: rentals, revenue and share of the month's rentals."""
    per = base.measures.groupBy("staff_id", "ano", "mes").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("paid").cast("decimal(18,2)").alias("revenue")
    ).join(base.src.staff.select("staff_id"), "staff_id", "left_semi")
    w = Window.partitionBy("ano", "mes")
    return per.select(
        "staff_id", "ano", "mes", "rentals", "revenue",
        (F.col("rentals") / F.sum("rentals").over(w)).cast("double").alias("share"),
    )


def payment_reconciliation(base: RentalBase) -> DataFrame:
    """Per rental: paid against the film's rate, classified unpaid/unknown/under/exact/over."""
    rates = base.src.inventory.select("inventory_id", "film_id").join(
        base.src.film.select("film_id", "rental_rate"), "film_id"
    ).select("inventory_id", F.col("rental_rate").alias("rate"))
    j = base.measures.select("rental_id", "inventory_id", "n_payments", "paid").join(rates, "inventory_id", "left")
    status = (
        F.when(F.col("n_payments") == 0, "unpaid")
        .when(F.col("rate").isNull(), "unknown")
        .when(F.col("paid") < F.col("rate"), "under")
        .when(F.col("paid") == F.col("rate"), "exact")
        .otherwise("over")
    )
    return j.select(
        "rental_id", "rate", F.col("n_payments").alias("payments"), "paid", status.alias("status")
    )


def rental_change_log(rental: DataFrame) -> DataFrame:
    """Per month: rows, exact repeats, rentals, versioned rentals and late arrivals."""
    event = F.coalesce("return_date", "rental_date")
    late = F.timestamp_diff("MICROSECOND", event, F.col("last_update")) > F.lit(72 * 3_600_000_000)
    rows = rental.groupBy(*rental.columns).agg(F.count(F.lit(1)).alias("n"))
    per_rental = rows.groupBy(
        F.year("rental_date").alias("ano"), F.month("rental_date").alias("mes"), "rental_id"
    ).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("last_update").alias("n_versions"),
        F.max(F.coalesce(late, F.lit(False))).alias("late"),
    )
    return per_rental.groupBy("ano", "mes").agg(
        F.sum("n_rows").cast("bigint").alias("rows"),
        (F.sum("n_rows") - F.sum("n_distinct")).cast("bigint").alias("repeats"),
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("n_versions") >= 2).alias("versioned"),
        F.count_if("late").alias("late"),
    )


def customer_history_rows(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Customer versions (type 2): a new version whenever name or city changes."""
    rows = renter.dropDuplicates(["customer_id", "last_update"])
    addr = address.select("address_id", "city_id")
    cities = city.select(F.col("city_id"), F.col("city_id").alias("known_city"))
    rows = rows.join(addr, "address_id", "left").join(cities, "city_id", "left")
    rows = rows.select(
        "customer_id", "last_update",
        concat_label("first_name", "last_name").alias("nome"),
        F.col("known_city").alias("id_localizacao"),
    )
    w = Window.partitionBy("customer_id").orderBy("last_update")
    prev_nome, prev_loc = F.lag("nome").over(w), F.lag("id_localizacao").over(w)
    starts = F.row_number().over(w) == 1
    changed = ~F.col("nome").eqNullSafe(prev_nome) | ~F.col("id_localizacao").eqNullSafe(prev_loc)
    flagged = rows.withColumn("start", starts | changed).where("start")
    wv = Window.partitionBy("customer_id").orderBy("last_update")
    out = flagged.select(
        "customer_id",
        F.row_number().over(wv).cast("int").alias("version"),
        "nome", "id_localizacao",
        F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(wv).alias("valid_to"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def customer_namesakes(renter: DataFrame) -> DataFrame:
    """Groups of distinct customers whose names match ignoring case and outer blanks."""
    from reelstar.functions.text import casefold

    cur = current_renters(renter)
    key = F.concat_ws(
        " ",
        casefold(F.trim(F.coalesce("first_name", F.lit("")))),
        casefold(F.trim(F.coalesce("last_name", F.lit("")))),
    )
    keyed = cur.select(key.alias("name_key"), "customer_id")
    g = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
    )
    return g.where(F.col("customers") >= 2).select(
        "name_key", "customers", F.col("customer_ids").cast(T.ArrayType(T.LongType()))
    )


def profit_loss_by_month(base: RentalBase) -> DataFrame:
    """The paid-against-unpaid figures of the profit and loss report per rental month.

    Same measures as the one-row paid/unpaid grain (pairs, revenue, rentals
    without any payment and their value at the film's rate), plus the net
    paid count and value, for every calendar month (empty months as zero).
    """
    per_copy = base.measures.groupBy("inventory_id", "ano", "mes").agg(
        F.sum("pairs").alias("pairs"), F.sum("paid").alias("paid"), F.count_if("unpaid").alias("unpaid")
    )
    rates = base.src.inventory.select("inventory_id", "film_id").join(
        base.src.film.select("film_id", "rental_rate"), "film_id"
    ).select("inventory_id", "rental_rate")
    j = per_copy.join(rates, "inventory_id", "left")
    per_month = j.groupBy("ano", "mes").agg(
        F.sum("pairs").alias("qty"),
        F.sum("paid").alias("valor_total"),
        F.sum("unpaid").alias("nao_pagos"),
        F.sum(F.when(F.col("unpaid") > 0, F.col("rental_rate") * F.col("unpaid"))).alias("valor_nao_pago"),
    )
    rows = attach_calendar(per_month, calendar_of(base), how="calendar")
    qty = F.coalesce("qty", F.lit(0)).cast("bigint")
    unpaid = F.coalesce("nao_pagos", F.lit(0)).cast("bigint")
    return rows.select(
        "ano", "mes",
        qty.alias("qty"),
        F.col("valor_total").cast("decimal(18,2)").alias("valor_total"),
        unpaid.alias("unpaid"),
        F.col("valor_nao_pago").cast("double").alias("unpaid_value"),
        (qty - unpaid).alias("paid_rentals"),
        (F.col("valor_total").cast("double") - F.col("valor_nao_pago").cast("double")).alias("net_value"),
    )
