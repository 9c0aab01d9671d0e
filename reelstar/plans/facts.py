"""The eight aggregation grains of the rental fact.

Every builder takes a ``RentalBase`` (current rentals and their payment
measures, computed once) plus the source lookups and the month calendar, and
returns the grain's rows.  The plans aggregate rentals on the join key before
joining any lookup, so hot keys (the house account, popular films) are
collapsed map-side before a shuffle and the joins see one row per key and
month instead of one row per rental.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.calendar import attach_calendar
from reelstar.functions.labels import coalesce_zero
from reelstar.sources.clean import current_renters, current_rentals, rental_measures


class RentalBase:
    """Sources plus the cleaned rental views every grain starts from.

    ``rentals`` is one row per rental_id (latest extract); ``measures`` adds
    payment counts and sums per rental; ``film_months`` sums them per film and
    month.  All may be passed in already materialised (the warehouse refresh
    writes them once).
    """

    def __init__(
        self, src, rentals: DataFrame | None = None, measures: DataFrame | None = None, film_months: DataFrame | None = None
    ):
        self.src = src
        self._rentals = rentals
        self._measures = measures
        self._film_months = film_months

    @property
    def rentals(self) -> DataFrame:
        if self._rentals is None:
            self._rentals = current_rentals(self.src.rental)
        return self._rentals

    @property
    def measures(self) -> DataFrame:
        if self._measures is None:
            self._measures = rental_measures(self.src.rental, self.src.payment)
        return self._measures

    def film_months(self, paid: bool = False) -> DataFrame:
        """Rentals ``n`` per film of the copy and month, whether or not the film exists; with ``paid``, revenue ``v`` too.

        Rentals are summed per copy and month first, then per film.
        """
        if self._film_months is not None:
            return self._film_months
        rentals = self.measures if paid else _month_cols(self.rentals)
        per_copy = rentals.groupBy("inventory_id", "ano", "mes").agg(
            F.count(F.lit(1)).alias("n"), *([F.sum("paid").alias("v")] if paid else []))
        return per_copy.join(self.src.inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id", "ano", "mes").agg(
            F.sum("n").alias("n"), *([F.sum("v").alias("v")] if paid else []))

    # -------------------------------------------------------- lookups
    def films(self) -> DataFrame:
        return self.src.film.select("film_id")

    def copies_of_known_films(self) -> DataFrame:
        """inventory_id -> film_id for copies whose film exists."""
        inv = self.src.inventory.select("inventory_id", "film_id")
        return inv.join(self.films(), "film_id", "left_semi")

    def film_categories(self) -> DataFrame:
        """(film_id, category_id) pairs whose category exists."""
        fc = self.src.film_category.select("film_id", "category_id").distinct()
        return fc.join(self.src.category.select("category_id"), "category_id", "left_semi")

    def film_actors(self) -> DataFrame:
        """(film_id, actor_id) pairs whose actor exists."""
        fa = self.src.film_actor.select("film_id", "actor_id").distinct()
        return fa.join(self.src.actor.select("actor_id"), "actor_id", "left_semi")

    def customer_cities(self) -> DataFrame:
        """customer_id -> city_id of the current row, address and city existing."""
        cur = current_renters(self.src.renter).select("customer_id", "address_id")
        addr = self.src.address.select("address_id", "city_id")
        return cur.join(addr, "address_id").join(self.src.city.select("city_id"), "city_id", "left_semi").select(
            "customer_id", "city_id"
        )


def _month_cols(df: DataFrame) -> DataFrame:
    if "ano" in df.columns:
        return df
    return df.withColumn("ano", F.year("rental_date")).withColumn("mes", F.month("rental_date"))


def film_category_month(base: RentalBase, calendar: DataFrame) -> DataFrame:
    """Rentals per film, category and month; uncategorised films are left out."""
    per_film = base.film_months().join(base.films(), "film_id", "left_semi")
    rows = attach_calendar(per_film.join(base.film_categories(), "film_id"), calendar)
    return rows.select(
        F.col("film_id").alias("id_filme"),
        F.col("category_id").alias("id_categoria"),
        "id_tempo",
        F.col("n").cast("bigint").alias("qty"),
    )


def month_totals(base: RentalBase, calendar: DataFrame) -> DataFrame:
    """Rental-payment pairs and revenue per calendar month, empty months as 0."""
    per_month = base.measures.groupBy("ano", "mes").agg(
        F.sum("pairs").alias("qty"), F.sum("paid").alias("valor_total")
    )
    rows = attach_calendar(per_month, calendar, how="calendar")
    return rows.select(
        "id_tempo",
        F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("qty"),
        coalesce_zero("valor_total").alias("valor_total"),
    )


def month_distinct_totals(base: RentalBase, calendar: DataFrame) -> DataFrame:
    """Distinct rentals and revenue per calendar month, empty months as 0."""
    per_month = base.measures.groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("qty"), F.sum("paid").alias("valor_total")
    )
    rows = attach_calendar(per_month, calendar, how="calendar")
    return rows.select(
        "id_tempo",
        F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("qty"),
        coalesce_zero("valor_total").alias("valor_total"),
    )


def actor_category_month(base: RentalBase, calendar: DataFrame) -> DataFrame:
    """Distinct rentals and revenue per actor, category and month.

    Rentals and revenue are first summed per film and month; only then is
    each film fanned out to its actors and categories.  Each
    rental belongs to one film and bridge pairs are unique, so the per-film
    sums add up to the distinct counts without a distinct aggregate.
    """
    per_film = base.film_months(paid=True).join(base.films(), "film_id", "left_semi")
    fanned = per_film.join(base.film_actors(), "film_id").join(base.film_categories(), "film_id")
    per = fanned.groupBy("actor_id", "category_id", "ano", "mes").agg(
        F.sum("n").alias("qty"), F.sum("v").alias("valor_total")
    )
    rows = attach_calendar(per, calendar)
    return rows.select(
        F.col("actor_id").alias("id_ator"),
        F.col("category_id").alias("id_categoria"),
        "id_tempo",
        F.col("qty").cast("bigint").alias("qty"),
        F.col("valor_total").cast("decimal(18,2)").alias("valor_total"),
    )


def film_month(base: RentalBase, calendar: DataFrame) -> DataFrame:
    """Rentals per film and month through the copy, whether or not the film exists."""
    rows = attach_calendar(base.film_months(), calendar)
    return rows.select(F.col("film_id").alias("id_filme"), "id_tempo", F.col("n").cast("bigint").alias("qty"))


def film_category_location(base: RentalBase, location: str = "staff_id", staff_dim: DataFrame | None = None) -> DataFrame:
    """All-time rentals per film, category and location; NULL keys form groups.

    ``location='staff_id'`` stores the serving clerk's staff id as the
    location key, exactly as the source system did (it is then matched against
    city ids).  ``location='staff_city'`` resolves the clerk's own city
    through the staff dimension instead.
    """
    per = base.rentals.groupBy("inventory_id", "staff_id").agg(F.count(F.lit(1)).alias("n"))
    per = per.join(base.copies_of_known_films(), "inventory_id", "left").groupBy("film_id", "staff_id").agg(
        F.sum("n").alias("n")
    )
    per = per.join(base.film_categories(), "film_id", "left")
    if location == "staff_id":
        staff = base.src.staff.select("staff_id", F.col("staff_id").alias("loc")).dropDuplicates(["staff_id"])
    elif location == "staff_city":
        staff = staff_dim.select(F.col("id").alias("staff_id"), F.col("id_localizacao").alias("loc"))
    else:
        raise ValueError(location)
    per = per.join(staff, "staff_id", "left")
    rows = per.groupBy(
        F.col("film_id").alias("id_filme"),
        F.col("category_id").alias("id_categoria"),
        F.col("loc").alias("id_localizacao"),
    ).agg(F.sum("n").cast("bigint").alias("qty"))
    return rows


def customer_location_month(base: RentalBase, calendar: DataFrame) -> DataFrame:
    """Rentals per customer, the customer's current city and month."""
    r = _month_cols(base.rentals)
    per = r.groupBy("customer_id", "ano", "mes").agg(F.count(F.lit(1)).alias("n"))
    rows = attach_calendar(per.join(base.customer_cities(), "customer_id"), calendar)
    return rows.select(
        F.col("customer_id").alias("id_cliente"),
        F.col("city_id").alias("id_localizacao"),
        "id_tempo",
        F.col("n").cast("bigint").alias("qty"),
    )


def staff_totals(base: RentalBase) -> DataFrame:
    """All-time pairs and revenue per employee who served a rental."""
    per = base.measures.groupBy("staff_id").agg(F.sum("pairs").alias("qty"), F.sum("paid").alias("valor_total"))
    per = per.join(base.src.staff.select("staff_id"), "staff_id", "left_semi")
    return per.select(
        F.col("staff_id").alias("id_funcionario"),
        F.col("qty").cast("bigint").alias("qty"),
        F.col("valor_total").cast("decimal(18,2)").alias("valor_total"),
    )


def paid_unpaid(base: RentalBase) -> DataFrame:
    """One row: pairs, revenue, unpaid rentals and their value at the film's rate.

    Rentals are summed per copy first, then the copy's film rate is looked
    up, so the join sees one row per copy.  Unpaid value is summed as an exact
    decimal and given as a double.
    """
    per_copy = base.measures.groupBy("inventory_id").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("paid").alias("paid"),
        F.count_if("unpaid").alias("unpaid"),
    )
    rates = base.src.inventory.select("inventory_id", "film_id").join(
        base.src.film.select("film_id", "rental_rate"), "film_id"
    )
    j = per_copy.join(rates.select("inventory_id", "rental_rate"), "inventory_id", "left")
    unpaid_value = F.when(F.col("unpaid") > 0, F.col("rental_rate") * F.col("unpaid"))
    return j.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("qty"),
        F.sum("paid").cast("decimal(18,2)").alias("valor_total"),
        F.coalesce(F.sum("unpaid"), F.lit(0)).cast("bigint").alias("qtd_emprestimos_nao_pagos"),
        F.sum(unpaid_value).cast("double").alias("valor_total_nao_pago"),
    )


def grain_rows(name: str, base: RentalBase, calendar: DataFrame) -> DataFrame:
    """Rows of one of the eight grains, by its query name."""
    builders = {
        "fact_film_category_month": lambda: film_category_month(base, calendar),
        "fact_month": lambda: month_totals(base, calendar),
        "fact_actor_category_month": lambda: actor_category_month(base, calendar),
        "fact_film_month": lambda: film_month(base, calendar),
        "fact_film_category_location": lambda: film_category_location(base),
        "fact_customer_location_month": lambda: customer_location_month(base, calendar),
        "fact_staff": lambda: staff_totals(base),
        "fact_paid_unpaid": lambda: paid_unpaid(base),
    }
    return builders[name]()
