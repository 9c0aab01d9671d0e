"""The warehouse's building blocks, each applied to the extract tables.

Every function takes (spark, extract folder), runs one reusable operator of
the library over the whole source tables and returns its result, so each
building block can be run and checked on its own: scans, filters, joins,
aggregates, sorts, labels and calendar functions, upserts, checks, keys and
the fact store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.calendar import add_month as add_one_month
from reelstar.functions.calendar import attach_calendar, complete_months, in_month, number_months, rental_bounds, with_month
from reelstar.functions.keys import assign_surrogate_keys as number_rows
from reelstar.functions.keys import with_positions
from reelstar.functions.labels import coalesce_zero as zero_if_null
from reelstar.functions.labels import concat_label as label
from reelstar.functions.labels import detect_changes as changed
from reelstar.operators.checks import primary_key_violations
from reelstar.operators.store import WarehouseStore
from reelstar.operators.upsert import insert_if_absent as insert_new
from reelstar.schemas import SOURCE_SCHEMAS
from reelstar.operators.upsert import upsert_dimension as upsert
from reelstar.plans import dimensions as D
from reelstar.plans.facts import RentalBase, month_totals
from reelstar.plans.reports import select_grain as pick_grain
from reelstar.session import new_work_dir
from reelstar.sources.clean import RENTAL_COLUMNS, current_rentals, current_renters, distinct_payments
from reelstar.sources.tables import Sources, read_source


def _src(spark, sf_dir) -> Sources:
    return Sources(spark, sf_dir)


# ------------------------------------------------------------ scans, tables and publishing
def scan_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rental extract read with its declared schema."""
    return read_source(spark, sf_dir, "rental")


def append_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The monthly grain appended twice to the fact table, as repeated source loads did."""
    store = WarehouseStore(spark, new_work_dir(spark, "append-fact"))
    src = _src(spark, sf_dir)
    cal = D.load_calendar(store, src.rental)
    rows = month_totals(RentalBase(src), cal)
    store.publish_grain("fact_month", rows, mode="append")
    store.publish_grain("fact_month", rows, mode="append")
    return store.read_fact(["fact_month"]).select("id_tempo", "quantidade_emprestimos", "valor_total")


def upsert_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All films upserted into a film dimension first loaded from the films
    that have a copy in stock, with titles in lower case: films without a
    copy are inserted, titles that differ are updated, the rest are kept."""
    src = _src(spark, sf_dir)
    stocked = src.film.join(src.inventory.select("film_id"), "film_id", "left_semi")
    target = D.film_rows(stocked).withColumn("nome", F.lower("nome"))
    return upsert(target, D.film_rows(src.film), "id", with_action=True)


def insert_if_absent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Months of all rentals added to the months of rentals extracted in 2023."""
    src = _src(spark, sf_dir)
    early = complete_months(src.rental.where(F.year("last_update") == 2023))
    return insert_new(early, complete_months(src.rental), ["ano", "mes"])


def assign_surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current rentals numbered densely from 1 without a global sort: row
    count, smallest and largest id, distinct ids."""
    store = WarehouseStore(spark, new_work_dir(spark, "surrogate-keys"))
    store.publish("rental_current", with_positions(current_rentals(_src(spark, sf_dir).rental)))
    numbered, _ = number_rows(store.read("rental_current"), 0)
    return numbered.agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def check_primary_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rental ids that repeat across extract rows, with their row counts."""
    return primary_key_violations(_src(spark, sf_dir).rental.select("rental_id"), ["rental_id"])


def validated_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current rentals published only after their key check passes, read back."""
    store = WarehouseStore(spark, new_work_dir(spark, "validated-publish"))
    rows = current_rentals(_src(spark, sf_dir).rental)
    store.publish("rental_current", rows, key=["rental_id"])
    return store.read("rental_current").select(*RENTAL_COLUMNS)


def inspect_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staff dimension read whole after its load."""
    store = WarehouseStore(spark, new_work_dir(spark, "inspect"))
    src = _src(spark, sf_dir)
    D.load_dimension(store, "localizacao", D.location_rows(src.city))
    D.load_dimension(store, "funcionario", D.staff_rows(src.staff, src.address, src.city))
    return store.read("funcionario")


# ------------------------------------------------------------ projections and filters
def project_alias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category columns picked and renamed to the warehouse names."""
    return _src(spark, sf_dir).category.select(F.col("category_id").alias("id"), F.col("name").alias("nome"))


def filter_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract rows of returned rentals (every listed column set)."""
    r = _src(spark, sf_dir).rental
    return r.where(F.col("return_date").isNotNull() & F.col("inventory_id").isNotNull())


def filter_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payments that carry no rental."""
    return _src(spark, sf_dir).payment.where(F.col("rental_id").isNull())


def filter_equal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rental rows of one year and month."""
    return _src(spark, sf_dir).rental.where(in_month("rental_date", 2025, 3))


def select_grain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The monthly grain picked out of a fact table holding all eight grains."""
    from reelstar.plans.warehouse import warehouse_with
    from reelstar.schemas import GRAINS

    wh = warehouse_with(spark, sf_dir, grains=list(GRAINS), label="select-grain")
    return pick_grain(wh.store, "fact_month").select("id_tempo", "quantidade_emprestimos", "valor_total")


def detect_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers whose current row differs from their first row in name or address."""
    renter = _src(spark, sf_dir).renter
    first = renter.groupBy("customer_id").agg(
        *[F.min_by(c, "last_update").alias("f_" + c) for c in ("first_name", "last_name", "address_id")]
    )
    cur = current_renters(renter)
    j = cur.join(first, "customer_id")
    diff = changed([(F.col(c), F.col("f_" + c)) for c in ("first_name", "last_name", "address_id")])
    return j.where(diff).select("customer_id", "first_name", "last_name", "address_id")


# ------------------------------------------------------------ joins
def join_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current rentals with the film of their copy (copies that exist)."""
    src = _src(spark, sf_dir)
    return current_rentals(src.rental).join(src.inventory.select("inventory_id", "film_id"), "inventory_id").select(
        "rental_id", "film_id"
    )


def join_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every current rental paired with each of its payments, or alone."""
    src = _src(spark, sf_dir)
    pay = distinct_payments(src.payment).select("rental_id", "payment_id", "amount")
    return current_rentals(src.rental).select("rental_id").join(pay, "rental_id", "left")


def join_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every calendar month with the number of rentals dated in it (zero kept)."""
    src = _src(spark, sf_dir)
    per = with_month(current_rentals(src.rental)).groupBy("ano", "mes").agg(F.count(F.lit(1)).alias("rentals"))
    cal = number_months(complete_months(src.rental))
    out = attach_calendar(per, cal, how="calendar")
    return out.select("id_tempo", "ano", "mes", F.coalesce("rentals", F.lit(0)).alias("rentals"))


def join_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Films expanded to the names of their categories through the bridge."""
    src = _src(spark, sf_dir)
    return (
        src.film.select("film_id", "title")
        .join(src.film_category.select("film_id", "category_id"), "film_id")
        .join(src.category.select("category_id", "name"), "category_id")
        .select("film_id", "title", "name")
    )


def join_anti(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current rentals with no payment row at all."""
    src = _src(spark, sf_dir)
    paid = src.payment.where(F.col("rental_id").isNotNull()).select("rental_id")
    return current_rentals(src.rental).join(paid, "rental_id", "left_anti").select("rental_id", "customer_id")


# ------------------------------------------------------------ aggregates
def group_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rentals per clerk and copy store, NULL store (unknown copy) as its own group."""
    src = _src(spark, sf_dir)
    r = current_rentals(src.rental).join(src.inventory.select("inventory_id", "store_id"), "inventory_id", "left")
    return r.groupBy("staff_id", "store_id").agg(F.count("rental_id").alias("rentals"))


def count_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of every source extract, repeats included."""
    src = _src(spark, sf_dir)
    parts = [src.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t in SOURCE_SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def count_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct rentals and customers per rental month."""
    r = with_month(_src(spark, sf_dir).rental)
    per = r.select("ano", "mes", "rental_id", "customer_id")
    rentals = per.select("ano", "mes", "rental_id").distinct().groupBy("ano", "mes").agg(F.count(F.lit(1)).alias("rentals"))
    customers = per.select("ano", "mes", "customer_id").distinct().groupBy("ano", "mes").agg(F.count(F.lit(1)).alias("customers"))
    return rentals.join(customers, ["ano", "mes"])


def sum_money(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Amount collected per cashier over distinct payments (exact decimals)."""
    p = distinct_payments(_src(spark, sf_dir).payment)
    return p.groupBy("staff_id").agg(F.sum("amount").cast("decimal(18,2)").alias("total"))


def min_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last rental timestamp, in one pass."""
    return rental_bounds(_src(spark, sf_dir).rental)


def global_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ungrouped totals of the payment extract: one row even when it is empty."""
    p = distinct_payments(_src(spark, sf_dir).payment)
    return p.agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("total"),
        F.count_if(F.col("rental_id").isNull()).alias("without_rental"),
    )


def scalar_subquery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per store, its copies next to the chain-wide number of copies (an
    independent total computed once and placed on every row)."""
    inv = _src(spark, sf_dir).inventory
    total = inv.agg(F.count(F.lit(1))).scalar()
    per = inv.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    return per.select("store_id", "copies", total.alias("all_copies"))


# ------------------------------------------------------------ scalar functions
def concat_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer labels 'first last', a missing part as empty and the space kept."""
    r = _src(spark, sf_dir).renter
    return r.select("customer_id", "last_update", label("first_name", "last_name").alias("nome"))


def year_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Year and month of every payment date."""
    p = _src(spark, sf_dir).payment
    return p.select("payment_id", F.year("payment_date").alias("ano"), F.month("payment_date").alias("mes"))


def month_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every month from the first to the last payment, empty months included."""
    return complete_months(_src(spark, sf_dir).payment, "payment_date")


def add_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each rental's checkout one calendar month later, time kept, day clamped."""
    r = _src(spark, sf_dir).rental
    return r.select("rental_id", "rental_date", add_one_month("rental_date").alias("next_month"))


def coalesce_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue per film with films never paid for shown as 0.00."""
    base = RentalBase(_src(spark, sf_dir))
    per = base.measures.groupBy("inventory_id").agg(F.sum("paid").alias("v"))
    per = per.join(base.src.inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id").agg(
        F.sum("v").alias("v")
    )
    return base.src.film.select("film_id").join(per, "film_id", "left").select("film_id", zero_if_null("v").alias("revenue"))

