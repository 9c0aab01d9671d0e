"""Warehouse jobs as callables of (spark, extract folder).

Each job reads the extract folder, writes what it must into a fresh
warehouse folder under the cluster's shared folder, and returns its result
read back from storage (lazily; nothing is collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.functions.calendar import number_months
from reelstar.operators.checks import LoadRejected
from reelstar.operators.store import WarehouseStore
from reelstar.operators.upsert import upsert_dimension
from reelstar.plans import dimensions as D
from reelstar.plans.facts import RentalBase, film_category_location, month_distinct_totals
from reelstar.plans.reports import monthly_totals_report
from reelstar.plans.warehouse import Warehouse, report_needs, run_concurrently, warehouse_with
from reelstar.schemas import DIMENSIONS, GRAINS
from reelstar.session import new_work_dir
from reelstar.sources.tables import Sources


# ------------------------------------------------------------ dimensions
def _dimension_job(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    wh = warehouse_with(spark, sf_dir, dims=[name], label=f"dim-{name}")
    return wh.store.read(name, DIMENSIONS[name][0])


def dim_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Month calendar from the first to the last rental, empty months included."""
    return _dimension_job(spark, sf_dir, "tempo")


def dim_time_stepped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The calendar as the source system's month-stepping loop builds it."""
    src = Sources(spark, sf_dir)
    return number_months(D.calendar_months(src.rental, "stepped"))


def dim_time_extend(spark: SparkSession, sf_dir: str, cutoff: str = "2024-06-01 00:00:00") -> DataFrame:
    """Calendar first built from rows extracted before ``cutoff``, then extended
    with all rows; stored months keep their ids."""
    src = Sources(spark, sf_dir)
    store = WarehouseStore(spark, new_work_dir(spark, "dim-time-extend"))
    early = src.rental.where(F.col("last_update") < F.to_timestamp_ntz(F.lit(cutoff)))
    D.load_calendar(store, early)
    D.load_calendar(store, src.rental)
    return store.read("tempo", DIMENSIONS["tempo"][0])


def dim_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category dimension loaded by validated upsert."""
    return _dimension_job(spark, sf_dir, "categoria")


def dim_actor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actor dimension labelled 'first last', loaded by validated upsert."""
    return _dimension_job(spark, sf_dir, "ator")


def dim_film(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Film dimension labelled by title, loaded by validated upsert."""
    return _dimension_job(spark, sf_dir, "filme")


def dim_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Location dimension, one row per city labelled 'city - country'."""
    return _dimension_job(spark, sf_dir, "localizacao")


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer dimension with current name and city (location loaded first)."""
    return _dimension_job(spark, sf_dir, "cliente")


def dim_staff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staff dimension with the city of each employee's own address."""
    return _dimension_job(spark, sf_dir, "funcionario")


# ------------------------------------------------------------ fact grains
def _grain_job(spark: SparkSession, sf_dir: str, grain: str) -> DataFrame:
    wh = warehouse_with(spark, sf_dir, grains=[grain], label=grain.replace("_", "-"))
    return wh.grain(grain)


def fact_film_category_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rentals per film, category and month, stored as its grain."""
    return _grain_job(spark, sf_dir, "fact_film_category_month")


def fact_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rental-payment pairs and revenue per calendar month, stored as its grain."""
    return _grain_job(spark, sf_dir, "fact_month")


def fact_actor_category_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct rentals and revenue per actor, category and month, stored as its grain."""
    return _grain_job(spark, sf_dir, "fact_actor_category_month")


def fact_film_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rentals per film and month through the copy, stored as its grain."""
    return _grain_job(spark, sf_dir, "fact_film_month")


def fact_film_category_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All-time rentals per film, category and the clerk's staff id as location, stored as its grain."""
    return _grain_job(spark, sf_dir, "fact_film_category_location")


def fact_customer_location_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rentals per customer, current city and month, stored as its grain."""
    return _grain_job(spark, sf_dir, "fact_customer_location_month")


def fact_staff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All-time pairs and revenue per serving clerk, stored as its grain."""
    return _grain_job(spark, sf_dir, "fact_staff")


def fact_paid_unpaid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-row paid and unpaid totals, stored as its grain."""
    return _grain_job(spark, sf_dir, "fact_paid_unpaid")


def fact_month_distinct_rentals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly rentals counted once each, however many payments they have."""
    src = Sources(spark, sf_dir)
    calendar = number_months(D.calendar_months(src.rental))
    return month_distinct_totals(RentalBase(src), calendar)


def fact_film_category_staff_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Film-category-location rentals with the clerk's real city as location."""
    wh = warehouse_with(spark, sf_dir, dims=["funcionario"], label="fact-staff-city")
    staff_dim = wh.store.read("funcionario", DIMENSIONS["funcionario"][0])
    return film_category_location(RentalBase(wh.src), location="staff_city", staff_dim=staff_dim)


def fact_table_all_grains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All eight grains published into the one rental fact table."""
    wh = warehouse_with(spark, sf_dir, grains=list(GRAINS), label="fact-all")
    return wh.store.read_fact()


def fact_loads_append_twice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the eight fact loads twice in append mode, as the source system did,
    and count the rows stored per grain."""
    wh = Warehouse(spark, sf_dir, new_work_dir(spark, "fact-append"))
    wh.load_dimensions(DIMENSIONS)
    wh.base()
    for _ in range(2):
        run_concurrently([lambda g=g: wh.load_grain(g, mode="append") for g in GRAINS])
    fact = wh.store.read_fact()
    return fact.groupBy("grain").agg(F.count(F.lit(1)).alias("row_count"))


# ------------------------------------------------------------ reports
def _report_job(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    grain, dims = report_needs(name)
    wh = warehouse_with(spark, sf_dir, grains=[grain], dims=dims, label=name.replace("_", "-"))
    return wh.report(name)


def report_film_category_month(spark, sf_dir):
    """Report: rentals per film title, category and month."""
    return _report_job(spark, sf_dir, "report_film_category_month")


def report_monthly_totals(spark, sf_dir):
    """Report: rental count and revenue per month."""
    return _report_job(spark, sf_dir, "report_monthly_totals")


def report_actor_category_month(spark, sf_dir):
    """Report: rentals and revenue per actor, category and month."""
    return _report_job(spark, sf_dir, "report_actor_category_month")


def report_film_month(spark, sf_dir):
    """Report: rentals per film title and month."""
    return _report_job(spark, sf_dir, "report_film_month")


def report_film_category_location(spark, sf_dir):
    """Report: all-time rentals per film, category and location label."""
    return _report_job(spark, sf_dir, "report_film_category_location")


def report_customer_location_month(spark, sf_dir):
    """Report: rentals per customer, month and city label."""
    return _report_job(spark, sf_dir, "report_customer_location_month")


def report_staff_productivity(spark, sf_dir):
    """Report: all-time rentals and revenue per employee."""
    return _report_job(spark, sf_dir, "report_staff_productivity")


def report_profit_loss(spark, sf_dir):
    """Report: paid against unpaid rentals and value."""
    return _report_job(spark, sf_dir, "report_profit_loss")


def report_monthly_totals_null_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The monthly report selected by NULL pattern with all eight grains loaded."""
    wh = warehouse_with(spark, sf_dir, grains=list(GRAINS), label="report-null-pattern")
    return monthly_totals_report(wh.store, select_by="null_pattern")


# ------------------------------------------------------------ refresh / publish
def refresh_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole refresh: calendar, dimensions, then the eight grains."""
    wh = Warehouse(spark, sf_dir, new_work_dir(spark, "refresh"))
    return wh.refresh(run_id="refresh")


def publish_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the eight reports, each to its own folder in its stated order."""
    from reelstar.plans.reports import REPORTS

    wh = Warehouse(spark, sf_dir, new_work_dir(spark, "publish-reports"))
    wh.refresh()
    out = WarehouseStore(spark, wh.store.root + "/reports")
    run_concurrently([lambda n=n: out.publish(n, wh.report(n)) for n in REPORTS])
    rows = [(name, int(out.read(name).count())) for name in REPORTS]
    return spark.createDataFrame(rows, "name string, row_count bigint")


def validated_publish_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the category dimension, then show a load with a repeated key is
    rejected and leaves the published table as it was."""
    src = Sources(spark, sf_dir)
    store = WarehouseStore(spark, new_work_dir(spark, "validated-publish"))
    D.load_dimension(store, "categoria", D.category_rows(src.category))
    smallest = src.category.agg(F.min("category_id")).first()[0]
    extra = spark.createDataFrame([(smallest, "Duplicate")], "id long, nome string")
    bad_rows = D.category_rows(src.category).unionByName(extra)
    try:
        D.load_dimension(store, "categoria", bad_rows)
    except LoadRejected:
        pass
    else:
        raise AssertionError("a load with a repeated key was published")
    return store.read("categoria", DIMENSIONS["categoria"][0])


def dim_customer_upsert_changes(spark: SparkSession, sf_dir: str, cutoff: str = "2023-06-01 00:00:00") -> DataFrame:
    """Merge a later customer snapshot into an earlier loaded customer dimension."""
    src = Sources(spark, sf_dir)
    store = WarehouseStore(spark, new_work_dir(spark, "customer-upsert"))
    D.load_dimension(store, "localizacao", D.location_rows(src.city))
    early = src.renter.where(F.col("last_update") < F.to_timestamp_ntz(F.lit(cutoff)))
    D.load_dimension(store, "cliente", D.customer_rows(early, src.address, src.city))
    target = store.read("cliente", DIMENSIONS["cliente"][0])
    merged = upsert_dimension(target, D.customer_rows(src.renter, src.address, src.city), "id", with_action=True)
    store.publish("cliente_merge", merged, key=["id"])
    return store.read("cliente_merge").select("id", "nome", "id_localizacao", "action")


def category_upsert_case_insensitive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert categories comparing names case-insensitively, trailing blanks ignored."""
    src = Sources(spark, sf_dir)
    store = WarehouseStore(spark, new_work_dir(spark, "category-ci"))
    top = src.category.agg(F.max("category_id")).first()[0]
    earlier = src.category.where(F.col("category_id") < F.lit(top)).select(
        F.col("category_id").alias("id"), F.concat(F.upper("name"), F.lit(" ")).alias("nome")
    )
    D.load_dimension(store, "categoria", earlier)
    target = store.read("categoria", DIMENSIONS["categoria"][0])
    merged = upsert_dimension(
        target, D.category_rows(src.category), "id", collation="UNICODE_CI_RTRIM", with_action=True
    )
    store.publish("categoria_merge", merged, key=["id"])
    return store.read("categoria_merge").select("id", "nome", "action")


# ------------------------------------------------------------ analyses
def _base(spark: SparkSession, sf_dir: str):
    from reelstar.plans.facts import RentalBase as _RB

    return _RB(Sources(spark, sf_dir))


def monthly_revenue_rollup(spark, sf_dir):
    """Revenue and rentals per month, per year and overall."""
    from reelstar.plans import analytics as A

    return A.monthly_revenue_rollup(_base(spark, sf_dir))


def monthly_revenue_growth(spark, sf_dir):
    """Month-over-month change in revenue and rentals."""
    from reelstar.plans import analytics as A

    return A.monthly_revenue_growth(_base(spark, sf_dir))


def top_actors_running_totals(spark, sf_dir):
    """Ten most rented actors per month with running totals."""
    from reelstar.plans import analytics as A

    return A.top_actors_running_totals(_base(spark, sf_dir))


def stock_per_store(spark, sf_dir):
    """Copies per store and category, and how many are out."""
    from reelstar.plans import analytics as A

    return A.stock_per_store(_base(spark, sf_dir))


def unreturned_rentals(spark, sf_dir):
    """Rentals never returned, with replacement cost at risk."""
    from reelstar.plans import analytics as A

    return A.unreturned_rentals(_base(spark, sf_dir))


def overdue_returns(spark, sf_dir):
    """Returned rentals kept longer than allowed, per month and store."""
    from reelstar.plans import analytics as A

    return A.overdue_returns(_base(spark, sf_dir))


def customer_lifetime_summary(spark, sf_dir):
    """Lifetime rentals, films and payments per customer."""
    from reelstar.plans import analytics as A

    return A.customer_lifetime_summary(_base(spark, sf_dir))


def film_revenue_rank_in_category(spark, sf_dir):
    """Top five films by revenue in each category."""
    from reelstar.plans import analytics as A

    return A.film_revenue_rank_in_category(_base(spark, sf_dir))


def customer_cohort_retention(spark, sf_dir):
    """Cohorts by month of first rental and their later activity."""
    from reelstar.plans import analytics as A

    return A.customer_cohort_retention(_base(spark, sf_dir))


def revenue_by_country_month(spark, sf_dir):
    """Rentals and revenue per customer country and month."""
    from reelstar.plans import analytics as A

    return A.revenue_by_country_month(_base(spark, sf_dir))


def staff_monthly_productivity(spark, sf_dir):
    """Per employee and month: rentals, revenue and share."""
    from reelstar.plans import analytics as A

    return A.staff_monthly_productivity(_base(spark, sf_dir))


def payment_reconciliation(spark, sf_dir):
    """Per rental: payments against the film's rate."""
    from reelstar.plans import analytics as A

    return A.payment_reconciliation(_base(spark, sf_dir))


def customer_namesakes(spark, sf_dir):
    """Customers whose names reports cannot tell apart."""
    from reelstar.plans import analytics as A

    return A.customer_namesakes(Sources(spark, sf_dir).renter)


def rental_change_log(spark, sf_dir):
    """How rentals changed across extracts, per month."""
    from reelstar.plans import analytics as A

    return A.rental_change_log(Sources(spark, sf_dir).rental)


def dim_customer_history(spark, sf_dir):
    """Customer dimension with a version per change of name or city."""
    from reelstar.plans import analytics as A

    src = Sources(spark, sf_dir)
    store = WarehouseStore(spark, new_work_dir(spark, "customer-history"))
    store.publish(
        "cliente_historico",
        A.customer_history_rows(src.renter, src.address, src.city),
        key=["customer_id", "version"],
    )
    return store.read("cliente_historico")


# ------------------------------------------------------------ quality
def check_primary_keys(spark, sf_dir):
    """Duplicate or NULL keys in every keyed source table."""
    from reelstar.plans import quality as Q

    return Q.check_primary_keys(Sources(spark, sf_dir))


def check_column_domains(spark, sf_dir):
    """Rows breaking each column rule of the warehouse, zero included."""
    from reelstar.plans import quality as Q

    return Q.check_column_domains(Sources(spark, sf_dir))


def check_foreign_keys(spark, sf_dir):
    """Orphan rows and values along every source relation."""
    from reelstar.plans import quality as Q

    return Q.check_foreign_keys(Sources(spark, sf_dir))


def source_profile(spark, sf_dir):
    """Rows, NULLs and distinct values of every source column."""
    from reelstar.plans import quality as Q

    return Q.source_profile(Sources(spark, sf_dir))


# ------------------------------------------------------------ ingest and layout
def ingest_rentals(spark, sf_dir):
    """Clean current rental table, one row per rental."""
    from reelstar.plans import maintenance as M

    store = WarehouseStore(spark, new_work_dir(spark, "ingest-rentals"))
    return M.ingest_rentals(store, Sources(spark, sf_dir).rental)


def ingest_payments(spark, sf_dir):
    """Clean payment table with orphan payments flagged and set aside."""
    from reelstar.plans import maintenance as M

    src = Sources(spark, sf_dir)
    store = WarehouseStore(spark, new_work_dir(spark, "ingest-payments"))
    return M.ingest_payments(store, src.payment, src.rental)


def cluster_rentals_by_date(spark, sf_dir):
    """Current rentals rewritten in rental_date order."""
    from reelstar.plans import maintenance as M
    from reelstar.sources.clean import current_rentals

    store = WarehouseStore(spark, new_work_dir(spark, "rentals-by-date"))
    return M.cluster_by(store, "rental_by_date", current_rentals(Sources(spark, sf_dir).rental), "rental_date")


def cluster_payments_by_amount(spark, sf_dir):
    """Payments without repeats rewritten in amount order."""
    from reelstar.plans import maintenance as M
    from reelstar.sources.clean import distinct_payments

    store = WarehouseStore(spark, new_work_dir(spark, "payments-by-amount"))
    return M.cluster_by(store, "payment_by_amount", distinct_payments(Sources(spark, sf_dir).payment), "amount", "payment_id")


def cluster_rentals_by_date_and_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current rentals rewritten for filters on the date, the customer or both."""
    from reelstar.plans import maintenance as M
    from reelstar.sources.clean import current_rentals

    store = WarehouseStore(spark, new_work_dir(spark, "rentals-by-date-and-customer"))
    # The ranges are measured before the rows are dealt out, so the cleaned rows are written once.
    store.publish("rental_current", current_rentals(Sources(spark, sf_dir).rental))
    return M.cluster_by_all(
        store, "rental_clustered", store.read("rental_current"), ["rental_date", "customer_id"], "rental_id")


def rentals_in_date_range(spark, sf_dir):
    """Daily rentals and revenue for March 2025, served from the date-ordered table."""
    from reelstar.plans import maintenance as M

    by_date = cluster_rentals_by_date(spark, sf_dir)
    return M.rentals_in_date_range(by_date, Sources(spark, sf_dir).payment)


def payments_in_amount_range(spark, sf_dir):
    """Monthly count and total of payments from 4.99 to 9.99, from the amount-ordered table."""
    from reelstar.plans import maintenance as M

    return M.payments_in_amount_range(cluster_payments_by_amount(spark, sf_dir))


def incremental_fact_month(spark, sf_dir, cutoff: str = "2025-06-01 00:00:00"):
    """Monthly grain refreshed only for months touched by rows after the cutoff."""
    from reelstar.plans.incremental import incremental_month_refresh

    wh = Warehouse(spark, sf_dir, new_work_dir(spark, "incremental-month"))
    return incremental_month_refresh(wh, cutoff)


# ------------------------------------------------------------ approximate answers
def approx_distinct_customers_per_month(spark, sf_dir):
    """Estimated distinct renting customers per month."""
    from reelstar.plans import approx

    return approx.approx_distinct_customers_per_month(Sources(spark, sf_dir).rental)


def approx_rental_duration_quantiles(spark, sf_dir):
    """Median and 90th-percentile hours held per category."""
    from reelstar.plans import approx

    return approx.approx_rental_duration_quantiles(_base(spark, sf_dir))


def approx_top_films(spark, sf_dir):
    """The twenty most rented films."""
    from reelstar.plans import approx

    return approx.approx_top_films(_base(spark, sf_dir))


def sample_rentals_by_month(spark, sf_dir):
    """Reproducible one-percent sample of current rentals."""
    from reelstar.plans import approx

    return approx.sample_rentals_by_month(Sources(spark, sf_dir).rental)


# ------------------------------------------------------------ models
def _model_dir(spark, label):
    from reelstar.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return new_work_dir(spark, label)


def unpaid_risk_model(spark, sf_dir):
    """Chance each rental is never paid; model and held-out AUC saved."""
    from reelstar.plans import models

    scores, _ = models.unpaid_risk(_base(spark, sf_dir), _model_dir(spark, "unpaid-model"))
    return scores


def return_delay_model(spark, sf_dir):
    """Predicted days kept per rental; model and held-out error saved."""
    from reelstar.plans import models

    preds, _ = models.return_delay(_base(spark, sf_dir), _model_dir(spark, "return-model"))
    return preds


def monthly_rentals_forecast(spark, sf_dir):
    """Rentals per store for the next three months."""
    from reelstar.plans import models

    return models.monthly_rentals_forecast(_base(spark, sf_dir))


def film_recommendations(spark, sf_dir):
    """Ten unseen films per customer."""
    from reelstar.plans import models

    return models.film_recommendations(_base(spark, sf_dir), _model_dir(spark, "recommend-model"))


def customer_segments(spark, sf_dir):
    """Customer segments by recency, frequency and spend."""
    from reelstar.plans import models

    return models.customer_segments(_base(spark, sf_dir), _model_dir(spark, "segments-model"))


def actor_costar_groups(spark, sf_dir):
    """Connected groups of actors through shared films."""
    from reelstar.plans import models

    _model_dir(spark, "costar")
    src = Sources(spark, sf_dir)
    return models.actor_costar_groups(src.film_actor, src.actor)


def profit_loss_by_month(spark, sf_dir):
    """Paid against unpaid rentals and value per rental month."""
    from reelstar.plans import analytics as A

    return A.profit_loss_by_month(_base(spark, sf_dir))


# ------------------------------------------------------------ stock, audits and the nightly refresh
def copy_payback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which copies have earned back their film's replacement cost, and when."""
    from reelstar.plans import stock

    return stock.copy_payback(_base(spark, sf_dir))


def film_stockouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When a store had no copy of a film left to rent."""
    from reelstar.plans import stock

    return stock.film_stockouts(_base(spark, sf_dir))


def month_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each month's rentals and revenue still changed after the month had ended."""
    from reelstar.plans import audits

    return audits.month_restatements(_base(spark, sf_dir))


def reconcile_grains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many rentals each fact grain counts and leaves out, and why."""
    from reelstar.plans import audits

    return audits.reconcile_grains(_base(spark, sf_dir))


def nightly_refresh(spark: SparkSession, sf_dir: str, cutoff: str = "2025-06-01 00:00:00") -> DataFrame:
    """What a refresh of a loaded warehouse adds, changes and removes in each table."""
    from reelstar.plans import nightly

    return nightly.nightly_refresh(Warehouse(spark, sf_dir, new_work_dir(spark, "nightly")), cutoff)


# ------------------------------------------------------------ customers over time, ages and the legacy table
def rentals_customer_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each rental with the name and city that its customer had then."""
    from reelstar.plans import customers

    return customers.rentals_customer_as_of(_base(spark, sf_dir))


def films_rented_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sets of films that at least twenty customers have all rented."""
    from reelstar.plans import customers

    return customers.films_rented_together(_base(spark, sf_dir))


def erase_former_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer and address rows once those who have left are erased from every table."""
    from reelstar.plans import customers

    src, store = Sources(spark, sf_dir), WarehouseStore(spark, new_work_dir(spark, "erasure"))
    customers.load_customers(store, src)
    return customers.erase_former_customers(store, src)


def return_time_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely a rental is still out after each number of days, per category."""
    from reelstar.plans import ages

    return ages.return_time_curves(_base(spark, sf_dir))


def unpaid_rentals_aging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpaid rentals at each month's end, by age."""
    from reelstar.plans import ages

    return ages.unpaid_rentals_aging(_base(spark, sf_dir))


def customers_in_common(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers that any two months, or any two stores, have in common."""
    from reelstar.plans import approx

    return approx.customers_in_common(approx.customer_sketches(_base(spark, sf_dir)))


def rental_level_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which a store's rentals changed level."""
    from reelstar.plans import levels

    return levels.rental_level_changes(levels.daily_rentals(_base(spark, sf_dir)))


def film_influence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Films scored by the rentals they lead to."""
    from reelstar.plans import influence
    from reelstar.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return influence.film_influence(influence.next_films(_base(spark, sf_dir)))


def migrate_legacy_fact(spark: SparkSession, sf_dir: str, cutoff: str = "2025-06-01 00:00:00") -> DataFrame:
    """The fact grains taken over from a legacy table that was loaded twice."""
    from reelstar.plans import legacy

    warehouse = Warehouse(spark, sf_dir, new_work_dir(spark, "legacy"))
    legacy.build_legacy_table(warehouse, cutoff)
    return legacy.migrate_legacy_fact(warehouse)
