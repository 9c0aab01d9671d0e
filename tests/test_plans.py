"""Physical plans stay on the JVM and never pair rows without a key;
grains agree with each other where their definitions overlap."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from reelstar.functions.calendar import complete_months, number_months
from reelstar.plans import analytics as A
from reelstar.plans import facts as FX
from reelstar.plans.incremental import months_between
from reelstar.sources.tables import Sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def base(spark, data_dir):
    return FX.RentalBase(Sources(spark, os.path.join(data_dir, "sf0.001")))


@pytest.fixture(scope="module")
def calendar(base):
    return number_months(complete_months(base.src.rental))


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("grain", [
    "fact_film_category_month", "fact_month", "fact_actor_category_month", "fact_film_month",
    "fact_film_category_location", "fact_customer_location_month", "fact_staff", "fact_paid_unpaid",
])
def test_grain_plans_have_no_python_or_cartesian_steps(base, calendar, grain):
    plan = plan_of(FX.grain_rows(grain, base, calendar))
    assert not any(f in plan for f in FORBIDDEN), plan


@pytest.mark.parametrize("build", [
    A.top_actors_running_totals, A.film_revenue_rank_in_category, A.customer_cohort_retention,
    A.stock_per_store, A.revenue_by_country_month, A.payment_reconciliation,
])
def test_analysis_plans_have_no_python_or_cartesian_steps(base, build):
    plan = plan_of(build(base))
    assert not any(f in plan for f in FORBIDDEN), plan


def test_scan_reads_only_needed_columns(base, calendar):
    plan = plan_of(FX.month_totals(base, calendar))
    assert "ReadSchema: struct<rental_id:bigint,rental_date:timestamp_ntz,last_update:timestamp_ntz>" in plan


def test_month_refresh_scans_only_the_months_it_recomputes(base):
    part = months_between(base.src, [(2025, 5), (2024, 12)])
    plan = plan_of(FX.RentalBase(part).measures)
    assert "GreaterThanOrEqual(rental_date,2024-12-01T00:00" in plan
    assert "LessThan(rental_date," in plan
    first, last = part.rental.agg(F.min("rental_date"), F.max("rental_date")).first()
    assert (first.year, first.month, last.year, last.month) == (2024, 12, 2025, 5)
    assert months_between(base.src, []).rental.isEmpty()


def test_actor_grain_sums_rentals_before_it_joins_copies(base, calendar):
    tree = FX.actor_category_month(base, calendar)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    copies = next(i for i, line in enumerate(tree) if "Join Inner, (inventory_id" in line)
    assert "Aggregate [inventory_id" in "\n".join(tree[copies:])


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_grains_agree_on_totals(base, calendar):
    f2 = FX.month_totals(base, calendar)
    f8 = FX.paid_unpaid(base).first()
    assert total(f2, "qty") == f8["qty"]
    assert total(f2, "valor_total") == f8["valor_total"]
    f7 = FX.staff_totals(base)
    assert total(f7, "qty") <= f8["qty"]
    known_copy = base.rentals.join(base.src.inventory.select("inventory_id"), "inventory_id", "left_semi").count()
    assert total(FX.film_month(base, calendar), "qty") == known_copy
    distinct = FX.month_distinct_totals(base, calendar)
    assert total(distinct, "qty") == base.rentals.count()
    assert total(distinct, "valor_total") == total(f2, "valor_total")


def test_staff_city_and_staff_id_locations_sum_alike(base, spark):
    from reelstar.plans.dimensions import staff_rows

    dim = staff_rows(base.src.staff, base.src.address, base.src.city)
    a = FX.film_category_location(base)
    b = FX.film_category_location(base, location="staff_city", staff_dim=dim)
    assert total(a, "qty") == total(b, "qty")


def test_rental_payment_join_needs_one_shuffle_per_side(spark, base):
    """With broadcasts off (as for very large tables), rentals and payments are
    each shuffled once on rental_id and the join reuses that partitioning."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(base.measures.groupBy("ano", "mes").agg(F.sum("paid"), F.sum("pairs")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 3, plan
    assert sum("rental_id" in line for line in exchanges) == 2
    assert "SortMergeJoin" in plan


def test_profile_groups_each_column_on_its_own(base):
    from reelstar.plans.quality import source_profile

    # An Expand would copy every row once per column and keep the values of all columns in one task's memory.
    assert "Expand" not in plan_of(source_profile(base.src))
