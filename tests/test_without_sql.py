"""Queries whose answer is approximate, sampled or learned, checked against
exact counts, stated error bounds or held-out quality."""

import math
import os

import pytest
from pyspark.sql import functions as F

import reelstar.plans.jobs as jobs
from helpers import duck


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


CUR = "cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"


def test_distinct_customer_estimates_within_bounds(spark, medium):
    got = {(r.ano, r.mes): r.customers for r in jobs.approx_distinct_customers_per_month(spark, medium).collect()}
    exact = dict(((a, m), n) for a, m, n in duck(medium).sql(
        "SELECT year(rental_date), month(rental_date), count(DISTINCT customer_id) FROM rental GROUP BY 1, 2").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_error(spark, medium):
    got = {r.category_id: r for r in jobs.approx_rental_duration_quantiles(spark, medium).collect()}
    con = duck(medium)
    rows = con.sql(f"""WITH {CUR} SELECT fc.category_id, epoch_us(r.return_date - r.rental_date) / 3600e6 AS h
        FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id
        JOIN (SELECT DISTINCT film_id, category_id FROM film_category) fc ON fc.film_id = i.film_id
        JOIN category c ON c.category_id = fc.category_id WHERE r.return_date IS NOT NULL""").fetchall()
    per = {}
    for c, h in rows:
        per.setdefault(c, []).append(h)
    assert set(per) == set(got)
    for c, hs in per.items():
        hs.sort()
        n = len(hs)
        assert got[c].n == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90)):
            lo = sum(1 for h in hs if h < v - 1e-9)
            hi = sum(1 for h in hs if h <= v + 1e-9)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_within_bounds(spark, medium):
    a = jobs.sample_rentals_by_month(spark, medium)
    b = jobs.sample_rentals_by_month(spark, medium)
    ids_a = sorted(r.rental_id for r in a.select("rental_id").collect())
    assert ids_a == sorted(r.rental_id for r in b.select("rental_id").collect())
    assert len(ids_a) == len(set(ids_a))
    per = {(r.ano, r.mes): r.n for r in a.groupBy(F.year("rental_date").alias("ano"), F.month("rental_date").alias("mes")).agg(F.count("*").alias("n")).collect()}
    totals = duck(medium).sql(f"WITH {CUR} SELECT year(rental_date), month(rental_date), count(*) FROM cur GROUP BY 1, 2").fetchall()
    for y, m, n in totals:
        k = per.get((y, m), 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_recommendations_are_unseen_and_at_most_ten(spark, small):
    recs = jobs.film_recommendations(spark, small)
    con = duck(small)
    seen = set(con.sql(f"WITH {CUR} SELECT DISTINCT r.customer_id, i.film_id FROM cur r JOIN inventory i ON i.inventory_id = r.inventory_id").fetchall())
    rows = recs.collect()
    assert not any((r.customer_id, r.film_id) in seen for r in rows)
    per = {}
    for r in rows:
        per.setdefault(r.customer_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in per.values())
    films = {f for f, in con.sql("SELECT film_id FROM film").fetchall()}
    for customer, ranks in per.items():
        assert len(ranks) == min(10, len(films - {f for c, f in seen if c == customer}))


def test_segments_cover_every_renting_customer(spark, small):
    seg = jobs.customer_segments(spark, small)
    n = duck(small).sql("SELECT count(DISTINCT customer_id) FROM rental").fetchall()[0][0]
    assert seg.count() == n
    assert seg.select("segment").distinct().count() <= 4


def test_forecast_extends_each_store_three_months(spark, small):
    f = jobs.monthly_rentals_forecast(spark, small).collect()
    stores = {r.store_id for r in f}
    assert len(f) == 3 * len(stores)
    assert all(r.forecast_rentals >= 0 for r in f)


def test_namesakes_match_python_case_folding(spark, medium):
    got = {r.name_key: (r.customers, list(r.customer_ids)) for r in jobs.customer_namesakes(spark, medium).collect()}
    rows = duck(medium).sql(
        "SELECT customer_id, first_name, last_name FROM renter "
        "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1").fetchall()
    groups = {}
    for cid, first, last in rows:
        key = (first or "").strip(" ").casefold() + " " + (last or "").strip(" ").casefold()
        groups.setdefault(key, []).append(cid)
    want = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    assert got == want
