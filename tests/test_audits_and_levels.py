"""Restatements, reconciliation, forecasts, shared customers and level changes, worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from helpers import table

from reelstar.plans.approx import customer_sketches, customers_in_common
from reelstar.plans.audits import month_restatements, reconcile_grains
from reelstar.plans.facts import RentalBase
from reelstar.plans.levels import rental_level_changes


def base(spark, **tables):
    names = ["inventory", "film", "film_category", "category", "film_actor", "actor", "renter", "address", "city", "staff",
             "rental", "payment"]
    return RentalBase(SimpleNamespace(spark=spark, **{n: table(spark, n, tables.get(n, [])) for n in names}))


def at(month, day):
    return dt.datetime(2024, month, day, 12)


def rental(number, out, seen=None, **others):
    return {"rental_id": number, "rental_date": out, "last_update": seen or out, **others}


def payment(number, of, amount, when):
    return {"payment_id": number, "rental_id": of, "amount": Decimal(amount), "payment_date": when}


def test_months_are_restated_as_rows_arrive(spark):
    found = month_restatements(base(
        spark,
        rental=[
            rental(1, at(1, 10), at(1, 20)), rental(1, at(1, 10), at(2, 3)),  # its return doesn't make it late
            rental(2, at(1, 30), at(2, 2)),  # known a month late
            rental(3, at(2, 5))],
        payment=[
            payment(1, 1, "5.00", at(1, 15)), payment(1, 1, "5.00", at(1, 15)), payment(2, 1, "2.00", at(3, 1)),
            payment(3, 2, "4.00", at(1, 31)),  # counts once its rental is known
            payment(4, 99, "8.00", at(1, 31))])).collect()
    assert sorted((r.mes, r.k, r.rentals, str(r.revenue)) for r in found) == [
        (1, 0, 1, "5.00"), (1, 1, 2, "9.00"), (1, 2, 2, "11.00"), (2, 0, 1, "0.00"), (2, 1, 1, "0.00")]


def test_every_grain_says_what_it_leaves_out(spark):
    found = reconcile_grains(base(
        spark,
        film=[{"film_id": 10}, {"film_id": 11}],
        category=[{"category_id": 1}, {"category_id": 2}],
        film_category=[{"film_id": 10, "category_id": 1}, {"film_id": 10, "category_id": 2}],
        actor=[{"actor_id": 5}], film_actor=[{"film_id": 10, "actor_id": 5}, {"film_id": 11, "actor_id": 5}],
        inventory=[{"inventory_id": 1, "film_id": 10}, {"inventory_id": 2, "film_id": 11}, {"inventory_id": 3, "film_id": 99}],
        renter=[{"customer_id": 1, "address_id": 7, "last_update": at(1, 1)}, {"customer_id": 2, "address_id": 8, "last_update": at(1, 1)}],
        address=[{"address_id": 7, "city_id": 70}], city=[{"city_id": 70}], staff=[{"staff_id": 1}],
        rental=[
            rental(1, at(1, 1), inventory_id=1, customer_id=1, staff_id=1), rental(2, at(1, 2), inventory_id=2, customer_id=1, staff_id=1),
            rental(3, at(1, 3), inventory_id=3, customer_id=2, staff_id=1), rental(4, at(1, 4), inventory_id=77, customer_id=3, staff_id=9)],
        payment=[payment(1, 1, "1.00", at(1, 1)), payment(2, 1, "2.00", at(1, 2))])).collect()
    assert {(r.grain, r.reason): (r.rentals, r.qty) for r in found} == {
        ("fact_film_month", "counted"): (3, 3), ("fact_film_month", "inventory"): (1, 0),
        ("fact_film_category_month", "counted"): (1, 2), ("fact_film_category_month", "category"): (1, 0),
        ("fact_film_category_month", "film"): (1, 0), ("fact_film_category_month", "inventory"): (1, 0),
        ("fact_actor_category_month", "counted"): (1, 2), ("fact_actor_category_month", "category"): (1, 0),
        ("fact_actor_category_month", "film"): (1, 0), ("fact_actor_category_month", "inventory"): (1, 0),
        ("fact_film_category_location", "counted"): (4, 5), ("fact_month", "counted"): (4, 5), ("fact_paid_unpaid", "counted"): (4, 5),
        ("fact_customer_location_month", "counted"): (2, 2), ("fact_customer_location_month", "address"): (1, 0),
        ("fact_customer_location_month", "customer"): (1, 0),
        ("fact_staff", "counted"): (3, 4), ("fact_staff", "staff"): (1, 0)}


def test_customers_in_common(spark):
    out = [(1, 1, 1), (2, 1, 1), (3, 1, 2), (1, 2, 2), (1, 2, 2), (3, 2, 1), (4, 3, None), (2, 3, 9)]  # customer, month, copy
    made = base(
        spark, inventory=[{"inventory_id": 1, "store_id": 1}, {"inventory_id": 2, "store_id": 2}],
        rental=[rental(i, at(m, 5), customer_id=c, inventory_id=copy) for i, (c, m, copy) in enumerate(out)])
    found = customers_in_common(customer_sketches(made)).collect()
    assert sorted(map(tuple, found)) == [
        ("month", 202401, 202402, 3, 2, 2), ("month", 202401, 202403, 3, 2, 1), ("store", 1, 2, 3, 2, 2)]
    assert customers_in_common(customer_sketches(base(spark))).count() == 0


def test_level_changes(spark):
    weekend = [0, 0, 0, 0, 3, 9, 7]
    first = dt.date(2024, 1, 1)
    levels = {
        1: [10 + weekend[d % 7] + (5 if d >= 84 else 0) for d in range(120)],  # each weekday is as usual up to day 84
        2: [20 + weekend[d % 7] + d * 7 % 5 - (8 if d >= 70 else 0) for d in range(140)],
        3: [10 + weekend[d % 7] for d in range(120)],  # busy weekends alone are no change
        4: [1] * 20 + [90] * 20,  # too short to judge
    }
    daily = spark.createDataFrame(
        [(s, first + dt.timedelta(d), n) for s, level in levels.items() for d, n in enumerate(level)], "store_id int, day date, rentals long")
    found = {r.store_id: r for r in rental_level_changes(daily).collect()}
    assert {s: (r.day - first).days for s, r in found.items()} == {1: 84, 2: 70}
    assert found[1].score is None and found[1].mean_after - found[1].mean_before == pytest.approx(5)
    assert found[2].score < -4
