"""Payback and stockouts worked out by hand on a few made-up rentals."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from helpers import table

from reelstar.plans.facts import RentalBase
from reelstar.plans.stock import copy_payback, film_stockouts


def day(number):
    return dt.datetime(2024, 1, number)


def base(spark, rentals, payments=()):
    """Copies 1 and 2 of film 10 and copy 3 of an unknown film, all in store 1; rentals are (id, copy, out, back)."""
    return RentalBase(SimpleNamespace(
        spark=spark,
        inventory=table(spark, "inventory", [{"inventory_id": i, "film_id": 10 if i < 3 else 99, "store_id": 1} for i in (1, 2, 3)]),
        film=table(spark, "film", [{"film_id": 10, "replacement_cost": Decimal("5.00")}]),
        rental=table(spark, "rental", [
            {"rental_id": i, "inventory_id": copy, "rental_date": day(out), "return_date": back and day(back), "last_update": day(30)}
            for i, copy, out, back in rentals]),
        payment=table(spark, "payment", [
            {"payment_id": i, "rental_id": rental, "amount": Decimal(amount), "payment_date": day(at)}
            for i, rental, amount, at in payments]),
    ))


def test_a_film_is_out_of_stock_while_every_copy_is_out(spark):
    found = film_stockouts(base(spark, [
        (1, 1, 1, 5), (2, 1, 5, 9),  # touch: one stretch from 1 to 9
        (3, 2, 3, 6), (4, 2, 4, 7),  # overlap: one stretch from 3 to 7
        (5, 2, 8, 8),  # back at once: never out
        (6, 2, 12, None), (7, 1, 14, None), (8, 1, 16, 17),  # copy 2 stays out; copy 1 is back when next rented
        (9, 3, 20, None),  # the only copy never comes back
        (10, None, 1, None),
    ])).collect()
    assert sorted((r.film_id, r.copies, r.out_from, r.out_until) for r in found if r.out_until) == [
        (10, 2, day(3), day(7)), (10, 2, day(14), day(17))]
    assert [(r.film_id, r.copies, r.out_from) for r in found if r.out_until is None] == [(99, 1, day(20))]


def test_a_copy_is_paid_back_once_its_payments_cover_the_cost(spark):
    rentals = [(1, 1, 1, 2), (2, 1, 3, 4), (3, 2, 1, 2), (4, 3, 1, 2)]
    payments = [
        (1, 1, "4.00", 2), (1, 1, "4.00", 2), (2, 2, "3.00", 4), (3, 2, "-2.50", 5),  # covered on day 4, refunded later
        (4, 3, "6.00", 2), (5, 3, "-2.00", 2),  # a refund at the same moment
        (6, 4, "9.00", 2), (7, None, "9.00", 2), (8, 77, "9.00", 2),
    ]
    found = {r.inventory_id: r for r in copy_payback(base(spark, rentals, payments)).collect()}
    assert [(i, found[i].rentals, str(found[i].earned), found[i].paid_back_at) for i in (1, 2, 3)] == [
        (1, 2, "4.50", day(4)), (2, 1, "4.00", None), (3, 1, "9.00", None)]
