"""Operators checked against brute-force versions on rows built in the test."""

import datetime as dt
import calendar as pycal
import random

import pytest

from reelstar.functions.calendar import number_months, stepped_months
from reelstar.functions.keys import assign_surrogate_keys, with_positions
from reelstar.operators.checks import LoadRejected
from reelstar.operators.store import WarehouseStore
from reelstar.operators.upsert import upsert_dimension
from reelstar.session import new_work_dir


def add_month(ts: dt.datetime) -> dt.datetime:
    y, m = (ts.year + 1, 1) if ts.month == 12 else (ts.year, ts.month + 1)
    return ts.replace(year=y, month=m, day=min(ts.day, pycal.monthrange(y, m)[1]))


def loop_months(lo, hi):
    out, cur = [], lo
    while cur <= hi:
        out.append((cur.year, cur.month))
        cur = add_month(cur)
    return out


def test_stepped_calendar_equals_the_loop(spark):
    rng = random.Random(3)
    for _ in range(25):
        lo = dt.datetime(2020, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 3 * 365 * 86400))
        hi = lo + dt.timedelta(seconds=rng.randrange(0, 400 * 86400))
        df = spark.createDataFrame([(lo,), (hi,)], "rental_date timestamp_ntz")
        got = [(r.ano, r.mes) for r in stepped_months(df).orderBy("ano", "mes").collect()]
        assert got == loop_months(lo, hi), (lo, hi)


def test_empty_rentals_give_no_months(spark):
    df = spark.createDataFrame([], "rental_date timestamp_ntz")
    assert stepped_months(df).count() == 0
    assert number_months(stepped_months(df)).count() == 0


def test_upsert_inserts_updates_keeps_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "Action"), (2, "Drama"), (4, None)], "id long, nome string")
    source = spark.createDataFrame([(1, "Adventure"), (3, "Comedy"), (2, "Drama"), (4, "x")], "id long, nome string")
    merged = upsert_dimension(target, source, with_action=True)
    got = {r.id: (r.nome, r.action) for r in merged.collect()}
    assert got == {1: ("Adventure", "updated"), 2: ("Drama", "kept"), 3: ("Comedy", "inserted"), 4: ("x", "updated")}
    again = upsert_dimension(merged.drop("action"), source, with_action=True)
    assert {r.action for r in again.collect()} == {"kept"}


def test_case_insensitive_upsert_keeps_target_name(spark):
    target = spark.createDataFrame([(1, "ACTION ")], "id long, nome string")
    source = spark.createDataFrame([(1, "Action")], "id long, nome string")
    row = upsert_dimension(target, source, collation="UNICODE_CI_RTRIM", with_action=True).first()
    assert (row.nome, row.action) == ("ACTION ", "kept")


def test_surrogate_keys_are_dense_and_unique(spark):
    root = new_work_dir(spark, "keys")
    with_positions(spark.range(0, 1000, 1, 7)).write.parquet(root)
    numbered, last = assign_surrogate_keys(spark.read.parquet(root), 41)
    ids = sorted(r.id for r in numbered.collect())
    assert ids == list(range(42, 1042)) and last == 1041


def test_rejected_load_leaves_published_table(spark):
    store = WarehouseStore(spark, new_work_dir(spark, "publish"))
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id long, nome string")
    store.publish("categoria", good, key=["id"])
    bad = spark.createDataFrame([(1, "a"), (1, "dup")], "id long, nome string")
    with pytest.raises(LoadRejected):
        store.publish("categoria", bad, key=["id"])
    assert sorted(tuple(r) for r in store.read("categoria").collect()) == [(1, "a"), (2, "b")]


def test_visit_merge_matches_a_sequential_scan():
    from reelstar.streaming.visits import merge_visits

    rng = random.Random(9)
    gap = 120
    for _ in range(200):
        times = sorted(rng.sample(range(0, 3000), rng.randrange(1, 40)))
        split = rng.randrange(0, len(times) + 1)
        old, late = times[:split], times[split:]
        s, l, c = merge_visits([], [], [], old, gap)
        s, l, c = merge_visits(s, l, c, late, gap)
        want_s, want_l, want_c = [times[0]], [times[0]], [1]
        for a, b in zip(times, times[1:]):
            if b - a > gap:
                want_s.append(b); want_l.append(b); want_c.append(1)
            else:
                want_l[-1] = b; want_c[-1] += 1
        assert (s, l, c) == (want_s, want_l, want_c)


def test_casefold_label_key(spark):
    from reelstar.plans.analytics import customer_namesakes

    now = dt.datetime(2024, 1, 1)
    # made-up customers for the test
    rows = [(1, 1, "  Ana", "Straße", None, 1, True, now, now), (2, 1, "ana  ", "STRASSE", None, 1, True, now, now),
            (3, 1, "Ána", "Strasse", None, 1, True, now, now)]
    from reelstar.schemas import SOURCE_SCHEMAS

    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["renter"])
    out = customer_namesakes(df).collect()
    assert [(r.name_key, r.customers, r.customer_ids) for r in out] == [("ana strasse", 2, [1, 2])]
