"""A refresh stopped part-way and resumed ends like an uninterrupted one."""

import os

import pytest

from reelstar.plans.nightly import GRAIN_KEYS, changes, nightly_refresh
from reelstar.plans.warehouse import Warehouse
from reelstar.schemas import GRAINS
from reelstar.session import new_work_dir


def snapshot(wh):
    tables = {}
    for name in ["tempo", "categoria", "ator", "filme", "localizacao", "cliente", "funcionario"]:
        tables[name] = sorted(tuple(r) for r in wh.store.read(name).collect())
    for g in GRAINS:
        cols = [c for c in wh.store.read_fact([g]).columns if c != "id"]
        tables[g] = sorted(map(repr, (tuple(r) for r in wh.store.read_fact([g]).select(*cols).collect())))
    return tables


def test_resumed_refresh_equals_uninterrupted(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    full = Warehouse(spark, folder, new_work_dir(spark, "refresh-full"))
    full_counts = sorted(tuple(r) for r in full.refresh(run_id="a").collect())

    wh = Warehouse(spark, folder, new_work_dir(spark, "refresh-stopped"))
    real = Warehouse.load_grain
    calls = {"n": 0}

    def stop_on_third(self, grain, mode="replace"):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped")  # a made-up failure for the test
        return real(self, grain, mode)

    monkeypatch.setattr(Warehouse, "load_grain", stop_on_third)
    with pytest.raises(RuntimeError):
        wh.refresh(run_id="r1")
    monkeypatch.setattr(Warehouse, "load_grain", real)
    resumed = Warehouse(spark, folder, wh.store.root)
    counts = sorted(tuple(r) for r in resumed.refresh(run_id="r1").collect())
    assert counts == full_counts
    assert snapshot(resumed) == snapshot(full)

    again = Warehouse(spark, folder, wh.store.root)
    again.refresh(run_id="r2")
    assert snapshot(again) == snapshot(full)


REPORT_ORDER = {
    "report_monthly_totals": lambda r: (r.ano, r.mes),
    "report_actor_category_month": lambda r: (r.ator, r.ano, r.mes, -r.valor),
    "report_film_month": lambda r: (r.filme, r.mes, r.ano),
    "report_film_category_location": lambda r: (r.filme, r.cidade),
}


def test_reports_come_in_their_stated_order(spark, data_dir):
    warehouse = Warehouse(spark, os.path.join(data_dir, "sf0.001"), new_work_dir(spark, "ordered-reports"))
    warehouse.refresh()
    for name, order in REPORT_ORDER.items():
        found = [order(r) for r in warehouse.report(name).collect()]
        assert len(found) > 1 and found == sorted(found), name


def test_nightly_refresh_reports_what_it_changed(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    warehouse = Warehouse(spark, folder, new_work_dir(spark, "nightly"))
    report = {r.name: r for r in nightly_refresh(warehouse, "2025-06-01 00:00:00").collect()}
    fresh = Warehouse(spark, folder, new_work_dir(spark, "fresh"))
    assert {n: r.rows_after for n, r in report.items()} == dict(fresh.refresh().collect())
    for r in report.values():
        assert r.rows_after == r.rows_before + r.inserted - r.deleted
    assert all(r.deleted == 0 for n, r in report.items() if n.startswith("dim_"))
    # The rentals since June 2025 add seven months and change others.
    assert report["dim_time"].inserted == report["fact_month"].inserted > 0
    assert report["fact_month"].updated > 0 and report["fact_paid_unpaid"].updated == 1
    for grain in GRAINS:
        assert sorted(map(str, warehouse.grain(grain).collect())) == sorted(map(str, fresh.grain(grain).collect())), grain

    before = {g: warehouse.grain(g) for g in GRAINS}
    warehouse.refresh()
    for grain, rows in before.items():
        again = changes(grain, rows, warehouse.grain(grain), GRAIN_KEYS[grain]).first()
        assert (again.inserted, again.updated, again.deleted) == (0, 0, 0), grain


def test_changes_between_two_states_of_a_table(spark):
    before = spark.createDataFrame([(1, None, 5), (None, 2, 6), (3, 3, None), (4, 4, 7)], "a int, b int, v int")
    after = spark.createDataFrame([(1, None, 5), (None, 2, None), (3, 3, 8), (5, 5, 7)], "a int, b int, v int")
    assert tuple(changes("t", before, after, ["a", "b"]).first()) == ("t", 4, 4, 1, 2, 1)
    assert tuple(changes("t", before.limit(0), after, ["a", "b"]).first()) == ("t", 0, 4, 4, 0, 0)
