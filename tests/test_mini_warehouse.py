"""Hand-derived results on a tiny warehouse built in the test.

The rows are made up for the test: five rentals from 20 November to
10 February, one rental paid in two parts, one unpaid and one paid 0.00, a
clerk whose id is also a city id, films with two, one or no categories,
namesake customers and a customer without a last name.
"""

from collections import Counter
from decimal import Decimal

import pytest

from reelstar.functions.calendar import number_months
from reelstar.operators.store import WarehouseStore
from reelstar.plans import dimensions as D
from reelstar.plans import facts as FX
from reelstar.plans import jobs, warehouse
from reelstar.plans import reports as R
from reelstar.plans.warehouse import load_dimensions
from reelstar.schemas import GRAINS, SOURCE_SCHEMAS
from reelstar.session import new_work_dir
from reelstar.sources.clean import current_rentals

TS = "2024-01-01 00:00:00"


class MiniSources:
    def __init__(self, spark):
        import datetime as dt

        def t(s):
            return dt.datetime.fromisoformat(s)

        lu = t(TS)
        data = {
            "rental": [
                (1, t("2024-11-20 10:00:00"), 100, 1, None, 1, lu),
                (2, t("2024-11-25 09:00:00"), 101, 2, None, 1, lu),
                (3, t("2025-01-05 12:00:00"), 200, 1, None, 2, lu),
                (4, t("2025-01-31 23:59:59"), 300, 3, None, 1, lu),
                (5, t("2025-02-10 08:00:00"), 100, 2, None, 1, lu),
            ],
            "payment": [
                (1, 1, 1, 1, Decimal("2.00"), lu, lu), (2, 1, 1, 1, Decimal("1.00"), lu, lu),
                (3, 2, 1, 2, Decimal("2.99"), lu, lu), (4, 3, 1, 4, Decimal("0.00"), lu, lu),
                (5, 2, 1, 5, Decimal("5.00"), lu, lu), (6, 1, 1, None, Decimal("9.99"), lu, lu),
            ],
            "inventory": [(100, 1, 1, lu), (101, 1, 1, lu), (200, 2, 1, lu), (300, 3, 1, lu), (400, 4, 1, lu)],
            "film": [
                (i, n, None, 2000, 3, Decimal(r), 90, Decimal("9.99"), "G", [], lu)
                for i, n, r in [(1, "ALPHA", "2.99"), (2, "BETA", "4.99"), (3, "GAMMA", "0.99"), (4, "DELTA", "1.99")]
            ],
            "category": [(1, "Action", lu), (2, "Drama", lu)],
            "film_category": [(1, 1, lu), (2, 1, lu), (2, 2, lu), (4, 2, lu)],
            "actor": [(1, "Bia", "Luz", lu), (2, "Caio", "Mar", lu)],
            "film_actor": [(1, 1, lu), (2, 1, lu), (1, 2, lu)],
            "renter": [
                (1, 1, "Ana", "Lima", None, 10, True, lu, lu),
                (2, 1, "Ana", "Lima", None, 20, True, lu, lu),
                (3, 1, "Rui", None, None, 30, True, lu, lu),
            ],
            "address": [(10, "a", None, "d", 1, None, "p", lu), (20, "a", None, "d", 2, None, "p", lu),
                        (30, "a", None, "d", 3, None, "p", lu)],
            "city": [(1, "Recife", 1, "Brasil", lu), (2, "São Paulo", 1, "Brasil", lu), (3, "Santiago", 2, "Chile", lu)],
            "staff": [(1, "Eva", "Reis", 30, "e", 1, True, lu), (2, "Ivo", "Paz", 10, "e", 1, True, lu),
                      (3, "Leo", "Sá", 20, "e", 1, True, lu)],
        }
        self.spark = spark
        self._t = {k: spark.createDataFrame(v, SOURCE_SCHEMAS[k]) for k, v in data.items()}
        for k, v in self._t.items():
            setattr(self, k, v)

    def table(self, name):
        return self._t[name]


@pytest.fixture(scope="module")
def mini(spark):
    return MiniSources(spark)


@pytest.fixture(scope="module")
def store(spark, mini):
    st = WarehouseStore(spark, new_work_dir(spark, "mini"))
    load_dimensions(st, mini, ["tempo", "categoria", "ator", "filme", "localizacao", "cliente", "funcionario"])
    base = FX.RentalBase(mini)
    cal = st.read("tempo")
    for g in GRAINS:
        st.publish_grain(g, FX.grain_rows(g, base, cal))
    return st


def tuples(df):
    return Counter(tuple(r) for r in df.collect())


def test_calendar_keeps_empty_and_final_month(store):
    assert tuples(store.read("tempo").select("id", "mes", "ano")) == Counter([(1, 11, 2024), (2, 12, 2024), (3, 1, 2025), (4, 2, 2025)])


def test_stepped_calendar_loses_final_month(mini):
    got = tuples(number_months(D.calendar_months(mini.rental, "stepped")))
    assert got == Counter([(1, 11, 2024), (2, 12, 2024), (3, 1, 2025)])


def test_labels(store):
    assert tuples(store.read("ator")) == Counter([(1, "Bia Luz"), (2, "Caio Mar")])
    assert tuples(store.read("localizacao")) == Counter([(1, "Recife - Brasil"), (2, "São Paulo - Brasil"), (3, "Santiago - Chile")])
    assert tuples(store.read("cliente")) == Counter([(1, "Ana Lima", 1), (2, "Ana Lima", 2), (3, "Rui ", 3)])
    assert tuples(store.read("funcionario")) == Counter([(1, "Eva Reis", 3), (2, "Ivo Paz", 1), (3, "Leo Sá", 2)])


def grain(store, g, cols):
    return tuples(store.read_fact([g]).select(*cols))


def test_fact_grains(store):
    q = "quantidade_emprestimos"
    assert grain(store, "fact_film_category_month", ["id_filme", "id_categoria", "id_tempo", q]) == Counter(
        [(1, 1, 1, 2), (2, 1, 3, 1), (2, 2, 3, 1), (1, 1, 4, 1)])
    assert grain(store, "fact_month", ["id_tempo", q, "valor_total"]) == Counter([
        (1, 3, Decimal("5.99")), (2, 0, Decimal("0.00")), (3, 2, Decimal("0.00")), (4, 1, Decimal("5.00"))])
    assert grain(store, "fact_actor_category_month", ["id_ator", "id_categoria", "id_tempo", q, "valor_total"]) == Counter([
        (1, 1, 1, 2, Decimal("5.99")), (2, 1, 1, 2, Decimal("5.99")), (1, 1, 3, 1, None), (1, 2, 3, 1, None),
        (1, 1, 4, 1, Decimal("5.00")), (2, 1, 4, 1, Decimal("5.00"))])
    assert grain(store, "fact_film_month", ["id_filme", "id_tempo", q]) == Counter([(1, 1, 2), (2, 3, 1), (3, 3, 1), (1, 4, 1)])
    assert grain(store, "fact_film_category_location", ["id_filme", "id_categoria", "id_localizacao", q]) == Counter(
        [(1, 1, 1, 3), (2, 1, 2, 1), (2, 2, 2, 1), (3, None, 1, 1)])
    assert grain(store, "fact_customer_location_month", ["id_cliente", "id_localizacao", "id_tempo", q]) == Counter(
        [(1, 1, 1, 1), (2, 2, 1, 1), (1, 1, 3, 1), (3, 3, 3, 1), (2, 2, 4, 1)])
    assert grain(store, "fact_staff", ["id_funcionario", q, "valor_total"]) == Counter([(1, 5, Decimal("10.99")), (2, 1, None)])
    assert grain(store, "fact_paid_unpaid", [q, "valor_total", "qtd_emprestimos_nao_pagos", "valor_total_nao_pago"]) == Counter([
        (6, Decimal("10.99"), 1, 4.99)])


def test_fact_ids_are_distinct_and_grains_sum(store):
    f = store.read_fact()
    assert f.count() == 30
    assert f.select("id").distinct().count() == 30


def test_reports(store):
    assert [tuple(r) for r in R.monthly_totals_report(store).collect()] == [
        (11, 2024, 3, Decimal("5.99")), (12, 2024, 0, Decimal("0.00")), (1, 2025, 2, Decimal("0.00")), (2, 2025, 1, Decimal("5.00"))]
    assert R.monthly_totals_report(store, select_by="null_pattern").count() == 8
    assert tuples(R.film_category_location_report(store)) == Counter([
        (3, "ALPHA", "Action", "Recife - Brasil"), (1, "BETA", "Action", "São Paulo - Brasil"),
        (1, "BETA", "Drama", "São Paulo - Brasil")])
    assert tuples(R.staff_productivity_report(store)) == Counter([("Eva Reis", 5, Decimal("10.99")), ("Ivo Paz", 1, None)])
    pl = R.profit_loss_report(store).collect()[0]
    assert (pl[0], round(pl[1], 2), pl[2]) == (5, 6.00, 6)
    r1 = [tuple(r) for r in R.film_category_month_report(store).collect()]
    assert r1 == [("ALPHA", "Action", 1, 2, 2025), ("ALPHA", "Action", 2, 11, 2024),
                  ("BETA", "Action", 1, 1, 2025), ("BETA", "Drama", 1, 1, 2025)]


def _written(mini, folder) -> str:
    for name in SOURCE_SCHEMAS:
        getattr(mini, name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_append_loads_clean_the_rentals_once(mini, spark, tmp_path, monkeypatch):
    cleaned = []
    monkeypatch.setattr(warehouse, "current_rentals", lambda rental: cleaned.append(1) or current_rentals(rental))
    counts = {r.grain: r.row_count for r in jobs.fact_loads_append_twice(spark, _written(mini, tmp_path)).collect()}
    assert len(cleaned) == 1
    assert set(counts) == set(GRAINS) and all(n % 2 == 0 for n in counts.values())


def test_grains_share_the_sums_per_film_and_month(mini, spark, tmp_path):
    wh = warehouse.Warehouse(spark, _written(mini, tmp_path), new_work_dir(spark, "shared-sums"))
    stored = {(r.film_id, r.ano, r.mes): (r.n, r.v) for r in wh.base().film_months().collect()}
    assert stored == {
        (1, 2024, 11): (2, Decimal("5.99")), (2, 2025, 1): (1, None), (3, 2025, 1): (1, Decimal("0.00")),
        (1, 2025, 2): (1, Decimal("5.00"))}
    assert all("rentals_per_film_month" in f for f in wh.base().film_months().inputFiles())
