"""Reloads, updates, rejected loads and stable ids on the tiny warehouse
(rows made up for the test, see test_mini_warehouse)."""

import datetime as dt

import pytest

from reelstar.operators.checks import LoadRejected
from reelstar.operators.store import WarehouseStore
from reelstar.plans import dimensions as D
from reelstar.plans import facts as FX
from reelstar.plans.warehouse import load_dimensions
from reelstar.schemas import SOURCE_SCHEMAS
from reelstar.session import new_work_dir
from test_mini_warehouse import MiniSources

LU = dt.datetime(2024, 1, 1)


class Changed(MiniSources):
    """The mini sources with some tables replaced."""

    def replace(self, name, rows):
        df = self.spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
        self._t[name] = df
        setattr(self, name, df)
        return self


@pytest.fixture()
def loaded(spark):
    src = Changed(spark)
    store = WarehouseStore(spark, new_work_dir(spark, "changes"))
    load_dimensions(store, src, ["tempo", "categoria", "ator", "filme", "localizacao", "cliente", "funcionario"])
    return src, store


def ids(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_long_or_null_category_name_is_rejected(loaded):
    src, store = loaded
    before = ids(store.read("categoria"), "id", "nome")
    for bad in ("x" * 101, None):
        src.replace("category", [(1, bad, LU), (2, "Drama", LU)])
        with pytest.raises(LoadRejected):
            D.load_dimension(store, "categoria", D.category_rows(src.category))
        assert ids(store.read("categoria"), "id", "nome") == before


def test_customer_move_overwrites_city(loaded):
    src, store = loaded
    src.replace("renter", [
        (1, 1, "Ana", "Lima", None, 10, True, LU, LU),
        (1, 1, "Ana", "Lima", None, 30, True, LU, LU + dt.timedelta(days=1)),
        (2, 1, "Ana", "Lima", None, 20, True, LU, LU),
        (3, 1, "Rui", None, None, 30, True, LU, LU),
    ])
    D.load_dimension(store, "cliente", D.customer_rows(src.renter, src.address, src.city))
    assert ids(store.read("cliente"), "id", "nome", "id_localizacao") == [
        (1, "Ana Lima", 3), (2, "Ana Lima", 2), (3, "Rui ", 3)]


def test_location_key_without_a_city_rejects_the_grain(loaded, spark):
    src, store = loaded
    src.replace("staff", [(1, "Eva", "Reis", 30, "e", 1, True, LU), (9, "Noé", "Paz", 10, "e", 1, True, LU)])
    src.replace("rental", [(1, dt.datetime(2024, 11, 20, 10), 100, 1, None, 9, LU)])
    rows = FX.film_category_location(FX.RentalBase(src))
    with pytest.raises(LoadRejected):
        store.publish_grain("fact_film_category_location", rows)
    assert store.read_fact(["fact_film_category_location"]).count() == 0


def test_new_month_extends_calendar_without_moving_ids(loaded):
    src, store = loaded
    before = ids(store.read("tempo"), "id", "mes", "ano")
    extra = [tuple(r) for r in src.rental.collect()] + [(6, dt.datetime(2024, 10, 1), 100, 1, None, 1, LU)]
    src.replace("rental", extra)
    D.load_calendar(store, src.rental)
    after = ids(store.read("tempo"), "id", "mes", "ano")
    assert set(before) <= set(after)
    assert (5, 10, 2024) in after and len(after) == 5


def test_reload_of_unchanged_dimensions_changes_nothing(loaded):
    src, store = loaded
    before = {n: ids(store.read(n), *store.read(n).columns) for n in ("categoria", "ator", "cliente", "funcionario")}
    load_dimensions(store, src, ["categoria", "ator", "cliente", "funcionario"])
    assert before == {n: ids(store.read(n), *store.read(n).columns) for n in before}


def test_empty_rentals_give_empty_grains_and_one_totals_row(spark):
    src = Changed(spark).replace("rental", [])
    store = WarehouseStore(spark, new_work_dir(spark, "empty"))
    cal = D.load_calendar(store, src.rental)
    assert cal.count() == 0
    base = FX.RentalBase(src)
    for g in ("fact_film_category_month", "fact_month", "fact_actor_category_month", "fact_film_month",
              "fact_film_category_location", "fact_customer_location_month", "fact_staff"):
        assert FX.grain_rows(g, base, cal).count() == 0, g
    assert [tuple(r) for r in FX.paid_unpaid(base).collect()] == [(0, None, 0, None)]
