"""Film sets, erasure, the legacy table and missing keys, on made-up rows or against a plain recount."""

import datetime as dt
import io
import itertools
import os
from collections import Counter
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from helpers import table
from pyspark.sql import types as T
from reelstar.plans import jobs, legacy, primitives
from reelstar.plans.facts import RentalBase
from reelstar.plans.warehouse import Warehouse
from reelstar.schemas import FACT, SOURCE_SCHEMAS
from reelstar.sources.tables import Sources


def film_sets(baskets, least):
    """Every set of films that ``least`` baskets hold, grown one film at a time."""
    level = {frozenset([f]) for b in baskets for f in b}
    found = {}
    while level:
        kept = {s: n for s in level if (n := sum(s <= b for b in baskets)) >= least}
        found |= kept
        level = {a | b for a, b in itertools.combinations(kept, 2) if len(a | b) == len(a) + 1}
    return found


def test_latest_run_of_each_load(spark):
    """Ids 1 to 4 are a first round, 5 to 11 a second one in which the staff load found nothing."""
    def row(number, qty, **keys):
        return tuple({"id": number, "quantidade_emprestimos": qty, **keys}.get(f.name) for f in FACT.fields if f.name != "grain")

    rows = [
        row(1, 1, id_tempo=1, id_filme=1, id_categoria=1), row(2, 2, id_tempo=1), row(3, 3, id_funcionario=1), row(4, 4, qtd_emprestimos_nao_pagos=0),
        row(5, 5, id_tempo=1, id_filme=1, id_categoria=1), row(6, 6, id_tempo=1, id_filme=2, id_categoria=1), row(7, 7, id_tempo=1),
        row(8, 8, id_cliente=4, id_tempo=1), row(9, 9, qtd_emprestimos_nao_pagos=0), row(10, 1, id_filme=1), row(11, 1)]
    table = spark.createDataFrame(rows, T.StructType([f for f in FACT.fields if f.name != "grain"]))
    found = {(r.grain, r.id) for r in legacy.latest_runs(table).collect()}
    assert found == {
        ("fact_film_category_month", 5), ("fact_film_category_month", 6), ("fact_month", 7), ("fact_staff", 3),
        ("fact_customer_location_month", 8), ("fact_paid_unpaid", 9),
        ("fact_film_category_location", 10), ("fact_film_category_location", 11)}
    assert legacy.latest_runs(table.limit(0)).count() == 0


def test_migrated_grains_equal_a_fresh_load(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    fresh = jobs.fact_table_all_grains(spark, folder).drop("id")
    assert Counter(jobs.migrate_legacy_fact(spark, folder).collect()) == Counter(fresh.collect())


def test_takeover_with_a_customer_who_moved_to_an_unknown_city(spark, tmp_path):
    """Made-up tables: customer 2 lived in a known city until after the cutoff, so only the first round counts that rental by city."""
    def at(day):
        return dt.datetime.fromisoformat(day)

    old, new = at("2025-01-01"), at("2025-07-01")
    tables = {name: [] for name in SOURCE_SCHEMAS} | {
        "city": [{"city_id": 1, "city": "Natal", "country": "Brazil", "last_update": old}],
        "address": [{"address_id": 1, "city_id": 1, "last_update": old}, {"address_id": 2, "city_id": 99, "last_update": old}],
        "renter": [
            {"customer_id": 1, "first_name": "Ana", "address_id": 1, "last_update": old},
            {"customer_id": 2, "first_name": "Rui", "address_id": 1, "last_update": old},
            {"customer_id": 2, "first_name": "Rui", "address_id": 2, "last_update": new}],
        "film": [{"film_id": 1, "title": "ALPHA", "last_update": old}],
        "inventory": [{"inventory_id": 1, "film_id": 1, "last_update": old}],
        "rental": [
            {"rental_id": c, "rental_date": old, "inventory_id": 1, "customer_id": c, "staff_id": 1, "last_update": old} for c in (1, 2)]}
    warehouse = Warehouse(spark, "", str(tmp_path / "w"))
    warehouse.read_from(SimpleNamespace(spark=spark, **{name: table(spark, name, records) for name, records in tables.items()}))
    legacy.build_legacy_table(warehouse, "2025-06-01 00:00:00")
    stored = warehouse.store.read(legacy.LEGACY_TABLE).where("id_cliente is not null").orderBy("id").collect()
    assert sorted(r.id_cliente for r in stored[:2]) == [1, 2] and [r.id_cliente for r in stored[2:]] == [1]
    kept = legacy.migrate_legacy_fact(warehouse).where("grain = 'fact_customer_location_month'").collect()
    assert [(r.id_cliente, r.id_localizacao, r.quantidade_emprestimos) for r in kept] == [(1, 1, 1)]


def test_missing_fact_keys_are_listed(spark, data_dir):
    from reelstar.plans.warehouse import warehouse_with

    folder = os.path.join(data_dir, "sf0.01")
    found = warehouse_with(spark, folder, grains=["fact_film_month", "fact_staff"]).store.missing_keys().collect()
    src = Sources(spark, folder)
    unknown = {r.film_id for r in src.inventory.join(src.film, "film_id", "left_anti").join(src.rental, "inventory_id", "left_semi").collect()}
    assert {r.missing_id for r in found if r.key == "id_filme"} == unknown and unknown
    assert [(r.grain, r.missing_id) for r in found if r.key == "id_funcionario"] == [("fact_staff", 40)]


def test_a_month_is_read_by_its_dates(spark, data_dir):
    month = primitives.filter_equal(spark, os.path.join(data_dir, "sf0.001"))
    with redirect_stdout(io.StringIO()) as plan:
        month.explain("formatted")
    pushed = next(line for line in plan.getvalue().splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(rental_date,2025-03-01" in pushed and "LessThan(rental_date,2025-04-01" in pushed
