"""Take over the source system's fact table, in which no row names its grain and reruns left copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.plans.nightly import extracted_before
from reelstar.plans.warehouse import Warehouse, load_dimensions, run_concurrently
from reelstar.schemas import DIMENSIONS, GRAINS

LEGACY_TABLE = "emprestimo_legado"


def build_legacy_table(warehouse: Warehouse, cutoff: str) -> None:
    """Write the table as the source system left it: all loads appended as of ``cutoff``, then all again."""
    extracts = extracted_before(warehouse.src, cutoff), warehouse.src
    warehouse.load_dimensions(name for name in DIMENSIONS if name != "cliente")
    for src in extracts:
        # A customer whose later address has no known city is only found in the earlier extract; the first loads count it.
        load_dimensions(warehouse.store, src, ["cliente"], needed=False)
    for src in extracts:
        warehouse.read_from(src)
        # One after the other: ids must follow the order of the loads.
        for grain in GRAINS:
            warehouse.load_grain(grain, "append")
    warehouse.store.publish(LEGACY_TABLE, warehouse.store.read_fact().drop("grain"), key=["id"])


def load_of_row() -> Column:
    """The load that wrote a row, told by the columns that it sets; only the location load leaves film or category out."""
    def is_set(column: str) -> Column:
        return F.col(column).isNotNull()

    return (
        F.when(is_set("qtd_emprestimos_nao_pagos"), "fact_paid_unpaid").when(is_set("id_funcionario"), "fact_staff")
        .when(is_set("id_cliente"), "fact_customer_location_month").when(is_set("id_ator"), "fact_actor_category_month")
        .when(~is_set("id_tempo"), "fact_film_category_location").when(is_set("id_categoria"), "fact_film_category_month")
        .when(is_set("id_filme"), "fact_film_month").otherwise("fact_month"))


def latest_runs(legacy: DataFrame) -> DataFrame:
    """The rows of each load's latest run: its last stretch of ids with no other load's row between.

    Two aggregates find where each stretch begins, so no row is sorted.
    """
    rows = legacy.withColumn("grain", load_of_row())
    last = {r.grain: r.last for r in rows.groupBy("grain").agg(F.max("id").alias("last")).collect()}
    if not last:
        return rows
    before = rows.agg(*(
        F.max(F.when((F.col("grain") != grain) & (F.col("id") < end), F.col("id"))).alias(grain) for grain, end in last.items())).first()
    latest = F.lit(False)
    for grain in last:
        latest = latest | ((F.col("grain") == grain) & (F.col("id") > (before[grain] or 0)))
    return rows.where(latest)


def migrate_legacy_fact(warehouse: Warehouse) -> DataFrame:
    """Replace each stored grain by its latest run in the legacy table, and read all of them back."""
    store = warehouse.store
    kept = latest_runs(store.read(LEGACY_TABLE))
    run_concurrently(
        (lambda g=grain: store.publish_grain(g, kept.where(F.col("grain") == g).drop("id", "grain"), "replace")) for grain in GRAINS)
    return store.read_fact().drop("id")
