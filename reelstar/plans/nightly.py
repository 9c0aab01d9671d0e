"""A nightly refresh of a loaded warehouse, with a report of what it changed."""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.time import ntz
from reelstar.plans.warehouse import DIMENSION_LOADS, Warehouse
from reelstar.schemas import GRAINS, SOURCE_SCHEMAS

#: Columns that name a row of a grain; a customer's city is a value, not a part of the name.
GRAIN_KEYS = {**GRAINS, "fact_customer_location_month": ["id_cliente", "id_tempo"]}


def extracted_before(src, cutoff: str) -> SimpleNamespace:
    """The source tables as they were at ``cutoff``: payments by their date, all others by their extract time."""
    def early(table: str) -> DataFrame:
        return getattr(src, table).where(F.col("payment_date" if table == "payment" else "last_update") < ntz(cutoff))

    return SimpleNamespace(spark=src.spark, **{table: early(table) for table in SOURCE_SCHEMAS})


def _tables(warehouse: Warehouse) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every published table with its key.  Published files stay, so these still read the same after a refresh."""
    dimensions = {name: (warehouse.store.read(table), ["id"]) for name, table in DIMENSION_LOADS.items()}
    return dimensions | {name: (warehouse.grain(name), GRAIN_KEYS[name]) for name in GRAINS}


def changes(name: str, before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row: how many rows a table had and has, and how many are new, differ or are gone."""
    values = F.struct(F.lit(0).alias("row"), *(c for c in before.columns if c not in key))
    old = before.select(*key, F.lit("old").alias("side"), values.alias("row"))
    new = after.select(*key, F.lit("new").alias("side"), values.alias("row"))
    rows = old.unionByName(new).groupBy(*key).agg(
        F.max(F.when(F.col("side") == "old", F.col("row"))).alias("old"),
        F.max(F.when(F.col("side") == "new", F.col("row"))).alias("new"))
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    return rows.agg(
        F.count_if(had).alias("rows_before"), F.count_if(has).alias("rows_after"), F.count_if(~had & has).alias("inserted"),
        F.count_if(had & has & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"), F.count_if(had & ~has).alias("deleted"),
    ).select(F.lit(name).alias("name"), "*")


def nightly_refresh(warehouse: Warehouse, cutoff: str) -> DataFrame:
    """Load the warehouse as of ``cutoff``, refresh it from all rows, and report the changes per table."""
    everything = warehouse.src
    warehouse.src = extracted_before(everything, cutoff)
    warehouse.refresh()
    before = _tables(warehouse)
    warehouse.src = everything
    warehouse.refresh()
    after = _tables(warehouse)
    return reduce(DataFrame.unionByName, (changes(name, rows, after[name][0], key) for name, (rows, key) in before.items()))
