"""Shared helpers for the tests: multiset comparison and SQL checks on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

import reelstar.plans.jobs as jobs
import reelstar.plans.primitives as primitives
from reelstar.schemas import SOURCE_SCHEMAS

TABLES = ["rental", "payment", "inventory", "film", "film_category", "category", "actor",
          "film_actor", "renter", "address", "city", "staff"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def table(spark, name: str, records: list[dict]):
    """A source table of the given records; columns they leave out are null."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema)


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


ALIASES = {
    "cluster_by_date": "cluster_rentals_by_date",
    "cluster_by_amount": "cluster_payments_by_amount",
    "join_star": "report_film_category_month",
    "sort_ascending": "report_film_month",
    "sort_mixed": "report_actor_category_month",
    "subtract_measures": "report_profit_loss",
}
