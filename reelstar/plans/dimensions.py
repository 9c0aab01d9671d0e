"""Dimension loads of the star schema.

Each ``*_rows`` builder turns source tables into the rows a dimension should
hold; ``load_*`` upserts them into the published table through the store,
validating keys, label lengths and references before publishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.calendar import complete_months, extend_calendar, stepped_months
from reelstar.functions.labels import concat_label
from reelstar.operators.checks import max_length_rule, not_null_rule
from reelstar.operators.store import WarehouseStore
from reelstar.operators.upsert import upsert_dimension
from reelstar.schemas import DIMENSIONS
from reelstar.sources.clean import current_renters


# ------------------------------------------------------------------ builders
def calendar_months(rental: DataFrame, mode: str = "complete") -> DataFrame:
    """Months the calendar must hold: ``complete`` (every month from the first
    to the last rental) or ``stepped`` (the source system's loop, which can
    miss the final month)."""
    if mode == "complete":
        return complete_months(rental)
    if mode == "stepped":
        return stepped_months(rental)
    raise ValueError(mode)


def category_rows(category: DataFrame) -> DataFrame:
    return category.select(F.col("category_id").alias("id"), F.col("name").alias("nome"))


def actor_rows(actor: DataFrame) -> DataFrame:
    return actor.select(F.col("actor_id").alias("id"), concat_label("first_name", "last_name").alias("nome"))


def film_rows(film: DataFrame) -> DataFrame:
    return film.select(F.col("film_id").alias("id"), F.col("title").alias("nome"))


def location_rows(city: DataFrame) -> DataFrame:
    """One row per city, labelled 'city - country' (a NULL part as empty)."""
    return city.select(F.col("city_id").alias("id"), concat_label("city", "country", sep=" - ").alias("cidade"))


def _person_rows(people: DataFrame, key: str, address: DataFrame, city: DataFrame) -> DataFrame:
    """Name and city of people whose address and city both exist."""
    addr = address.select("address_id", "city_id")
    cities = city.select("city_id")
    located = people.join(addr, "address_id").join(cities, "city_id", "left_semi")
    return located.select(
        F.col(key).alias("id"),
        concat_label("first_name", "last_name").alias("nome"),
        F.col("city_id").alias("id_localizacao"),
    )


def customer_rows(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Customers with their current (latest) name and city."""
    return _person_rows(current_renters(renter), "customer_id", address, city)


def staff_rows(staff: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Staff with the city of the employee's own address."""
    return _person_rows(staff, "staff_id", address, city)


# ------------------------------------------------------------------ loads
def load_calendar(store: WarehouseStore, rental: DataFrame, mode: str = "complete") -> DataFrame:
    """Insert the months not yet in ``tempo``; stored ids never change."""
    schema = DIMENSIONS["tempo"][0]
    existing = store.read("tempo", schema)
    extended = extend_calendar(existing, calendar_months(rental, mode))
    store.publish("tempo", extended, key=["id"], rules=[not_null_rule("ano"), not_null_rule("mes")])
    return store.read("tempo", schema)


def load_dimension(
    store: WarehouseStore,
    name: str,
    rows: DataFrame,
    collation: str | None = None,
) -> DataFrame:
    """Upsert ``rows`` into dimension ``name`` and publish it all or nothing."""
    schema, label, limit = DIMENSIONS[name]
    target = store.read(name, schema)
    merged = upsert_dimension(target, rows, "id", collation=collation)
    rules = [not_null_rule(label), max_length_rule(label, limit)]
    refs = []
    if "id_localizacao" in schema.fieldNames():
        refs = [("id_localizacao", store.read("localizacao", DIMENSIONS["localizacao"][0]), "id")]
    store.publish(name, merged.select(*schema.fieldNames()), key=["id"], rules=rules, references=refs)
    return store.read(name, schema)
