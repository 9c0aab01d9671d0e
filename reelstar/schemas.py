"""Declared schemas of the source extracts and of the warehouse tables.

Source tables are always read with these schemas (never inferred).  The
warehouse keeps the Portuguese table and column names of the star schema:
``tempo`` (month calendar), ``localizacao`` (city), ``funcionario`` (staff),
``cliente`` (customer), ``filme`` (film), ``categoria`` (category), ``ator``
(actor) and the rental fact ``emprestimo``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()
MONEY_SRC = T.DecimalType(5, 2)
MONEY = T.DecimalType(18, 2)
B = T.BooleanType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "rental": _struct(
        ("rental_id", L), ("rental_date", TS), ("inventory_id", L), ("customer_id", L),
        ("return_date", TS), ("staff_id", L), ("last_update", TS),
    ),
    "payment": _struct(
        ("payment_id", L), ("customer_id", L), ("staff_id", L), ("rental_id", L),
        ("amount", MONEY_SRC), ("payment_date", TS), ("last_update", TS),
    ),
    "inventory": _struct(
        ("inventory_id", L), ("film_id", L), ("store_id", L), ("last_update", TS),
    ),
    "film": _struct(
        ("film_id", L), ("title", S), ("description", S), ("release_year", I),
        ("rental_duration", I), ("rental_rate", MONEY_SRC), ("length_min", I),
        ("replacement_cost", MONEY_SRC), ("rating", S),
        ("special_features", T.ArrayType(S)), ("last_update", TS),
    ),
    "film_category": _struct(("film_id", L), ("category_id", L), ("last_update", TS)),
    "category": _struct(("category_id", L), ("name", S), ("last_update", TS)),
    "actor": _struct(("actor_id", L), ("first_name", S), ("last_name", S), ("last_update", TS)),
    "film_actor": _struct(("actor_id", L), ("film_id", L), ("last_update", TS)),
    "renter": _struct(
        ("customer_id", L), ("store_id", L), ("first_name", S), ("last_name", S),
        ("email", S), ("address_id", L), ("active", B), ("create_date", TS),
        ("last_update", TS),
    ),
    "address": _struct(
        ("address_id", L), ("address", S), ("address2", S), ("district", S),
        ("city_id", L), ("postal_code", S), ("phone", S), ("last_update", TS),
    ),
    "city": _struct(
        ("city_id", L), ("city", S), ("country_id", L), ("country", S), ("last_update", TS),
    ),
    "staff": _struct(
        ("staff_id", L), ("first_name", S), ("last_name", S), ("address_id", L),
        ("email", S), ("store_id", L), ("active", B), ("last_update", TS),
    ),
}

# Columns a source row must carry to be loadable at all.
SOURCE_REQUIRED: dict[str, list[str]] = {
    "rental": ["rental_id", "rental_date", "inventory_id", "customer_id", "staff_id", "last_update"],
    "payment": ["payment_id", "customer_id", "staff_id", "amount", "payment_date"],
}

# Key of every source table the warehouse treats as keyed.
SOURCE_KEYS: dict[str, list[str]] = {
    "rental": ["rental_id"],
    "payment": ["payment_id"],
    "inventory": ["inventory_id"],
    "film": ["film_id"],
    "category": ["category_id"],
    "actor": ["actor_id"],
    "renter": ["customer_id"],
    "staff": ["staff_id"],
    "address": ["address_id"],
    "city": ["city_id"],
    "film_category": ["film_id", "category_id"],
    "film_actor": ["actor_id", "film_id"],
}

# Relations (child table, column, parent table, parent column) the loads rely on.
SOURCE_RELATIONS: list[tuple[str, str, str, str]] = [
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("renter", "address_id", "address", "address_id"),
    ("staff", "address_id", "address", "address_id"),
    ("address", "city_id", "city", "city_id"),
]

# ---------------------------------------------------------------- warehouse

CALENDAR = _struct(("id", L), ("mes", I), ("ano", I))
LABEL_DIM = _struct(("id", L), ("nome", S))
LOCATION_DIM = _struct(("id", L), ("cidade", S))
PERSON_DIM = _struct(("id", L), ("nome", S), ("id_localizacao", L))

# name -> (schema, label column, maximum label length)
DIMENSIONS: dict[str, tuple[T.StructType, str, int]] = {
    "tempo": (CALENDAR, "", 0),
    "categoria": (LABEL_DIM, "nome", 100),
    "ator": (LABEL_DIM, "nome", 100),
    "filme": (LABEL_DIM, "nome", 200),
    "localizacao": (LOCATION_DIM, "cidade", 100),
    "cliente": (PERSON_DIM, "nome", 100),
    "funcionario": (PERSON_DIM, "nome", 100),
}

FACT_KEYS = [
    "id_tempo", "id_localizacao", "id_funcionario", "id_cliente",
    "id_filme", "id_categoria", "id_ator",
]
FACT_MEASURES = [
    ("quantidade_emprestimos", L), ("valor_total", MONEY),
    ("valor_total_nao_pago", T.DoubleType()), ("qtd_emprestimos_nao_pagos", L),
]
FACT = T.StructType(
    [T.StructField("id", L, True), T.StructField("grain", S, True)]
    + [T.StructField(k, L, True) for k in FACT_KEYS]
    + [T.StructField(n, t, True) for n, t in FACT_MEASURES]
)

# Which dimension each fact key refers to.
FACT_KEY_DIMENSION = {
    "id_tempo": "tempo",
    "id_localizacao": "localizacao",
    "id_funcionario": "funcionario",
    "id_cliente": "cliente",
    "id_filme": "filme",
    "id_categoria": "categoria",
    "id_ator": "ator",
}

# The eight grains of the rental fact, in load order, with the key columns
# each one sets.
GRAINS: dict[str, list[str]] = {
    "fact_film_category_month": ["id_filme", "id_categoria", "id_tempo"],
    "fact_month": ["id_tempo"],
    "fact_actor_category_month": ["id_ator", "id_categoria", "id_tempo"],
    "fact_film_month": ["id_filme", "id_tempo"],
    "fact_film_category_location": ["id_filme", "id_categoria", "id_localizacao"],
    "fact_customer_location_month": ["id_cliente", "id_localizacao", "id_tempo"],
    "fact_staff": ["id_funcionario"],
    "fact_paid_unpaid": [],
}

# Keys stored without a dimension check.  The film-month grain counts copies
# of films missing from the film table, and the staff grain counts clerks whose
# address is unknown (so they are not in the staff dimension); both keep those
# rows and the reports drop them when joining the dimension.
GRAIN_UNCHECKED_KEYS: dict[str, list[str]] = {
    "fact_film_month": ["id_filme"],
    "fact_staff": ["id_funcionario"],
}
