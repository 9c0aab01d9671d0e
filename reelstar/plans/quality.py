"""Data-quality checks over the source extracts.

Keys, domain rules on the labels the dimension loads would build, foreign
keys along every relation the loads use, and a column profile.  Each check
is an aggregate; results are small tables of violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.labels import concat_label
from reelstar.operators.checks import orphans, primary_key_violations
from reelstar.schemas import SOURCE_KEYS, SOURCE_RELATIONS, SOURCE_SCHEMAS


def check_primary_keys(src) -> DataFrame:
    """Duplicate or NULL key values per keyed source table."""
    parts = []
    for table, key in SOURCE_KEYS.items():
        v = primary_key_violations(src.table(table).select(*key), key)
        text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
        parts.append(v.select(F.lit(table).alias("table_name"), text.alias("key_value"), "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def domain_rules(src) -> list[tuple[str, str, DataFrame, F.Column]]:
    """(rule, table, rows, broken) for every column rule of the warehouse."""
    actor_label = concat_label("first_name", "last_name")
    city_label = concat_label("city", "country", sep=" - ")
    money = F.col("amount").cast("decimal(38,2)")
    limit = F.lit("99999999.99").cast("decimal(38,2)")
    return [
        ("category_name_not_null", "category", src.category, F.col("name").isNull()),
        ("category_name_max_100", "category", src.category, F.char_length("name") > 100),
        ("actor_label_max_100", "actor", src.actor, F.char_length(actor_label) > 100),
        ("film_title_not_null", "film", src.film, F.col("title").isNull()),
        ("film_title_max_200", "film", src.film, F.char_length("title") > 200),
        ("location_label_max_100", "city", src.city, F.char_length(city_label) > 100),
        ("customer_label_max_100", "renter", src.renter, F.char_length(actor_label) > 100),
        ("staff_label_max_100", "staff", src.staff, F.char_length(actor_label) > 100),
        ("payment_amount_range", "payment", src.payment, (money < -limit) | (money > limit)),
    ]


def check_column_domains(src) -> DataFrame:
    """Rows breaking each rule, zero included, one aggregate per table."""
    rules = domain_rules(src)
    parts = []
    for table in dict.fromkeys(t for _, t, _, _ in rules):
        mine = [(r, b) for r, t, _, b in rules if t == table]
        rows = next(df for _, t, df, _ in rules if t == table)
        agg = rows.agg(*[F.count_if(F.coalesce(b, F.lit(False))).alias(r) for r, b in mine])
        parts.append(
            agg.select(
                F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r, _ in mine]))
            ).select(F.col("col.rule").alias("rule"), F.lit(table).alias("table_name"), F.col("col.violations").alias("violations"))
        )
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(src) -> DataFrame:
    """Orphan rows and values along every relation (NULL passes), zeros included."""
    parts = []
    for child, column, parent, parent_column in SOURCE_RELATIONS:
        o = orphans(src.table(child), column, src.table(parent), parent_column)
        parts.append(
            o.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_values"),
            ).select(F.lit(f"{child}.{column}").alias("relation"), "orphan_rows", "orphan_values")
        )
    return reduce(DataFrame.unionByName, parts)


def source_profile(src) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every source column.

    Each column is grouped by its values on its own, so a task holds the
    values of one column only, and the file scan reads no other.
    """
    parts = []
    for table, schema in SOURCE_SCHEMAS.items():
        for column in schema.names:
            values = src.table(table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            parts.append(values.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
                F.count("value").alias("distinct_values"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
