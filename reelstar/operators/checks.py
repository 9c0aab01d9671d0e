"""Integrity checks run on staged rows before anything is published.

Parquet tables enforce neither keys nor NOT NULL, so these are the only
protection.  Each check is one aggregate; only violation counts reach the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LoadRejected(Exception):
    """A staged load broke a check; nothing was published."""


def primary_key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that are NULL or occur more than once, with their counts."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) | any_null)
    )


@dataclass
class Rule:
    """A named domain rule: ``broken`` is true on a row that violates it."""

    name: str
    broken: Column


def not_null_rule(col: str) -> Rule:
    return Rule(f"{col}_not_null", F.col(col).isNull())


def max_length_rule(col: str, limit: int) -> Rule:
    return Rule(f"{col}_max_{limit}", F.char_length(F.col(col)) > limit)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child values with no parent row (NULL passes), with their row counts.

    The child is pre-aggregated per value before the anti join, so a hot
    value (one customer holding a tenth of all rentals) is one row by the
    time it is shuffled.
    """
    per_value = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull())
    return per_value.join(parents, "value", "left_anti")


def check_load(
    staged: DataFrame,
    key: list[str],
    rules: list[Rule] = (),
    references: list[tuple[str, DataFrame, str]] = (),
    name: str = "table",
) -> None:
    """Raise ``LoadRejected`` if staged rows break the key, a rule or a reference.

    Key and domain rules are evaluated in one aggregation (rule counts are
    summed per key, then over keys), and all references in one union of
    anti joins, so a load costs at most two jobs of checks.
    """
    problems = []
    rules = list(rules)
    if key or rules:
        rule_counts = [F.count_if(F.coalesce(r.broken, F.lit(False))).alias(f"_r{i}") for i, r in enumerate(rules)]
        if key:
            any_null = F.lit(False)
            for k in key:
                any_null = any_null | F.col(k).isNull()
            per_key = staged.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), *rule_counts)
            totals = per_key.agg(
                F.count_if((F.col("_n") > 1) | any_null).alias("_dup"),
                *[F.coalesce(F.sum(f"_r{i}"), F.lit(0)).alias(f"_r{i}") for i in range(len(rules))],
            ).first()
            if totals["_dup"]:
                problems.append(f"duplicate or NULL key {key}")
        else:
            totals = staged.agg(*rule_counts).first()
        for i, r in enumerate(rules):
            if totals[f"_r{i}"]:
                problems.append(f"{totals[f'_r{i}']} rows break {r.name}")
    if references:
        parts = [
            orphans(staged, column, parent, parent_column).select(F.lit(column).alias("column")).limit(1)
            for column, parent, parent_column in references
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        for row in union.collect():
            problems.append(f"{row['column']} has values missing from its dimension")
    if problems:
        raise LoadRejected(f"{name}: " + "; ".join(problems))
