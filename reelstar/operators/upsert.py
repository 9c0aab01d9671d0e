"""Dimension upserts (update changed rows, insert new ones, never delete)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.labels import detect_changes


def upsert_dimension(
    target: DataFrame,
    source: DataFrame,
    key: str = "id",
    tracked: list[str] | None = None,
    collation: str | None = None,
    with_action: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key`` (slowly changing, type 1).

    * a source key absent from the target is inserted;
    * a present key whose tracked attributes differ is overwritten by the
      source values (binary, NULL-safe comparison, or under ``collation``);
    * every other target row is kept as it is, including keys the source no
      longer has.

    One full outer join, shuffled on the key.  With ``with_action`` an
    ``action`` column tells 'inserted', 'updated' or 'kept'.
    """
    cols = [c for c in target.columns if c != key]
    tracked = tracked or cols
    t = target.select(F.col(key), *[F.col(c).alias("t_" + c) for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(F.col(key), *[F.col(c).alias("s_" + c) for c in cols], F.lit(True).alias("_in_s"))
    j = t.join(s, key, "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    changed = detect_changes([(F.col("t_" + c), F.col("s_" + c)) for c in tracked], collation)
    take_source = in_s & (~in_t | changed)
    out = [F.col(key)] + [
        F.when(take_source, F.col("s_" + c)).otherwise(F.col("t_" + c)).alias(c) for c in cols
    ]
    if with_action:
        action = (
            F.when(in_s & ~in_t, "inserted")
            .when(in_s & changed, "updated")
            .otherwise("kept")
        )
        out.append(action.alias("action"))
    return j.select(*out)


def insert_if_absent(target: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Append only the rows whose natural key is not in the target yet."""
    return target.unionByName(rows.join(target.select(*key), key, "left_anti"))
