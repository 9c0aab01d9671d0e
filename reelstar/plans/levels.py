"""Days on which a store's rentals changed level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.plans.facts import RentalBase


def daily_rentals(base: RentalBase) -> DataFrame:
    """Rentals per store and day, days without any included, from the first rental of all stores to the last."""
    day = F.to_date("rental_date").alias("day")
    per_copy = base.rentals.groupBy("inventory_id", day).agg(F.count("*").alias("n"))
    counted = per_copy.join(base.src.inventory.select("inventory_id", "store_id"), "inventory_id").groupBy("store_id", "day").agg(
        F.sum("n").alias("rentals"))
    span = base.rentals.agg(F.to_date(F.min("rental_date")).alias("first"), F.to_date(F.max("rental_date")).alias("last"))
    days = F.sequence(span.select("first").scalar(), span.select("last").scalar())
    return counted.select("store_id").distinct().select("store_id", F.explode(days).alias("day")).join(
        counted, ["store_id", "day"], "left").select("store_id", "day", F.coalesce("rentals", F.lit(0).cast("long")).alias("rentals"))


def rental_level_changes(daily: DataFrame, days: int = 28, least_score: float = 4.0) -> DataFrame:
    """Days from which on a store rents clearly more or fewer films than before.

    Each day is measured against the store's median for that weekday, so that
    busy weekends are no change.  The ``days`` days before a day are compared
    with as many from it on; ``score`` is the difference of their means in
    standard errors.  Of all days within ``days`` of each other only the one
    with the largest difference is returned, the earliest of equals.

    ``daily`` has one row per store and day without gaps.  Days with fewer
    than ``days`` days on either side are not judged.  Where nothing varies on
    either side, any difference counts as a change, and ``score`` is null.
    """
    weekday = daily.withColumn("weekday", F.dayofweek("day"))
    usual = weekday.groupBy("store_id", "weekday").agg(F.median("rentals").alias("usual"))
    excess = weekday.join(usual, ["store_id", "weekday"]).withColumn("excess", F.col("rentals") - F.col("usual"))
    order = Window.partitionBy("store_id").orderBy("day")
    past, coming = order.rowsBetween(-days, -1), order.rowsBetween(0, days - 1)
    square = F.col("excess") * F.col("excess")
    judged = excess.select(
        "store_id", "day", F.count("*").over(past).alias("n_past"), F.count("*").over(coming).alias("n_coming"),
        F.sum("excess").over(past).alias("before"), F.sum("excess").over(coming).alias("after"),
        F.sum(square).over(past).alias("before2"), F.sum(square).over(coming).alias("after2"),
        F.avg("rentals").over(past).alias("mean_before"), F.avg("rentals").over(coming).alias("mean_after"),
    ).where((F.col("n_past") == days) & (F.col("n_coming") == days))
    # Sums of halves are exact, so equal differences are equal in any order of adding.
    step = F.col("after") - F.col("before")
    spread = days * (F.col("before2") + F.col("after2")) - F.col("before") * F.col("before") - F.col("after") * F.col("after")
    score = F.when(spread > 0, step / F.sqrt(spread / (days - 1)))
    near_past, near_coming = order.rowsBetween(-days, -1), order.rowsBetween(1, days)
    return (
        judged.select("store_id", "day", "mean_before", "mean_after", F.abs(step).alias("size"), score.alias("score"))
        .withColumn("earlier", F.max("size").over(near_past)).withColumn("later", F.max("size").over(near_coming))
        .where((F.col("size") > F.coalesce("earlier", F.lit(0.0))) & (F.col("size") >= F.coalesce("later", F.lit(0.0))))
        .where(F.col("score").isNull() | (F.abs("score") >= least_score))
        .select("store_id", "day", "mean_before", "mean_after", "score"))
