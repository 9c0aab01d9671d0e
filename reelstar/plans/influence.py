"""Films ranked by the rentals they lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.plans.facts import RentalBase


def next_films(base: RentalBase) -> DataFrame:
    """How often customers rented ``next_film_id`` right after ``film_id``.

    A customer's rentals follow each other by checkout time, then by rental id.
    Rentals without a known film, date or customer are passed over, and a film
    rented again right away is not counted as leading anywhere.

    The order is found month by month, so that a customer with very many
    rentals is spread over many tasks.  The last film of a month is followed by
    the first one of the customer's next month with rentals.
    """
    copies = base.src.inventory.select("inventory_id", "film_id").where(F.col("film_id").isNotNull())
    rented = base.rentals.where(F.col("customer_id").isNotNull() & F.col("rental_date").isNotNull()).join(
        copies, "inventory_id").select(
        "customer_id", F.trunc("rental_date", "month").alias("month"), F.struct("rental_date", "rental_id").alias("at"), "film_id")
    in_month = Window.partitionBy("customer_id", "month").orderBy("at")
    within = rented.select("film_id", F.lead("film_id").over(in_month).alias("next_film_id"))
    across = rented.groupBy("customer_id", "month").agg(
        F.max_by("film_id", "at").alias("film_id"), F.min_by("film_id", "at").alias("first")
    ).select("film_id", F.lead("first").over(Window.partitionBy("customer_id").orderBy("month")).alias("next_film_id"))
    return within.unionByName(across).where(F.col("film_id") != F.col("next_film_id")).groupBy(
        "film_id", "next_film_id").agg(F.count("*").alias("times"))


def film_influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, max_steps: int = 200) -> DataFrame:
    """Each film's ``led_to`` (rentals that came right after it) and ``score``, whose mean over all films is 1.

    PageRank against the direction of time: a film hands its score back to the
    films rented before it, in proportion to how often each was.  So a film
    scores high if it leads to many rentals, more so if those lead on to
    others.  The score of films that nobody came to from another film is
    spread evenly.  Steps end once scores move by less than ``tolerance`` on
    average; a ``RuntimeError`` says so if ``max_steps`` do not get there.

    ``links`` has one row per ``film_id``, ``next_film_id`` and ``times``.
    Without links there are no films to rank.
    """
    links = links.checkpoint()
    followed = links.groupBy("next_film_id").agg(F.sum("times").alias("total"))
    shares = links.join(followed, "next_film_id").select(
        "film_id", "next_film_id", (F.col("times") / F.col("total")).alias("share")).checkpoint()
    led = links.groupBy("film_id").agg(F.sum("times").alias("led_to"))
    films = led.join(followed.withColumnRenamed("next_film_id", "film_id"), "film_id", "full").select(
        "film_id", F.coalesce("led_to", F.lit(0).cast("long")).alias("led_to"), F.col("total").isNull().alias("never_next"))
    scores = films.withColumn("score", F.lit(1.0)).checkpoint()
    count, spare = scores.agg(F.count("*"), F.sum(F.when(F.col("never_next"), F.col("score")).otherwise(0.0))).first()
    if not count:
        return scores.select("film_id", "led_to", "score")
    for _ in range(max_steps):
        passed = shares.join(scores.select(F.col("film_id").alias("next_film_id"), "score"), "next_film_id").groupBy(
            "film_id").agg(F.sum(F.col("share") * F.col("score")).alias("passed"))
        score = 1 - damping + damping * (F.coalesce("passed", F.lit(0.0)) + spare / count)
        moved = scores.withColumnRenamed("score", "before").join(passed, "film_id", "left").select(
            "film_id", "led_to", "never_next", score.alias("score"), F.abs(score - F.col("before")).alias("moved")).checkpoint()
        change, spare = moved.agg(
            F.avg("moved"), F.sum(F.when(F.col("never_next"), F.col("score")).otherwise(0.0))).first()
        scores = moved.drop("moved")
        if change < tolerance:
            return scores.select("film_id", "led_to", "score")
    raise RuntimeError(f"scores still move by {change} after {max_steps} steps")
