"""Mixing sources: how much of each source a training run should read, and in what order.

Token shares of the sources are raised to a common exponent: 1 keeps them, 0
makes all sources equal.  The exponent is bisected until the mixture meets a
target entropy or no source repeats more often than allowed.  The weights are
then realised as blocks: each block is a permutation of documents that holds
every source in its share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.storage import bounded, saved

#: Slices of each source's permutation; budgets are met to within one slice.
SLICES = 256


def find_exponent(
    totals: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None, budget_tokens: int | None = None
) -> float:
    """The exponent for sources with the token counts ``tokens``.

    With ``max_repeats``, the smallest exponent at which no source is read more
    often than that, be it to read every source once or to fill
    ``budget_tokens``; a budget that no exponent can fill so is an error.  With ``target_entropy``
    (a fraction of the most possible), the largest that reaches it.  With
    both, the limit on repeats wins.  Without either, or with one source, 1.
    """
    def search(low_is_enough) -> tuple[float, float]:
        low, high = 0.0, 1.0
        for _ in range(5):  # each pass tries 15 exponents, which settles four bisections
            tried = [low + (high - low) * i / 16 for i in range(1, 16)]
            ok = low_is_enough(tried)
            high = next((a for a, x in zip(tried, ok, strict=True) if x), high)
            low = max([low, *(a for a in tried if a < high)])
        return low, high

    log = F.log("tokens")
    n, least, most, total = totals.agg(F.count("*"), F.min("tokens"), F.max("tokens"), F.sum("tokens")).first()
    if max_repeats is not None and budget_tokens is not None and n and budget_tokens > max_repeats * total:
        raise ValueError(f"{total} tokens read {max_repeats} times at most cannot fill a budget of {budget_tokens}")
    if n < 2 or least == most or target_entropy is None and max_repeats is None:
        return 1.0

    def repeats_fit(tried: list[float]) -> list[bool]:
        if budget_tokens is None:
            return [(most / least) ** (1 - a) <= max_repeats for a in tried]
        sums = totals.agg(*(F.sum(F.exp(log * a)) for a in tried)).first()
        return [math.exp(math.log(least) * (a - 1)) * budget_tokens / z <= max_repeats for a, z in zip(tried, sums, strict=True)]

    def entropy_missed(tried: list[float]) -> list[bool]:
        sums = totals.agg(*(x for a in tried for x in (F.sum(F.exp(log * a)), F.sum(F.exp(log * a) * log)))).first()
        return [
            math.log(z) - a * weighted / z < target_entropy * math.log(n)
            for a, z, weighted in zip(tried, sums[::2], sums[1::2], strict=True)
        ]

    exponents = [search(entropy_missed)[0]] if target_entropy is not None else []
    exponents += [search(repeats_fit)[1]] if max_repeats is not None else []
    return max(exponents)


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    target_entropy: float | None = None,
    max_repeats: float | None = 4.0,
    budget_tokens: int | None = None,
    block_tokens: int = 4_000_000,
) -> DataFrame:
    """``docs`` in their mixture, one row each time a document is read.

    Adds ``mix_pass`` (0 for a document's first reading), ``mix_block`` and
    ``mix_order`` (the place within the block).  Without ``budget_tokens`` the
    mixture is the smallest one that reads every document at least once; a
    smaller budget reads part of a source, never the same part of two passes.
    No document is read more than ``max_repeats`` times, rounded up, with any
    budget; one that would need more is an error.
    Tokens are counted as words between white space, one at least.

    A null source is a source of its own.  Repeated rows and null ids are read
    like any other row.  Existing columns with the three names are replaced.
    """
    words = F.greatest(F.lit(1), F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(r"\S++")))
    place = F.pmod(F.xxhash64(F.col(id_column), F.lit("place")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    slice_of = F.floor(place * SLICES).cast("int")

    slices = saved(
        docs.select(F.col(source_column).alias("source"), slice_of.alias("slice"), words.alias("words"))
        .groupBy("source", "slice").agg(F.sum("words").alias("tokens")), "mixture-slices")
    totals = slices.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(totals, target_entropy, max_repeats, budget_tokens)
    weight = F.exp(F.log("tokens") * exponent)
    whole, longest = totals.agg(F.sum(weight), F.max(F.col("tokens") / weight)).first()
    budget = budget_tokens if budget_tokens is not None else (whole or 0) * (longest or 0)
    blocks = max(1, round(budget / block_tokens))

    # Where each slice starts and ends in its source, as shares of the source's tokens.
    by_source = Window.partitionBy("source")
    before = by_source.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("tokens").over(by_source)
    table = slices.select(
        F.col("source").alias("slice_source"), "slice",
        (F.coalesce(F.sum("tokens").over(before), F.lit(0)) / total).alias("start"), (F.col("tokens") / total).alias("share"),
        (F.exp(F.log(total) * exponent) / F.lit(float(whole or 1)) * F.lit(float(budget)) / total).alias("passes"),
    )
    table = bounded(saved(table, "mixture-table"))

    kept = [c for c in docs.columns if c not in ("mix_pass", "mix_block", "mix_order")]
    packed = docs.select(
        F.struct(*kept).alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        place.alias("place"), slice_of.alias("doc_slice"),
    )
    placed = packed.join(
        table, F.col("source").eqNullSafe(F.col("slice_source")) & (F.col("doc_slice") == F.col("slice"))
    ).withColumn("at", F.col("start") + (F.col("place") * SLICES - F.col("slice")) * F.col("share"))
    # Rounding must not add a reading to a budget that fits exactly, nor take away a document's only one.
    readings = F.ceil(F.col("passes") - F.col("at") - 1e-9).cast("int")
    readings = F.greatest(F.lit(1), readings) if budget_tokens is None else readings
    reading = F.explode(F.when(readings > 0, F.sequence(F.lit(0), readings - 1)).otherwise(F.array().cast("array<int>")))
    block: Column = F.floor((F.col("mix_pass") + F.col("at")) / F.col("passes") * blocks)
    return placed.select("row", "id", "at", "passes", reading.alias("mix_pass")).select(
        *(F.col("row").getField(c).alias(c) for c in kept),
        "mix_pass",
        F.least(block, F.lit(blocks - 1)).cast("long").alias("mix_block"),
        F.xxhash64("id", "mix_pass").alias("mix_order"),
    )
