"""Benchmark decontamination: find training words that stand in benchmark texts.

Documents are winnowed: of the hashes of all k-grams, the smallest in every
window of consecutive ones is kept.  Whatever run of words a document shares
with a benchmark item, once it is long enough, holds one of the document's
kept k-grams, so joining these with all k-grams of the benchmark misses no
shared run.  Documents with a hit are then compared window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.expressions import let
from reelstar.llm.storage import bounded, saved

#: Words per fingerprint.
GRAM = 5

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _loose_hashes(text: Column) -> Column:
    """A hash of each word that ignores the case of all letters, to find candidates."""
    return F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(F.lower(w)))


def _grams(hashes: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words."""
    def runs(held: Column) -> Column:
        rows = F.transform(held, lambda h, i: F.xxhash64(h, *(F.get(held, i + j) for j in range(1, size))))
        return F.slice(rows, 1, F.greatest(F.lit(0), F.size(held) - (size - 1)))

    return let(hashes, runs)


def _winnowed(grams: Column, window: int) -> Column:
    """The smallest of every ``window`` consecutive hashes."""
    if window == 1:
        return F.array_distinct(grams)
    return F.array_distinct(let(grams, lambda held: F.transform(
        held, lambda h, i: F.least(h, *(F.get(held, i + j) for j in range(1, window))))))


def _candidates(texts: DataFrame, items: DataFrame, sizes: list[int]) -> DataFrame:
    """Ids of the documents that share a fingerprint with the benchmark."""
    found = None
    # Items shorter than a fingerprint are looked up by runs of their own length.
    for gram in sorted({min(GRAM, n) for n in sizes}):
        served = [n for n in sizes if min(GRAM, n) == gram]
        known = items.where(F.least(F.size("hashes"), F.lit(GRAM)) == gram).select(
            F.explode(F.array_distinct(_grams(F.col("hashes"), gram))).alias("gram")).distinct()
        kept = texts.select("id", F.explode(_winnowed(_grams(F.col("hashes"), gram), min(served) - gram + 1)).alias("gram"))
        hits = kept.join(bounded(saved(known, "benchmark-grams")), "gram").select("id")
        found = hits if found is None else found.union(hits)
    return found.distinct()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``n_words``, ``n_hit`` and ``items``.

    A word is hit when it stands in any occurrence of ``window`` consecutive
    words of a benchmark item, or of a whole item that has fewer; ``items``
    are the ids of those items as sorted strings.

    Texts without words, null ones included, hit nothing.  Rows that share an
    id share their hits, and null ids count as one id.  Repeated items count
    once by id.  Other columns are not carried.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counted = source.select("id", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"))
    item_text = F.coalesce(F.col(item_text_column), F.lit(""))
    items = saved(
        benchmark.select(F.col(item_column).cast("string").alias("item"), words(item_text).alias("words"),
                         _loose_hashes(item_text).alias("hashes")).where(F.size("words") > 0), "benchmark-items")
    # At most ``window`` values: longer items count as one window's length.
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect()]
    if not sizes:
        return counted.select(
            F.col("id").alias(id_column), "n_words", F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("items"))

    texts = source.select("id", _loose_hashes(F.col("text")).alias("hashes"))
    chosen = saved(_candidates(texts, items, sizes), "benchmark-candidates")

    def windows(text_words: Column, size: int) -> Column:
        """Two hashes and the start of every run of ``size`` words."""
        def runs(held: Column) -> Column:
            found = F.transform(held, lambda _, i: F.struct(
                F.xxhash64(F.slice(held, i + 1, size)).alias("one"), F.hash(F.slice(held, i + 1, size)).alias("two"),
                i.alias("start")))
            return F.slice(found, 1, F.greatest(F.lit(0), F.size(held) - (size - 1)))

        return let(text_words, runs)

    def whole(held: Column) -> Column:
        return F.least(F.size(held), F.lit(window))

    known = items.select("item", whole(F.col("words")).alias("size"), F.explode(
        F.coalesce(*(F.when(whole(F.col("words")) == n, windows(F.col("words"), n)) for n in sizes))).alias("w"))
    known = known.groupBy("size", "w.one", "w.two").agg(F.array_sort(F.collect_set("item")).alias("items"))
    suspects = source.join(chosen, source["id"].eqNullSafe(chosen["id"]), "left_semi").select("id", words(F.col("text")).alias("words"))
    parts = F.array(*(F.struct(F.lit(n).alias("size"), windows(F.col("words"), n).alias("runs")) for n in sizes))
    runs = suspects.select("id", F.explode(parts).alias("p")).select("id", "p.size", F.explode("p.runs").alias("w"))
    hits = (
        runs.select("id", "size", "w.*")
        .join(bounded(saved(known, "benchmark-windows")), ["size", "one", "two"])
        .groupBy("id").agg(
            F.collect_set(F.struct("start", "size")).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            F.col("id").alias("hit_id"),
            F.size(F.array_distinct(F.flatten(F.transform(
                "spans", lambda s: F.sequence(s.start, s.start + s.size - 1))))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )
    return counted.join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
