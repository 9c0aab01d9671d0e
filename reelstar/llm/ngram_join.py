"""Near-duplicate texts: an exact join on the Jaccard similarity of word n-grams.

The global order of all n-grams is cut into fragments (vertical partitioning).
Each fragment counts in how many different texts its n-grams occur and hands
back only the shared ones.  A text can only be similar to another one if
enough of its n-grams are shared, and two similar texts always meet in an
n-gram among the rarest of both.  Overlaps are counted fragment by fragment
and summed per pair.

Groups of near copies are not expanded into all pairs.  Texts that meet in an
n-gram are first compared with one pivot; then only pairs that are still in
different components are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.components import components
from reelstar.llm.storage import saved
from reelstar.llm.texts import column_bytes, window_hashes

#: N-grams that one fragment of the global order holds on average.
FRAGMENT_GRAMS = 2_000_000
#: N-grams that a task gathers before it deals them out.
_BATCH_GRAMS = 2_000_000
#: Fragments in which overlaps are counted, as a power of two.
_PART_BITS = 3
_HEAD = np.dtype([("text", "i8"), ("n", "i4"), ("count", "i4")])


def _grams(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams; a shorter text is one n-gram."""
    words = text.lower().split()
    return np.unique(window_hashes(words, min(size, len(words)))) if words else np.empty(0, np.uint64)


def _key(grams: np.ndarray) -> int:
    """Names a set of n-grams, so that texts with equal sets count as one."""
    return int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _summaries(texts: DataFrame, size: int) -> DataFrame:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_grams(text, size) for text in column_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(g) for g in found], pa.int64()),
                 pa.array([_key(g) if len(g) else None for g in found], pa.int64())], ["id", "n", "key"])

    return texts.mapInArrow(summarise, f"id {texts.schema['id'].dataType.simpleString()}, n long, key long")


def _dealt(sets: list[tuple[int, np.ndarray]], bits: int, sender: int) -> pa.RecordBatch:
    """One row per fragment with the n-grams that these sets have there; ``sender`` names the batch of sets."""
    grams = np.concatenate([g for _, g in sets])
    sizes = np.array([len(g) for _, g in sets])
    fragment = (grams >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
    order = np.argsort(fragment, kind="stable")
    owner, fragment, grams = np.repeat(np.arange(len(sets)), sizes)[order], fragment[order], grams[order]
    starts = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (fragment[1:] != fragment[:-1]))))
    heads = np.empty(len(starts), _HEAD)
    heads["text"] = np.array([k for k, _ in sets])[owner[starts]]
    heads["n"] = sizes[owner[starts]]
    heads["count"] = np.diff(np.append(starts, len(grams)))
    names, first = np.unique(fragment, return_index=True)
    head_cuts = np.append(np.searchsorted(starts, first), len(starts))
    cuts = np.append(first, len(grams))
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.int64()), pa.array([sender] * len(names), pa.int64()),
         pa.array([heads[a:b].tobytes() for a, b in zip(head_cuts[:-1], head_cuts[1:], strict=True)], pa.binary()),
         pa.array([grams[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
        ["fragment", "sender", "heads", "grams"])


def _shared_grams(table: pa.Table) -> pa.Table:
    """Of one fragment: the n-grams that several texts have, and in how many texts each occurs, one row per sender.

    A text that several senders have counts once, for the first of them.
    """
    table = table.sort_by("sender")
    sent = [np.frombuffer(h, _HEAD) for h in table["heads"].to_pylist()]
    heads, sender = np.concatenate(sent), np.repeat(table["sender"].to_numpy(), [len(h) for h in sent])
    grams = np.frombuffer(b"".join(table["grams"].to_pylist()), np.uint64)
    once = np.zeros(len(heads), bool)
    once[np.unique(heads["text"], return_index=True)[1]] = True
    grams = grams[np.repeat(once, heads["count"])]
    heads, sender = heads[once], sender[once]
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    texts = np.empty(len(grams), np.int32)
    texts[order] = np.repeat(np.diff(np.append(starts, len(grams))), np.diff(np.append(starts, len(grams))))
    shared = texts > 1
    counts = np.add.reduceat(shared.astype(np.int64), np.cumsum(heads["count"]) - heads["count"])
    heads["count"] = counts
    heads, sender, grams, texts = heads[counts > 0], sender[counts > 0], grams[shared], texts[shared]
    names, first = np.unique(sender, return_index=True)
    cuts = np.append(first, len(heads))
    ends = np.concatenate(([0], np.cumsum(heads["count"])))[cuts]
    return pa.table({
        "sender": pa.array(names, pa.int64()),
        "heads": pa.array([heads[a:b].tobytes() for a, b in pairwise(cuts)], pa.binary()),
        "grams": pa.array([grams[a:b].tobytes() for a, b in pairwise(ends)], pa.binary()),
        "texts": pa.array([texts[a:b].tobytes() for a, b in pairwise(ends)], pa.binary()),
    })


def _rare_first(texts: DataFrame, size: int, total: int, numerator: int, denominator: int) -> DataFrame:
    """Each different text that may be similar to another: its shared n-grams, the rarest first.

    Senders get back what the fragments counted, so a text's n-grams meet again
    in a task that holds no more than one sender's texts.
    """
    bits = max(0, int(total / FRAGMENT_GRAMS).bit_length())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        count, sender = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for text in column_bytes(batch, "text"):
                grams = _grams(text, size)
                key = _key(grams)
                if len(grams) and key not in held:
                    held[key] = grams
                    count += len(grams)
                if count >= _BATCH_GRAMS:
                    yield _dealt([*held.items()], bits, sender)
                    held, count, sender = {}, 0, sender + 1
        if held:
            yield _dealt([*held.items()], bits, sender)

    def gathered(table: pa.Table) -> pa.Table:
        heads = np.frombuffer(b"".join(table["heads"].to_pylist()), _HEAD)
        grams = np.frombuffer(b"".join(table["grams"].to_pylist()), np.int64)
        texts = np.frombuffer(b"".join(table["texts"].to_pylist()), np.int32)
        names, first, place = np.unique(heads["text"], return_index=True, return_inverse=True)
        counts = np.bincount(place, heads["count"]).astype(np.int64)
        place = np.repeat(place, heads["count"])
        grams = grams[np.lexsort((grams, texts, place))]
        n = heads["n"][first].astype(np.int64)
        enough = counts * denominator >= n * numerator
        ends = np.concatenate(([0], np.cumsum(counts[enough]))).astype(np.int32)
        return pa.table({
            "text": pa.array(names[enough]), "n": pa.array(n[enough]),
            "grams": pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[np.repeat(enough, counts)]))})

    fragments = texts.select("text").mapInArrow(deal, "fragment long, sender long, heads binary, grams binary")
    shared = fragments.groupBy("fragment").applyInArrow(_shared_grams, "sender long, heads binary, grams binary, texts binary")
    return shared.groupBy("sender").applyInArrow(gathered, "text long, n long, grams array<long>")


def _part(number: int) -> Column:
    """A text's shared n-grams in one fragment."""
    return F.filter("grams", lambda g: F.shiftrightunsigned(g, 64 - _PART_BITS) == number)


def _similar(pairs: DataFrame, parts: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold; overlaps are counted in parts and summed."""
    left = parts.select(F.col("text").alias("a"), "part", F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    right = parts.select(F.col("text").alias("b"), "part", F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    both = pairs.join(left, "a").join(right, ["b", "part"])
    partial = both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common"))
    summed = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return summed.where(
        F.col("common") * denominator >= (F.col("n_a") + F.col("n_b") - F.col("common")) * numerator).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
    numerator: int = 80, denominator: int = 100,
) -> DataFrame:
    """One row per row of ``docs``: ``n_shingles`` and ``component_id``.

    Two texts are linked when the intersection of their sets of ``size``-word
    n-grams is at least ``numerator / denominator`` of the union; a component
    is the smallest id that can be reached over links.  A-Z count as lower
    case, words are split at white space, and a text of fewer words is one
    n-gram.

    Texts without words, null ones included, have no n-grams and are linked
    with nothing.  Repeated rows are equal texts and so one component.  Null
    ids get a component only from the ids they are linked with.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    summary = saved(_summaries(source, size), "ngram-summaries")
    total = summary.agg(F.sum("n")).first()[0] or 0
    ranked = saved(_rare_first(source, size, total, numerator, denominator), "ngram-ranked")

    # A similar pair shares an n-gram among these first ones of both texts.
    unshared = F.col("n") - F.size("grams")
    first = F.col("n") - F.ceil(F.col("n") * numerator / denominator) + 1
    postings = saved(ranked.select(
        "text", "n", unshared.alias("unshared"),
        F.posexplode(F.slice("grams", F.lit(1), F.greatest(F.lit(0), first - unshared).cast("int"))).alias("at", "gram"),
    ).select("gram", "text", "n", (F.col("unshared") + F.col("at")).alias("rank")), "ngram-postings")
    parts = ranked.select("text", "n", F.posexplode(F.array(*map(_part, range(1 << _PART_BITS)))).alias("part", "grams"))

    def may_reach(n: Column, rank: Column, other_n: Column, other_rank: Column) -> Column:
        """Whether the n-grams from a pair's first common one on can still be enough."""
        most = F.least(n - rank, other_n - other_rank)
        return (most * (numerator + denominator) >= (n + other_n) * numerator) & (
            F.least(n, other_n) * denominator >= F.greatest(n, other_n) * numerator)

    # The text in which an n-gram comes first has the fewest n-grams of its own.
    pivots = postings.groupBy("gram").agg(F.count("*").alias("m"), F.min(F.struct("rank", "text", "n")).alias("pivot")).where("m > 1")
    tried = postings.join(pivots, "gram").where(
        (F.col("text") != F.col("pivot.text"))
        & may_reach(F.col("n"), F.col("rank"), F.col("pivot.n"), F.col("pivot.rank")))
    pairs = tried.select(F.col("text").alias("a"), F.col("pivot.text").alias("b")).distinct()
    links = saved(_similar(pairs, parts, numerator, denominator), "ngram-links")
    joined = components(links)

    # What is left: pairs that meet in an n-gram but are not connected yet.
    placed = postings.join(joined.withColumnRenamed("id", "text"), "text", "left").withColumn(
        "component", F.coalesce("component", "text"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_postings = saved(placed.join(mixed.select("gram"), "gram", "left_semi"), "ngram-open")
    x, y = open_postings.alias("x"), open_postings.alias("y")
    rest = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component"))
                  & may_reach(F.col("x.n"), F.col("x.rank"), F.col("y.n"), F.col("y.rank")))
    more = saved(_similar(
        rest.select(F.col("x.text").alias("a"), F.col("y.text").alias("b")).distinct(), parts, numerator, denominator), "ngram-links")
    if not more.isEmpty():
        joined = components(links.union(more))

    ids = summary.where("key is not null").groupBy("key").agg(F.min("id").alias("least"))
    ids = ids.join(joined.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = ids.join(least, "component").select("key", "component_id")
    return summary.join(ids, "key", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
