"""Near-duplicate embeddings: a pivot-permutation index.

Each vector is described by its nearest reference points.  Inverted lists hold
the vectors that share three of them, and vectors that meet in a list are
compared exactly.  A pair that shares more is compared in one list only, that
of its first three common reference points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.components import components
from reelstar.llm.storage import bounded, saved

#: Reference points at least, and sampled vectors for each of them.
REFERENCES, SAMPLED = 128, 32
#: Reference points by the cube root of the number of vectors: a list is named by three, so lists keep their length.
GROWTH = 6
#: Nearest reference points that describe a vector, and how many of them name a list.
NEAREST, SHARED = 5, 3
#: Vectors of a list that are compared with each other in one piece.
BLOCK = 1_000
#: Cosines with reference points that a task holds at once.
_COSINES = 4_000_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _sample(kinds: DataFrame, length: int, size: int) -> np.ndarray:
    """About ``size`` unit vectors, chosen by the hash of their ids."""
    share = math.ceil(2**32 * size / max(kinds.count(), 1))
    rows = kinds.where(F.pmod(F.xxhash64("id"), F.lit(2**32)) < share).select("id", "vector").toArrow().combine_chunks()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length)
    return _unit(vectors[np.argsort(rows["id"].to_numpy())])


def _references(sample: np.ndarray, most: int) -> np.ndarray:
    """Points far from each other, so that near copies don't fill the descriptions."""
    chosen = [0]
    nearest = sample @ sample[0]
    while len(chosen) < most and nearest.min() < 0.8:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _linked(ids: np.ndarray, copies: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids with links, how many vectors each is linked with, and the smallest id of its group here."""
    some = link.any(axis=1)
    link, ids = link[np.ix_(some, some)], ids[some]
    least = ids
    while True:
        now = np.minimum(least, np.where(link, least, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (now == least).all():
            break
        least = now
    return ids, link @ copies[some], least


def _linked_kinds(usable: DataFrame, length: int, threshold: float) -> DataFrame:
    """``n_links`` and ``component_id`` of each different vector; all have the same length."""
    kinds = saved(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    most = max(REFERENCES, math.ceil(GROWTH * kinds.count() ** (1 / 3)))
    references = _references(_sample(kinds, length, most * SAMPLED), most)
    nearest = min(NEAREST, len(references))
    lists = list(combinations(range(nearest), min(SHARED, nearest)))

    def nearest_references(unit: np.ndarray) -> np.ndarray:
        return np.sort(np.argsort(-(unit @ references.T), axis=1)[:, :nearest], axis=1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy()
            unit = _unit(flat.reshape(-1, length))
            step = max(_COSINES // len(references), 1)
            near = np.concatenate(
                [nearest_references(unit[i : i + step]) for i in range(0, len(unit), step)] or [np.empty((0, nearest), np.int64)])
            codes = np.stack([near[:, c] @ (most ** np.arange(len(c))) for c in map(list, lists)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), batch.column("vector"),
                 pa.array(list(near), pa.list_(pa.int64())), pa.array(list(codes), pa.list_(pa.int64()))],
                ["id", "copies", "vector", "near", "lists"])

    kind = kinds.schema["vector"].dataType.simpleString()
    described = saved(kinds.select("id", "copies", "vector").mapInArrow(
        describe, f"id long, copies long, vector {kind}, near array<long>, lists array<long>"), "vector-lists")

    # Long lists are cut into blocks, and each two blocks are compared by themselves.
    sizes = described.select(F.explode("lists").alias("list")).groupBy("list").count().where("count > 1")
    sizes = sizes.select("list", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    entries = described.select("id", "copies", "vector", "near", F.explode("lists").alias("list")).join(
        bounded(saved(sizes, "vector-list-sizes")), "list")
    block = F.pmod(F.xxhash64("id"), "blocks")
    entries = entries.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    entries = entries.select(
        "list", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "id", "copies", "near", "vector")

    def compare(table: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        last = table["list"][0] // most ** (len(lists[0]) - 1)
        unit = _unit(table["vector"])
        # Only the reference points up to the list's last one count; the others share the last column.
        points, place = np.unique(np.where(table["near"] <= last, table["near"], most), return_inverse=True)
        marks = np.zeros((len(unit), len(points)), np.float32)
        np.put_along_axis(marks, place.reshape(len(unit), -1), 1, axis=1)
        marks = marks[:, points < most]
        link = (unit @ unit.T >= threshold) & (marks @ marks.T == len(lists[0]))
        if table["x"][0] != table["y"][0]:
            link &= table["block"][:, None] != table["block"][None, :]
        np.fill_diagonal(link, False)
        return _linked(table["id"], table["copies"], link)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in chain(batches, [None]):  # the end closes the last list
            if batch is not None:
                new = {c: batch.column(c).to_numpy() for c in ("list", "x", "y", "block", "id", "copies")}
                for c, width in (("near", nearest), ("vector", length)):
                    new[c] = batch.column(c).flatten().to_numpy().reshape(-1, width)
                held = {c: np.concatenate((held[c], v)) for c, v in new.items()} if held else new
            if not held:
                continue
            change = np.flatnonzero(np.any([held[c][1:] != held[c][:-1] for c in ("list", "x", "y")], axis=0)) + 1
            cuts = [0, *change.tolist()] + ([len(held["id"])] if batch is None else [])
            found = [
                compare({c: v[a:b] for c, v in held.items()}) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > 1]
            held = {c: v[cuts[-1]:] for c, v in held.items()}
            if found:
                columns = (np.concatenate([f[i] for f in found]).astype(np.int64) for i in range(3))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "least"])

    grouped = entries.repartition("list", "x", "y").sortWithinPartitions("list", "x", "y")
    found = saved(grouped.mapInArrow(verify, "id long, links long, least long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    return kinds.join(counts, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """One row per row of ``vectors``: ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with a cosine of ``threshold``
    or more, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the rows that have it.  No pair below the threshold is
    linked; the index finds nearly all others (the tests ask for 90 percent).

    Vectors that are null, zero, or hold null or non-finite numbers link with
    nothing, and others only with vectors of their own length, each length
    having its own index.  Equal vectors are linked with each other and
    counted, not listed.
    """
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    usable = source.where(
        F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    alone = source.select(
        F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
        F.lit(True).alias("kept"))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().where("count > 1").orderBy("length").collect()
    if not lengths:
        return alone
    known = reduce(DataFrame.union, (_linked_kinds(usable.where(F.size("vector") == r.length), r.length, threshold) for r in lengths))
    return source.join(known, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
