"""Ranked lexical search: the best documents for every item of a query table.

Every document is indexed by the terms that the items ask for, as a vector of
what each term adds to its score.  Within a task, the posting list of a term is
cut into blocks of similar documents, and each block keeps the largest value
of every term as its summary.  The summary bounds the score of all documents
in the block, so a block is skipped only when it cannot hold one of the best.
Results are exact.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.storage import saved
from reelstar.llm.texts import alnum_words, column_bytes

#: Characters of item texts that are searched for in one pass over the documents.
ITEM_CHARS = 1_000_000
#: Documents that are ranked first to give each item a score to beat.
FIRST_DOCS = 20_000
#: Numbers in the table of one group of documents by all terms.
_TABLE_SIZE = 4_000_000
#: Documents of a block on average, and directions that tell similar documents.
_BLOCK, _DIRECTIONS = 16, 12


def _indexed(docs: DataFrame, terms: list[bytes], id_column: str, text_column: str) -> DataFrame:
    """Each document's number of terms, and how often it holds each of the items' terms."""
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            sizes, ends, at, tf = [], [0], [], []
            for text in column_bytes(batch, "text"):
                words = alnum_words(text)
                counts = Counter(words)
                held = number.keys() & counts.keys()
                sizes.append(len(words))
                at += map(number.__getitem__, held)
                tf += map(counts.__getitem__, held)
                ends.append(len(at))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(at, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(tf, pa.int32()))], ["id", "n", "terms", "tf"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(index, f"id {source.schema['id'].dataType.simpleString()}, n long, terms array<int>, tf array<int>")


def _beside(items: list[tuple[np.ndarray, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each term, the terms of all items that hold it."""
    found = defaultdict(list)
    for terms, _ in items:
        for term in terms.tolist():
            found[term].append(terms)
    return {term: np.unique(np.concatenate(lists)) for term, lists in found.items()}


class _Blocks:
    """A group of documents as vectors over all terms, and the blocked posting lists that were asked for."""

    def __init__(self, vectors: np.ndarray, beside: dict[int, np.ndarray]):
        self.vectors, self.beside = vectors, beside
        self.most = vectors.max(axis=0)
        directions = np.random.default_rng(7).standard_normal((vectors.shape[1], _DIRECTIONS))
        places = vectors @ directions
        self.places = places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[list[np.ndarray], np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The documents that hold ``term``, similar ones together, and each block's summary over the terms beside it."""
        if term not in self.lists:
            docs = np.flatnonzero(self.vectors[:, term])
            centres = docs[:: max(_BLOCK, math.isqrt(len(docs)))]
            nearest = np.argmax(self.places[docs] @ self.places[centres].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            starts = np.flatnonzero(np.concatenate(([True], nearest[1:] != nearest[:-1])))
            self.lists[term] = np.split(docs, starts[1:]), np.maximum.reduceat(
                self.vectors[np.ix_(docs, self.beside[term])], starts, axis=0)
        return self.lists[term]

    def best(self, terms: np.ndarray, times: np.ndarray, top: int, beat: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``top`` documents that reach ``beat``, equal scores by row."""
        rows, scores = np.empty(0, np.int64), np.empty(0)
        gains = self.most[terms] * times
        order = np.argsort(-gains)
        # A document first met in a later list holds none of the terms before.
        within = np.cumsum(gains[order][::-1])[::-1]
        for i, most in zip(order, within, strict=True):
            if most < beat or not most:
                break
            docs, summaries = self.blocks(int(terms[i]))
            hopeful = np.flatnonzero(summaries[:, np.searchsorted(self.beside[int(terms[i])], terms)] @ times >= beat)
            if not len(hopeful):
                continue
            new = np.setdiff1d(np.concatenate([docs[b] for b in hopeful]), rows)
            found = self.vectors[np.ix_(new, terms)] @ times
            rows, scores = np.concatenate((rows, new)), np.concatenate((scores, found))
            if len(rows) >= top:
                keep = np.lexsort((rows, -scores))[:top]
                # Rows below the last kept score may come up again; they lose again.
                rows, scores = rows[keep], scores[keep]
                beat = max(beat, scores[-1])
        kept = (scores >= beat) & (scores > 0)
        return rows[kept], scores[kept]


def _ranked(index: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, docs: int, words: int,
            top: int, beat: np.ndarray) -> DataFrame:
    """The best documents of each task for each item: ``item`` (its number), ``id`` and ``score``."""
    shared = index.sparkSession.sparkContext.broadcast((items, weights, beat))
    group = max(64, _TABLE_SIZE // max(1, len(weights)))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (batch.slice(start, group) for start in range(0, batch.num_rows, group))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight, least = shared.value
        least, beside = least.copy(), _beside(asked)
        for batch in gathered(batches) if asked else ():
            # In the order of ids, equal scores are ranked by row.
            batch = batch.take(pc.sort_indices(batch.column("id"), null_placement="at_end"))
            lists, tf = batch.column("terms"), batch.column("tf").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
            term = lists.flatten().to_numpy()
            length = np.array([75 + 25 * n * docs // max(1, words) for n in batch.column("n").to_pylist()], np.int64)
            vectors = np.zeros((batch.num_rows, len(weight)))
            # Scores stay far below 2^53, where doubles are exact integers.
            vectors[row, term] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[row]))
            blocks = _Blocks(vectors, beside)
            found = []
            for i, (terms, times) in enumerate(asked):
                rows, scores = blocks.best(terms, times, top, least[i])
                if len(rows) == top:
                    least[i] = max(least[i], scores.min())
                found.append((np.full(len(rows), i), rows, scores))
            item, rows, scores = (np.concatenate(c) for c in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(item, pa.int32()), batch.column("id").take(pa.array(rows, pa.int64())), pa.array(scores.astype(np.int64))],
                ["item", "id", "score"])

    found = index.select("id", "n", "terms", "tf").mapInArrow(
        rank, f"item int, id {index.schema['id'].dataType.simpleString()}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(
    docs: DataFrame, items: DataFrame, top: int = 20, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """The ``top`` documents of each item: the item's id, ``rank``, the document's id, ``score``.

    Terms are runs of digits, letters and non-ASCII characters, A-Z in lower
    case.  A document's score sums, over the item's terms with their repeats,
    weight * (10^9 tf div (1000 tf + 12 m)): the weight falls with the number
    of documents that hold the term, and m grows with the document's length.
    Equal scores are ranked by id, and a score of 0 is not listed.

    Null and empty texts hold no terms and find nothing.  Repeated documents
    are listed each time, with null ids last.  Repeated items count once;
    items that share an id but not a text are answered one by one.

    Items are searched in blocks of about ``ITEM_CHARS`` characters, each with
    its own pass over the documents, so that what tasks share stays bounded.
    """
    asked = saved(items.select(F.col(item_column).alias("item_id"), F.coalesce(
        F.col(item_text_column), F.lit("")).alias("text")).distinct(), "search-items")
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_CHARS
    out = None
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        found = _search_block(docs, block, asked, top, id_column, text_column)
        out = found if out is None else out.union(found)
    return out.select(F.col("item_id").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def _search_block(docs: DataFrame, block: pa.Table, items: DataFrame, top: int, id_column: str, text_column: str) -> DataFrame:
    spark = docs.sparkSession
    counted = [Counter(alnum_words(text.encode())) for text in block["text"].to_pylist()]
    terms = sorted(set().union(*counted))
    number = {t: i for i, t in enumerate(terms)}
    asked = [(np.array([number[t] for t in c], np.int64), np.array([*c.values()], np.float64)) for c in counted]

    index = saved(_indexed(docs, terms, id_column, text_column), "search-index")
    totals = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    df = np.zeros(len(terms), np.int64)
    df[held["term"].to_numpy()] = held["df"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * totals.docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)

    beat = np.zeros(len(asked))
    share = 1 + (totals.docs or 0) // FIRST_DOCS
    if share > 1:
        # Some documents give each item a first score to beat; all are ranked below.
        some = index.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0)
        for r in _ranked(some, asked, weights, totals.docs, totals.words, top, beat).where(F.col("rank") == top).collect():
            beat[r["item"]] = r.score
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(asked)), pa.int32()), "item_id": block["item_id"]}))
    found = saved(_ranked(index, asked, weights, totals.docs or 0, totals.words or 0, top, beat), "search-results")
    return found.join(names, "item").select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "id", "score")
