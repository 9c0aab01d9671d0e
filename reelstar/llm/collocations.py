"""Phrases whose words stand together far more often than their counts explain.

A phrase's score compares its count with those of its two parts, at the cut
where it scores lowest.  Phrases are grown best first: no phrase can score more
than the rarer counts of its first and last word allow, so the words are opened
in the order of that bound.  Only phrases that begin or end with an open word
are counted, one word longer each time and only where the shorter phrase was
frequent.  A language is settled once no closed word can reach its last
listed score any more.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.storage import saved
from reelstar.llm.texts import column_bytes, mixed, span_hashes

#: Occurrences of the words that a language opens first; every later turn opens twice as many.
FIRST_TURN = 20_000_000
#: Occurrences of the words that are counted in one go.  At most this many, divided by the least
#: count of a phrase, are words to share with the executors, and twice as many are phrases.
SHARED_OCCURRENCES = 100_000_000
#: Bytes of text that are hashed together.
_CHUNK = 1 << 21

_LINE, _SPACE = 0x0A, 0x20
#: A-Z in lower case, a line break for every mark that ends a piece, a space for a tab.
_PLAIN = bytes(
    c + 32 if 0x41 <= c <= 0x5A else _LINE if c in b".,;:!?\n\v\f\r" else _SPACE if c == 9 else c for c in range(256))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts as lines of plain words, gathered by language; long texts are cut between lines."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), column_bytes(batch, "text"), strict=True):
            text, start = text.translate(_PLAIN), 0
            while start < len(text):
                end = len(text) if len(text) - start <= _CHUNK else text.find(b"\n", start + _CHUNK) + 1 or len(text)
                held[lang].append(text[start:end])
                size, start = size + end - start, end
                if size >= _CHUNK:
                    yield from ((name, b"\n".join(texts)) for name, texts in held.items())
                    held.clear()
                    size = 0
    yield from ((name, b"\n".join(texts)) for name, texts in held.items())


def _words(lang: str, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash (of language and word), line number, start and end of each word."""
    line = np.frombuffer(text, np.uint8)
    breaks = line == _LINE
    gaps = np.concatenate(([True], breaks | (line == _SPACE), [True]))
    starts, ends = np.flatnonzero(gaps[:-1] & ~gaps[1:]), np.flatnonzero(~gaps[:-1] & gaps[1:])
    salt = np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little"))
    return mixed(span_hashes(line, starts, ends) ^ salt), np.cumsum(breaks)[starts], starts, ends


def _combined(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of word hashes."""
    out = words[0]
    for more in words[1:]:
        out = mixed(out * np.uint64(3) + more)
    return out


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value stands in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _keys(hashes: np.ndarray) -> pa.Array:
    """Rows of word hashes as binary values, eight bytes a word."""
    rows = np.ascontiguousarray(hashes, "<u8")
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(8 * rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _fetched(phrases: DataFrame, size: int) -> list[np.ndarray]:
    """The word hashes of phrases of ``size`` words, one array for each place."""
    keys = phrases.select("phrase").toArrow()["phrase"].to_pylist()
    return list(np.frombuffer(b"".join(keys), "<u8").reshape(-1, size).T)


def _count_words(texts: DataFrame, least: int) -> DataFrame:
    """Words that occur ``least`` times in their language; the row without a word has the language's total."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _chunks(batches):
            hashes, _, starts, ends = _words(lang, text)
            found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            spelled = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(found) + 1)), pa.concat_arrays([_keys(found[:, None]), pa.nulls(1, pa.binary())]),
                 pa.array([*spelled, None], pa.binary()).cast(pa.string()), pa.array([*counts.tolist(), len(hashes)])],
                ["lang", "phrase", "word", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase binary, word string, n long")
    return counted.groupBy("lang", "phrase", "word").agg(F.sum("n").alias("f")).where((F.col("f") >= least) | F.isnull("word"))


def _count_phrases(texts: DataFrame, opened: np.ndarray, frequent: np.ndarray, size: int, least: int) -> DataFrame:
    """Frequent phrases of ``size`` words that grow from a frequent one and keep its open word at their end."""
    shared = texts.sparkSession.sparkContext.broadcast((opened, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, known = shared.value
        for lang, text in _chunks(batches):
            words, lines, _, _ = _words(lang, text)
            n = len(words) - size + 1
            if n <= 0:
                continue
            is_open = _among(words, edges)
            head, tail = is_open[:n], is_open[size - 1 :]
            at = np.flatnonzero((head | tail) & (lines[:n] == lines[size - 1 :]))
            if size > 2:
                before = _among(_combined([words[at + i] for i in range(size - 1)]), known)
                after = _among(_combined([words[at + i] for i in range(1, size)]), known)
                at = at[(head[at] & before) | (tail[at] & after)]
            if not len(at):
                continue
            rows = np.stack([words[at + i] for i in range(size)], axis=1)
            rows = rows[np.argsort(_combined(list(rows.T)))]
            first = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1))))
            yield pa.RecordBatch.from_arrays(
                [_keys(rows[first]), pa.array(np.diff(np.append(first, len(rows))))], ["phrase", "n"])

    counted = texts.mapInArrow(count, "phrase binary, n long").groupBy("phrase").agg(F.sum("n").alias("f"))
    return saved(counted.where(F.col("f") >= least), "phrases")


def _grown(texts: DataFrame, opened: DataFrame, longest: int, least: int) -> DataFrame | None:
    """All frequent phrases of two words or more that begin or end with an open word."""
    edges = np.sort(_fetched(opened, 1)[0])
    frequent, found = np.empty(0, np.uint64), None
    for size in range(2, longest + 1):
        phrases = _count_phrases(texts, edges, frequent, size, least)
        found = phrases if found is None else found.union(phrases)
        if size == longest:
            break
        frequent = np.sort(_combined(_fetched(phrases, size)))
        if not len(frequent):
            break
    return found


def _survivors(phrases: DataFrame, words: DataFrame, opened: DataFrame, totals: DataFrame, absorbed: int) -> DataFrame:
    """The phrases between open words with their lowest score, without those that a longer phrase stands for."""
    size = F.expr("length(phrase) div 8")
    edges = opened.select("phrase", "lang")
    inner = (
        phrases.withColumn("head", F.expr("substring(phrase, 1, 8)")).withColumn("tail", F.expr("substring(phrase, length(phrase) - 7)"))
        .join(edges.select(F.col("phrase").alias("head"), "lang"), "head")
        .join(edges.select(F.col("phrase").alias("tail")), "tail", "left_semi").select("lang", "phrase", "f"))
    counts = phrases.union(words.select("phrase", "f"))
    score = F.expr("cast(1000 * cast(a as decimal(19, 0)) * n div (cast(l as decimal(19, 0)) * r) as long)")
    cuts = (
        inner.withColumnRenamed("f", "a").withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), size - 1)))
        .withColumn("left", F.expr("substring(phrase, 1, cast(8 * k as int))"))
        .withColumn("right", F.expr("substring(phrase, cast(8 * k + 1 as int))"))
        .join(counts.select(F.col("phrase").alias("left"), F.col("f").alias("l")), "left")
        .join(counts.select(F.col("phrase").alias("right"), F.col("f").cast("decimal(19,0)").alias("r")), "right")
        .join(totals, "lang"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", F.col("r").cast("long").alias("r"))).alias("low"))
    longer = phrases.where(size > 2).select(
        F.explode(F.array(F.expr("substring(phrase, 1, length(phrase) - 8)"), F.expr("substring(phrase, 9)"))).alias("phrase"), "f"
    ).groupBy("phrase").agg(F.max("f").alias("longer"))
    return scored.join(longer, "phrase", "left").where(
        F.isnull("longer") | (100 * F.col("longer") < absorbed * F.col("a"))).select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")


def mine_collocations(
    docs: DataFrame, top: int = 2000, least: int = 100, longest: int = 5, absorbed: int = 100,
    text_column: str = "text", lang_column: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are cut at ``.,;:!?`` and line breaks, then at spaces and tabs; A-Z
    count as lower case.  A phrase has 2 to ``longest`` words and occurs ``a``
    times, at least ``least``.  Its score is 1000 * a * n / (l * r), rounded
    down, for the cut into parts with ``l`` and ``r`` occurrences where it is
    lowest; ``n`` counts the language's words.  A phrase is left out where a
    longer one that holds it has ``absorbed`` percent of its occurrences.  Equal
    scores are ranked by ``a``, then by the phrase's bytes.

    Null and empty texts have no words, a null language is ``und``, and
    repeated rows count each time.  Without a frequent phrase nothing is
    returned.  Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counted = saved(_count_words(texts, least), "words")
    totals = saved(counted.where("word is null").select("lang", F.col("f").alias("n")), "languages")
    order = Window.partitionBy("lang").orderBy("f").rowsBetween(Window.unboundedPreceding, -1)
    turns = counted.where("word is not null").groupBy("lang", "f").agg(F.sum("f").alias("mass")).select(
        "lang", "f", F.floor(F.log2(F.coalesce(F.sum("mass").over(order), F.lit(0)) / FIRST_TURN + 1)).alias("turn"))
    words = saved(counted.join(turns, ["lang", "f"]).select("lang", "phrase", "word", "f", "turn"), "words")

    phrases = texts.sparkSession.createDataFrame([], "phrase binary, f long")
    survivors = texts.sparkSession.createDataFrame([], "lang string, phrase binary, a long, l long, r long, n long, score long")
    bars, last = totals.withColumn("bar", F.lit(0).cast("long")), -1
    while True:
        hopeful = words.join(bars, "lang").where("1000 * n div f >= bar").drop("n", "bar")
        turn, = hopeful.where(F.col("turn") > last).agg(F.min("turn")).first()
        if turn is None:
            break
        batch = saved(hopeful.where(F.col("turn") == turn), "open-words")
        parts = math.ceil(batch.agg(F.sum("f")).first()[0] / SHARED_OCCURRENCES)
        spoken = texts.join(saved(batch.select("lang").distinct(), "open-languages"), "lang", "left_semi")
        for part in range(parts):
            found = _grown(spoken, batch.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part), longest, least)
            phrases = phrases.union(found)
        # A phrase between words of two turns was counted in both, with the same result.
        phrases = saved(phrases.groupBy("phrase").agg(F.max("f").alias("f")), "phrases")
        survivors = saved(_survivors(phrases, words, hopeful.where(F.col("turn") <= turn), totals, absorbed), "scored-phrases")
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        reached = survivors.select("lang", "score", place.alias("place")).where(F.col("place") <= top).where(F.col("place") == top)
        bars = saved(totals.join(reached.select("lang", F.col("score").alias("bar")), "lang", "left").fillna(0, ["bar"]), "bars")
        last = turn

    leading = survivors.join(bars.select("lang", "bar"), "lang").where("score >= bar")
    spelled = (
        leading.select("phrase", F.posexplode(F.expr("transform(sequence(1, length(phrase), 8), i -> substring(phrase, i, 8))")).alias("at", "key"))
        .join(words.select(F.col("phrase").alias("key"), "word"), "key")
        .groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select("phrase", F.array_join("words.word", " ").alias("spelled")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return leading.join(spelled, "phrase").drop("phrase").withColumnRenamed("spelled", "phrase").select(
        "lang", F.row_number().over(best).cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score").where(F.col("rank") <= top)
