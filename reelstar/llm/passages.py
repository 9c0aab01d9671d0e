"""Repeated passages: remove long runs of words that also stand elsewhere.

Passages are found by a join on the hashes of all windows of words, not by
parsing texts into greedy factors of a reference: greedy factors miss windows
across their ends, which a second look-up would have to find, and a reference
of all texts does not fit into one task.  The smallest hash of a few words in
every window is the window's anchor; windows go to the block of their anchor,
where equal ones meet.  Those of very common anchors go by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.storage import saved
from reelstar.llm.texts import column_bytes, mixed, window_hashes

#: Words whose hash can be an anchor.
_ANCHOR_WORDS = 7
#: Windows that one reference block holds on average, and that a task gathers before it deals them out.
BLOCK_WINDOWS = 2_000_000
#: To find common anchors, one text in so many is read, and every text of more than so many bytes.
_SAMPLED, _LONG = 16, 100_000
_RUN = np.dtype([("text", "i8"), ("start", "i4"), ("count", "i4")])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    held = 1
    while 2 * held <= width:
        values = np.minimum(values[:-held], values[held:])
        held *= 2
    return np.minimum(values[: len(values) - (width - held)], values[width - held :]) if held < width else values


def _stretches(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values; no stretch crosses a position in ``breaks``."""
    cut = np.zeros(len(mask) + 1, bool)
    cut[breaks] = True
    cut[-1] = True
    before, after = np.concatenate(([False], mask)), np.concatenate((mask, [False]))
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return starts, ends


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which are the first of their kind."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    more, first = np.empty(len(keys), bool), np.empty(len(keys), bool)
    first[order] = new
    more[order] = ~new | np.concatenate((~new[1:], [False]))
    return more, first


def _dealt(held: list[tuple[int, np.ndarray, np.ndarray]], bits: int, common: np.ndarray) -> pa.RecordBatch:
    """One row per reference block with the runs of windows that these texts have there.

    A run is a stretch of windows with one anchor.  Under the ``common`` anchors
    each window is a run of its own, and its own hash chooses the block.

    Windows repeated among these texts are decided here: their stretches are
    passed on as runs without hashes, and only the first of each kind has to
    meet the windows of other tasks.
    """
    sizes = np.array([len(w) for _, w, _ in held])
    texts = np.repeat(np.array([k for k, _, _ in held], np.int64), sizes)
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    windows, anchors = (np.concatenate([x[i] for x in held]) for i in (1, 2))
    more, first = _repeated(windows)

    starts, stops = _stretches(more, ends - sizes)
    found = np.empty(len(starts), _RUN)
    found["text"], found["start"], found["count"] = texts[starts], at[starts], starts - stops
    spread = mixed(found["text"].view(np.uint64) + np.uint64(1))

    new = (at == 0) | np.concatenate(([True], anchors[1:] != anchors[:-1]))
    alone = np.isin(anchors[new], common)[np.cumsum(new) - 1]
    begins = np.flatnonzero(new | alone)
    counts = np.diff(np.append(begins, len(at)))
    sent = np.add.reduceat(first.astype(np.int64), begins) > 0
    hashes = windows[np.repeat(sent, counts)]
    begins, counts = begins[sent], counts[sent]
    runs = np.empty(len(begins), _RUN)
    runs["text"], runs["start"], runs["count"] = texts[begins], at[begins], counts

    # An anchor is the smallest of many hashes, so blocks go by its mixed value.
    block = np.concatenate((mixed(np.where(alone, windows, anchors)[begins]), spread))
    block = (block >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(block), np.int64)
    runs = np.concatenate((runs, found))
    lengths = np.maximum(runs["count"], 0)
    order = np.argsort(block, kind="stable")
    starts = np.cumsum(lengths) - lengths
    kept = lengths[order]
    picked = np.repeat(starts[order] - (np.cumsum(kept) - kept), kept) + np.arange(kept.sum())
    hashes, runs, block = hashes[picked], runs[order], block[order]
    names, cuts = np.unique(block, return_index=True)
    cuts = np.append(cuts, len(block))
    ends = np.concatenate(([0], np.cumsum(kept)))[cuts]
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.int64()),
         pa.array([runs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
         pa.array([hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
        ["block", "runs", "hashes"])


def _factors(table: pa.Table) -> pa.Table:
    """Of one reference block: the stretches of windows that occur more than once."""
    runs = np.frombuffer(b"".join(table["runs"].to_pylist()), _RUN)
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    known, runs = runs[runs["count"] < 0], runs[runs["count"] > 0]
    texts, firsts, counts = [known["text"]], [known["start"]], [-known["count"]]
    if len(runs):
        owner = np.repeat(np.arange(len(runs)), runs["count"])
        begins = np.cumsum(runs["count"]) - runs["count"]
        more, _ = _repeated(hashes)
        starts, stops = _stretches(more, begins)
        texts.append(runs["text"][owner[starts]])
        firsts.append(runs["start"][owner[starts]] + starts - begins[owner[starts]])
        counts.append(stops - starts)
    return pa.table({
        "text_key": pa.array(np.concatenate(texts)), "start": pa.array(np.concatenate(firsts).astype(np.int32)),
        "count": pa.array(np.concatenate(counts).astype(np.int32))})


def _anchors(words: list[bytes], window: int) -> np.ndarray:
    """The anchor of each window."""
    return _sliding_min(window_hashes(words, _ANCHOR_WORDS), window - _ANCHOR_WORDS + 1)


def _common_anchors(source: DataFrame, window: int) -> np.ndarray:
    """Anchors with more than an eighth of a block's windows, as a sample of the texts tells."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for weight, text in zip(batch.column("weight").to_pylist(), column_bytes(batch, "text"), strict=True):
                words = text.split()
                if len(words) >= window:
                    names, times = np.unique(_anchors(words, window), return_counts=True)
                    anchors.append(names)
                    counts.append(times * weight)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(anchors).view(np.int64)), pa.array(np.concatenate(counts))], ["anchor", "windows"])

    weight = F.when(F.octet_length("text") > _LONG, 1).otherwise(_SAMPLED)
    sample = source.select("text", weight.alias("weight")).where(F.pmod(F.xxhash64("text"), "weight") == 0)
    counts = sample.mapInArrow(tally, "anchor long, windows long").groupBy("anchor").agg(F.sum("windows").alias("windows"))
    common = counts.where(F.col("windows") > BLOCK_WINDOWS // 8).select("anchor").collect()
    return np.array([r.anchor for r in common], np.int64).view(np.uint64)


def _reference_blocks(source: DataFrame, window: int) -> DataFrame:
    """The windows of all texts, dealt out to blocks in which equal ones meet."""
    # A word takes about six bytes; the number of blocks only has to be of the right order.
    total = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 6
    bits = int(total / BLOCK_WINDOWS).bit_length()
    common = _common_anchors(source, window) if bits else np.empty(0, np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), column_bytes(batch, "text"), strict=True):
                words = text.split()
                if len(words) < window:
                    continue
                held.append((key, window_hashes(words, window), _anchors(words, window)))
                count += len(held[-1][1])
                if count >= BLOCK_WINDOWS:
                    yield _dealt(held, bits, common)
                    held, count = [], 0
        if held:
            yield _dealt(held, bits, common)

    return source.select("key", "text").mapInArrow(deal, "block long, runs binary, hashes binary")


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35
) -> DataFrame:
    """One row per row of ``docs``: ``n_words``, ``n_removed`` and the ``kept`` words, joined by spaces.

    A word is removed when it lies in ``window`` consecutive words (split at
    white space) that also start anywhere else, be it in the same text.  Every
    occurrence goes, the first one too, and all are judged on the texts as
    they came.

    Null and empty texts have no words, and shorter texts lose none.  Repeated
    rows repeat each other's words.  Other columns are not carried.
    """
    if window < _ANCHOR_WORDS:
        raise ValueError(f"a window needs {_ANCHOR_WORDS} words at least")
    source = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).withColumn("key", F.xxhash64("text"))
    factors = _reference_blocks(source, window).groupBy("block").applyInArrow(_factors, "text_key long, start int, count int")
    spans = saved(
        factors.groupBy("text_key").agg(F.collect_set(F.struct("start", "count")).alias("spans")), "passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(column_bytes(batch, "text"), batch.column("spans"), strict=True):
                words = text.split()
                gone = np.zeros(len(words) + 1, np.int64)
                if spans.is_valid:
                    starts, counts = (x.to_numpy() for x in spans.values.flatten())
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + counts + window - 1, -1)
                stay = np.cumsum(gone)[:-1] == 0
                sizes.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(words if stay.all() else [w for w, s in zip(words, stay, strict=True) if s]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], [id_column, "n_words", "n_removed", "kept"])

    joined = source.join(spans, F.col("key") == F.col("text_key"), "left").select("id", "text", "spans")
    return joined.mapInArrow(
        cut, f"`{id_column}` {source.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string")
