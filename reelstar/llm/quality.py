"""Quality classifier: logistic regression on hashed word n-grams.

A text is described by its word unigrams and bigrams and by n-grams of its
words' shapes (letter case, trailing symbols, a repeat of the word before), all
hashed into one sparse vector.  Weights are learned online with
follow-the-regularised-leader updates; a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.texts import column_bytes, mixed, window_hashes

#: Size of the hashed feature space, as a power of two.
BITS = 18
#: Labelled texts that a model is fitted on at most.
SAMPLE_ROWS = 15_000

_UPPER, _ALNUM = (
    np.array([f(c) for c in range(256)], np.int64)
    for f in (lambda c: 65 <= c <= 90, lambda c: chr(c).isalnum() and c < 128 or c >= 128)
)


def _shapes(words: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """A small code for each word: length, letter case, trailing symbols, repeat."""
    line = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(line == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = ends - starts
    upper = np.add.reduceat(_UPPER[line], starts)
    symbols = size - np.add.reduceat(_ALNUM[line], starts)
    repeat = np.concatenate(([False], hashes[1:] == hashes[:-1]))
    case = np.where(upper == 0, 0, np.where(2 * upper > size, 2, 1))
    return (((np.minimum(size, 15) // 4 * 3 + case) * 4 + np.minimum(symbols, 3)) * 2 + repeat).astype(np.uint64)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted feature numbers of a text and their values.

    Within each family of n-grams the values are square roots of shares, so
    long and short texts weigh the same.  Feature 0 is the constant.
    """
    indices, values = [np.zeros(1, np.int64)], [np.ones(1, np.float32)]
    words = text.split()
    if words:
        plain = window_hashes(text.lower().split(), 1)
        shape = _shapes(words, plain)
        families = [plain, mixed(plain[1:] * np.uint64(3) + plain[:-1]), mixed(shape + np.uint64(1 << 20))]
        families.append(mixed(shape[1:] * np.uint64(1 << 10) + shape[:-1] + np.uint64(1 << 30)))
        for hashes in families:
            found, counts = np.unique(hashes >> np.uint64(64 - BITS), return_counts=True)
            indices.append(found.astype(np.int64))
            values.append(np.sqrt(counts / max(1, len(hashes))).astype(np.float32))
    return np.concatenate(indices), np.concatenate(values)


class Learner:
    """Follow-the-regularised-leader logistic regression, one example at a time."""

    def __init__(self, rate: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.beta, self.l1, self.l2 = rate, beta, l1, l2
        self.z = np.zeros(1 << BITS)
        self.n = np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        full = -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.rate + self.l2)
        return np.where(np.abs(z) <= self.l1, 0.0, full)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        step = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        squares = self.n[at] + step * step
        # Families can share a slot; adding keeps every part of such a step.
        np.add.at(self.z, at, step - (np.sqrt(squares) - np.sqrt(self.n[at])) / self.rate * w)
        np.add.at(self.n, at, step * step)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> np.ndarray:
    """Weights learned from at most ``sample_rows`` labelled texts.

    The sample is the rows of ``labels`` whose hashed ids are lowest, and they
    are learned in that order, so a fit can be repeated.  Null labels are left
    out.  Without any labelled text all weights are zero and every score 0.5.
    """
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label"))
        .withColumn("place", F.xxhash64("id")).orderBy("place", "id").limit(sample_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    examples = texts.join(F.broadcast(chosen), "id").select("place", "label", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            described = [features(text) for text in column_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("label"),
                 pa.array([a.astype(np.int32).tobytes() for a, _ in described], pa.binary()),
                 pa.array([x.tobytes() for _, x in described], pa.binary())],
                ["place", "label", "at", "x"],
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for batch in batches:
            for label, at, x in zip(*(batch.column(c) for c in ("label", "at", "x")), strict=True):
                learner.learn(np.frombuffer(at.as_py(), np.int32), np.frombuffer(x.as_py(), np.float32), label.as_py())
        made = learner.weights().astype(np.float32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], ["weights"])

    described = examples.mapInArrow(describe, "place long, label int, at binary, x binary")
    # One online learner: the sample's bound is also the bound of this task.
    fitted = described.repartition(1).sortWithinPartitions("place", "at").mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(fitted[0].weights, np.float32) if fitted else np.zeros(1 << BITS, np.float32)


def score_quality(
    docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The chance that each whole text is of good quality, one row per row of ``docs``.

    A null or empty text gets the score of the constant alone.  Repeated rows
    and null ids are kept row by row; other columns are not carried.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            sums = [float(w[at] @ x) for at, x in map(features, column_bytes(batch, "text"))]
            chance = 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chance)], [id_column, "score"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(score, f"`{id_column}` {source.schema['id'].dataType.simpleString()}, score double")


def drop_poor(docs: DataFrame, weights: np.ndarray, least: float = 0.3, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores under ``least``; all columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, bound = shared.value, np.log(least / (1 - least))
        for batch in batches:
            good = [float(w[at] @ x) >= bound for at, x in map(features, column_bytes(batch, text_column))]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
