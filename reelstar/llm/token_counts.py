"""Token counts of whole texts, exactly as a tokenizer library gives them.

A byte-level BPE tokenizer cuts a text into pre-tokens and encodes each one by
itself.  A single space between two other characters always starts a new
pre-token, so a text's count is the sum over its pieces between spaces.
Counting therefore needs no shuffle of pieces: a compact table with the lengths
of frequent ones, taken from a sample, is broadcast, and each Python worker
encodes what is missing there once and remembers it.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The white space of the tokenizer's split pattern (Unicode's White_Space).
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A space beside more white space or at the end, where splitting at each space would be wrong.
_UNEVEN = re.compile(f" [{_SPACE}]|[{_SPACE}] | $")
#: The split for such texts: words with one leading space, and white space as the tokenizer cuts it.
_RUNS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: How byte-level BPE cuts text: contractions, words, numbers, symbols, white space.
_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries of the broadcast table, and of each worker's cache before it starts afresh.
TABLE_SIZE, CACHE_SIZE = 50_000, 800_000
#: Texts, about, that tell which pieces are frequent.  Counts don't depend on them, only speed does.
SAMPLE_TEXTS = 20_000
#: Longer pieces are encoded each time, so that neither table grows with odd texts.
_LONGEST = 64
#: From here on only the library itself encodes a piece.
_LONG_PIECE = 10_000

_workers: dict[str, "_Lengths"] = {}


def _merge_ranks(made: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes by rank, if its ids follow the order of its merges."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocab = made["model"]["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in made["model"]["merges"]]
    ids = [vocab["".join(m)] for m in merges]
    if ids != sorted(set(ids)) or len(vocab) != len(ids) + 256 or made["model"].get("ignore_merges"):
        return None
    return {bytes(byte_of[c] for c in token): i for token, i in vocab.items()}


class _Lengths(dict):
    """Token lengths of pieces that follow a space: the broadcast table, then a worker's own cache."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__(frequent)
        self.frequent = frequent
        self.cache: dict[str, int] = {}
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        ranks = _merge_ranks(json.loads(tokenizer_json))
        self.quick = ranks and tiktoken.Encoding(
            "ranks", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
        )

    def encoded(self, piece: str) -> int:
        # Both encoders class Latin letters alike; newer scripts may differ between Unicode versions.
        # The quick one fails on very long runs of white space.
        if self.quick and len(piece) <= _LONG_PIECE and (piece.isascii() or max(piece) < "\u0250"):
            return len(self.quick.encode_ordinary(piece))
        return len(self.library.encode(piece, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> int:
        length = self.cache.get(piece)
        if length is None:
            length = self.encoded(f" {piece}")
            if len(piece) <= _LONGEST:
                if len(self.cache) >= CACHE_SIZE:
                    self.cache.clear()
                self.cache[piece] = length
        return length

    def count(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        if _UNEVEN.search(text):
            runs = _RUNS.findall(text)
            return sum(self[r[1:]] if r[0] == " " and not r[1:].isspace() and r[1:] else self.encoded(r) for r in runs)
        first, *pieces = text.split(" ")
        return (self.encoded(first) if first else 0) + sum(map(self.__getitem__, pieces))


def special_tokens(tokenizer_json: str) -> list[str]:
    """The added tokens that the library takes whole wherever a text holds them."""
    made = json.loads(tokenizer_json)
    pre = made.get("pre_tokenizer") or {}
    plain = pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and not made.get("normalizer")
    added = made.get("added_tokens") or []
    if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("only byte-level BPE without prefix space or normalizer can be counted by pre-token")
    return sorted((t["content"] for t in added), key=len, reverse=True)


def frequent_pieces(docs: DataFrame, text_column: str = "text", size: int = TABLE_SIZE) -> list[str]:
    """The ``size`` most frequent pieces between spaces in a sample of about ``SAMPLE_TEXTS`` texts.

    Each task counts its own texts and passes on only its ``size`` most
    frequent ones, so what is summed and fetched never grows with the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").split(" "))
                if len(counts) > 20 * size:
                    counts = Counter(dict(counts.most_common(10 * size)))
        top = [(t, n) for t, n in counts.most_common(size) if n > 1 and 0 < len(t) <= _LONGEST]
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"]
        )

    share = min(SAMPLE_TEXTS / max(docs.count(), 1), 1.0)
    sample = docs.select(F.col(text_column).cast("string").alias("text")).sample(share, seed=1)
    counted = sample.mapInArrow(count, "piece string, n long")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [r.piece for r in top.collect()]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 1024,
) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has over ``limit`` tokens.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library; the
    caller's process reads it and the executors get its content.  Special
    strings inside texts count as the library counts them by default: one
    token each.

    A null or empty text has no bytes and no tokens.  Repeated rows and null
    ids are kept row by row; other columns are not carried.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    special = special_tokens(tokenizer_json)
    lengths = _Lengths(tokenizer_json, {})
    table = {t: lengths[t] for t in frequent_pieces(docs, text_column)}
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, frequent = shared.value
        known = _workers.get(made)
        if known is None or known.frequent is not frequent:
            _workers.clear()
            known = _workers[made] = _Lengths(made, frequent)
        marks = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        for batch in batches:
            sizes, totals = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                stretches = marks.split(text)
                totals.append(len(stretches) - 1 + sum(map(known.count, stretches)))
                sizes.append(len(text.encode()))
            n = pa.array(totals, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), n, pa.array([t > limit for t in totals], pa.bool_())],
                [id_column, "n_bytes", "n_tokens", "over_limit"],
            )

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
