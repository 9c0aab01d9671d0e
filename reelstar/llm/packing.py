"""Token sequences of one length, packed from whole documents with little padding.

Documents become token ids.  How many pieces have which length is all that the
plan needs: it places the lengths longest first, into the emptiest packs, and
keeps counts of packs that are filled alike.  The packs are then dealt back to
the pieces by their rank among all pieces of the same length.  Only documents
longer than a sequence are cut.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.storage import saved

#: Words whose ids a worker remembers before it starts afresh, and the longest such word.
CACHE_SIZE, _LONGEST = 400_000, 64
#: Token ids that a task gathers before it passes them on.
_BATCH_TOKENS = 2_000_000

#: Printable ASCII and precomposed Latin letters, whose lower case and class are the same everywhere.
_LATIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")
_LETTERS = "a-zß-öø-ſ"
#: How the tokenizer cuts such a word once it is in lower case.
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_workers: dict[str, "_WordIds"] = {}


def _ranks(made: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes, a line break for each word end, if its ids follow the order of its merges."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    end, vocab = made["model"].get("end_of_word_suffix"), made["model"]["vocab"]
    ids = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in made["model"]["merges"]]
    cut = [s["pattern"].get("Regex") for s in made["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
    steps = [s["type"] for s in (made.get("normalizer") or {}).get("normalizers", [])]
    if not end or cut != [_PATTERN] or steps != ["NFC", "Replace", "Lowercase"] or ids != list(range(512, len(vocab))):
        return None
    return {bytes(byte_of[c] for c in t.removesuffix(end)) + b"\n" * t.endswith(end): i for t, i in vocab.items()}


def check_tokenizer(tokenizer_json: str) -> None:
    """Raises an error unless a text's ids are those of its words between spaces, one word after the other."""
    made = json.loads(tokenizer_json)
    steps = (made.get("pre_tokenizer") or {}).get("pretokenizers") or []
    drops = any(s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"] for s in steps)
    added = made.get("added_tokens") or []
    if not drops or any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("only a tokenizer that drops the space between words can encode them one by one")


class _WordIds(dict):
    """Token ids of what stands between two spaces, as 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        made = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = re.compile("|".join(re.escape(t["content"]) for t in made.get("added_tokens") or []) or r"(?!)")
        ranks = _ranks(made)
        self.quick = ranks and tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(word) > _LONGEST:
            return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        if self.quick and _LATIN.fullmatch(word) and not self.special.search(word):
            ids = self.quick.encode_ordinary("\n".join(_PIECES.findall(word.lower())) + "\n")
        else:
            ids = self.library.encode(word, add_special_tokens=False).ids
        if len(self) >= CACHE_SIZE:
            self.clear()
        self[word] = made = array("I", ids).tobytes()
        return made

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, as rows (length, rank, each, sequence, offset) in the order of length and rank.

    ``histogram`` counts the pieces of each length.  From ``rank`` on, ``each``
    pieces of that length go into ``sequence`` at ``offset``, as many into the
    next one, and so on until the next row.

    As many packs as all tokens need are open from the start.  Lengths go to the
    emptiest packs, which leaves room for all longer ones; those under a quarter
    of a sequence then go where the least room is left over.  If more pieces are
    left than there are packs with that room, these take several each.
    """
    opened = -(-sum(length * count for length, count in histogram.items()) // capacity)
    rooms = [capacity] if opened else []
    packs = defaultdict(list, {capacity: [(0, opened)]})  # by room: first sequence, how many
    rows = []

    def put(room: int, sequence: int, count: int) -> None:
        if room and count:
            if not packs[room]:
                insort(rooms, room)
            packs[room].append((sequence, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            if not rooms or rooms[-1] < length:
                more = -(-left // (capacity // length))
                put(capacity, opened, more)
                opened += more
            at = len(rooms) - 1 if 4 * length >= capacity else bisect_left(rooms, length)
            room = rooms[at]
            sequence, count = packs[room].pop()
            if not packs[room]:
                del rooms[at]
            each = min(room // length, max(1, left // count))
            used = min(count, left // each)
            rows.append((length, rank, each, sequence, capacity - room))
            rank, left = rank + used * each, left - used * each
            put(room - each * length, sequence, used)
            put(room, sequence + used, count - used)
    return rows


def _pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_token: int, id_column: str, text_column: str) -> DataFrame:
    """The token ids of each piece, and its place among the pieces of its length in the same task."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = array("I", [end_token]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = shared.value
        words = _workers.get(made) or _workers.setdefault(made, _WordIds(made))
        task, places = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for i, text in enumerate(batch.column("text")):
                ids = words.encode(text.as_py() or "") + end
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    length = min(capacity, tokens - start)
                    rows.append((i, start, length, tokens, places[length], ids[4 * start : 4 * (start + length)]))
                    places[length] += 1
                held += tokens
                if held >= _BATCH_TOKENS:
                    yield packed(batch, rows, task)
                    rows, held = [], 0
            if rows:
                yield packed(batch, rows, task)

    def packed(batch: pa.RecordBatch, rows: list[tuple], task: int) -> pa.RecordBatch:
        at, *numbers, ids = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(at)), *(pa.array(n, pa.int64()) for n in numbers),
             pa.array([task] * len(rows), pa.int64()), pa.array(ids, pa.binary())],
            ["id", "start", "length", "doc_tokens", "place", "task", "ids"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return source.mapInArrow(encode, f"id {source.schema['id'].dataType.simpleString()}, start long, length long, "
                                     "doc_tokens long, place long, task long, ids binary")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_token: int = 2,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece: its document, ``start``, ``length``, ``doc_tokens``, ``ids``, ``ids_crc32``, ``sequence_id``, ``offset``.

    ``tokenizer_file`` is a file of the tokenizers library for a model that
    drops white space; the caller's process reads it.  A document's tokens are
    those of its whole text and ``end_token``.  ``start`` counts its tokens
    before the piece, ``offset`` those before it in the sequence, and ``ids``
    holds little-endian 32-bit numbers.  No sequence exceeds ``capacity``.

    A null or empty text is its end token alone.  Repeated rows and null ids
    are packed row by row; other columns are not carried.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    check_tokenizer(tokenizer_json)
    pieces = saved(_pieces(docs, tokenizer_json, capacity, end_token, id_column, text_column), "token-pieces")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-lengths")
    firsts = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    # At most ``capacity`` lengths; the plan has a row for each of them and for each kind of pack that was used up.
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(plan_packs(histogram, capacity), np.int64).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks, begun, each, sequence, offset = *(np.asarray(c) for c in (length, rank)), *shared.value.T[1:]
        # Lengths are few and ranks below 2^48, so both fit into one sorted number.
        row = np.searchsorted((shared.value[:, 0] << 48) + begun, (lengths << 48) + ranks, side="right") - 1
        beyond = ranks - begun[row]
        return pa.StructArray.from_arrays(
            [pa.array(sequence[row] + beyond // each[row]), pa.array(offset[row] + beyond % each[row] * lengths)],
            ["sequence_id", "offset"])

    ranked = pieces.withColumn("ids_crc32", F.crc32("ids")).join(firsts, ["length", "task"])
    return ranked.withColumn("at", placed("length", F.col("first") + F.col("place"))).select(
        F.col("id").alias(id_column), "start", "length", "doc_tokens", "ids", "ids_crc32", "at.sequence_id", "at.offset")


def token_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and where each piece starts (``offsets``)."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p.ids)).alias("ids"),
        F.col("pieces.offset").alias("offsets"))
