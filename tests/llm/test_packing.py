"""Packed sequences against the tokenizer library.  All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelstar.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def filled(histogram, capacity):
    """Tokens of each sequence of a plan; fails if two pieces overlap."""
    rows = packing.plan_packs(histogram, capacity)
    found = defaultdict(list)
    for i, (length, rank, each, sequence, offset) in enumerate(rows):
        end = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == length else histogram[length]
        for k in range(end - rank):
            found[sequence + k // each].append((offset + k % each * length, length))
    for pieces in found.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
    assert Counter(n for p in found.values() for _, n in p) == Counter(histogram)
    return [sum(n for _, n in p) for p in found.values()]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 300), max_size=20))
def test_plans_place_every_piece_once(histogram):
    assert all(n <= 64 for n in filled(histogram, 64))


def test_plans_leave_little_room():
    rng = random.Random(2)
    lengths = Counter(min(4096, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(20_000))
    total = sum(n * c for n, c in lengths.items())
    assert len(filled(lengths, 4096)) <= total / 4096 * 1.001 + 1


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["Hello,", "it's", "we'll've", "don’t", "12345", "naïve", "ÉTÉ", "İstanbul", "éa", "̈x", "日本語", "🙂🙂", "a\tb", "\r\n",
             "x\x1cy", "x y", "\x85", "<|endoftext|>", "A<|endoftext|>'s", "<|EndOfText|>", "ΣΑΣ", "ß", "ſt", "''s", "...", "c" * 200, "\x00"]
    out = [None, "", " ", "\n", "one", "one", "a  b ", " ́ x", " ".join(words), "\n".join(words)]
    out += [" ".join(rng.choices(words, k=rng.choice([3, 30, 300, 2500]))) for _ in range(60)]
    return dict(enumerate([*out, " " * 100_000 + "end", "w" * 30_000]))


def test_sequences_hold_the_librarys_tokens(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, start string, ids long").repartition(4)
    packed = packing.pack_documents(docs, FILE, capacity=512)
    pieces = [r.asDict() for r in packed.collect()]
    library = Tokenizer.from_file(FILE)
    for key, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((p for p in pieces if p["doc_id"] == key), key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids
        assert [p["start"] for p in own] == list(range(0, len(ids), 512)) and {p["doc_tokens"] for p in own} == {len(ids)}
    sequences = {r.sequence_id: r for r in packing.token_sequences(packed).collect()}
    for p in pieces:
        at = 4 * p["offset"]
        assert sequences[p["sequence_id"]].ids[at : at + 4 * p["length"]] == p["ids"] and p["length"] == len(p["ids"]) // 4
        assert zlib.crc32(p["ids"]) == p["ids_crc32"]
    assert sum(len(s.ids) for s in sequences.values()) == sum(len(p["ids"]) for p in pieces)
    assert all(len(s.ids) <= 4 * 512 for s in sequences.values())


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b")] * 3 + [(1, None)], "doc_id long, text string")
    found = packing.pack_documents(docs, FILE, capacity=5).drop("ids").collect()
    assert Counter((r.doc_id, r.length) for r in found) == {(None, 3): 3, (1, 1): 1}
    assert len({(r.sequence_id, r.offset) for r in found}) == 4
    assert packing.pack_documents(docs.limit(0), FILE).collect() == []


def test_a_tokenizer_that_keeps_spaces_is_refused(spark):
    with pytest.raises(ValueError, match="white space|space"):
        packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE.replace("word_bpe_49k", "byte_bpe_50k"))
