"""Ranked search against a score of every document.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from reelstar.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    found = [(key, terms(text)) for key, text in docs]
    held = [(key, Counter(t), len(t)) for key, t in found if t]
    n_docs, words = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, counts, _ in held for t in counts)
    out = []
    for item, text in items:
        scores = defaultdict(int)
        for i, (_, counts, n) in enumerate(held):
            m = 75 + 25 * n * n_docs // words
            for t in terms(text):
                if tf := counts[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    scores[i] += weight * (10**9 * tf // (1000 * tf + 12 * m))
        order = sorted((-s, held[i][0] is None, held[i][0] or 0) for i, s in scores.items() if s)
        out += [(item, rank, None if null else key, -s) for rank, (s, null, key) in enumerate(order[:top], 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(6)
    words = [f"{rng.choice('abÉ日')}{int(rng.paretovariate(0.8))}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([2, 9, 40])))) for i in range(900)]
    docs += [(i, docs[7][1]) for i in range(900, 1000)]  # many equal scores
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "ONE Two_three"), (None, docs[7][1]), (1003, "one"), (1004, " ".join(words * 5))]
    rng.shuffle(docs)
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(25)]
    return docs, [*items, (25, docs[3][1] or "a1"), (26, None), (27, ""), (28, "three one ONE"), (29, "nowhere"), (30, " ".join(words[:60]))]


@pytest.mark.parametrize(("top", "first", "chars"), [(20, 200, 10**6), (3, 10**6, 700)])
def test_results_match_a_score_of_every_document(spark, tables, monkeypatch, top, first, chars):
    docs, items = tables
    monkeypatch.setattr(search, "FIRST_DOCS", first)
    monkeypatch.setattr(search, "ITEM_CHARS", chars)
    monkeypatch.setattr(search, "_TABLE_SIZE", 100_000)
    left = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, rank string, score long").repartition(3)
    right = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = search.search(left, right, top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == brute_force(docs, items, top)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert search.search(docs.limit(0), items).collect() == []
    assert search.search(docs, items.limit(0)).collect() == []


def test_blocks_that_cannot_win_are_skipped():
    """Only blocks whose summary reaches the score to beat are read."""
    import numpy as np

    rng = np.random.default_rng(1)
    vectors = np.where(rng.random((2000, 6)) < 0.3, rng.integers(1, 100, (2000, 6)), 0).astype(float)
    terms, times = np.arange(6), np.ones(6)
    blocks = search._Blocks(vectors, search._beside([(terms, times)]))
    scores = vectors.sum(axis=1)
    best = np.lexsort((np.arange(2000), -scores))[:5]
    rows, found = blocks.best(terms, times, 5, 0)
    assert sorted(rows) == sorted(best) and sorted(found) == sorted(scores[best])
    assert all((summary >= vectors[docs]).all() for docs, summary in zip(*blocks.blocks(0), strict=True))
    assert len(blocks.blocks(0)[0]) > 1
