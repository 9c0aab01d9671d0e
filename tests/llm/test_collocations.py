"""Mined phrases against a count of every phrase.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reelstar.llm import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, top, least, longest=5, absorbed=100):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        n, chosen, held = totals[lang], [], defaultdict(int)
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i : i + size]] = max(held[p[i : i + size]], a)
        for p, a in candidates.items():
            if 100 * held[p] < absorbed * a:
                score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                chosen.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, phrase.decode(), -a, left, right, n, -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(chosen)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def spoken():
    rng = random.Random(3)
    common = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    fixed = ["New York City", "a\tb c d e f", "été à la mer", "x x x x x x", "q\x1cr s", "Straße ÄÖ"]
    rows = [(None, None), ("en", ""), ("en", " \t.,\n"), ("de", "one"), ("qq", "hapax legomenon")]
    for i in range(260):
        words = rng.sample(common, 12)
        for _ in range(3):
            words.insert(rng.randrange(12), rng.choice(fixed))
        marks = [rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in words]
        rows.append((("en", "en", "de", None)[i % 4], "".join(w + m for w, m in zip(words, marks, strict=True))))
    return rows + [rows[9]] * 5 + [("en", "w1 " * 3000 + "! " + "long " * 800)]


@pytest.mark.parametrize(("top", "turn", "part"), [(2000, 10**9, 10**9), (8, 300, 500)])
def test_phrases_match_a_full_count(spark, spoken, monkeypatch, top, turn, part):
    monkeypatch.setattr(collocations, "FIRST_TURN", turn)
    monkeypatch.setattr(collocations, "SHARED_OCCURRENCES", part)
    docs = spark.createDataFrame([(*row, "x", 1) for row in spoken], "lang string, text string, phrase string, n long").repartition(3)
    found = collocations.mine_collocations(docs, top=top, least=4)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == brute_force(spoken, top, 4)


def test_a_share_of_a_longer_phrase_absorbs_a_phrase(spark, spoken, monkeypatch):
    monkeypatch.setattr(collocations, "_CHUNK", 64)
    docs = spark.createDataFrame(spoken, "lang string, text string")
    found = collocations.mine_collocations(docs, least=5, longest=3, absorbed=60)
    assert sorted(map(tuple, found.collect())) == brute_force(spoken, 2000, 5, 3, 60)


def test_tables_without_frequent_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_collocations(docs).collect() == []
    assert collocations.mine_collocations(spark.createDataFrame([("en", "a b")], docs.schema)).collect() == []


def test_closed_words_are_not_counted(spark, monkeypatch):
    """Common words stay closed once the list is full of better phrases."""
    rows = [("en", "ab cd. ef gh. " + "the of and " * 400)] * 4
    opened = []
    grown = collocations._grown
    monkeypatch.setattr(collocations, "FIRST_TURN", 10)
    monkeypatch.setattr(collocations, "_grown", lambda t, o, *a: opened.extend(r.word for r in o.collect()) or grown(t, o, *a))
    found = collocations.mine_collocations(spark.createDataFrame(rows, "lang string, text string"), top=2, least=4)
    assert [r.phrase for r in found.orderBy("rank").collect()] == ["ab cd", "ef gh"]
    assert sorted(opened) == ["ab", "cd", "ef", "gh"]
