"""Every text operator against a brute-force version, an exact round trip or held-out labels.

All texts are made up for the tests, personal data and control strings included.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstar.llm import (
    chat, components, decontaminate, licenses, mixing, ngram_join, passages, pii, quality, token_counts, vectors,
)

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, n_words string, spans string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(rng, n, words=300):
    return " ".join(f"{rng.choice('abcÉdefg')}{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, short, empty, null and very long texts."""
    rng = random.Random(5)
    base, passage = prose(rng, 120), prose(rng, 50)
    out = [None, "", " \n\t ", "one", "one", "ONE two", "a b c d e", base, base, base.upper(), prose(rng, 30_000)]
    for edits in (1, 1, 2, 3, 4, 6, 9):
        words = base.split()
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        out.append("  ".join(words))
    out += [f"{prose(rng, n)} {passage}\n{prose(rng, n)}" for n in (0, 5, 40, 41, 200)]
    out.append(f"{passage} {passage}")
    return dict(enumerate(out))


def frame(spark, texts):
    """The texts with further columns whose names clash with those of results."""
    return spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()], DOCS).repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_license_places_labels_and_expressions(spark, texts):
    found = {
        0: "The MIT  license, and apache-License. General public\nLICENSE; permit license, MIT licenses.", 1: None, 2: "",
        3: "# SPDX-License-Identifier: Apache-2.0 OR (GPL-2.0-only WITH Classpath-exception-2.0)",
        4: "SPDX-License-Identifier: MIT AND GPL-3.0-only", 5: "SPDX-License-Identifier: (MIT AND", 6: "mit license mit license"}
    got = by_id(licenses.scan_licenses(frame(spark, found)))
    assert [got[0][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [13, 3, 1, 6, "apache,gpl,mit"]
    assert got[1]["n_words"] == got[2]["n_base"] == 0 and got[1]["first_word"] is None and got[1]["labels"] == ""
    assert got[3]["permitted"] and not got[4]["permitted"] and got[5]["expressions"] == []
    assert got[3]["expressions"] == ["apache-2.0 gpl-2.0-only classpath-exception-2.0 with or"]
    assert [got[6][c] for c in ("n_base", "first_word", "last_word")] == [2, 0, 2]
    assert licenses.scan_licenses(frame(spark, {})).count() == 0
    assert licenses.to_postfix("mit or apache-2.0 and isc") == ["mit", "apache-2.0", "isc", "and", "or"]


def test_benchmark_hits_match_every_window(spark, texts):
    items = {1: " ".join((texts[20] or "").split()[60:95]), 2: "A5 b7", 3: None, 4: "", 5: "one", 6: "a b c d e", 7: texts[7], 8: texts[7]}
    bench = spark.createDataFrame([*items.items()], "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items.items():
        words = ALNUM.findall(lower(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(str(item))
    got = by_id(decontaminate.decontaminate(frame(spark, texts), bench))
    assert len(got) == len(texts)
    for key, text in texts.items():
        words, hit, found = ALNUM.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if known := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= known
        assert (got[key]["n_words"], got[key]["n_hit"], got[key]["items"]) == (len(words), len(hit), sorted(found)), key
    nothing = by_id(decontaminate.decontaminate(frame(spark, texts), bench.where("text = ''")))
    assert {r["n_hit"] for r in nothing.values()} == {0}


def jaccard_groups(texts):
    sets = {}
    for key, text in texts.items():
        words = SPACED.findall(lower(text))
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch):
    want = jaccard_groups(texts)
    for fragment in (ngram_join.FRAGMENT_GRAMS, 5_000):
        monkeypatch.setattr(ngram_join, "FRAGMENT_GRAMS", fragment)
        got = by_id(ngram_join.near_duplicates(frame(spark, texts)))
        assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == want
    assert ngram_join.near_duplicates(frame(spark, {})).count() == 0


def test_chains_of_near_copies_without_a_centre(spark):
    """Each text is close to the next only, so no single pivot reaches them all."""
    words = prose(random.Random(2), 400, 10**6).split()
    chained = {i: " ".join(words[8 * i : 8 * i + 150]) for i in range(12)}
    got = by_id(ngram_join.near_duplicates(frame(spark, chained)))
    want = jaccard_groups(chained)
    assert {k: r["component_id"] for k, r in got.items()} == {k: c for k, (_, c) in want.items()}
    assert {c for _, c in want.values()} == {0}


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["id"]: r["component"] for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_personal_data_spans_and_masks(spark):
    found = {
        0: "É mail a.b@c.de_x@y.org, ip 10.0.0.255 or 10.0.0.256.7", 1: None, 2: "", 3: "card 4111 1111-1111 1111 and 4111111111111112",
        4: "call +1 (415) 555-2671.", 5: "IBAN DE89 3704 0044 0532 0130 00 now", 6: "1" * 50_000 + "@" + "a" * 50_000, 7: "id 123-45-6789, ssn 123-45-6789"}
    spans = {k: [(s.kind, s.start, s.end) for s in r["spans"]] for k, r in by_id(pii.find_pii(frame(spark, found))).items()}
    assert spans[0] == [("email", 7, 15), ("email", 15, 23), ("ip", 28, 38)]
    assert spans[1] == spans[2] == spans[6] == []
    assert spans[3] == [("card", 5, 24)] and spans[4] == [("phone", 5, 22)]
    assert spans[5] == [("iban", 5, 32)] and spans[7] == [("ssn", 20, 31)]
    masked = pii.mask_pii(frame(spark, found))
    assert masked.columns == ["doc_id", "text", "n_words", "spans"]
    kept = by_id(masked)
    assert kept[4]["text"] == "call [PHONE]." and kept[1]["text"] is None and kept[6]["text"] == found[6]
    assert kept[0]["text"] == "É mail [EMAIL][EMAIL], ip [IP] or 10.0.0.256.7"


def test_account_numbers_end_where_their_country_says(spark):
    """Published sample numbers, followed or preceded by what could belong to them."""
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"
    found = {
        0: f"{german} BIC: COBADEFF", 1: f"{german} EUR 50", 2: f"{german} 2024-05-01", 3: f"{german} {british} {norwegian} 7",
        4: f"BA12 {german}", 5: "DE89 3704 0044 0532 0130 01 BIC", 6: f"{german}0"}
    masked = {k: r["text"] for k, r in by_id(pii.mask_pii(frame(spark, found))).items()}
    assert masked == {
        0: "[IBAN] BIC: COBADEFF", 1: "[IBAN] EUR 50", 2: "[IBAN] 2024-05-01", 3: "[IBAN] [IBAN] [IBAN] 7",
        4: "BA12 [IBAN]", 5: found[5], 6: found[6]}


def test_context_words_hold_for_a_list(spark):
    """Made-up numbers that count as personal data only after a heading."""
    numbers = [f"{n}-45-6789" for n in range(123, 133)]
    found = {
        0: "SSN 123-45-6789, 234-56-7890", 1: f"SSNs: {', '.join(numbers[:-1])} and {numbers[-1]}", 2: ", ".join(numbers),
        3: "ssn of A 123-45-6789, of B 234-56-7890", 4: f"ssn 123-45-6789 {'part ' * 9}234-56-7890"}
    masked = {k: r["text"] for k, r in by_id(pii.mask_pii(frame(spark, found))).items()}
    assert masked == {
        0: "SSN [SSN], [SSN]", 1: f"SSNs: {'[SSN], ' * 8}[SSN] and [SSN]", 2: found[2],
        3: "ssn of A [SSN], of B [SSN]", 4: f"ssn [SSN] {'part ' * 9}234-56-7890"}


def test_repeated_passages_match_all_windows(spark, texts, monkeypatch):
    count = Counter()
    split = {k: SPACED.findall(t or "") for k, t in texts.items()}
    for words in split.values():
        count.update(tuple(words[i : i + 35]) for i in range(len(words) - 34))
    for block in (passages.BLOCK_WINDOWS, 3_000):
        monkeypatch.setattr(passages, "BLOCK_WINDOWS", block)
        got = by_id(passages.remove_repeats(frame(spark, texts)))
        for key, words in split.items():
            gone = set()
            for i in range(len(words) - 34):
                if count[tuple(words[i : i + 35])] > 1:
                    gone.update(range(i, i + 35))
            kept = " ".join(w for i, w in enumerate(words) if i not in gone)
            assert (got[key]["n_words"], got[key]["n_removed"], got[key]["kept"]) == (len(words), len(gone), kept), key


def test_passages_are_told_apart_by_the_whole_hash():
    """Windows of two tasks under one anchor whose hashes differ in their upper half only."""
    def blocks(*upper):
        dealt = [passages._dealt([(k, np.array([(u << 32) + 5], np.uint64), np.array([9], np.uint64))], 0, np.empty(0, np.uint64)) for k, u in enumerate(upper)]
        return pa.Table.from_batches(dealt)

    assert passages._factors(blocks(1, 2)).num_rows == 0
    assert passages._factors(blocks(1, 2, 1))["text_key"].to_pylist() == [0, 2]


def test_a_common_phrase_does_not_fill_one_block(spark, monkeypatch):
    """Different windows around one phrase are spread over the blocks, and equal ones still meet."""
    monkeypatch.setattr(passages, "BLOCK_WINDOWS", 4_000)
    rng = random.Random(8)
    phrase, around = prose(rng, 7), [(prose(rng, 28, 10**6), prose(rng, 28, 10**6)) for _ in range(1_500)]
    same = f"{around[0][0]} {phrase} {around[0][1]}"
    phrased = {k: f"{a} {phrase} {b}" for k, (a, b) in enumerate(around)} | {1_500: f"other {same}"}
    source = frame(spark, phrased).select("text", F.xxhash64("text").alias("key"))
    # All windows hold the phrase; make it the anchor of each.
    hashes = passages.window_hashes
    anchor = hashes(phrase.encode().split(), 7)[0]
    monkeypatch.setattr(
        passages, "window_hashes", lambda words, n: np.where((h := hashes(words, n)) == anchor, np.uint64(0), h) if n == 7 else hashes(words, n))
    sizes = passages._reference_blocks(source, 35).groupBy("block").agg((F.sum(F.octet_length("hashes")) / 8).alias("windows")).collect()
    assert max(r.windows for r in sizes) < 8_000 < sum(r.windows for r in sizes)
    removed = {k: r["n_removed"] for k, r in by_id(passages.remove_repeats(frame(spark, phrased))).items() if r["n_removed"]}
    assert removed == {0: 63, 1_500: 63}


def test_chats_can_be_read_back(spark):
    odd = ["", None, "<|im_end|>", "<\\|im_start|>", "a\n<|im_start|>user\nb<\\\\|", "<|br|>", "É👍"]
    turns = [(1, 0, "user", "q"), (1, 1, "assistant", "a"), (2, 0, "assistant", "x"), (3, None, None, "y"), (None, 0, "user", "z")]
    turns += [(4, i, "assistant" if i % 2 else "us\ner<|", t) for i, t in enumerate(odd)]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, valid string")
    got = by_id(chat.format_chats(df).withColumn("read", chat.parse_chat(F.col("formatted")))
                .withColumn("learned", chat.learned_text(F.col("segments"))), "conv_id")
    assert set(got) == {1, 2, 3, 4, None}
    for key, row in got.items():
        own = [(r or "", t or "") for c, _, r, t in turns if c == key]
        assert [tuple(t) for t in row["read"]] == own
        assert row["learned"] == "".join(t for r, t in own if r == "assistant")
    assert [got[k]["valid"] for k in (1, 2, 3, 4)] == [True, False, False, False]


def test_token_counts_match_the_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(1)
    marks = [" ", "  ", "\n", "\t", "word", "'s", "12", "²", "É", "中", "　", "\x1c", "\x85", "!?", "👍", "<|endoftext|>"]
    odd = texts | {100 + i: "".join(rng.choices(marks, k=rng.randrange(12))) for i in range(500)}
    got = by_id(token_counts.count_tokens(frame(spark, odd), path))
    for key, text in odd.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[key]["n_bytes"], got[key]["n_tokens"], got[key]["over_limit"]) == (len((text or "").encode()), n, n > 1024), repr(text)


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = quality.fit_quality(docs, labels.where(~held_out))
    judged = quality.score_quality(docs, weights).join(labels.where(held_out), "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in judged]) > 0.97
    odd = frame(spark, {0: None, 1: "", 2: "word"})
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, weights).collect())
    untaught = quality.fit_quality(odd, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(odd, untaught).collect()} == {0.5}


def test_mixture_reads_all_and_repeats_within_the_limit(spark):
    rows = [(i, "big" if i % 10 else "small" if i % 20 else None, "w " * (1 + i % 7), i) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_pass int")
    mixed = mixing.mix_sources(docs, max_repeats=3.0, block_tokens=2_000).collect()
    times = Counter(r.doc_id for r in mixed)
    assert set(times) == set(range(4_000)) and max(times.values()) == 3
    assert {times[i] for i in range(4_000) if i % 10} == {1}
    blocks = defaultdict(Counter)
    for r in mixed:
        blocks[r.mix_block][r.source] += len(r.text.split())
    shares = [b["big"] / b.total() for b in blocks.values()]
    assert len(blocks) > 5 and max(shares) - min(shares) < 0.15
    half = mixing.mix_sources(docs, max_repeats=None, budget_tokens=8_000).collect()
    assert abs(sum(len(r.text.split()) for r in half) - 8_000) < 400
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixture_reads_a_document_at_the_very_end_of_its_source(spark):
    """The hash of this id puts it into the last billionth."""
    docs = spark.createDataFrame([(319205384, "only", "a b c")], "doc_id long, source string, text string")
    assert [(r.mix_pass, r.mix_block) for r in mixing.mix_sources(docs).collect()] == [(0, 0)]


def test_exponent_meets_the_target_entropy(spark):
    totals = spark.createDataFrame([(10**k,) for k in range(1, 6)], "tokens long")
    a = mixing.find_exponent(totals, target_entropy=0.8)
    w = np.array([10.0**k for k in range(1, 6)]) ** a
    p = w / w.sum()
    assert abs(-(p * np.log(p)).sum() / np.log(5) - 0.8) < 1e-3


def test_vector_links_against_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 16))
    made = [c + rng.normal(size=16) * 0.08 for c in centres for _ in range(3)] + [centres[0] + rng.normal(size=16) * 0.05 for _ in range(90)]
    rows = [(i, [float(x) for x in v], i) for i, v in enumerate(np.array(made, np.float32))]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, [None] * 16, 0), (905, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links long")
    good = {i: np.array(v, float) for i, v, _ in rows if i < 901}
    unit = np.array([v / np.linalg.norm(v) for v in good.values()])
    links = dict(zip(good, (unit @ unit.T >= 0.95).sum(axis=1) - 1, strict=True))
    for block in (vectors.BLOCK, 20):
        monkeypatch.setattr(vectors, "BLOCK", block)
        got = by_id(vectors.near_vectors(df), "vec_id")
        assert all(got[i]["n_links"] <= n for i, n in links.items())
        assert sum(got[i]["n_links"] for i in links) >= 0.9 * sum(links.values())
        assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(901, 906))
        assert got[900]["component_id"] == got[0]["component_id"] == 0
    assert vectors.near_vectors(df.where("vec_id > 900")).count() == 5


def test_vector_groups_against_all_pairs_with_more_references(spark, monkeypatch):
    """Groups of clear copies are those of all pairs, also when the table asks for more reference points."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(300, 24))
    made = np.array([c + rng.normal(size=24) * 0.02 for c in centres for _ in range(1 + rng.integers(4))], np.float32)
    made = made[rng.permutation(len(made))]
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    least = np.arange(len(made))
    while (now := np.where(linked, least, len(made)).min(axis=1)).tolist() != least.tolist():
        least = now
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<float>")
    for growth in (vectors.GROWTH, 25):
        monkeypatch.setattr(vectors, "GROWTH", growth)
        got = by_id(vectors.near_vectors(df), "vec_id")
        same = np.mean([got[i]["component_id"] == least[i] for i in range(len(made))])
        assert same >= 0.95 and all(got[i]["component_id"] >= least[i] for i in range(len(made)))


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, float(i), 0.0]) for i in range(5)] + [(10, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [2.0, 4.1]), (13, [-2.0, 1.0]), (14, [1.0])]
    got = by_id(vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), "vec_id")
    assert {i: (got[i]["n_links"], got[i]["component_id"]) for i in range(10, 15)} == {
        10: (2, 10), 11: (2, 10), 12: (2, 10), 13: (0, 13), 14: (0, 14)}
    assert [got[i]["n_links"] for i in range(5)] == [0, 0, 2, 2, 2]
