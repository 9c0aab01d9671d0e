"""Personal data, license phrases and source mixtures against plain Python.  All texts, numbers and addresses are made up."""

import random
import re
from collections import Counter

from reelstar.llm import licenses, mixing, packing, pii

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_personal_data_matches_plain_expressions(spark):
    rng = random.Random(12)
    parts = ["a.b@c.de", "x@y", "@", "é@a.b", "u_v%w@a-b.c.d.", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "0001.02.3.255", "99999999999.1.1.1",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "6011 0009 9013 9424 7", "+1 (555) 010-9999", "+49.30.1234567",
             "+1234567890123456", "+12", "+", "0", "7", "card", "call", "🙂", "\n", "\t", "-", "(", ".", "٣٤", "１２", "SSN 123-45-6789", ""]
    texts = {k: "".join(rng.choice(parts) + rng.choice(["", " ", "  ", ", "]) for _ in range(rng.choice([1, 4, 30]))) for k in range(1500)}
    texts |= {2000: None, 2001: "", 2002: "1" * 30_000, 2003: "a." * 20_000 + "@b.c"}
    got = pii.find_pii(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        want = sorted((m.start(), i, kind, m.end()) for i, (kind, pattern) in enumerate(BASE.items())
                      for m in re.finditer(pattern, text) if holds(kind, m[0]))
        found = [(s.start, s.kind, s.end) for s in row.spans if s.kind in BASE]
        assert found == [(start, kind, end) for start, _, kind, end in want], text[:300]


def test_license_phrases_match_a_plain_search(spark):
    rng = random.Random(13)
    parts = ["MIT", "mit", "License", "license", "licensé", "licenses", "Apache", "General", "public", "PUBLIC", "the", "2", "MITlicense", "İ"]
    texts = {k: "".join(rng.choice(parts) + rng.choice([" ", "-", "\n", "_", ", ", "\x00"]) for _ in range(rng.choice([2, 5, 40]))) for k in range(1500)}
    texts |= {2000: None, 2001: "", 2002: "mit license " * 20_000}
    got = licenses.scan_licenses(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)).collect()
    assert len(got) == len(texts)
    for row in got:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items() if tuple(words[i : i + len(phrase)]) == phrase]
        starts = [i for i, _ in places] or [None]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), starts[0], starts[-1], ",".join(sorted({label for _, label in places}))), texts[row.doc_id]
        assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_mixtures_read_each_document_within_the_limit(spark):
    """One source holds most rows; every document is read, none above the limit, small sources more often."""
    sizes = {"big": 700, "mid": 90, "small": 10, None: 3}
    rows = [(i, s, "word " * 20) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    read = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), max_repeats=4)
    times = Counter(r.doc_id for r in read.select("doc_id").collect())
    assert set(times) == {r[0] for r in rows} and max(times.values()) <= 4
    rate = {s: sum(times[i] for i, t, _ in rows if t == s) / n for s, n in sizes.items()}
    assert rate["big"] <= rate["mid"] <= rate["small"] and rate["small"] > 1


def test_packing_plans_do_not_grow_with_the_corpus():
    """The plan is sent to every task, so its size must depend on the lengths, not on how many pieces there are."""
    rng = random.Random(14)
    lengths = Counter(min(4096, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(200_000))
    sizes = [len(packing.plan_packs({n: c * times for n, c in lengths.items()}, 4096)) for times in (1, 100, 1_000_000)]
    assert max(sizes) <= 4 * 4096 and sizes[2] <= 1.2 * sizes[0]
