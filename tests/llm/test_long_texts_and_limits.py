"""Texts with very many matches, very long runs, license tags in prose and reading limits.  All texts are made up for the tests."""

import os
import time
from collections import Counter

import pytest
from tokenizers import Tokenizer

from reelstar.llm import licenses, mixing, pii, token_counts

DOCS = "doc_id long, text string"


def test_personal_data_of_a_text_with_many_addresses(spark):
    """Ten times the addresses take about ten times as long."""
    took = {}
    for n in (300, 10_000, 100_000):
        text = " ".join(f"a{i}@mail.example" for i in range(n))
        docs = spark.createDataFrame([(1, text)], DOCS)
        start = time.monotonic()
        spans, masked = pii.find_pii(docs).first().spans, pii.mask_pii(docs).first().text
        took[n] = time.monotonic() - start
        assert [text[s.start : s.end] for s in spans] == text.split(" ")
        assert masked == " ".join(["[EMAIL]"] * n)
    assert took[100_000] < 30 * max(1, took[10_000])


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", " " * 300_000 + "\t" * 300_000, "x" * 50_000])
def test_tokens_of_very_long_runs(spark, text):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_counts.count_tokens(spark.createDataFrame([(1, text)], DOCS), file).first()
    assert found.n_tokens == len(Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids)


def test_license_tags_in_prose(spark):
    texts = ["(SPDX-License-Identifier: MIT)", "SPDX-License-Identifier: MIT.", "SPDX-License-Identifier: Apache-2.0 and more text",
             "SPDX-License-Identifier: MIT\nlicensed under the GNU General Public License", "SPDX-License-Identifier: MIT or Zlib, see above",
             "SPDX-License-Identifier: (MIT and some words"]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame([*enumerate(texts)], DOCS)).collect()}
    assert [found[i].labels for i in range(6)] == ["mit", "mit", "apache-2.0", "gpl,mit", "mit,zlib", ""]
    assert [found[i].permitted for i in range(6)] == [True, True, True, False, True, None]


def test_no_budget_reads_a_document_too_often(spark):
    rows = [(i, "big" if i % 50 else "small", "w " * 5) for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for budget in (3_000, 15_000, 39_000):
        times = Counter(r.doc_id for r in mixing.mix_sources(docs, max_repeats=4.0, budget_tokens=budget).collect())
        assert max(times.values()) <= 4 and abs(5 * times.total() - budget) < 300
    with pytest.raises(ValueError, match="budget"):
        mixing.mix_sources(docs, max_repeats=4.0, budget_tokens=100_000)


def test_the_limit_holds_for_every_ratio_of_sources(spark):
    totals = spark.createDataFrame([(7,), (7 * 977,)], "tokens long")
    for limit in (1.5, 2.0, 3.0, 4.0, 7.0):
        assert 977 ** (1 - mixing.find_exponent(totals, max_repeats=limit)) <= limit
