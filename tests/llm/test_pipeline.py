"""Every stage of the corpus pipeline and the whole run, on texts made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables with repeated rows, null ids, near copies, benchmark passages and personal data."""
    rng = random.Random(8)
    def prose(n):
        return " ".join(f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(30)}" for _ in range(n))

    base, passage = prose(100), prose(14)
    near = " ".join([*base.split()[:-1], "changed"])
    texts = [prose(60) for _ in range(40)] + ["@@ ## %% ^^ " * 20] * 2
    rows = [(i, t, "en", "web" if i % 4 else "books", len(t)) for i, t in enumerate(texts)]
    rows += [(50, base, "en", "web", 0), (50, base, "en", "web", 0), (None, near, "en", "web", 0), (51, near, None, None, None)]
    rows += [(None, f"{prose(20)} {passage} {prose(20)}", "en", "web", 0), (52, f"{passage} {prose(30)}", "en", "web", 0)]
    rows += [(None, prose(40), "en", "web", 0), (None, f"{prose(30)} mail me: someone@mail.example", "en", "web", 0), (53, None, "en", "web", 0), (54, "", "en", "web", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(42)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, base, near, passage


def test_stages_decide_row_by_row(spark, corpus):
    folder, base, near, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = pipeline.keep_one_of_near_copies(spark, docs, folder)
    assert left.columns == docs.columns
    texts = Counter(r.text for r in left.collect())
    assert texts[base] + texts[near] == 1 and texts[None] == texts[""] == 1
    assert texts.total() == docs.count() - 4  # three copies of the base text and one of the two equal lines of symbols

    clean = pipeline.drop_benchmark_texts(spark, docs, folder).collect()
    assert len(clean) == docs.count() - 2 and not any(passage in (r.text or "") for r in clean)

    masked = {r.text for r in pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert any(t and t.endswith("mail me: [EMAIL]") for t in masked) and not any("@mail" in (t or "") for t in masked)

    good = pipeline.keep_good_texts(spark, docs, folder)
    kept = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns and set(range(40)) <= kept and not kept & {40, 41}
    assert {r.text for r in pipeline.mix(spark, docs, folder).collect()} == {r.text for r in docs.collect()}


def test_whole_run_and_empty_table(spark, corpus, tmp_path):
    folder, base, near, passage = corpus
    texts = {r.text for r in pipeline.run(spark, folder).collect()}
    assert len(texts & {base, near}) == 1 and not any(passage in (t or "") for t in texts) and len(texts) > 40
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert pipeline.run(spark, str(tmp_path)).collect() == []
