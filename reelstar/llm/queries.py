"""The operators applied to whole tables, each with its result in a fixed set of columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm import (
    chat, collocations, decontaminate, licenses, mixing, ngram_join, packing, passages, pii, quality, search, token_counts,
    vectors,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that each document names, and where."""
    return licenses.scan_licenses(_table(spark, sf_dir, "documents"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order in which a training run reads the documents, small sources repeated up to four times."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark items."""
    found = decontaminate.decontaminate(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and every span."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = ("email", "ip", "card", "phone")
    return pii.find_pii(_table(spark, sf_dir, "documents")).select(
        "doc_id", *map(count, base),
        _sha256(listed(F.filter("spans", lambda s: s.kind.isin(*base)))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for each document, learned without the fifth that is held out."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = quality.fit_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, with digests of what is read back from the output."""
    chats = chat.format_chats(turns).withColumn("read", chat.parse_chat(F.col("formatted")))
    learned = chat.learned_text(F.col("segments"))
    return chats.withColumn("learned", learned).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        _sha256(F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), _sha256(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies, at 80 percent of common five-word n-grams."""
    return ngram_join.near_duplicates(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere too."""
    return passages.remove_repeats(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def vector_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many near copies each embedding has, and which one of a group is kept."""
    return vectors.near_vectors(_table(spark, sf_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer).drop("ids")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that answer each benchmark item best."""
    return search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
