"""From raw documents to a training mixture.

Each stage gets all documents that the one before kept: texts of poor quality
go, one text of each group of near copies stays, texts that hold benchmark
passages go, personal data is masked, and the sources are mixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.llm.decontaminate import decontaminate
from reelstar.llm.mixing import mix_sources
from reelstar.llm.ngram_join import near_duplicates
from reelstar.llm.pii import mask_pii
from reelstar.llm.quality import drop_poor, fit_quality
from reelstar.llm.storage import saved

#: Column that numbers the rows of a stage while it decides which ones stay.
ROW = "_stored_row"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return drop_poor(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def _numbered(docs: DataFrame) -> DataFrame:
    """Gives each row its own number, so that rows with equal or missing ids are told apart.

    Stages read stored tables, whose rows get the same numbers each time.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first stored row of each group of near copies; repeated rows are such a group."""
    rows = _numbered(docs)
    copies = near_duplicates(rows, id_column=ROW).where(F.col("component_id") != F.col(ROW))
    return rows.join(copies.select(ROW), ROW, "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops every row in whose text a passage of a benchmark item stands."""
    rows = _numbered(docs)
    hits = decontaminate(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=ROW).where("n_hit > 0")
    return rows.join(hits.select(ROW), ROW, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew."""
    masked = mask_pii(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Orders the documents into blocks, small sources repeated up to four times."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("PII", mask_personal_data),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
