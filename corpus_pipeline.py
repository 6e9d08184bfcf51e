"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, folder) and returns the documents that go on,
with the columns they came with; the last one returns their tokens.  ``run``
saves every stage's result as Parquet and hands it to the next.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, decontamination, language, near_duplicates, secrets
from salesmart.llm.tables import in_one_column, table
from salesmart.session import checkpoint_dir

#: Score below which a text fits none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.25


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that fit no learned language."""
    profiles = language.learn_profiles(docs)
    found = language.identify(in_one_column(docs).withColumn("text", F.col("document.text")), profiles)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.deduplicate(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontamination.decontaminate(docs, table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials and keys in the texts."""
    masked = secrets.redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts with the tokenizer in TOKENIZER_DIR and decode them again."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("distinct_documents", distinct_documents),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    base = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
