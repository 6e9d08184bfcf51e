"""The corpus operators over whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, conversations, decontamination, language, lexical_search, quality, repeated_passages, secrets, sharding
from salesmart.llm import near_duplicates as duplicates
from salesmart.llm import personal_data as pii
from salesmart.llm.tables import table


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return sharding.shard_by_size(table(spark, folder, "documents"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return duplicates.near_duplicates(table(spark, folder, "documents"), 85)


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the lower-casing word tokenizer in
    TOKENIZER_DIR and decoded again, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encoded_digests(table(spark, folder, "documents"), path)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(docs.where(~language.in_fold("doc_id", 3, 1)))
    return language.identify(docs.select("doc_id", "text"), profiles).select(
        "doc_id", language.in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain ten-word passages of benchmark items."""
    found = decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2("item_ids", 256).alias("items_sha256"), "contaminated")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, with their positions."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    of = lambda *kinds: F.filter("secrets", lambda x: x["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in secrets.KINDS[:3]),
        F.sha2(joined(of(*secrets.KINDS[:3])), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and decisions of the quality rules for all documents."""
    docs = table(spark, folder, "documents")
    return quality.quality(docs, quality.learn_lines(docs, table(spark, folder, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, with its positions."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda x: x["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in pii.KINDS[:4]),
        F.sha2(joined(of(*pii.KINDS[:4])), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that are no snapshot of a longer one, as training texts."""
    return conversations.collapse_snapshots(table(spark, folder, "conversations"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 20)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one has, as digests."""
    return repeated_passages.remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
