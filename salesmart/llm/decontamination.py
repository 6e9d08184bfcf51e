"""Documents that contain benchmark passages, by a prefix-filtered set join.

Every benchmark item is cut into windows of ten words.  A window's words are
ordered by how rare they are in the corpus.  A document can hold the window
only if it has the rarest one, so only that prefix is joined.  The word's place
in the window then fixes where the window must lie in the document; if it fits
into its bounds, it is compared word by word.

Everything is made of Spark's own functions.  The benchmark is joined in blocks
of a set number of windows, so what is broadcast has a fixed bound.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import checkpointed, in_one_column, texts_only

WINDOW = 10
#: Benchmark windows, or words, that are sent to every task at once.
BLOCK_ROWS = 50_000
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lowered."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, _GAP), "")


def _blocks(rows: DataFrame, order: list[str]) -> list[DataFrame]:
    """The rows in parts of BLOCK_ROWS at most, by a hash of their contents,
    with a second look at any part that came out too large."""
    count = rows.count()
    parts = 1
    while True:
        part = F.pmod(F.xxhash64(*order), F.lit(parts))
        if count <= BLOCK_ROWS or rows.groupBy(part.alias("p")).count().agg(F.max("count")).first()[0] <= BLOCK_ROWS:
            return [rows.where(part == k) for k in range(parts)]
        parts = max(parts * 2, count // BLOCK_ROWS + 1)


def benchmark_windows(benchmark: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct windows of all items: item_id, window, rarest word and its place."""
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text").cast("string")).alias("words"))
        .where("size(words) > 0")
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))))
        .select("item_id", F.slice("words", F.col("start"), F.lit(WINDOW)).alias("window"))
        .distinct()
    )
    items = checkpointed(items)
    vocabulary = checkpointed(items.select(F.explode("window").alias("word")).distinct())
    in_docs = docs.select(F.explode(words(F.col("text"))).alias("word"))
    counted = [in_docs.join(F.broadcast(v), "word").groupBy("word").count() for v in _blocks(vocabulary, ["word"])]
    counts = reduce(DataFrame.union, counted)
    placed = items.select("item_id", "window", F.posexplode("window").alias("place", "word")).join(counts, "word", "left")
    # a word that no document has makes the window impossible, and is the rarest
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("r")
    return checkpointed(
        placed.groupBy("item_id", "window").agg(rarest).where("r.count > 0").select("item_id", "window", "r.word", "r.place")
    )


def occurrences(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where windows of the benchmark stand: doc_id, text_id (a hash of the
    text), item_id, start and end (in words, exclusive)."""
    docs = texts_only(docs).withColumn("text_id", F.xxhash64("text"))
    same = ["doc_id", "text_id"]
    windows = benchmark_windows(benchmark, docs)
    tokens = docs.select(*same, words(F.col("text")).alias("words")).select(*same, "words", F.posexplode("words").alias("at", "word"))
    found = []
    for block in _blocks(windows, ["item_id", "window"]):
        block = F.broadcast(block)
        start = F.col("at") - F.col("place")
        fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
        here = F.slice("words", F.greatest(start + 1, F.lit(1)), F.size("window")) == F.col("window")
        found.append(
            tokens.join(block, (tokens.word == block.word) & fits & here).select(
                *same, "item_id", start.alias("start"), (start + F.size("window")).alias("end")
            )
        )
    return checkpointed(reduce(DataFrame.union, found).distinct())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find all occurrences of benchmark windows in whole texts.

    Returns one row per document: doc_id, n_words, n_hit (words inside any
    occurrence), n_items, item_ids (those with an occurrence, sorted as
    strings and comma-joined) and contaminated.  An item of fewer than ten
    words is one window; null and empty texts have no words and are never
    contaminated.  Repeated rows come back with the same values.
    """
    hits = occurrences(docs, benchmark)
    docs = texts_only(docs).withColumn("text_id", F.xxhash64("text"))
    same = ["doc_id", "text_id"]
    before = Window.partitionBy(*same).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.groupBy(*same, "start").agg(F.max("end").alias("end"))
        .withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy(*same).agg(F.sum(F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))).alias("n_hit"))
    )
    items = hits.groupBy(*same).agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    counted = covered.join(items, (covered.doc_id.eqNullSafe(items.doc_id)) & (covered.text_id == items.text_id)).select(
        covered.doc_id.alias("hit_id"), covered.text_id.alias("hit_text"), "n_hit", "items"
    )
    return docs.select(*same, F.size(words(F.col("text"))).cast("long").alias("n_words")).join(
        counted, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_id") == F.col("hit_text")), "left"
    ).select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce(F.array_join("items", ","), F.lit("")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns.
    Null and empty texts have none and stay."""
    hit = occurrences(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).distinct()
    here = F.col("document.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.col("document.text").cast("string")) == F.col("_text"))
    return in_one_column(docs).join(hit, here, "left_anti").select("document.*")
