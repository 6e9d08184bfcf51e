"""Market-basket mining with Spark's parallel FP-Growth.

A basket is the set of distinct product codes of one invoice.  Item sets of
every size are mined with FP-Growth, which builds conditional pattern trees
per group of items, spread over the cluster.  Pair statistics need only
pairs, so they are counted directly (A-priori's second level) instead of
mining the whole lattice, which explodes when large baskets repeat.

Support thresholds are turned into exact minimum counts with decimal
arithmetic; FP-Growth is then asked for a fraction half a basket below that
count, so its own ``ceil(minSupport * n)`` lands exactly on it.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ranking import global_row_number


def baskets(silver: DataFrame, category: str = "Product") -> DataFrame:
    """One row per invoice with product lines: its sorted distinct codes."""
    rows = silver.where(F.col("ProductCategory") == F.lit(category))
    return rows.groupBy("InvoiceNo").agg(F.array_sort(F.collect_set("StockCode")).alias("items"))


def min_count(share: float, n: int, floor: int = 1) -> int:
    """The least whole count that is at least ``share * n`` (and ``floor``)."""
    return max(floor, math.ceil(Decimal(str(share)) * n))


def _fit(basket_df: DataFrame, n: int, count: int, min_confidence: float = 0.0):
    support = (count - 0.5) / n
    fp = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence)
    return fp.fit(basket_df)


def frequent_item_sets(basket_df: DataFrame, min_support: float) -> tuple[DataFrame, int, object]:
    """Sets of items held by at least ``min_support`` of the baskets, with
    their basket count; also returns the basket count and the model."""
    basket_df = basket_df.checkpoint(eager=True)
    n = basket_df.count()
    spark = basket_df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "items array<string>, freq bigint"), 0, None
    model = _fit(basket_df, n, min_count(min_support, n))
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))
    return sets, n, model


def frequent_product_sets(silver: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every product set in at least ``min_support`` of the invoices."""
    sets, n, _ = frequent_item_sets(baskets(silver), min_support)
    return sets.select(
        "items",
        F.size("items").alias("size"),
        "freq",
        (F.col("freq") / F.lit(max(n, 1))).alias("support"),
    )


def association_rules(silver: DataFrame, min_support: float = 0.005, min_confidence: float = 0.2) -> DataFrame:
    """Rules 'antecedent set -> one consequent' over the frequent sets, with
    confidence freq(S)/freq(antecedent), lift confidence/(freq(c)/n) and
    support freq(S)/n."""
    b = baskets(silver).checkpoint(eager=True)
    n = b.count()
    if n == 0:
        return b.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent string, confidence double, lift double, support double"
        )
    model = _fit(b, n, min_count(min_support, n), min_confidence)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
        "support",
    )


BLOCK_ITEMS = 512


def basket_items(silver: DataFrame, category: str = "Product") -> DataFrame:
    """Distinct (InvoiceNo, StockCode) of product lines, NULL codes included."""
    return silver.where(F.col("ProductCategory") == F.lit(category)).select("InvoiceNo", "StockCode").distinct()


def co_occurrence_counts(items: DataFrame, min_together: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Baskets holding both codes, for every pair (item_a < item_b) of
    frequent codes found together in at least ``min_together`` baskets.

    Only codes in ``min_together`` baskets can be in such a pair, so the
    others are dropped first.  The remaining codes are numbered in their order,
    since pairs of numbers take less room than pairs of texts.  Those of each
    basket are paired through a self-join on the invoice and counted with a
    partial aggregate.
    Baskets are bounded by invoice size; a basket with more than
    ``block_items`` codes is split into hash blocks, and each pair of blocks
    is joined under its own key, so no single task pairs a whole oversized
    basket."""
    counts = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_c"))
    frequent = counts.where(F.col("_c") >= min_together).select("StockCode")
    codes = global_row_number(frequent, [F.col("StockCode")], "_id").withColumn("_id", F.col("_id").cast("int"))
    kept = items.join(codes, "StockCode").select("InvoiceNo", "_id")
    sizes = kept.groupBy("InvoiceNo").agg(F.count(F.lit(1)).alias("_m"))
    blocks = sizes.select("InvoiceNo", F.ceil(F.col("_m") / F.lit(block_items)).cast("int").alias("_nb"))
    keyed = kept.join(blocks, "InvoiceNo").withColumn(
        "_b", F.pmod(F.xxhash64("_id"), F.col("_nb")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = keyed.select(
        "InvoiceNo", F.col("_id").alias("_a"), F.col("_b").alias("_ba"), other.alias("_bb")
    )
    right = keyed.select(
        "InvoiceNo", F.col("_id").alias("_z"), other.alias("_ba"), F.col("_b").alias("_bb")
    )
    pairs = left.join(right, ["InvoiceNo", "_ba", "_bb"]).where(F.col("_a") < F.col("_z"))
    pair = F.shiftleft(F.col("_a").cast("long"), 32) + F.col("_z")
    together = pairs.groupBy(pair.alias("_pair")).agg(F.count(F.lit(1)).alias("together"))
    found = together.where(F.col("together") >= min_together).select(
        F.shiftright("_pair", 32).cast("int").alias("_a"), F.col("_pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("_z"), "together"
    )
    first, second = (codes.select(F.col("_id").alias(i), F.col("StockCode").alias(c)) for i, c in (("_a", "item_a"), ("_z", "item_b")))
    return found.join(first, "_a").join(second, "_z").select("item_a", "item_b", "together")


def product_pair_affinity(silver: DataFrame, min_share: float = 0.001, floor: int = 2) -> DataFrame:
    """Pairs of codes bought together in at least max(floor, share of
    baskets) invoices, with support, confidence both ways and lift.
    ``n`` counts every invoice with a product line."""
    # Saved once, so that the lines are read and deduplicated a single time.
    items = basket_items(silver).checkpoint(eager=True)
    n = items.select("InvoiceNo").distinct().count()
    items = items.where(F.col("StockCode").isNotNull())
    schema = (
        "item_a string, item_b string, together bigint, support double, confidence_a_b double, "
        "confidence_b_a double, lift double"
    )
    if n == 0:
        return silver.sparkSession.createDataFrame([], schema)
    together = co_occurrence_counts(items, min_count(min_share, n, floor))
    counts = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_c"))
    a = counts.select(F.col("StockCode").alias("item_a"), F.col("_c").alias("count_a"))
    b = counts.select(F.col("StockCode").alias("item_b"), F.col("_c").alias("count_b"))
    joined = together.join(a, "item_a").join(b, "item_b")
    support = F.col("together") / F.lit(n)
    return joined.select(
        "item_a",
        "item_b",
        "together",
        support.alias("support"),
        (F.col("together") / F.col("count_a")).alias("confidence_a_b"),
        (F.col("together") / F.col("count_b")).alias("confidence_b_a"),
        (support * F.lit(n) * F.lit(n) / (F.col("count_a") * F.col("count_b"))).alias("lift"),
    )
