"""Silver: calendar columns, cent totals, categories, keep-latest dedup.

Silver keeps one line per (InvoiceNo, StockCode, CustomerID), NULLs equal.
The latest time wins (NULL times last); ties go to the higher quantity, then
the higher unit price, then the lower description, then the lower country,
NULLs last.  With every column of the line in the order, the winner does not
depend on row order.  Losing lines are dropped, not summed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import line_total
from salesmart.functions.rules import category_expression
from salesmart.functions.times import calendar_columns
from salesmart.schema import BRONZE_COLUMNS, LINE_KEY, SILVER_COLUMNS


def keep_latest_order() -> list[Column]:
    """The order that ranks the lines of one key, winner first."""
    return [
        F.col("InvoiceDate").desc_nulls_last(),
        F.col("Quantity").desc_nulls_last(),
        F.col("UnitPrice").desc_nulls_last(),
        F.col("Description").asc_nulls_last(),
        F.col("Country").asc_nulls_last(),
    ]


def enrich_lines(bronze: DataFrame, rules: DataFrame, created_at: datetime | None = None) -> DataFrame:
    """Bronze lines with the total re-computed exactly and rounded to cents,
    calendar columns, the product category and the run's time stamp."""
    stamp = F.lit(created_at).cast("timestamp") if created_at is not None else F.current_timestamp()
    cols = calendar_columns("InvoiceDate")
    return bronze.select(
        *[c for c in BRONZE_COLUMNS if c != "TotalPrice"],
        line_total("Quantity", "UnitPrice").alias("TotalPrice"),
        *[cols[name].alias(name) for name in ["Year", "Month", "Quarter", "DayOfWeek", "Hour", "DayName", "IsWeekend"]],
        category_expression(rules, "StockCode").alias("ProductCategory"),
        stamp.alias("created_at"),
    )


def rank_within_key(df: DataFrame, name: str = "_line_rank") -> DataFrame:
    """Number the lines of each key in keep-latest order (1 = winner).

    Lines are dealt out by invoice, which is part of the key.  An invoice's
    lines repeat its time, customer and country, so side by side they take
    little room on the way, and only what one task receives is sorted, however
    many lines a file of the input holds."""
    w = Window.partitionBy(*LINE_KEY).orderBy(*keep_latest_order())
    return df.repartition("InvoiceNo").withColumn(name, F.row_number().over(w))


def keep_latest(df: DataFrame) -> DataFrame:
    """One line per key: the winner of the keep-latest order."""
    return rank_within_key(df).where(F.col("_line_rank") == 1).drop("_line_rank")


def mark_invoices(silver: DataFrame, keys: list[str], name: str = "_invoice") -> DataFrame:
    """``silver`` with a column that is 1 on one line of each invoice within
    ``keys`` and 0 on its others, so that its sum counts distinct invoices.

    New silver lines are still dealt out by invoice, so this moves none of
    them, where a distinct count sends every invoice of every key."""
    one = Window.partitionBy("InvoiceNo", *keys).orderBy("CustomerID")
    first = (F.row_number().over(one) == 1) & F.col("InvoiceNo").isNotNull()
    return silver.withColumn(name, first.cast("long"))


def build_silver(bronze: DataFrame, rules: DataFrame, created_at: datetime | None = None) -> DataFrame:
    """Deduplicate bronze and enrich the lines that are left into silver."""
    return enrich_lines(keep_latest(bronze), rules, created_at).select(*SILVER_COLUMNS)


def dedup_discarded_lines(bronze: DataFrame) -> DataFrame:
    """The lines silver deduplication drops, each beside the time and
    quantity of its key's winner.  Silver rows plus these give back bronze.

    The winner is the first line of its key's ranking, so one pass over the
    ranked lines finds both."""
    first = Window.partitionBy(*LINE_KEY).orderBy(*keep_latest_order()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = rank_within_key(bronze).withColumns({
        "kept_InvoiceDate": F.first("InvoiceDate").over(first),
        "kept_Quantity": F.first("Quantity").over(first),
    })
    return ranked.where(F.col("_line_rank") > 1).select(
        *[c for c in BRONZE_COLUMNS if c != "TotalPrice"],
        line_total("Quantity", "UnitPrice").alias("TotalPrice"),
        "kept_InvoiceDate",
        "kept_Quantity",
    )


def stock_code_categories(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Category and line count of every distinct stock code of the export,
    NULL included, valid lines or not."""
    return (
        raw.groupBy("StockCode")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("StockCode", category_expression(rules, "StockCode").alias("ProductCategory"), "lines")
    )
