"""Bronze: parse, cast and validate raw export lines.

A line is kept when its quantity and unit price are positive and it has a
customer.  A line whose time does not parse is kept with a NULL time, so a bad
timestamp never silently removes a sale.  Rejected lines are not lost either:
:func:`quarantine_lines` returns them with the first failed test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.times import INVOICE_TIME_FORMAT, parse_invoice_time
from salesmart.schema import INVOICE_COLUMNS


def _quantity_ok() -> Column:
    return F.col("Quantity").isNotNull() & (F.col("Quantity") > 0)


def _price_ok() -> Column:
    # NaN compares greater than every number in Spark, so it is tested first.
    p = F.col("UnitPrice")
    return p.isNotNull() & ~F.isnan(p) & (p > 0)


def customer_id(raw="CustomerID") -> Column:
    """The customer number as an int, its fraction dropped; NULL for NULL,
    NaN and values outside the int range."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.when(~F.isnan(c), c.try_cast("int"))


def _customer_ok() -> Column:
    return customer_id().isNotNull()


def rejection_reason() -> Column:
    """The first failed bronze test (quantity, price, customer), or NULL."""
    return (
        F.when(~_quantity_ok(), F.lit("quantity"))
        .when(~_price_ok(), F.lit("price"))
        .when(~_customer_ok(), F.lit("customer"))
    )


def clean_lines(raw: DataFrame, time_format: str = INVOICE_TIME_FORMAT) -> DataFrame:
    """Valid export lines with a parsed time, an int customer and the
    unrounded line total.  Extra columns of ``raw`` (feed metadata) are kept
    after the bronze columns."""
    extra = [c for c in raw.columns if c not in INVOICE_COLUMNS]
    kept = raw.where(_quantity_ok() & _price_ok() & _customer_ok())
    return kept.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        parse_invoice_time("InvoiceDate", time_format).alias("InvoiceDate"),
        "UnitPrice",
        customer_id().alias("CustomerID"),
        "Country",
        (F.col("Quantity") * F.col("UnitPrice")).alias("TotalPrice"),
        *extra,
    )


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Every line :func:`clean_lines` drops, unchanged, with ``reason``: the
    first failed test among quantity, price and customer."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def cleaning_profile(bronze: DataFrame) -> DataFrame:
    """One row: bronze rows, distinct customers, first and last invoice time
    and rows whose time did not parse.  One aggregate, one pass."""
    return bronze.agg(
        F.count(F.lit(1)).alias("BronzeRows"),
        F.count_distinct("CustomerID").alias("UniqueCustomers"),
        F.min("InvoiceDate").alias("FirstInvoiceDate"),
        F.max("InvoiceDate").alias("LastInvoiceDate"),
        F.count_if(F.col("InvoiceDate").isNull()).alias("NullDateRows"),
    )


def duplicate_raw_lines(raw: DataFrame) -> DataFrame:
    """Export lines occurring more than once with identical values in all
    eight columns (NULL equals NULL, NaN equals NaN), with their copy count.

    Grouping treats NULLs as equal and normalises NaN.  Lines are dealt out by
    invoice first, since few are copies: no task holds all lines of a file split."""
    return (
        raw.repartition("InvoiceNo")
        .groupBy(*INVOICE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def stock_code_description_conflicts(raw: DataFrame) -> DataFrame:
    """Stock codes recorded under two or more distinct descriptions (exact
    text), with the sorted descriptions and the code's line count.

    The distinct (code, description) pairs are formed first, so a code with
    many lines ships only its few spellings to the final aggregate."""
    coded = raw.where(F.col("StockCode").isNotNull())
    lines = coded.groupBy("StockCode").agg(F.count(F.lit(1)).alias("lines"))
    spellings = (
        coded.where(F.col("Description").isNotNull())
        .select("StockCode", "Description")
        .distinct()
        .groupBy("StockCode")
        .agg(
            F.count(F.lit(1)).alias("description_count"),
            F.sort_array(F.collect_list("Description")).alias("descriptions"),
        )
        .where(F.col("description_count") >= 2)
    )
    return spellings.join(lines, "StockCode").select("StockCode", "description_count", "descriptions", "lines")


def customers_multiple_countries(bronze: DataFrame) -> DataFrame:
    """Customers seen under two or more distinct countries (exact text), with
    the sorted countries and their bronze line count."""
    lines = bronze.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("lines"))
    countries = (
        bronze.where(F.col("Country").isNotNull())
        .select("CustomerID", "Country")
        .distinct()
        .groupBy("CustomerID")
        .agg(
            F.count(F.lit(1)).alias("country_count"),
            F.sort_array(F.collect_list("Country")).alias("countries"),
        )
        .where(F.col("country_count") >= 2)
    )
    return countries.join(lines, "CustomerID").select("CustomerID", "country_count", "countries", "lines")
