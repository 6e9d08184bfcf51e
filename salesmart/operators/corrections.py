"""Sales figures after typing variants, cancellations and late deliveries."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import from_cents, line_total, to_cents
from salesmart.functions.times import parse_invoice_time
from salesmart.operators.cleaning import customer_id
from salesmart.operators.enrich import keep_latest, keep_latest_order
from salesmart.operators.upsert import by_map, key_map, matching
from salesmart.schema import LINE_KEY


def _single_spaces(name: str) -> Column:
    return F.regexp_replace(F.trim(name), " +", " ")


def _most_frequent(df: DataFrame, key: Column, value: str) -> DataFrame:
    """Per key its most frequent value, ties to the first in code-point order.
    Counts are combined before the shuffle, so a hot key is no burden."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key.alias("_key"), F.col(value).alias("_value")).count()
    return counts.groupBy("_key").agg(F.min(F.struct(-F.col("count"), "_value"))["_value"].alias("_common"))


def standard_spelling(bronze: DataFrame) -> DataFrame:
    """Bronze lines with one spelling per product code, description and country.

    Codes lose outer spaces and get capital letters.  Each line takes the most
    frequent description of its code, and the most frequent spelling of its
    country among those that differ in case only.  Lines without a code keep
    their description."""
    lower, upper = string.ascii_lowercase, string.ascii_uppercase
    rows = bronze.withColumns({
        "StockCode": F.translate(F.trim("StockCode"), lower, upper),
        "Description": _single_spaces("Description"),
        "Country": _single_spaces("Country"),
    })
    names = _most_frequent(rows.where("StockCode is not null"), F.col("StockCode"), "Description")
    countries = _most_frequent(rows, F.lower("Country"), "Country")
    named = rows.join(names, F.col("StockCode") == F.col("_key"), "left").withColumn(
        "Description", F.when(F.col("StockCode").isNull(), F.col("Description")).otherwise(F.col("_common"))
    )
    located = named.select(*bronze.columns).join(countries, F.lower("Country") == F.col("_key"), "left")
    return located.withColumn("Country", F.col("_common")).select(*bronze.columns)


def cancellations(lines: DataFrame) -> DataFrame:
    """The units that cancellation invoices take back, one row per invoice,
    product and customer: of several lines the latest, then the one with the
    higher quantity.  ``Cancelled`` is the number of the invoice they refer to."""
    rows = lines.where(F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0)).select(
        "InvoiceNo", "StockCode", "Quantity", parse_invoice_time("InvoiceDate").alias("InvoiceDate"), customer_id().alias("CustomerID")
    )
    order = Window.partitionBy(*LINE_KEY).orderBy(F.col("InvoiceDate").desc_nulls_last(), F.col("Quantity").desc())
    rows = rows.where("CustomerID is not null").withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")
    return rows.withColumn("Cancelled", F.expr("substring(InvoiceNo, 2)"))


def net_of_cancellations(silver: DataFrame, cancelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales lines less the units cancelled against them, and the cancellations
    that match no sale.  No more units are taken back than were sold.

    A small map of the cancelled keys tells apart the sales that surely have no
    cancellation, so only the others are moved to be joined."""
    cancelled = cancelled.checkpoint(eager=True)
    keys = key_map(cancelled.select(F.col("Cancelled").alias("InvoiceNo"), "StockCode", "CustomerID"))
    near, far = by_map(silver, keys), by_map(silver, keys, inside=False)
    back = cancelled.select(
        F.col("Cancelled").alias("_invoice"), F.col("StockCode").alias("_code"), F.col("CustomerID").alias("_customer"),
        (-F.col("Quantity").cast("long")).alias("_units"),
    )
    same = (F.col("InvoiceNo") == F.col("_invoice")) & F.col("StockCode").eqNullSafe(F.col("_code")) & (F.col("CustomerID") == F.col("_customer"))
    units = F.least(F.coalesce("_units", F.lit(0).cast("long")), F.col("Quantity").cast("long"))
    joined = near.join(back, same, "left").select(*[near[c] for c in silver.columns], "_units")
    net = joined.unionByName(far.withColumn("_units", F.lit(None).cast("long"))).withColumn("CancelledQuantity", units)
    net = net.withColumn("NetQuantity", F.col("Quantity") - F.col("CancelledQuantity"))
    sales = near.select(F.col("InvoiceNo").alias("_invoice"), F.col("StockCode").alias("_code"), F.col("CustomerID").alias("_customer"))
    same = (F.col("Cancelled") == F.col("_invoice")) & F.col("StockCode").eqNullSafe(F.col("_code")) & (F.col("CustomerID") == F.col("_customer"))
    return (
        net.select(
            *LINE_KEY, "Country", "InvoiceDate", "Quantity", "CancelledQuantity", "NetQuantity", "TotalPrice",
            line_total("NetQuantity", "UnitPrice").alias("NetRevenue"),
        ),
        cancelled.join(sales, same, "left_anti"),
    )


def revenue_restatements(export: DataFrame, late: DataFrame) -> DataFrame:
    """How lines that arrived later changed the revenue of each sales month.

    ``export`` are the enriched lines known from the start, ``late`` those of
    the feed with their time of arrival, ``received_at``.  Only lines whose key
    occurs in the feed are followed: each one counts from its arrival until a
    line arrives that wins over it.  The changes are added up per sales month,
    a table of months by months."""
    month = lambda c: F.date_format(c, "yyyy-MM")
    columns = ["InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity", "UnitPrice", "Description", "Country", "TotalPrice"]
    late = late.select(*columns, month("received_at").alias("_from"))
    known = matching(export, late, LINE_KEY).select(*columns, F.lit("").alias("_from")).unionByName(late)
    better = Window.partitionBy(*LINE_KEY).orderBy(*keep_latest_order(), "_from").rowsBetween(Window.unboundedPreceding, -1)
    known = known.withColumn("_until", F.min("_from").over(better)).where("_until is null or _from < _until")
    steps = F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("_until").alias("at"), F.lit(-1).alias("sign")))
    changes = (
        known.where("InvoiceDate is not null")
        .select(month("InvoiceDate").alias("SalesMonth"), to_cents("TotalPrice").alias("_cents"), F.explode(steps).alias("s"))
        .where("s.at > ''")
        .groupBy("SalesMonth", F.col("s.at").alias("ArrivalMonth"))
        .agg(F.sum(F.col("_cents") * F.col("s.sign")).alias("_cents"), F.sum("s.sign").alias("_lines"))
        .where("_cents != 0 or _lines != 0")
    )
    start = keep_latest(export).where("InvoiceDate is not null").groupBy(month("InvoiceDate").alias("SalesMonth"))
    start = start.agg(F.sum(to_cents("TotalPrice")).alias("_cents0"), F.count("*").alias("_lines0"))
    so_far = Window.partitionBy("SalesMonth").orderBy("ArrivalMonth")
    after = lambda c: F.coalesce(F.col(f"{c}0"), F.lit(0)) + F.sum(c).over(so_far)
    both = changes.join(start, "SalesMonth", "left").withColumns({"_cents_after": after("_cents"), "_lines_after": after("_lines")})
    return both.select(
        "SalesMonth", "ArrivalMonth",
        from_cents(F.col("_cents_after") - F.col("_cents")).alias("RevenueBefore"), from_cents("_cents_after").alias("RevenueAfter"),
        (F.col("_lines_after") - F.col("_lines")).alias("LinesBefore"), F.col("_lines_after").alias("LinesAfter"),
    )
