"""Jobs that correct sales for typing variants, cancellations and late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import cleaning, corrections, enrich
from salesmart.plans.incremental import clean_feed, incremental_silver_merge
from salesmart.plans.layers import Layers
from salesmart.schema import BRONZE_COLUMNS, INVOICE_COLUMNS
from salesmart.session import prepare
from salesmart.sources.inputs import Inputs
from salesmart.sources.store import TableStore


def standardize_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver with one spelling per product code, description and country,
    saved as ``silver_standard``."""
    prepare(spark)
    inputs = Inputs(spark, source_dir)
    bronze = corrections.standard_spelling(cleaning.clean_lines(inputs.invoice_lines))
    silver = enrich.build_silver(bronze, inputs.category_rules).select(*BRONZE_COLUMNS, "ProductCategory")
    return TableStore(spark).write(silver, "silver_standard")


def net_sales_after_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver, feed included, less the units cancelled later.  Cancellations
    without a sale are saved as ``unmatched_cancellations``."""
    silver = incremental_silver_merge(spark, source_dir)
    inputs = Inputs(spark, source_dir)
    feed = inputs.invoice_updates.dropDuplicates(["msg_id"])
    lines = inputs.invoice_lines.select(*INVOICE_COLUMNS).unionByName(feed.select(*INVOICE_COLUMNS))
    net, unmatched = corrections.net_of_cancellations(silver, corrections.cancellations(lines))
    TableStore(spark).write(unmatched, "unmatched_cancellations")
    return net


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines of each sales month before and after the lines that
    arrived in a later month."""
    prepare(spark)
    inputs = Inputs(spark, source_dir)
    feed = clean_feed(inputs.invoice_updates)
    late = feed.withColumn("TotalPrice", enrich.line_total("Quantity", "UnitPrice"))
    return corrections.revenue_restatements(Layers(inputs).enriched, late)
