"""Approximate aggregates for frequent refreshes at full scale.

Spark's sketches merge map-side, so a country holding most lines is reduced
in every task before the shuffle: HyperLogLog++ for distinct counts and the
Greenwald-Khanna quantile summary of ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.activity import invoice_totals

# Relative standard deviation of the distinct-count sketch; errors beyond 5%
# are about five standard deviations away.
DISTINCT_RSD = 0.01

# Accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

QUANTILES = [0.2, 0.4, 0.6, 0.8]


def approx_distinct_customers_country_month(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per (Country, Year, Month)."""
    return silver.groupBy("Country", "Year", "Month").agg(
        F.approx_count_distinct("CustomerID", rsd).alias("ApproxCustomers")
    )


def approx_rfm_cutoffs(customers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quintile cut points of Recency, Frequency and Monetary;
    each cut point is a value some customer holds.

    ``percentile_approx(p)`` returns the value near rank ``ceil(p * n)``, so
    each quantile ``q`` is asked for at ``p = (round(q * n) - 0.5) / n``: the
    nearest rank to ``q * n``, which keeps small tables exact too.  The
    percentages must be constants, so ``n`` is counted first."""
    n = customers.count()
    if n == 0:
        return customers.sparkSession.createDataFrame([], "measure string, q double, cutoff double")
    targets = [(max(1, min(n, int(q * n + 0.5))) - 0.5) / n for q in QUANTILES]
    ps = F.array(*[F.lit(p) for p in targets])
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    cuts = customers.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), ps, accuracy).alias(m)
            for m in ["Recency", "Frequency", "Monetary"]
        ]
    )
    rows = None
    for m in ["Recency", "Frequency", "Monetary"]:
        one = cuts.select(F.lit(m).alias("measure"), F.posexplode(m).alias("i", "cutoff")).select(
            "measure", F.get(qs, F.col("i")).alias("q"), "cutoff"
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def approx_top_products(silver: DataFrame, k: int = 10, category: str = "Product") -> DataFrame:
    """The k product codes selling the most units, with their quantities.

    A code's quantity is summed with a map-side partial aggregate, one pass
    over the lines; the shuffle carries one row per code and task.  The
    estimate is therefore exact, which meets any error budget."""
    per_code = (
        silver.where(F.col("ProductCategory") == F.lit(category))
        .groupBy("StockCode")
        .agg(F.sum("Quantity").alias("EstQuantity"))
    )
    top = per_code.orderBy(F.col("EstQuantity").desc(), F.col("StockCode").asc_nulls_last()).limit(k)
    order = Window.orderBy(F.col("EstQuantity").desc(), F.col("StockCode").asc_nulls_last())
    return top.select("StockCode", "EstQuantity", F.row_number().over(order).alias("Rank"))


def approx_median_invoice_value(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact invoice count and approximate median invoice revenue per
    country."""
    return invoice_totals(silver).groupBy("Country").agg(
        F.count(F.lit(1)).alias("Invoices"),
        F.percentile_approx("InvoiceRevenue", 0.5, accuracy).alias("ApproxMedianRevenue"),
    )
