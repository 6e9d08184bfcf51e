"""Customer recency, frequency and monetary (RFM) measures, scores and segments.

A customer is a (CustomerID, Country) pair, so a customer buying under two
countries is two customers.  Measures come from silver lines with a positive
total.  ``TotalItems`` counts lines and ``AvgOrderValue`` is a mean per line,
not per invoice; ``AvgBasketValue`` is the mean per invoice.

Scores are global quintiles: customers are ordered by a measure (ties by
CustomerID, then Country) and cut into five consecutive buckets whose sizes
differ by at most one.  In the default orientation R = 6 - bucket of Recency
ascending, while F and M are the bucket of Frequency and Monetary descending,
so 1 is the best F and M score (the ``mixed`` orientation); ``high_is_best``
flips F and M too, so 5 is best on all three.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import from_cents, mean_cents, to_cents
from salesmart.functions.rules import segment_expression
from salesmart.operators.ranking import stacked_ntiles

CUSTOMER_KEY = ["CustomerID", "Country"]

METRIC_COLUMNS = [
    "CustomerID",
    "Country",
    "Recency",
    "Frequency",
    "Monetary",
    "TotalItems",
    "UniqueProducts",
    "FirstPurchase",
    "LastPurchase",
    "AvgOrderValue",
    "AvgBasketValue",
]

SCORE_COLUMNS = ["R_Score", "F_Score", "M_Score", "RFM_Score", "CustomerSegment"]

GOLD_CUSTOMER_COLUMNS = METRIC_COLUMNS + SCORE_COLUMNS + ["created_at"]

DIRECTIONS = ("mixed", "high_is_best")


def latest_invoice_time(silver: DataFrame) -> Column:
    """The latest invoice time of all silver, as a scalar subquery."""
    return silver.agg(F.max("InvoiceDate")).scalar()


def customer_metrics(silver: DataFrame, as_of: datetime | str | None = None, latest: Column | None = None) -> DataFrame:
    """RFM and six more measures per customer.

    Without ``as_of`` recency counts calendar days from the customer's last
    purchase to the latest time of all silver.  With ``as_of`` only lines
    before that moment count (NULL times excluded) and recency runs to the
    date of ``as_of``.  ``latest`` gives the latest time of all silver where
    ``silver`` is only a part of it.  Money is summed in cents; means are exact and rounded
    half up to cents.
    """
    rows = silver.where(F.col("CustomerID").isNotNull() & (F.col("TotalPrice") > 0))
    if as_of is not None:
        cutoff = F.lit(as_of).cast("timestamp")
        rows = rows.where(F.col("InvoiceDate") < cutoff)
        anchor = cutoff
    else:
        anchor = latest if latest is not None else latest_invoice_time(silver)
    grouped = rows.groupBy(*CUSTOMER_KEY).agg(
        F.count_distinct("InvoiceNo").alias("Frequency"),
        F.sum(to_cents("TotalPrice")).alias("_cents"),
        F.count(F.lit(1)).alias("TotalItems"),
        F.count_distinct("StockCode").alias("UniqueProducts"),
        F.min("InvoiceDate").alias("FirstPurchase"),
        F.max("InvoiceDate").alias("LastPurchase"),
    )
    return grouped.select(
        "CustomerID",
        "Country",
        F.datediff(anchor, F.col("LastPurchase")).alias("Recency"),
        "Frequency",
        from_cents("_cents").alias("Monetary"),
        "TotalItems",
        "UniqueProducts",
        "FirstPurchase",
        "LastPurchase",
        mean_cents("_cents", "TotalItems").alias("AvgOrderValue"),
        mean_cents("_cents", "Frequency").alias("AvgBasketValue"),
    )


def rfm_validation(metrics: DataFrame) -> DataFrame:
    """One row counting customers whose measures would break scoring.  A
    customer with NULL recency (no parsed time) counts in none."""
    return metrics.agg(
        F.count_if(F.col("Monetary") <= 0).alias("InvalidMonetary"),
        F.count_if(F.col("Frequency") <= 0).alias("InvalidFrequency"),
        F.count_if(F.col("Recency") < 0).alias("InvalidRecency"),
    )


def valid_customers(metrics: DataFrame) -> DataFrame:
    """Customers that can be scored: positive money and frequency, and a
    known, non-negative recency."""
    return metrics.where((F.col("Monetary") > 0) & (F.col("Frequency") > 0) & (F.col("Recency") >= 0))


def _tie_break(prefix: list[Column]) -> list[Column]:
    return prefix + [F.col("CustomerID").asc_nulls_last(), F.col("Country").asc_nulls_last()]


def rfm_scores(
    customers: DataFrame,
    direction: str = "mixed",
    group: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add R_Score, F_Score, M_Score and the three-digit RFM_Score.

    The three quintile orders are numbered in one distributed pass (see
    :func:`~salesmart.operators.ranking.stacked_ntiles`).  ``group`` names
    columns (such as a snapshot date) that split the customers into
    independent scorings done in the same pass.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}")
    group = list(group or [])
    # One row per customer: small next to the lines it came from.  Saving it
    # once keeps the ranking and the join back from re-running the lines.
    customers = customers.checkpoint(eager=True)
    buckets = stacked_ntiles(
        customers,
        CUSTOMER_KEY,
        {"_r": F.col("Recency"), "_f": -F.col("Frequency"), "_m": -F.col("Monetary")},
        5,
        group,
        [F.col("CustomerID").asc_nulls_last(), F.col("Country").asc_nulls_last()],
        num_partitions,
    )
    keys = group + CUSTOMER_KEY
    cond = None
    for k in keys:
        one = customers[k].eqNullSafe(buckets[k])
        cond = one if cond is None else cond & one
    scored = customers.join(buckets, cond).select(*[customers[c] for c in customers.columns], "_r", "_f", "_m")
    return _finish_scores(scored, direction)


def _finish_scores(scored: DataFrame, direction: str) -> DataFrame:
    flip = direction == "high_is_best"
    r = (F.lit(6) - F.col("_r")).cast("int")
    f = (F.lit(6) - F.col("_f")).cast("int") if flip else F.col("_f").cast("int")
    m = (F.lit(6) - F.col("_m")).cast("int") if flip else F.col("_m").cast("int")
    return (
        scored.withColumns({"R_Score": r, "F_Score": f, "M_Score": m})
        .withColumn("RFM_Score", F.concat(F.col("R_Score").cast("string"), F.col("F_Score").cast("string"), F.col("M_Score").cast("string")))
        .drop("_r", "_f", "_m")
    )


def rfm_segments(scored: DataFrame, segment_codes: DataFrame) -> DataFrame:
    """Add CustomerSegment: the segment listed for the RFM code, else Others."""
    return scored.withColumn("CustomerSegment", segment_expression(segment_codes, "RFM_Score"))


def gold_customers(
    silver: DataFrame,
    segment_codes: DataFrame,
    created_at: datetime | None = None,
    direction: str = "mixed",
) -> DataFrame:
    """The customer table: measures, validation, scores and segments."""
    stamp = F.lit(created_at).cast("timestamp") if created_at is not None else F.current_timestamp()
    scored = rfm_scores(valid_customers(customer_metrics(silver)), direction)
    return rfm_segments(scored, segment_codes).withColumn("created_at", stamp).select(*GOLD_CUSTOMER_COLUMNS)
