"""Reports over the gold tables.

Each report is a small aggregate or a top-k.  Top-k reports order by their
measure and then by the row key, so equal measures never make the result
depend on task order; Spark plans ``orderBy().limit(k)`` as a per-partition
top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import from_cents, mean_cents, mean_scaled, share_pct, to_cents
from salesmart.functions.times import year_month_label


def score_distribution(customers: DataFrame) -> DataFrame:
    """Customers per value of each of the R, F and M scores."""
    long = customers.select(
        F.explode(
            F.array(
                F.struct(F.lit("R").alias("score_name"), F.col("R_Score").alias("score")),
                F.struct(F.lit("F").alias("score_name"), F.col("F_Score").alias("score")),
                F.struct(F.lit("M").alias("score_name"), F.col("M_Score").alias("score")),
            )
        ).alias("s")
    ).select("s.score_name", "s.score")
    return (
        long.groupBy("score_name", "score")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("score_name"), F.col("score"))
    )


def rfm_score_thresholds(customers: DataFrame) -> DataFrame:
    """Customers and the least and greatest measure behind each score value."""
    long = customers.select(
        F.explode(
            F.array(
                F.struct(F.lit("R").alias("score_name"), F.col("R_Score").alias("score"), F.col("Recency").cast("double").alias("v")),
                F.struct(F.lit("F").alias("score_name"), F.col("F_Score").alias("score"), F.col("Frequency").cast("double").alias("v")),
                F.struct(F.lit("M").alias("score_name"), F.col("M_Score").alias("score"), F.col("Monetary").cast("double").alias("v")),
            )
        ).alias("s")
    ).select("s.*")
    return (
        long.groupBy("score_name", "score")
        .agg(F.count(F.lit(1)).alias("customers"), F.min("v").alias("min_value"), F.max("v").alias("max_value"))
        .orderBy("score_name", "score")
    )


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Customers per segment, largest first, ties by name."""
    return (
        customers.groupBy("CustomerSegment")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("CustomerSegment").asc_nulls_last())
    )


def customer_sample(customers: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` customers by CustomerID, then Country (NULL last)."""
    return (
        customers.select(
            "CustomerID", "Country", "Recency", "Frequency", "Monetary",
            "R_Score", "F_Score", "M_Score", "RFM_Score", "CustomerSegment",
        )
        .orderBy(F.col("CustomerID").asc_nulls_last(), F.col("Country").asc_nulls_last())
        .limit(n)
    )


def top_customers(customers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest spend, ties by id then country."""
    return (
        customers.select("CustomerID", "Country", "Monetary", "Frequency", "Recency", "CustomerSegment")
        .orderBy(F.col("Monetary").desc(), F.col("CustomerID").asc_nulls_last(), F.col("Country").asc_nulls_last())
        .limit(n)
    )


def _product_order():
    return [F.col("TotalRevenue").desc(), F.col("StockCode").asc_nulls_last(), F.col("Description").asc_nulls_last()]


def top_products(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue."""
    return (
        products.orderBy(*_product_order())
        .limit(n)
        .select("StockCode", "Description", "TotalRevenue", "TotalQuantitySold", "UniqueCustomers")
    )


def top_product_labels(products: DataFrame, n: int = 15, width: int = 30) -> DataFrame:
    """Top products under a name cut to ``width`` characters plus ``...``."""
    d = F.col("Description")
    name = F.when(F.length(d) > width, F.concat(F.substring(d, 1, width), F.lit("..."))).otherwise(d)
    return (
        products.orderBy(*_product_order())
        .limit(n)
        .select("StockCode", name.alias("ProductName"), "TotalRevenue", "TotalQuantitySold", "UniqueCustomers")
    )


def _monthly(timeseries: DataFrame) -> DataFrame:
    return timeseries.groupBy("Year", "Month").agg(
        F.sum(to_cents("TotalRevenue")).alias("_cents"),
        F.sum("TotalOrders").alias("MonthlyOrders"),
    )


def monthly_summary(timeseries: DataFrame) -> DataFrame:
    """Revenue and orders per month summed from the hour buckets.  An invoice
    whose lines fall in two hours counts twice in ``MonthlyOrders``."""
    return (
        _monthly(timeseries)
        .select("Year", "Month", from_cents("_cents").alias("MonthlyRevenue"), "MonthlyOrders")
        .orderBy(F.col("Year").asc_nulls_first(), F.col("Month").asc_nulls_first())
    )


def monthly_trends(timeseries: DataFrame) -> DataFrame:
    """:func:`monthly_summary` under a ``YYYY-MM`` label."""
    return (
        _monthly(timeseries)
        .orderBy(F.col("Year").asc_nulls_first(), F.col("Month").asc_nulls_first())
        .select(
            year_month_label("Year", "Month").alias("YearMonth"),
            from_cents("_cents").alias("MonthlyRevenue"),
            "MonthlyOrders",
        )
    )


def country_totals(geo: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest revenue.  ``TotalCustomers`` sums
    monthly distinct customers, so it counts customer-months."""
    return (
        geo.groupBy("Country")
        .agg(F.sum(to_cents("TotalRevenue")).alias("_cents"), F.sum("UniqueCustomers").alias("TotalCustomers"))
        .orderBy(F.col("_cents").desc(), F.col("Country").asc_nulls_last())
        .limit(n)
        .select("Country", from_cents("_cents").alias("TotalRevenue"), "TotalCustomers")
    )


def recent_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest sales days, newest first; the NULL-date row comes
    last and only when there are fewer dated rows."""
    return (
        daily.orderBy(F.col("Date").desc_nulls_last())
        .limit(n)
        .select("Date", "DailyRevenue", "DailyOrders", "DailyCustomers", "MovingAvg7Days")
    )


def executive_summary(customers: DataFrame) -> DataFrame:
    """One row over scored customers; exact means rounded half up."""
    g = customers.agg(
        F.sum(to_cents("Monetary")).alias("_cents"),
        F.count(F.lit(1)).alias("TotalCustomers"),
        F.sum("Frequency").alias("_freq"),
        F.sum("Recency").alias("_rec"),
    )
    return g.select(
        from_cents("_cents").alias("TotalRevenue"),
        "TotalCustomers",
        mean_cents("_cents", "TotalCustomers").alias("AvgCustomerValue"),
        mean_scaled("_freq", "TotalCustomers", 1).alias("AvgPurchaseFrequency"),
        mean_scaled("_rec", "TotalCustomers", 1).alias("AvgDaysSinceLastPurchase"),
    )


def segment_insights(customers: DataFrame) -> DataFrame:
    """Per segment: size, mean spend, frequency and recency, revenue and its
    share of all customer revenue, by revenue descending.  The overall total
    is summed over the segment rows (one per segment), not over customers
    a second time."""
    g = customers.groupBy("CustomerSegment").agg(
        F.count(F.lit(1)).alias("CustomerCount"),
        F.sum(to_cents("Monetary")).alias("_cents"),
        F.sum("Frequency").alias("_freq"),
        F.sum("Recency").alias("_rec"),
    )
    total = F.sum("_cents").over(Window.partitionBy())
    return g.select(
        "CustomerSegment",
        "CustomerCount",
        mean_cents("_cents", "CustomerCount").alias("AvgSpending"),
        mean_scaled("_freq", "CustomerCount", 1).alias("AvgFrequency"),
        mean_scaled("_rec", "CustomerCount", 1).alias("AvgRecency"),
        from_cents("_cents").alias("TotalRevenue"),
        share_pct("_cents", total).alias("RevenueShare"),
    ).orderBy(F.col("TotalRevenue").desc(), F.col("CustomerSegment").asc_nulls_last())


def segment_revenue(customers: DataFrame) -> DataFrame:
    """Customers and revenue per segment, most customers first."""
    return (
        customers.groupBy("CustomerSegment")
        .agg(F.count(F.lit(1)).alias("CustomerCount"), F.sum(to_cents("Monetary")).alias("_cents"))
        .orderBy(F.col("CustomerCount").desc(), F.col("CustomerSegment").asc_nulls_last())
        .select("CustomerSegment", "CustomerCount", from_cents("_cents").alias("TotalRevenue"))
    )


def segment_by_country(customers: DataFrame) -> DataFrame:
    """Customers and revenue per country and segment, with the segment's
    share of the country's customers."""
    g = customers.groupBy("Country", "CustomerSegment").agg(
        F.count(F.lit(1)).alias("Customers"), F.sum(to_cents("Monetary")).alias("_cents")
    )
    per_country = Window.partitionBy("Country")
    return g.select(
        "Country",
        "CustomerSegment",
        "Customers",
        from_cents("_cents").alias("Revenue"),
        share_pct(F.col("Customers"), F.sum("Customers").over(per_country)).alias("ShareOfCountry"),
    )


def _rfm_groups(customers: DataFrame) -> DataFrame:
    g = customers.groupBy("R_Score", "F_Score", "M_Score").agg(
        F.count(F.lit(1)).alias("CustomerCount"), F.sum(to_cents("Monetary")).alias("_cents")
    )
    label = F.concat(
        F.lit("R:"), F.col("R_Score").cast("string"),
        F.lit(" F:"), F.col("F_Score").cast("string"),
        F.lit(" M:"), F.col("M_Score").cast("string"),
    )
    return g.withColumn("AvgSpending", mean_cents("_cents", "CustomerCount")).withColumn("_label", label)


def top_rfm_combinations(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most common score triples; revenue potential multiplies the
    count by the already rounded mean spend."""
    g = _rfm_groups(customers)
    potential = F.round(F.col("CustomerCount").cast("decimal(20,0)") * F.col("AvgSpending").cast("decimal(20,2)"), 2)
    return (
        g.orderBy(F.col("CustomerCount").desc(), "R_Score", "F_Score", "M_Score")
        .limit(n)
        .select(
            F.col("_label").alias("RFM_Combination"),
            "R_Score", "F_Score", "M_Score", "CustomerCount", "AvgSpending",
            potential.cast("double").alias("Revenue_Potential"),
        )
    )


def rfm_grid(customers: DataFrame) -> DataFrame:
    """Every score triple present with its size, mean spend and label."""
    return (
        _rfm_groups(customers)
        .orderBy("R_Score", "F_Score", "M_Score")
        .select("R_Score", "F_Score", "M_Score", "CustomerCount", "AvgSpending", F.col("_label").alias("RFM_Label"))
    )
