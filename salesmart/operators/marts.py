"""Gold marts over silver: products, time series, geography and daily.

All money is summed in whole cents and means are exact, rounded half up.
Windows over the time-series and daily tables have no partition key on
purpose: those tables have one row per calendar bucket (at most a few
thousand rows a year), not per line, so one task holds them easily.  Product
ranks are global and use the distributed dense rank instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import (
    from_cents,
    half_up_div,
    mean_cents,
    mean_price_cents,
    price_units,
    to_cents,
)
from salesmart.functions.times import weekend_flag
from salesmart.operators.enrich import mark_invoices
from salesmart.operators.ranking import add_dense_ranks_desc

PRODUCT_COLUMNS = [
    "StockCode",
    "Description",
    "ProductCategory",
    "TotalQuantitySold",
    "TotalRevenue",
    "UniqueOrders",
    "UniqueCustomers",
    "TotalTransactions",
    "AvgUnitPrice",
    "AvgQuantityPerOrder",
    "AvgRevenuePerOrder",
    "RevenueRank",
    "QuantityRank",
    "PopularityRank",
    "created_at",
]

TIMESERIES_KEY = ["Year", "Month", "Quarter", "DayName", "IsWeekend", "Hour"]
TIMESERIES_COLUMNS = TIMESERIES_KEY + [
    "TotalRevenue",
    "TotalQuantity",
    "TotalOrders",
    "UniqueCustomers",
    "UniqueProducts",
    "AvgOrderValue",
    "AvgBasketValue",
    "RevenueGrowth",
    "created_at",
]

GEOGRAPHY_COLUMNS = [
    "Country",
    "Year",
    "Month",
    "TotalRevenue",
    "TotalQuantity",
    "TotalOrders",
    "UniqueCustomers",
    "UniqueProducts",
    "AvgOrderValue",
    "RevenueRank",
    "CustomerRank",
    "created_at",
]

DAILY_MEASURES = [
    "Date",
    "DailyRevenue",
    "DailyQuantity",
    "DailyOrders",
    "DailyCustomers",
    "DailyProducts",
    "AvgOrderValue",
    "RevenuePerCustomer",
    "Year",
    "Month",
    "DayOfWeek",
    "IsWeekend",
]
DAILY_COLUMNS = DAILY_MEASURES + ["MovingAvg7Days", "MovingAvg30Days", "created_at"]


def _stamp(created_at: datetime | None):
    return F.lit(created_at).cast("timestamp") if created_at is not None else F.current_timestamp()


def product_performance(silver: DataFrame, category: str = "Product") -> DataFrame:
    """Sales measures per (StockCode, Description, ProductCategory) for real
    products.  Two spellings of one code are two products.
    ``AvgQuantityPerOrder`` is the mean quantity per line.

    Lines are dealt out by product once; its invoices and customers are then
    counted where they lie."""
    key = ["StockCode", "Description", "ProductCategory"]
    lines = silver.where(F.col("ProductCategory") == F.lit(category)).repartition("StockCode", "Description")
    rows = mark_invoices(lines, key)
    g = rows.groupBy(*key).agg(
        F.sum("Quantity").alias("TotalQuantitySold"),
        F.sum(to_cents("TotalPrice")).alias("_cents"),
        F.sum("_invoice").alias("UniqueOrders"),
        F.count_distinct("CustomerID").alias("UniqueCustomers"),
        F.count(F.lit(1)).alias("TotalTransactions"),
        F.sum(price_units("UnitPrice")).alias("_price_sum"),
        F.count("UnitPrice").alias("_price_n"),
        F.sum("Quantity").alias("_qty_sum"),
        F.count("Quantity").alias("_qty_n"),
    )
    return g.select(
        "StockCode",
        "Description",
        "ProductCategory",
        "TotalQuantitySold",
        from_cents("_cents").alias("TotalRevenue"),
        "UniqueOrders",
        "UniqueCustomers",
        "TotalTransactions",
        mean_price_cents("_price_sum", "_price_n").alias("AvgUnitPrice"),
        (half_up_div(F.col("_qty_sum") * 100, "_qty_n") / F.lit(100.0)).alias("AvgQuantityPerOrder"),
        mean_cents("_cents", "UniqueOrders").alias("AvgRevenuePerOrder"),
    )


def product_rankings(products: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Dense ranks over all products by revenue, quantity and customers,
    highest first."""
    # One row per product: saved once so ranking and joins reuse it.
    products = products.checkpoint(eager=True)
    return add_dense_ranks_desc(
        products,
        {"RevenueRank": "TotalRevenue", "QuantityRank": "TotalQuantitySold", "PopularityRank": "UniqueCustomers"},
        num_partitions,
    )


def gold_products(silver: DataFrame, created_at: datetime | None = None) -> DataFrame:
    ranked = product_rankings(product_performance(silver))
    return ranked.withColumn("created_at", _stamp(created_at)).select(*PRODUCT_COLUMNS)


def sales_timeseries(silver: DataFrame) -> DataFrame:
    """Measures per (Year, Month, Quarter, DayName, IsWeekend, Hour) bucket,
    with revenue in cents kept in ``_cents`` for exact differences."""
    g = silver.groupBy(*TIMESERIES_KEY).agg(
        F.sum(to_cents("TotalPrice")).alias("_cents"),
        F.sum("Quantity").alias("TotalQuantity"),
        F.count_distinct("InvoiceNo").alias("TotalOrders"),
        F.count_distinct("CustomerID").alias("UniqueCustomers"),
        F.count_distinct("StockCode").alias("UniqueProducts"),
        F.count(F.lit(1)).alias("_lines"),
    )
    return g.select(
        *TIMESERIES_KEY,
        "_cents",
        from_cents("_cents").alias("TotalRevenue"),
        "TotalQuantity",
        "TotalOrders",
        "UniqueCustomers",
        "UniqueProducts",
        mean_cents("_cents", "_lines").alias("AvgOrderValue"),
        mean_cents("_cents", "TotalOrders").alias("AvgBasketValue"),
    )


def revenue_growth(timeseries: DataFrame) -> DataFrame:
    """Revenue minus the previous bucket's revenue, buckets ordered by Year,
    Month, Quarter, Hour and DayName (NULLs first).  A difference between
    adjacent buckets, not a monthly rate."""
    order = Window.orderBy(
        *[F.col(c).asc_nulls_first() for c in ["Year", "Month", "Quarter", "Hour", "DayName"]]
    )
    return timeseries.withColumn("RevenueGrowth", from_cents(F.col("_cents") - F.lag("_cents", 1).over(order)))


def gold_timeseries(silver: DataFrame, created_at: datetime | None = None) -> DataFrame:
    ts = revenue_growth(sales_timeseries(silver))
    return ts.withColumn("created_at", _stamp(created_at)).select(*TIMESERIES_COLUMNS)


def geographic_performance(silver: DataFrame) -> DataFrame:
    """Measures per (Country, Year, Month), country text as stored."""
    g = silver.groupBy("Country", "Year", "Month").agg(
        F.sum(to_cents("TotalPrice")).alias("_cents"),
        F.sum("Quantity").alias("TotalQuantity"),
        F.count_distinct("CustomerID").alias("UniqueCustomers"),
        F.count_distinct("InvoiceNo").alias("TotalOrders"),
        F.count_distinct("StockCode").alias("UniqueProducts"),
        F.count(F.lit(1)).alias("_lines"),
    )
    return g.select(
        "Country",
        "Year",
        "Month",
        from_cents("_cents").alias("TotalRevenue"),
        "TotalQuantity",
        "TotalOrders",
        "UniqueCustomers",
        "UniqueProducts",
        mean_cents("_cents", "_lines").alias("AvgOrderValue"),
    )


def geographic_rankings(geo: DataFrame) -> DataFrame:
    """Dense ranks of countries within each month by revenue and by
    customers.  Each month holds one row per country, so the windows are
    partitioned by month and stay small."""
    month = Window.partitionBy("Year", "Month")
    return geo.withColumns(
        {
            "RevenueRank": F.dense_rank().over(month.orderBy(F.col("TotalRevenue").desc())),
            "CustomerRank": F.dense_rank().over(month.orderBy(F.col("UniqueCustomers").desc())),
        }
    )


def gold_geography(silver: DataFrame, created_at: datetime | None = None) -> DataFrame:
    geo = geographic_rankings(geographic_performance(silver))
    return geo.withColumn("created_at", _stamp(created_at)).select(*GEOGRAPHY_COLUMNS)


def daily_metrics(silver: DataFrame) -> DataFrame:
    """Measures per calendar date (NULL times form one NULL-date row), with
    calendar columns; revenue in cents is kept in ``_cents``."""
    g = silver.groupBy(F.to_date("InvoiceDate").alias("Date")).agg(
        F.sum(to_cents("TotalPrice")).alias("_cents"),
        F.sum("Quantity").alias("DailyQuantity"),
        F.count_distinct("InvoiceNo").alias("DailyOrders"),
        F.count_distinct("CustomerID").alias("DailyCustomers"),
        F.count_distinct("StockCode").alias("DailyProducts"),
        F.count(F.lit(1)).alias("_lines"),
    )
    dow = F.dayofweek("Date")
    return g.select(
        "Date",
        "_cents",
        from_cents("_cents").alias("DailyRevenue"),
        "DailyQuantity",
        "DailyOrders",
        "DailyCustomers",
        "DailyProducts",
        mean_cents("_cents", "_lines").alias("AvgOrderValue"),
        mean_cents("_cents", "DailyCustomers").alias("RevenuePerCustomer"),
        F.year("Date").alias("Year"),
        F.month("Date").alias("Month"),
        dow.alias("DayOfWeek"),
        weekend_flag(dow).alias("IsWeekend"),
    )


def moving_averages(daily: DataFrame, sizes=(7, 30)) -> DataFrame:
    """Trailing means of the daily revenue over ``n`` rows (not calendar
    days) in date order, NULL date first; shorter frames at the start."""
    order = Window.orderBy(F.col("Date").asc_nulls_first())
    out = daily
    for n in sizes:
        frame = order.rowsBetween(1 - n, 0)
        out = out.withColumn(
            f"MovingAvg{n}Days",
            mean_cents(F.sum("_cents").over(frame), F.count(F.lit(1)).over(frame)),
        )
    return out


def gold_daily(silver: DataFrame, created_at: datetime | None = None) -> DataFrame:
    daily = moving_averages(daily_metrics(silver))
    return daily.withColumn("created_at", _stamp(created_at)).select(*DAILY_COLUMNS)
