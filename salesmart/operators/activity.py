"""Sales and customer-activity analyses over silver.

Everything here is a grouped aggregate, a join of per-customer or per-month
tables, or a window over a table with one row per calendar unit.  Large
inputs are first reduced to distinct (customer, month) or (customer, day)
pairs, so a customer with a huge share of the lines contributes only a few
rows per month or day to any later join or window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import WIDE, from_cents, half_up_div, mean_cents, share_pct, to_cents
from salesmart.functions.times import month_index, year_month_label
from salesmart.operators.enrich import mark_invoices


def _dated(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("InvoiceDate").isNotNull())


def paying_lines(silver: DataFrame) -> DataFrame:
    """Dated silver lines with a positive total: the purchases that make a
    customer (a CustomerID, whatever its country) active in a month."""
    return _dated(silver).where(F.col("TotalPrice") > 0)


def invoice_totals(silver: DataFrame) -> DataFrame:
    """One row per (InvoiceNo, CustomerID, Country): lines, distinct
    products, quantity, revenue in cents and first and last line time."""
    g = silver.groupBy("InvoiceNo", "CustomerID", "Country").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct("StockCode").alias("Products"),
        F.sum("Quantity").alias("TotalQuantity"),
        F.sum(to_cents("TotalPrice")).alias("_cents"),
        F.min("InvoiceDate").alias("InvoiceTime"),
        F.max("InvoiceDate").alias("LastLineTime"),
    )
    return g.select(
        "InvoiceNo", "CustomerID", "Country", "Lines", "Products", "TotalQuantity",
        from_cents("_cents").alias("InvoiceRevenue"), "InvoiceTime", "LastLineTime",
    )


def product_category_summary(silver: DataFrame) -> DataFrame:
    """Lines, quantity, revenue, orders and customers per category with its
    share of all revenue (NULL when the total is 0)."""
    g = silver.groupBy("ProductCategory").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Quantity").alias("Quantity"),
        F.sum(to_cents("TotalPrice")).alias("_cents"),
        F.count_distinct("InvoiceNo").alias("Orders"),
        F.count_distinct("CustomerID").alias("Customers"),
    )
    return g.select(
        "ProductCategory", "Lines", "Quantity", from_cents("_cents").alias("Revenue"), "Orders", "Customers",
        # one row for each category of the rules
        share_pct("_cents", F.sum("_cents").over(Window.partitionBy())).alias("RevenueShare"),
    )


def monthly_active_customers(silver: DataFrame) -> DataFrame:
    """Distinct paying customers, orders and revenue per calendar month."""
    g = paying_lines(silver).groupBy("Year", "Month").agg(
        F.count_distinct("CustomerID").alias("ActiveCustomers"),
        F.count_distinct("InvoiceNo").alias("Orders"),
        F.sum(to_cents("TotalPrice")).alias("_cents"),
    )
    return g.select("Year", "Month", "ActiveCustomers", "Orders", from_cents("_cents").alias("Revenue"))


def customer_months(silver: DataFrame) -> DataFrame:
    """Distinct (CustomerID, month index) pairs of paying activity, with each
    customer's first month index."""
    pairs = (
        paying_lines(silver)
        .select("CustomerID", month_index("Year", "Month").alias("month"))
        .distinct()
    )
    first = pairs.groupBy("CustomerID").agg(F.min("month").alias("first_month"))
    return pairs.join(first, "CustomerID")


def _month_parts(index_col: str):
    idx = F.col(index_col)
    return (F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"))


def new_vs_returning_monthly(silver: DataFrame) -> DataFrame:
    """Per month, active customers buying for the first time and those who
    had bought in an earlier month."""
    pairs = customer_months(silver)
    g = pairs.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("first_month")).alias("NewCustomers"),
        F.count_if(F.col("month") > F.col("first_month")).alias("ReturningCustomers"),
    )
    year, month = _month_parts("month")
    return g.select(year.alias("Year"), month.alias("Month"), "NewCustomers", "ReturningCustomers")


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and the share of each cohort active in
    every later month up to the last month with sales, zeros included.

    The grid of (cohort, months since) has at most months^2 / 2 rows; it is
    generated from the cohort sizes, which have one row per month."""
    pairs = customer_months(silver).withColumn("since", F.col("month") - F.col("first_month"))
    active = pairs.groupBy("first_month", "since").agg(F.count(F.lit(1)).alias("ActiveCustomers"))
    sizes = pairs.where(F.col("since") == 0).groupBy("first_month").agg(F.count(F.lit(1)).alias("CohortSize"))
    last = pairs.agg(F.max("month")).scalar()
    grid = sizes.select(
        "first_month", "CohortSize",
        F.explode(F.sequence(F.lit(0), (last - F.col("first_month")).cast("int"))).alias("since"),
    )
    year, month = _month_parts("first_month")
    out = grid.join(active, ["first_month", "since"], "left")
    active_n = F.coalesce(F.col("ActiveCustomers"), F.lit(0)).cast("long")
    return out.select(
        year_month_label(year, month).alias("CohortMonth"),
        F.col("since").cast("int").alias("MonthsSince"),
        "CohortSize",
        active_n.alias("ActiveCustomers"),
        (active_n / F.col("CohortSize")).alias("Retention"),
    )


def customer_interpurchase_gap(silver: DataFrame) -> DataFrame:
    """Per customer: purchase days, first and last day, mean and longest gap
    in days between consecutive purchase days (NULL with one day)."""
    days = paying_lines(silver).select("CustomerID", F.to_date("InvoiceDate").alias("day")).distinct()
    by_customer = Window.partitionBy("CustomerID").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(by_customer)))
    g = gaps.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("PurchaseDays"),
        F.min("day").alias("FirstDay"),
        F.max("day").alias("LastDay"),
        F.max("gap").alias("MaxGapDays"),
    )
    return g.select(
        "CustomerID", "PurchaseDays", "FirstDay", "LastDay",
        F.when(F.col("PurchaseDays") > 1, F.datediff("LastDay", "FirstDay") / (F.col("PurchaseDays") - 1)).alias("MeanGapDays"),
        F.col("MaxGapDays").cast("int").alias("MaxGapDays"),
    )


def monthly_revenue_growth(silver: DataFrame) -> DataFrame:
    """Revenue per calendar month and its growth over the month just before,
    in percent rounded half up to 2 places.  The month table has one row per
    month, so the ordered window over it is small."""
    g = _dated(silver).groupBy("Year", "Month").agg(F.sum(to_cents("TotalPrice")).alias("_cents"))
    by_month = Window.orderBy("_idx")
    g = g.withColumn("_idx", month_index("Year", "Month"))
    prev_idx = F.lag("_idx").over(by_month)
    prev_cents = F.when(prev_idx == F.col("_idx") - 1, F.lag("_cents").over(by_month))
    g = g.withColumn("_prev", prev_cents)
    growth = half_up_div((F.col("_cents") - F.col("_prev")).cast(WIDE) * 10000, F.col("_prev")) / F.lit(100.0)
    return g.select(
        "Year", "Month", from_cents("_cents").alias("Revenue"), from_cents("_prev").alias("PrevRevenue"),
        growth.alias("GrowthPct"),
    )


def weekday_hour_revenue(silver: DataFrame) -> DataFrame:
    """Revenue, orders and lines per weekday and hour over the whole period."""
    g = _dated(silver).groupBy("DayOfWeek", "DayName", "Hour").agg(
        F.sum(to_cents("TotalPrice")).alias("_cents"),
        F.count_distinct("InvoiceNo").alias("Orders"),
        F.count(F.lit(1)).alias("Lines"),
    )
    return g.select("DayOfWeek", "DayName", "Hour", from_cents("_cents").alias("Revenue"), "Orders", "Lines")


def daily_revenue_calendar(silver: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last sales day, zero on days
    without sales, with the mean over the day and the six calendar days
    before it (fewer at the start)."""
    daily = _dated(silver).groupBy(F.to_date("InvoiceDate").alias("Date")).agg(
        F.sum(to_cents("TotalPrice")).alias("_cents")
    )
    span = daily.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("Date"))
    days = calendar.join(daily, "Date", "left")
    frame = Window.orderBy("Date").rowsBetween(-6, 0)
    cents = F.coalesce(F.col("_cents"), F.lit(0))
    return days.select(
        "Date",
        from_cents(cents).alias("DailyRevenue"),
        F.col("_cents").isNotNull().alias("HasSales"),
        mean_cents(F.sum(cents).over(frame), F.count(F.lit(1)).over(frame)).alias("MovingAvg7CalendarDays"),
    )


def product_monthly_sales(silver: DataFrame, category: str = "Product") -> DataFrame:
    """Quantity, revenue, orders and customers per product and month."""
    key = ["StockCode", "Description", "Year", "Month"]
    rows = mark_invoices(_dated(silver).where(F.col("ProductCategory") == F.lit(category)), key)
    g = rows.groupBy(*key).agg(
        F.sum("Quantity").alias("Quantity"),
        F.sum(to_cents("TotalPrice")).alias("_cents"),
        F.sum("_invoice").alias("Orders"),
        F.count_distinct("CustomerID").alias("Customers"),
    )
    return g.select(
        "StockCode", "Description", "Year", "Month", "Quantity", from_cents("_cents").alias("Revenue"),
        "Orders", "Customers",
    )


def invoices_spanning_hours(silver: DataFrame) -> DataFrame:
    """Invoices whose dated lines fall in two or more clock hours."""
    g = _dated(silver).groupBy("InvoiceNo").agg(
        F.count_distinct(F.date_trunc("hour", "InvoiceDate")).alias("hour_buckets"),
        F.min("InvoiceDate").alias("first_time"),
        F.max("InvoiceDate").alias("last_time"),
        F.count(F.lit(1)).alias("lines"),
    )
    return g.where(F.col("hour_buckets") >= 2)


def cancellation_rates(raw: DataFrame) -> DataFrame:
    """Per product code of the export: units and value sold on regular
    invoices, units and value taken back on cancellation invoices (``C``
    prefix, negative quantity), and the share of sold units cancelled.

    Read from the raw export, since bronze drops negative quantities.  Only
    lines with a positive price count; NaN prices and quantities are left
    out.  Value is in exact cents."""
    priced = raw.where(
        F.col("StockCode").isNotNull() & F.col("UnitPrice").isNotNull() & ~F.isnan("UnitPrice")
        & (F.col("UnitPrice") > 0) & F.col("Quantity").isNotNull()
    )
    cancelled = F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0)
    sold = ~F.col("InvoiceNo").startswith("C") & (F.col("Quantity") > 0)
    cents = F.round(
        F.abs(F.col("Quantity")).cast("decimal(10,0)") * F.col("UnitPrice").try_cast("decimal(27,17)") * 100, 0
    ).cast("long")
    g = priced.groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(sold, F.col("Quantity"))), F.lit(0)).alias("UnitsSold"),
        F.coalesce(F.sum(F.when(sold, cents)), F.lit(0)).alias("_sold_cents"),
        F.coalesce(F.sum(F.when(cancelled, -F.col("Quantity"))), F.lit(0)).alias("UnitsCancelled"),
        F.coalesce(F.sum(F.when(cancelled, cents)), F.lit(0)).alias("_cancel_cents"),
        F.count_if(cancelled).alias("CancelledLines"),
    )
    rate = half_up_div(F.col("UnitsCancelled") * 10000, F.col("UnitsSold")) / F.lit(100.0)
    return g.where((F.col("UnitsSold") > 0) | (F.col("UnitsCancelled") > 0)).select(
        "StockCode",
        F.col("UnitsSold").cast("long").alias("UnitsSold"),
        from_cents("_sold_cents").alias("ValueSold"),
        F.col("UnitsCancelled").cast("long").alias("UnitsCancelled"),
        from_cents("_cancel_cents").alias("ValueCancelled"),
        "CancelledLines",
        rate.alias("CancelledPct"),
    )


def basket_size_distribution(silver: DataFrame) -> DataFrame:
    """Invoices by their number of distinct products: invoice count,
    revenue and mean invoice revenue per size, for shipping-tier pricing."""
    per_invoice = invoice_totals(silver).select("Products", to_cents("InvoiceRevenue").alias("_cents"))
    g = per_invoice.groupBy("Products").agg(F.count(F.lit(1)).alias("Invoices"), F.sum("_cents").alias("_cents"))
    return g.select(
        "Products", "Invoices", from_cents("_cents").alias("Revenue"),
        mean_cents("_cents", "Invoices").alias("MeanInvoiceRevenue"),
    )
