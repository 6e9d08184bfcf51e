"""Customer segments over time: snapshots, migration and validity history.

A snapshot is the customer table as it stood at a past moment: measures from
the lines before it, validated, scored among that snapshot's customers and
segmented.  Many snapshots are scored in one pass, with the snapshot date as
the leading key of the distributed ranking.

Month-end snapshots are computed incrementally: for each customer, the lines
of each month are reduced to a few numbers (cents, new invoices, last time)
and accumulated over months, so a snapshot never rescans earlier months.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import from_cents, to_cents
from salesmart.functions.rules import segment_expression
from salesmart.functions.times import month_index
from salesmart.operators import customers as cust

KEY = cust.CUSTOMER_KEY


def _same(left: DataFrame, right: DataFrame, cols: list[str]):
    """Join condition: equal on every column, NULL equal to NULL."""
    cond = None
    for c in cols:
        one = left[c].eqNullSafe(right[c])
        cond = one if cond is None else cond & one
    return cond


def scored_snapshots(metrics: DataFrame, segment_codes: DataFrame, snapshot: str = "snapshot") -> DataFrame:
    """Validate, score and segment customer measures per snapshot."""
    valid = cust.valid_customers(metrics)
    scored = cust.rfm_scores(valid, group=[snapshot])
    return scored.withColumn("CustomerSegment", segment_expression(segment_codes, "RFM_Score"))


def segment_migration(silver: DataFrame, segment_codes: DataFrame, before: str, after: str) -> DataFrame:
    """Customers per (segment at ``before``, segment at ``after``); a
    customer missing from a snapshot has segment ``None`` there."""
    snaps = None
    for label, moment in (("before", before), ("after", after)):
        m = cust.customer_metrics(silver, as_of=moment).withColumn("snapshot", F.lit(label))
        snaps = m if snaps is None else snaps.unionByName(m)
    seg = scored_snapshots(snaps, segment_codes).select(*KEY, "snapshot", "CustomerSegment")
    b = seg.where(F.col("snapshot") == "before").select(*KEY, F.col("CustomerSegment").alias("segment_before"))
    a = seg.where(F.col("snapshot") == "after").select(*KEY, F.col("CustomerSegment").alias("segment_after"))
    pairs = b.join(a, _same(b, a, KEY), "full").select(
        F.coalesce("segment_before", F.lit("None")).alias("segment_before"),
        F.coalesce("segment_after", F.lit("None")).alias("segment_after"),
    )
    return pairs.groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("customers"))


def month_ends(first: date, last: date) -> list[date]:
    """Last days of the months from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def month_end_metrics(silver: DataFrame, first: date, last: date) -> DataFrame:
    """Recency, Frequency and Monetary of every customer at each month end
    from ``first`` to ``last``, as of 00:00 of the day after.

    Lines are reduced to one row per (customer, month); an invoice counts in
    the month of its first line, so running sums over months give exact
    distinct invoice counts.  Windows run per customer over at most one row
    per month."""
    lo, hi = month_index(F.lit(first.year), F.lit(first.month)), month_index(F.lit(last.year), F.lit(last.month))
    rows = silver.where(
        F.col("CustomerID").isNotNull() & (F.col("TotalPrice") > 0) & F.col("InvoiceDate").isNotNull()
    ).withColumn("_m", month_index(F.year("InvoiceDate"), F.month("InvoiceDate")))
    rows = rows.where(F.col("_m") <= hi)
    first_seen = rows.groupBy(*KEY, "InvoiceNo").agg(F.min("_m").alias("_m"))
    new_invoices = first_seen.groupBy(*KEY, "_m").agg(F.count(F.lit(1)).alias("_new"))
    monthly = rows.groupBy(*KEY, "_m").agg(
        F.sum(to_cents("TotalPrice")).alias("_cents"), F.max("InvoiceDate").alias("_last")
    )
    monthly = monthly.join(new_invoices, _same(monthly, new_invoices, [*KEY, "_m"]), "left").select(
        monthly["CustomerID"], monthly["Country"], monthly["_m"], "_cents", "_last", "_new"
    )
    starts = monthly.groupBy(*KEY).agg(F.min("_m").alias("_start"))
    grid = starts.select(
        *KEY, F.explode(F.sequence(F.greatest(F.col("_start"), lo), hi)).alias("_m")
    )
    filled = grid.join(monthly, _same(grid, monthly, [*KEY, "_m"]), "left").select(grid["CustomerID"], grid["Country"], grid["_m"], "_cents", "_last", "_new")
    # Months before ``first`` only feed the running sums: re-add them.
    early = monthly.where(F.col("_m") < lo)
    allm = filled.unionByName(early)
    run = Window.partitionBy(*KEY).orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    acc = allm.select(
        *KEY,
        "_m",
        F.sum(F.coalesce("_cents", F.lit(0))).over(run).alias("_cents"),
        F.sum(F.coalesce("_new", F.lit(0))).over(run).alias("Frequency"),
        F.max("_last").over(run).alias("LastPurchase"),
    ).where(F.col("_m") >= lo)
    month_start = F.make_date((F.floor(F.col("_m") / 12)).cast("int"), (F.pmod(F.col("_m"), F.lit(12)) + 1).cast("int"), F.lit(1))
    as_of = F.add_months(month_start, 1)
    return acc.select(
        *KEY,
        F.date_sub(as_of, 1).alias("snapshot"),
        F.datediff(as_of, "LastPurchase").alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        from_cents("_cents").alias("Monetary"),
    )


def open_runs(before: DataFrame | None, snapshot: DataFrame, month_end: date) -> DataFrame:
    """The runs of one segment that are open at ``month_end``: CustomerID,
    Country, CustomerSegment and valid_from.

    ``before`` holds the open runs of the month end before.  A customer with
    the same segment goes on with that run; any other begins one.  Nothing
    else of the history is read, and the same input gives the same rows."""
    cols = [*KEY, "CustomerSegment"]
    now = snapshot.select(*cols)
    if before is None:
        return now.withColumn("valid_from", F.lit(month_end))
    before = before.select(*cols, "valid_from")
    return now.join(before, _same(now, before, cols), "left").select(
        *[now[c] for c in cols], F.coalesce(before["valid_from"], F.lit(month_end)).alias("valid_from")
    )


def validity_periods(runs: DataFrame, last: date) -> DataFrame:
    """One row per run, from the open runs of every month end: it is valid to
    the last month end at which it was open."""
    ended = runs.groupBy(*KEY, "CustomerSegment", "valid_from").agg(F.max("month_end").alias("valid_to"))
    return ended.withColumn("is_current", F.col("valid_to") == F.lit(last))
