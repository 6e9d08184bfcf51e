"""Approximate queries stay within their error budgets against exact
answers, and the stratified sample has exact per-segment sizes."""

import math

import pytest
from pyspark.sql import functions as F

from salesmart.operators import activity, sampling, sketches
from salesmart.plans import jobs
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def run(spark):
    return jobs.layers(spark, data_dir("sf0.001"))


def test_approx_distinct_within_five_percent(run):
    approx = {(r[0], r[1], r[2]): r[3] for r in sketches.approx_distinct_customers_country_month(run.silver).collect()}
    exact = {(r.Country, r.Year, r.Month): r.UniqueCustomers for r in run.gold_geography.collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.05 * n), k


def test_approx_rfm_cutoffs_are_held_values_near_the_quantile(run):
    customers = run.gold_customers.select("Recency", "Frequency", "Monetary").collect()
    n = len(customers)
    cuts = sketches.approx_rfm_cutoffs(run.gold_customers).collect()
    assert len(cuts) == 12
    for row in cuts:
        values = sorted(float(c[row.measure]) for c in customers)
        assert row.cutoff in values
        # Some rank holding the value lies within q*n +- 1% of n; on small
        # tables that band may hold no whole rank, and the nearest rank is
        # the best possible answer.
        ranks = [i + 1 for i, v in enumerate(values) if v == row.cutoff]
        slack = max(0.5, 0.01 * n)
        assert any(abs(r - row.q * n) <= slack + 1e-9 for r in ranks)


def test_approx_top_products_bounds(run):
    rows = sketches.approx_top_products(run.silver).collect()
    truth = {
        r.StockCode: r.q
        for r in run.silver.where(F.col("ProductCategory") == "Product").groupBy("StockCode").agg(F.sum("Quantity").alias("q")).collect()
    }
    total = sum(truth.values())
    kth = sorted(truth.values(), reverse=True)[min(10, len(truth)) - 1]
    assert len(rows) == min(10, len(truth))
    assert [r.Rank for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert abs(r.EstQuantity - truth[r.StockCode]) <= 0.001 * total
        assert truth[r.StockCode] >= kth - 0.002 * total


def test_approx_median_invoice_value(run):
    inv = activity.invoice_totals(run.silver).select("Country", "InvoiceRevenue").collect()
    by_country = {}
    for r in inv:
        by_country.setdefault(r.Country, []).append(r.InvoiceRevenue)
    for row in sketches.approx_median_invoice_value(run.silver).collect():
        values = sorted(by_country[row.Country])
        n = len(values)
        assert row.Invoices == n
        ranks = [i + 1 for i, v in enumerate(values) if v == row.ApproxMedianRevenue]
        slack = max(1, 0.01 * n)
        assert ranks and min(ranks) <= n / 2 + slack and max(ranks) >= n / 2 - slack


def test_stratified_sample_sizes_values_and_seed(spark, run):
    gold = run.gold_customers
    sample = jobs.stratified_customer_sample(spark, data_dir("sf0.001"))
    assert sample.columns == ["CustomerID", "Country", "CustomerSegment", "Monetary", "Frequency", "Recency"]
    sizes = {r.CustomerSegment: r["count"] for r in gold.groupBy("CustomerSegment").count().collect()}
    got = {r.CustomerSegment: r["count"] for r in sample.groupBy("CustomerSegment").count().collect()}
    assert got == {k: math.ceil(0.1 * v - 1e-12) for k, v in sizes.items()}
    rows = set(map(tuple, sample.collect()))
    full = set(map(tuple, gold.select(*sample.columns).collect()))
    assert rows <= full and len(rows) == sample.count()
    again = set(map(tuple, jobs.stratified_customer_sample(spark, data_dir("sf0.001")).collect()))
    assert again == rows
    other = set(map(tuple, jobs.stratified_customer_sample(spark, data_dir("sf0.001"), seed=7).collect()))
    assert other != rows


def test_stratified_sample_on_a_hot_stratum(spark):
    # Made-up rows: one stratum holds most of them.
    rows = [(i, "hot" if i % 10 else "cold") for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, s string")
    out = sampling.stratified_sample(df, "s", ["id"], 0.1, seed=3)
    counts = {r.s: r["count"] for r in out.groupBy("s").count().collect()}
    assert counts == {"hot": 90, "cold": 10}
