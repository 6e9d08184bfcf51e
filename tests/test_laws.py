"""Relations that must hold between the tables, whatever the data."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import money
from salesmart.plans import jobs
from tests.helpers import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    import os

    from tests.helpers import data_root

    path = data_dir(request.param) if request.param != "odd" else os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample")
    return path


def test_silver_plus_discarded_is_bronze(spark, folder):
    run = jobs.layers(spark, folder)
    discarded = jobs.dedup_discarded_lines(spark, folder)
    assert run.silver.count() + discarded.count() == run.bronze.count()


def test_quarantine_plus_bronze_is_raw(spark, folder):
    run = jobs.layers(spark, folder)
    assert jobs.quarantine_invalid_lines(spark, folder).count() + run.bronze.count() == run.raw.count()


def test_layer_revenues_agree(spark, folder):
    rows = {r.source: r for r in jobs.revenue_reconciliation(spark, folder).collect()}
    silver = rows["silver"].revenue
    for name in ["gold_timeseries", "gold_geography", "gold_daily"]:
        assert rows[name].revenue == pytest.approx(silver, abs=1e-6)
    assert rows["gold_products"].revenue <= silver + 1e-6
    assert rows["gold_customers"].revenue <= silver + 1e-6


def test_quintiles_are_balanced(spark, folder):
    dist = jobs.score_distribution(spark, folder).collect()
    for name in "RFM":
        counts = [r.customers for r in sorted((r for r in dist if r.score_name == name), key=lambda r: r.score)]
        if name == "R":
            counts = counts[::-1]
        assert max(counts) - min(counts) <= 1
        assert counts == sorted(counts, reverse=True)


def test_new_plus_returning_is_active(spark, folder):
    active = {(r.Year, r.Month): r.ActiveCustomers for r in jobs.monthly_active_customers(spark, folder).collect()}
    split = jobs.new_vs_returning_monthly(spark, folder).collect()
    assert {(r.Year, r.Month): r.NewCustomers + r.ReturningCustomers for r in split} == active
    customers = jobs.layers(spark, folder).silver.where(
        (F.col("TotalPrice") > 0) & F.col("InvoiceDate").isNotNull()
    ).select("CustomerID").distinct().count()
    assert sum(r.NewCustomers for r in split) == customers


def test_line_totals_are_exact_for_usual_and_other_prices(spark):
    prices = [0.565, 1.005, 2.675, 0.00005, 0.12345, 1.15, 4.5, 99999.9999, 100000.01, 1e-9, 12345678901.25]
    lines = [(q, p) for q in (1, 3, 7, 50, 999_999, 1_000_001, 2_147_483_647) for p in prices]
    totals = spark.createDataFrame(lines, "Quantity int, UnitPrice double").select("*", money.line_total().alias("t")).collect()
    exact = lambda r: float((r.Quantity * Decimal(repr(r.UnitPrice))).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert [r for r in totals if r.t != exact(r)] == []
