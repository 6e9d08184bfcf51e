"""Corrected sales against plain restatements over all rows."""

import os

import pytest
from salesmart.operators import corrections as operators
from salesmart.plans import corrections, duckdb_sql
from tests.helpers import assert_same, data_root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_standard_spelling(spark, folder):
    assert_same(corrections.standardize_silver(spark, folder), duckdb_sql.STANDARDIZE_SILVER, folder)


def test_only_sales_near_a_cancellation_are_joined(spark):
    line = "InvoiceNo string, StockCode string, CustomerID int, Country string, InvoiceDate timestamp, Quantity int, UnitPrice double, TotalPrice double"
    sales = [(str(i), None if i == 7 else "A", i, "France", None, 5, 2.0, 10.0) for i in range(1000)]
    back = [("C7", None, 7, -2, "7"), ("C8", "A", 8, -9, "8"), ("C9", "B", 9, -1, "9")]
    cancelled = spark.createDataFrame(back, "InvoiceNo string, StockCode string, CustomerID int, Quantity int, Cancelled string")
    net, unmatched = operators.net_of_cancellations(spark.createDataFrame(sales, line), cancelled)
    got = {r.InvoiceNo: (r.CancelledQuantity, r.NetQuantity, r.NetRevenue) for r in net.collect()}
    assert got == {str(i): {7: (2, 3, 6.0), 8: (5, 0, 0.0)}.get(i, (0, 5, 10.0)) for i in range(1000)}
    assert [r.InvoiceNo for r in unmatched.collect()] == ["C9"]
    assert "Union" in net._jdf.queryExecution().optimizedPlan().toString()
