"""Physical plans: filters reach the scan, dedup moves and sorts each line
once, and no Python function runs per row."""

import io
from contextlib import redirect_stdout

import pytest

from salesmart.operators import enrich, marts, ranking
from salesmart.plans import jobs
from salesmart.plans.layers import Layers
from salesmart.sources.inputs import Inputs
from salesmart.sources.store import TableStore
from tests.helpers import data_dir

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_silver_dedup_is_limited_before_the_shuffle_and_filters_are_pushed(spark):
    plan = _plan(jobs.layers(spark, data_dir("sf0.001")).silver)
    assert "PushedFilters: [IsNotNull(Quantity), GreaterThan(Quantity,0)" in plan
    # The limit works on what one task receives: lines are dealt out by invoice
    # and only then sorted, so no task sorts a whole file split.
    tree = plan[: plan.index("\n(1) ")]
    assert tree.index("WindowGroupLimit (") < tree.index("Sort (") < tree.index("Exchange (") and tree.count("Sort (") == 1
    assert plan.count("hashpartitioning(") == plan.count("hashpartitioning(InvoiceNo") == 1


def test_discarded_lines_are_found_in_one_pass(spark):
    plan = _plan(jobs.dedup_discarded_lines(spark, data_dir("sf0.001")))
    assert "Join" not in plan and plan.count("hashpartitioning(") == 1


def test_saved_silver_is_moved_once(spark, store, monkeypatch):
    gathered = {}
    monkeypatch.setattr(TableStore, "write", lambda self, df, name, by=(), merge_schema=False, gather=True: gathered.update({name: gather}) or df)
    assert Layers(Inputs(spark, data_dir("sf0.001")), store).silver.columns and gathered["silver"] is False


@pytest.mark.parametrize("name", ["product_monthly_sales", "top_products"])
def test_product_sales_send_no_invoices(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Expand" not in plan and plan.count("hashpartitioning(InvoiceNo") == 1


def test_products_are_measured_after_one_move_of_saved_lines(spark):
    silver = jobs.layers(spark, data_dir("sf0.001")).silver
    saved = spark.createDataFrame(silver.limit(50).collect(), silver.schema)
    assert _plan(marts.product_performance(saved)).count("hashpartitioning(") == 1


def test_category_shares_need_silver_once(spark):
    plan = _plan(jobs.product_category_summary(spark, data_dir("sf0.001")))
    assert plan.count("hashpartitioning(InvoiceNo") == 1


@pytest.mark.parametrize("name", ["layer_counts", "revenue_reconciliation"])
def test_reports_over_all_layers_rank_lines_once(spark, monkeypatch, name):
    written = []
    write = TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, df, table, *args, **named: written.append(table) or write(self, df, table, *args, **named))
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "row_number(" not in plan and "hashpartitioning(InvoiceNo" not in plan
    assert written == ["report_lines"]  # the saved silver table is left alone


def test_invoices_are_marked_once_per_key(spark):
    rows = [("1", "A", 5), ("1", "A", 6), ("1", "A", None), ("1", None, 5), ("2", "A", 5), (None, "A", 5), (None, None, 5)]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, CustomerID int")
    marked = enrich.mark_invoices(lines, ["StockCode"]).groupBy("StockCode").sum("_invoice")
    assert {tuple(r) for r in marked.collect()} == {("A", 2), (None, 1)}


def test_copies_are_counted_after_lines_are_dealt_out(spark):
    plan = _plan(jobs.duplicate_raw_lines(spark, data_dir("sf0.001")))
    tree = plan[: plan.index("\n(1) ")]
    assert tree.rindex("HashAggregate (") < tree.index("Exchange (") and plan.count("hashpartitioning(") == 1


@pytest.mark.parametrize(
    "name",
    ["segment_insights", "top_products", "monthly_trends", "cohort_retention", "invoice_totals", "approx_rfm_cutoffs"],
)
def test_no_python_in_report_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", ["executive_summary", "approx_rfm_cutoffs", "layer_counts", "revenue_reconciliation"])
def test_reports_without_scores_start_no_ranking(spark, monkeypatch, name):
    def fail(*args, **kwargs):
        raise AssertionError("a global ranking was started")

    monkeypatch.setattr(ranking, "global_row_number", fail)
    assert getattr(jobs, name)(spark, data_dir("sf0.001")).columns
