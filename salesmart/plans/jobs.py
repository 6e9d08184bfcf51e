"""Runnable jobs: each takes a session and the folder holding the input
tables, and returns its result as a DataFrame.

Jobs that save tables (``ingest_bronze``, ``build_*``, ``run_all_layers``)
write them to the current database of Spark's catalog, replacing the tables of
the run before, and return the rows read back from there.  Report jobs compose the layers
lazily, so each compiles into one plan from the raw scan.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import from_cents, to_cents
from salesmart.operators import (
    activity,
    baskets,
    cleaning,
    customers,
    demand,
    enrich,
    feed,
    history,
    learning,
    reports,
    sampling,
    sketches,
)
from salesmart.plans.layers import ALL_TABLES, Layers
from salesmart.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from salesmart.session import prepare
from salesmart.sources.inputs import FrameLoader, Inputs, invoice_lines_from_frames
from salesmart.sources.store import TableStore

log = logging.getLogger(__name__)


def layers(spark: SparkSession, source_dir: str, persist: bool = False, save: set[str] | None = None) -> Layers:
    """The layers of one run; with ``persist`` the tables in ``save`` (all
    by default) are saved in the catalog and read back."""
    prepare(spark)
    store = TableStore(spark) if persist else None
    return Layers(Inputs(spark, source_dir), store, save=save)


def with_saved_lines(spark: SparkSession, source_dir: str) -> Layers:
    """The layers of a report that reads silver several times.  Its lines are
    dealt out and ranked once and saved as the table ``report_lines``; the saved
    silver table, which may hold more than the export, stays as it is."""
    run = layers(spark, source_dir)
    run.silver = TableStore(spark).write(run.silver, "report_lines")
    return run


# --- layer builds (write, then return the saved rows) -----------------------


def ingest_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw export into the bronze table and log its profile."""
    run = layers(spark, source_dir, persist=True, save={"bronze"})
    bronze = run.bronze
    profile = cleaning.cleaning_profile(bronze).first()
    log.info("bronze profile: %s", profile.asDict() if profile else None)
    return bronze.select(*BRONZE_COLUMNS)


def ingest_frames(pieces: DataFrame, load: FrameLoader) -> DataFrame:
    """Save bronze from local data frames that ``load`` gets on the executors."""
    store = TableStore(prepare(pieces.sparkSession))
    lines = invoice_lines_from_frames(pieces, load)
    return store.write(cleaning.clean_lines(lines), "bronze", merge_schema=True).select(*BRONZE_COLUMNS)


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save bronze, then enrich and deduplicate the saved bronze into silver."""
    return layers(spark, source_dir, persist=True, save={"bronze", "silver"}).silver.select(*SILVER_COLUMNS)


def build_gold_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log the validation counts and save the scored and segmented customer
    table."""
    run = layers(spark, source_dir, persist=True, save={"gold_customers"})
    invalid = customers.rfm_validation(run.customer_metrics).first()
    log.info("rfm validation: %s", invalid.asDict() if invalid else None)
    return run.gold_customers


def build_gold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers(spark, source_dir, persist=True, save={"gold_products"}).gold_products


def build_gold_timeseries(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers(spark, source_dir, persist=True, save={"gold_timeseries"}).gold_timeseries


def build_gold_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers(spark, source_dir, persist=True, save={"gold_geography"}).gold_geography


def build_gold_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return layers(spark, source_dir, persist=True, save={"gold_daily"}).gold_daily


def run_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and save all seven tables in dependency order; one row per
    table with the rows it holds after the run."""
    run = layers(spark, source_dir, persist=True)
    run.build_all()
    counts = [(name, run.store.read(name).count()) for name in ALL_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# --- bronze and silver reports ----------------------------------------------


def cleaning_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cleaning_profile(layers(spark, source_dir).bronze)


def quarantine_invalid_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lines bronze rejects, with their reason, to a quarantine
    table beside bronze, and return them."""
    prepare(spark)
    store = TableStore(spark)
    inputs = Inputs(spark, source_dir)
    raw = inputs.invoice_lines
    store.write(cleaning.clean_lines(raw), "bronze")
    return store.write(cleaning.quarantine_lines(raw), "quarantine")


def duplicate_raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.duplicate_raw_lines(Inputs(prepare(spark), source_dir).invoice_lines)


def stock_code_description_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.stock_code_description_conflicts(Inputs(prepare(spark), source_dir).invoice_lines)


def customers_multiple_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.customers_multiple_countries(layers(spark, source_dir).bronze)


def stock_code_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = Inputs(prepare(spark), source_dir)
    return enrich.stock_code_categories(inputs.invoice_lines, inputs.category_rules)


def dedup_discarded_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich.dedup_discarded_lines(layers(spark, source_dir).bronze)


def layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at each stage from the raw export to the daily table.  The
    stages are counted in one pass each and stacked into eight rows."""
    run = with_saved_lines(spark, source_dir)
    stages = [
        ("raw", run.raw),
        ("bronze", run.bronze),
        ("silver_before_dedup", run.enriched),
        ("silver", run.silver),
        ("customers_before_validation", run.customer_metrics),
        ("customers", customers.valid_customers(run.customer_metrics)),
        # Ranks add columns, not rows: the unranked product rows count the same.
        ("products", run.product_measures),
        ("days", run.gold_daily),
    ]
    counted = None
    for order, (stage, df) in enumerate(stages):
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(order).alias("_order"), F.lit(stage).alias("stage"), "row_count"
        )
        counted = one if counted is None else counted.unionByName(one)
    return counted.orderBy("_order").drop("_order")


# --- customer reports -------------------------------------------------------


def rfm_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rfm_validation(layers(spark, source_dir).customer_metrics)


def rfm_segments_high_is_best(spark: SparkSession, source_dir: str) -> DataFrame:
    run = layers(spark, source_dir)
    scored = customers.rfm_scores(customers.valid_customers(run.customer_metrics), "high_is_best")
    return customers.rfm_segments(scored, run.inputs.segment_codes).select(
        "CustomerID", "Country", "Recency", "Frequency", "Monetary",
        "R_Score", "F_Score", "M_Score", "RFM_Score", "CustomerSegment",
    )


def customer_metrics_as_of(spark: SparkSession, source_dir: str, as_of: str = "2023-07-01 00:00:00") -> DataFrame:
    return customers.customer_metrics(layers(spark, source_dir).silver, as_of=as_of).select(*customers.METRIC_COLUMNS)


def score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.score_distribution(layers(spark, source_dir).gold_customers)


def rfm_score_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rfm_score_thresholds(layers(spark, source_dir).gold_customers)


def segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_distribution(layers(spark, source_dir).gold_customers)


def customer_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_sample(layers(spark, source_dir).gold_customers)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(layers(spark, source_dir).gold_customers)


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.executive_summary(customers.valid_customers(layers(spark, source_dir).customer_metrics))


def segment_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_insights(layers(spark, source_dir).gold_customers)


def segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_revenue(layers(spark, source_dir).gold_customers)


def segment_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_by_country(layers(spark, source_dir).gold_customers)


def top_rfm_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_rfm_combinations(layers(spark, source_dir).gold_customers)


def rfm_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rfm_grid(layers(spark, source_dir).gold_customers)


# --- product, time and place reports ----------------------------------------


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    # The ranks of the product table are not shown, so the unranked rows do.
    return reports.top_products(layers(spark, source_dir).product_measures)


def top_product_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_product_labels(layers(spark, source_dir).product_measures)


def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_summary(layers(spark, source_dir).gold_timeseries)


def monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_trends(layers(spark, source_dir).gold_timeseries)


def country_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_totals(layers(spark, source_dir).gold_geography)


def recent_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.recent_days(layers(spark, source_dir).gold_daily)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and rows of silver and each gold table, stacked.  Scores and
    ranks add columns only, so the unranked customer and product rows do."""
    run = with_saved_lines(spark, source_dir)
    sources = [
        ("silver", run.silver, "TotalPrice"),
        ("gold_customers", customers.valid_customers(run.customer_metrics), "Monetary"),
        ("gold_products", run.product_measures, "TotalRevenue"),
        ("gold_timeseries", run.gold_timeseries, "TotalRevenue"),
        ("gold_geography", run.gold_geography, "TotalRevenue"),
        ("gold_daily", run.gold_daily, "DailyRevenue"),
    ]
    out = None
    for order, (name, df, col) in enumerate(sources):
        one = df.agg(
            F.coalesce(F.sum(to_cents(col)), F.lit(0)).alias("_cents"), F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(order).alias("_order"), F.lit(name).alias("source"), from_cents("_cents").alias("revenue"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out.orderBy("_order").drop("_order")


# --- sales and activity analyses --------------------------------------------


def invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.invoice_totals(layers(spark, source_dir).silver)


def product_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.product_category_summary(layers(spark, source_dir).silver)


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.monthly_active_customers(layers(spark, source_dir).silver)


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.new_vs_returning_monthly(layers(spark, source_dir).silver)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.cohort_retention(layers(spark, source_dir).silver)


def customer_interpurchase_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.customer_interpurchase_gap(layers(spark, source_dir).silver)


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.monthly_revenue_growth(layers(spark, source_dir).silver)


def weekday_hour_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.weekday_hour_revenue(layers(spark, source_dir).silver)


def daily_revenue_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_revenue_calendar(layers(spark, source_dir).silver)


def product_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.product_monthly_sales(layers(spark, source_dir).silver)


def invoices_spanning_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.invoices_spanning_hours(layers(spark, source_dir).silver)


def update_arrival_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.update_arrival_delays(Inputs(prepare(spark), source_dir).invoice_updates)


# --- sketches, sampling and segment history ---------------------------------


def approx_distinct_customers_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_country_month(layers(spark, source_dir).silver)


def approx_rfm_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_rfm_cutoffs(customers.valid_customers(layers(spark, source_dir).customer_metrics))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_top_products(layers(spark, source_dir).silver)


def approx_median_invoice_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_median_invoice_value(layers(spark, source_dir).silver)


def stratified_customer_sample(spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """One tenth of the customers of every segment, drawn at random."""
    customers_df = layers(spark, source_dir).gold_customers.select(
        "CustomerID", "Country", "CustomerSegment", "Monetary", "Frequency", "Recency"
    )
    return sampling.stratified_sample(customers_df, "CustomerSegment", ["CustomerID", "Country"], fraction, seed)


def segment_migration(
    spark: SparkSession, source_dir: str, before: str = "2023-01-01 00:00:00", after: str = "2024-01-01 00:00:00"
) -> DataFrame:
    run = layers(spark, source_dir)
    return history.segment_migration(run.silver, run.inputs.segment_codes, before, after)


def customer_segment_history(
    spark: SparkSession, source_dir: str, first: date = date(2022, 1, 31), last: date = date(2023, 12, 31)
) -> DataFrame:
    """Segment validity periods over month ends, merged one month end at a
    time into a saved history table."""
    run = layers(spark, source_dir)
    store = TableStore(spark)
    metrics = history.month_end_metrics(run.silver, first, last)
    snapshots = (
        history.scored_snapshots(metrics, run.inputs.segment_codes)
        .select("CustomerID", "Country", "snapshot", "CustomerSegment")
        .checkpoint(eager=True)
    )
    before, ends = None, history.month_ends(first, last)
    for month_end in ends:
        snapshot = snapshots.where(F.col("snapshot") == F.lit(month_end))
        runs = history.open_runs(before, snapshot, month_end)
        store.write_partition(runs, "segment_runs", "month_end", month_end)
        before = store.read("segment_runs").where(F.col("month_end") == F.lit(month_end))
    runs = store.read("segment_runs").where(F.col("month_end").between(F.lit(ends[0]), F.lit(ends[-1])))
    return history.validity_periods(runs, ends[-1])


# --- baskets and learning ---------------------------------------------------


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_pair_affinity(layers(spark, source_dir).silver)


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(layers(spark, source_dir).silver)


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.association_rules(layers(spark, source_dir).silver)


def rfm_kmeans_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    run = layers(spark, source_dir)
    return learning.rfm_kmeans_clusters(customers.valid_customers(run.customer_metrics))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.product_recommendations(layers(spark, source_dir).silver)


def customer_spend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.customer_spend_forecast(layers(spark, source_dir).silver)


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast weekly units per product; the held-out error is logged."""
    silver = layers(spark, source_dir).silver
    learned = demand.learn_demand(silver)
    if learned:
        log.info("demand forecast: method %s, held-out error %s", demand.METHODS[learned.method], learned.held_out_errors[learned.method])
    return demand.product_demand_forecast(silver, learned)


def demand_forecast_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = layers(spark, source_dir).silver
    return demand.demand_forecast_errors(silver, demand.learn_demand(silver))


def cancellation_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.cancellation_rates(Inputs(prepare(spark), source_dir).invoice_lines)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.basket_size_distribution(layers(spark, source_dir).silver)
