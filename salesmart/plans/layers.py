"""The bronze, silver and gold layers of one run.

:class:`Layers` builds each layer from the one before it.  Without a store
every layer is a lazy DataFrame, so a report over gold compiles into one plan
from the raw scan up.  With a :class:`~salesmart.sources.store.TableStore`
each layer is written and the next one reads the saved table, as a scheduled
pipeline does; one ``created_at`` is stamped on every table of the run.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import cleaning, customers, enrich, marts, upsert
from salesmart.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from salesmart.session import run_timestamp
from salesmart.sources.inputs import Inputs
from salesmart.sources.store import TableStore

GOLD_TABLES = ["gold_customers", "gold_products", "gold_timeseries", "gold_geography", "gold_daily"]
ALL_TABLES = ["bronze", "silver"] + GOLD_TABLES

PARTITIONING = {
    "silver": ["Year", "Month"],
    "gold_timeseries": ["Year"],
    "gold_geography": ["Year"],
    "gold_daily": ["Year", "Month"],
}


class Layers:
    """Bronze, silver and gold for one input folder and one run."""

    def __init__(
        self,
        inputs: Inputs,
        store: TableStore | None = None,
        created_at: datetime | None = None,
        save: set[str] | None = None,
    ):
        self.inputs = inputs
        self.store = store
        self.created_at = created_at or run_timestamp()
        # Tables written when a store is given; all of them by default.
        self.save = set(ALL_TABLES) if save is None else set(save)

    @property
    def spark(self):
        return self.inputs.spark

    def _save(self, df: DataFrame, name: str, merge_schema: bool = False) -> DataFrame:
        if self.store is None or name not in self.save:
            return df
        # Silver has a row for each line; the other partitioned tables are small.
        return self.store.write(df, name, PARTITIONING.get(name, ()), merge_schema=merge_schema, gather=name != "silver")

    @cached_property
    def raw(self) -> DataFrame:
        return self.inputs.invoice_lines

    @cached_property
    def rules(self) -> DataFrame:
        return self.inputs.category_rules

    @cached_property
    def bronze(self) -> DataFrame:
        df = cleaning.clean_lines(self.raw)
        saved = self._save(df, "bronze", merge_schema=True)
        return saved.select(*BRONZE_COLUMNS)

    @cached_property
    def enriched(self) -> DataFrame:
        """Bronze lines enriched for silver, before deduplication."""
        return enrich.enrich_lines(self.bronze, self.rules, self.created_at)

    @cached_property
    def silver(self) -> DataFrame:
        df = enrich.build_silver(self.bronze, self.rules, self.created_at)
        saved = self._save(df, "silver", merge_schema=True)
        if self.store is not None and "silver" in self.save and self.store.exists(upsert.CHANGES):
            upsert.start_changes(self.store)  # changes of the silver table that was replaced
        return saved.select(*SILVER_COLUMNS)

    @cached_property
    def customer_metrics(self) -> DataFrame:
        """Measures per customer before validation, saved once: validation
        counts, scoring and reports all read this one-row-per-customer
        table instead of re-running the line pipeline."""
        return customers.customer_metrics(self.silver).checkpoint(eager=True)

    @cached_property
    def gold_customers(self) -> DataFrame:
        scored = customers.rfm_scores(customers.valid_customers(self.customer_metrics))
        df = (
            customers.rfm_segments(scored, self.inputs.segment_codes)
            .withColumn("created_at", F.lit(self.created_at).cast("timestamp"))
            .select(*customers.GOLD_CUSTOMER_COLUMNS)
        )
        return self._save(df, "gold_customers")

    @cached_property
    def product_measures(self) -> DataFrame:
        """Product rows of the product table without their ranks."""
        return marts.product_performance(self.silver)

    @cached_property
    def gold_products(self) -> DataFrame:
        return self._save(marts.gold_products(self.silver, self.created_at), "gold_products")

    @cached_property
    def gold_timeseries(self) -> DataFrame:
        return self._save(marts.gold_timeseries(self.silver, self.created_at), "gold_timeseries")

    @cached_property
    def gold_geography(self) -> DataFrame:
        return self._save(marts.gold_geography(self.silver, self.created_at), "gold_geography")

    @cached_property
    def gold_daily(self) -> DataFrame:
        return self._save(marts.gold_daily(self.silver, self.created_at), "gold_daily")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def build_all(self) -> dict[str, DataFrame]:
        """Build every table in dependency order."""
        return {name: self.table(name) for name in ALL_TABLES}
