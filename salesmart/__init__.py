"""salesmart: sales-transaction analytics on Spark.

Invoice lines are cleaned into a bronze table, enriched and deduplicated into
silver, and aggregated into customer, product, time-series, geography and daily
gold tables, with reports and analyses on top.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark built-ins, so Catalyst
plans it and the work is distributed by Spark's shuffles.

Packages:

* ``salesmart.functions`` – column expressions: time parsing, exact money
  arithmetic, calendar parts, category rules.
* ``salesmart.operators`` – table operators (cleaning, enrichment, ranking,
  customers, marts, reports, analyses, baskets, sketches, learning).
* ``salesmart.sources`` – input readers and the Parquet table store.
* ``salesmart.plans`` – jobs that compose operators into runnable queries
  taking ``(spark, source_dir)``.
* ``salesmart.streaming`` – Structured Streaming jobs over the update feed.
"""

__version__ = "0.1.0"
