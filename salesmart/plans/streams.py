"""Streaming jobs over a data folder's feed.

Each job consumes the folder's ``invoice_updates`` files as a stream until
no new file is left, and returns the table it maintains.  Each job has a
database of its own for each data folder.  Its checkpoint lies in the folder
of one of its tables, so the next call goes on where the last one ended or
stopped for as long as the catalog keeps the tables, and never without them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.operators import enrich, upsert
from salesmart.plans.layers import Layers
from salesmart.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from salesmart.session import prepare, run_timestamp
from salesmart.sources.inputs import Inputs
from salesmart.sources.store import TableStore
from salesmart.streaming import feed

#: Bytes of new feed files that a micro-batch takes together.  Each batch updates
#: whole tables, so one for every small file would repeat that work for each file.
BATCH_BYTES = 1 << 30


def feed_files(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """The folder and file pattern of the feed, which is either one file or,
    as Spark writes tables, a folder of part files."""
    path = Inputs(spark, source_dir).path("invoice_updates")
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.getFileStatus(found).isDirectory():
        return path, "*.parquet"
    return source_dir, "invoice_updates*.parquet"


def _setup(spark: SparkSession, job: str, source_dir: str):
    prepare(spark)
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    store = TableStore(spark, f"stream_{job}_{source}")
    store.create("progress", T.StructType([T.StructField("epoch", T.LongType())]))
    return store, f"{store.location('progress')}/_checkpoint"


def streaming_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    store, checkpoint = _setup(spark, "bronze", source_dir)
    folder, pattern = feed_files(spark, source_dir)
    feed.run_feed_stream(spark, folder, store, checkpoint, pattern=pattern, bytes_per_batch=BATCH_BYTES)
    return store.read("bronze_stream").select(*feed.FEED_BRONZE_COLUMNS)


def _aggregate(spark: SparkSession, source_dir: str, agg: feed.RunningAggregate) -> DataFrame:
    store, checkpoint = _setup(spark, agg.name, source_dir)
    folder, pattern = feed_files(spark, source_dir)
    feed.run_feed_stream(spark, folder, store, checkpoint, [agg], pattern=pattern, bytes_per_batch=BATCH_BYTES)
    return agg.current(store.read(agg.name))


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.daily_revenue(_aggregate(spark, source_dir, feed.daily_revenue_aggregate()))


def streaming_country_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.country_month_revenue(_aggregate(spark, source_dir, feed.country_month_aggregate()))


def streaming_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.customer_metrics(_aggregate(spark, source_dir, feed.customer_aggregate()))


def streaming_silver_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver built from the export, then kept current by upserting each
    micro-batch of the feed."""
    store, checkpoint = _setup(spark, "silver", source_dir)
    inputs = Inputs(spark, source_dir)
    if not store.exists("silver"):
        Layers(inputs, store).silver
    rules = inputs.category_rules

    def upsert_rows(rows: DataFrame, epoch: int) -> None:
        # The stream hands over rows already cleaned as bronze, each message once.
        lines = enrich.enrich_lines(rows.select(*BRONZE_COLUMNS), rules, run_timestamp())
        upsert.merge_into_silver(store, lines)

    folder, pattern = feed_files(spark, source_dir)
    feed.run_feed_stream(spark, folder, store, checkpoint, on_rows=upsert_rows, pattern=pattern, bytes_per_batch=BATCH_BYTES)
    return store.read("silver").select(*SILVER_COLUMNS)
