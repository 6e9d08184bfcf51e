"""Values and layouts that samples rarely hold: very large money, odd time
texts, missing values in local frames, feeds stored as folders, and a merge
that was stopped half-way."""

import datetime as dt
import time

import pandas as pd
from pyspark.sql import functions as F

from salesmart.functions.money import line_total, share_pct
from salesmart.functions.times import parse_invoice_time
from salesmart.operators import upsert
from salesmart.plans import streams
from salesmart.session import run_timestamp
from salesmart.sources.inputs import invoice_lines_from_pandas
from tests.helpers import data_dir


def test_shares_of_very_large_totals(spark):
    row = spark.range(1).select(share_pct(F.lit(10**17), F.lit(3 * 10**17)).alias("x")).first()
    assert row.x == 33.33


def test_total_of_a_very_high_price(spark):
    rows = spark.createDataFrame([(3, 2e10), (2, 0.565), (1, float("nan")), (1, None)], "Quantity int, UnitPrice double")
    assert [r[0] for r in rows.select(line_total()).collect()] == [6e10, 1.13, None, None]


def test_only_the_stated_time_layout_is_read(spark):
    texts = ["1/5/2023 8:15", "01/05/2023 08:15", "001/5/2023 8:15", "1/5/2023 008:15", "1/5/+12023 8:15", "1/5/23 8:15", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "InvoiceDate string").select(parse_invoice_time()).collect()
    assert [r[0] is not None for r in rows] == [True, True] + [False] * 6


def test_missing_values_of_a_local_frame_are_null(spark):
    frame = pd.DataFrame(
        {"a": ["1", "2"], "b": ["X", None], "c": [float("nan"), "cup"], "d": [1, None], "e": ["1/5/2023 8:15"] * 2, "f": [1.5, None], "g": [7.0, None], "h": ["Spain", None]}
    )
    assert [tuple(r) for r in invoice_lines_from_pandas(spark, frame).collect()] == [
        ("1", "X", None, 1, "1/5/2023 8:15", 1.5, 7.0, "Spain"),
        ("2", None, "cup", None, "1/5/2023 8:15", None, None, None),
    ]


def test_run_time_does_not_depend_on_the_local_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamp = run_timestamp()
        stored = spark.range(1).select(F.unix_timestamp(F.lit(stamp).cast("timestamp"))).first()[0]
    finally:
        monkeypatch.setenv("TZ", "UTC")
        time.tzset()
    assert stored == int(stamp.timestamp()) and abs(stored - dt.datetime.now(dt.timezone.utc).timestamp()) < 60


def test_stream_reads_a_feed_stored_as_a_folder(spark, tmp_path):
    feed = spark.read.parquet(f"{data_dir()}/invoice_updates.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "invoice_updates.parquet"))
    assert streams.streaming_bronze_ingest(spark, str(tmp_path)).count() == streams.streaming_bronze_ingest(spark, data_dir()).count() > 0


def test_small_feed_files_are_taken_together(spark, tmp_path):
    feed = spark.read.parquet(f"{data_dir()}/invoice_updates.parquet")
    feed.repartition(5).write.parquet(str(tmp_path / "invoice_updates.parquet"))
    streams.streaming_bronze_ingest(spark, str(tmp_path))
    store, _ = streams._setup(spark, "bronze", str(tmp_path))
    assert [r[0] for r in store.read("bronze_stream").select("_epoch").distinct().collect()] == [0]


def test_the_map_of_keys_misses_none(spark):
    key = [F.when(F.col("id") > 2, F.col("id").cast("string")).alias("InvoiceNo"), F.lit(None).cast("string").alias("StockCode")]
    lines = spark.range(3000).select(*key, F.col("id").cast("int").alias("CustomerID"))
    keys = upsert.key_map(lines.where("CustomerID % 3 = 0"))
    inside = {r.CustomerID for r in upsert.by_map(lines, keys).collect()}
    outside = {r.CustomerID for r in upsert.by_map(lines, keys, inside=False).collect()}
    assert inside >= set(range(0, 3000, 3)) and len(inside) < 1010
    assert inside | outside == set(range(3000)) and not inside & outside
