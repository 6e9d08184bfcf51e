"""The late-delivery feed: delivery statistics and cleaning of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.times import parse_invoice_time

_MICROS_PER_HOUR = 3_600_000_000.0


def update_arrival_delays(feed: DataFrame) -> DataFrame:
    """Per delivery batch: rows, distinct messages, re-sends, messages with a
    bad time, messages arriving over 24 hours after their line time, and the
    largest delay in hours."""
    parsed = parse_invoice_time("InvoiceDate")
    delay_us = F.unix_micros("received_at") - F.unix_micros(parsed)
    rows = feed.select("batch_id", "msg_id", parsed.alias("_t"), delay_us.alias("_delay"))
    g = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("msg_id").alias("messages"),
        F.count_distinct(F.when(F.col("_t").isNull(), F.col("msg_id"))).alias("bad_dates"),
        F.count_distinct(F.when(F.col("_delay") > 24 * _MICROS_PER_HOUR, F.col("msg_id"))).alias("late_lines"),
        F.max("_delay").alias("_max_delay"),
    )
    return g.select(
        "batch_id", "rows", "messages", (F.col("rows") - F.col("messages")).alias("resent"), "bad_dates",
        "late_lines", (F.col("_max_delay") / F.lit(_MICROS_PER_HOUR)).alias("max_delay_hours"),
    )
