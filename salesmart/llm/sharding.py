"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, so equal texts stand together.
A size-weighted sample of the keys gives quantile boundaries, which cut the
order into many small ranges.  A key that holds more than one range's share
appears as several equal boundaries, and its records are dealt over all ranges
between them.  Exact totals of the ranges then place each record on one running
scale of bytes, and a range that would overfill its shard is subdivided there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import checkpointed, shuffle_partitions, texts_only

#: Sampled keys for each range; the driver holds ranges times this many numbers.
KEYS_PER_RANGE = 10
#: Ranges for each shuffle partition, so that unequal ranges even out.
RANGES_PER_PARTITION = 8
RECORD_BYTES = 8


def _deal(boundaries: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, spread = batch["key"].to_numpy(), batch["spread"].to_numpy()
            low = np.searchsorted(boundaries, key, "left")
            high = np.searchsorted(boundaries, key, "right")
            yield batch.append_column("range", pa.array(low + spread % (high - low + 1), pa.int64()))

    return run


def shard_by_size(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard
    and slot (position in the shard, without gaps from 0).  A null text counts
    as an empty one.  Shard sizes differ from the mean by less than one
    record.  Repeated rows each get their own slot; no rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = checkpointed(
        texts_only(docs).select(
            "doc_id",
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(2**31)).alias("spread"),
        )
    )
    total = keyed.agg(F.sum("size")).first()[0]
    if not total:
        return keyed.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = shuffle_partitions(docs.sparkSession) * RANGES_PER_PARTITION
    # a record is drawn with a probability in proportion to its size; one
    # larger than the step between draws is drawn once for each step
    step = total / (ranges * KEYS_PER_RANGE)
    draws = F.floor(F.col("size") / step + F.rand(11)).cast("int")
    drawn = np.array(
        sorted((r.key, r.n) for r in keyed.select("key", draws.alias("n")).where("n > 0").groupBy("key").agg(F.sum("n").alias("n")).collect()),
        dtype=np.int64,
    ).reshape(-1, 2)
    reached = np.cumsum(drawn[:, 1])
    marks = np.arange(1, ranges) * (reached[-1] / ranges) if len(drawn) else []
    boundaries = drawn[np.searchsorted(reached, marks), 0] if len(drawn) else np.zeros(0, np.int64)
    dealt = checkpointed(
        keyed.mapInArrow(_deal(boundaries), "doc_id long, size long, text_crc32 long, key long, spread long, range long")
    )
    totals = sorted(dealt.groupBy("range").agg(F.sum("size"), F.count("*")).collect())
    offsets, size, rows = [], 0, 0
    for r in totals:
        offsets.append((r[0], size, rows))
        size, rows = size + r[1], rows + r[2]
    offsets = docs.sparkSession.createDataFrame(offsets, "range long, size_before long, rows_before long")
    order = Window.partitionBy("range").orderBy("key", "spread", "doc_id", "size")
    placed = (
        dealt.withColumn("size_to", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("row", F.row_number().over(order))
        .join(F.broadcast(offsets), "range")
        .withColumn("row", F.col("row") - 1 + F.col("rows_before"))
        # the middle of a record decides, so a shard is off by half a record at most
        .withColumn("middle", F.col("size_before") + F.col("size_to") - F.col("size") / 2)
        .select("doc_id", "size", "text_crc32", "row", F.least(F.floor(F.col("middle") * shards / total), F.lit(shards - 1)).cast("int").alias("shard"))
    )
    placed = checkpointed(placed)
    starts = placed.groupBy("shard").agg(F.min("row").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("start")).alias("slot")
    )
