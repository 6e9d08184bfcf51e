"""Keyed upserts into saved, partitioned tables.

Parquet has no in-place update, so an upsert rewrites only the partitions
that change: their new content is written beside the old one, then each
partition is switched to it.  A rerun with the same input finds nothing to
change and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.enrich import keep_latest, keep_latest_order
from salesmart.schema import LINE_KEY, SILVER_COLUMNS
from salesmart.sources.store import TableStore

PARTITIONS = ["Year", "Month"]

# Columns that carry a line's content; created_at only records when it was written.
CONTENT = [c for c in SILVER_COLUMNS if c != "created_at"]

# What the gold tables group lines by: enough to find their rows that a change reaches.
CHANGE_COLUMNS = ["InvoiceDate", "Year", "Month", "StockCode", "Description", "ProductCategory", "CustomerID", "Country"]
CHANGES = "silver_changes"

#: Bits of the map of incoming keys, which goes to every task: 16 MB at most for any feed.
MAP_BITS = 1 << 27


def matching(df: DataFrame, keys: DataFrame, cols: list[str], how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``cols`` occur in ``keys``, NULL equal to
    NULL; with ``left_anti`` the others."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        one = df[c].eqNullSafe(k[f"_k_{c}"])
        cond = one if cond is None else cond & one
    return df.join(k, cond, how)


def in_months(df: DataFrame, months: list) -> DataFrame:
    """The rows of the given (Year, Month) partitions, by literals that reach
    the scan as partition filters."""
    cond = F.lit(False)
    for m in months:
        cond = cond | (F.col("Year").eqNullSafe(F.lit(m["Year"])) & F.col("Month").eqNullSafe(F.lit(m["Month"])))
    return df.where(cond)


def _place() -> Column:
    return F.pmod(F.xxhash64(*LINE_KEY), F.lit(MAP_BITS))


def key_map(lines: DataFrame) -> DataFrame:
    """A bitmap of the lines' keys by hash, in pieces of 4 KB."""
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(_place())).alias("_bits")
    return lines.groupBy(F.bitmap_bucket_number(_place()).alias("_piece")).agg(bits).checkpoint(eager=True)


def by_map(df: DataFrame, keys: DataFrame, inside: bool = True) -> DataFrame:
    """The rows of ``df`` whose key may be in the map, or those whose key surely
    is not, found without moving any row.  The map never misses a key; some
    others share a bit with one and need an exact test."""
    bit = F.bitmap_bit_position(_place())
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    pieces = F.broadcast(keys)
    return df.join(pieces, F.bitmap_bucket_number(_place()) == F.col("_piece"), "left").where(found == F.lit(inside)).select(*df.columns)


def start_changes(store: TableStore) -> None:
    """Begin an empty list of changed silver lines."""
    schema = store.read("silver").select(*CHANGE_COLUMNS).schema
    store.write(store.spark.createDataFrame([], schema), CHANGES)


def merge_into_silver(store: TableStore, incoming: DataFrame, name: str = "silver") -> None:
    """Upsert enriched lines into the saved silver table by (InvoiceNo,
    StockCode, CustomerID), keeping per key the line that wins the
    keep-latest order.  An incoming line identical to the stored one leaves
    it untouched.

    Changed lines, as they were and as they are, are added to the table
    ``silver_changes`` before silver changes, so that tables built on silver
    can be brought up to date later, also after a stop in between.

    Stored lines whose key does not come in are never compared: a small map of
    the incoming keys tells them apart."""
    silver = store.read(name).select(*SILVER_COLUMNS)
    fresh = keep_latest(incoming.select(*SILVER_COLUMNS)).checkpoint(eager=True)
    keys = key_map(fresh)
    stored = matching(by_map(silver, keys), fresh, LINE_KEY).checkpoint(eager=True)
    contenders = stored.withColumn("_old", F.lit(1)).unionByName(fresh.withColumn("_old", F.lit(0)))
    ranked = contenders.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*LINE_KEY).orderBy(*keep_latest_order(), F.col("_old").desc()))
    ).checkpoint(eager=True)
    winners = ranked.where("_rn = 1")
    # A new line that only repeats the stored one is not a change.
    changed = matching(winners.where("_old = 0").drop("_rn", "_old"), stored.select(*CONTENT), CONTENT, "left_anti")
    # A stop between two partitions can leave a stored line beside the one that
    # replaced it, so every stored line that loses goes, whichever line wins.
    losers = ranked.where("_rn > 1 and _old = 1")
    affected = changed.select(*LINE_KEY).unionByName(losers.select(*LINE_KEY)).distinct().checkpoint(eager=True)
    current = matching(winners.drop("_rn", "_old"), affected, LINE_KEY).checkpoint(eager=True)
    replaced = matching(stored, affected, LINE_KEY).checkpoint(eager=True)
    both = current.select(*CHANGE_COLUMNS).unionByName(replaced.select(*CHANGE_COLUMNS)).distinct()
    months = both.select(*PARTITIONS).distinct().collect()  # one row for each calendar month
    if not store.exists(CHANGES):
        start_changes(store)
    if not months:
        return
    store.append(both, CHANGES)
    old = in_months(silver, months)
    # Most lines are copied from where they lie; only those near a change are moved.
    near = matching(by_map(old, keys), affected, LINE_KEY, "left_anti").unionByName(current).hint("rebalance", *PARTITIONS)
    store.replace_partitions(by_map(old, keys, inside=False).unionByName(near), name, [m.asDict() for m in months], gather=False)
