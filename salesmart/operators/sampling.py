"""Stratified random sampling with exact per-stratum sizes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ranking import global_row_number


def stratified_sample(
    df: DataFrame,
    stratum: str,
    key: list[str],
    fraction: float = 0.1,
    seed: int = 42,
    num_partitions: int | None = None,
) -> DataFrame:
    """Exactly ``ceil(fraction * s)`` rows from each stratum of ``s`` rows,
    every such subset equally likely, reproducible for a seed.

    Each row gets a pseudo-random key hashed from the seed and its ``key``
    columns; a stratum keeps its rows with the smallest keys.  The rows are
    numbered in (stratum, random key) order with the distributed row number,
    so a stratum holding a third of the rows is still split over many tasks.
    """
    share = F.lit(Decimal(str(fraction)))
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_s"))
    wanted = sizes.select(stratum, F.ceil(share * F.col("_s")).cast("long").alias("_take"))
    keyed = df.withColumn("_u", F.xxhash64(F.lit(seed), *[F.col(c) for c in key]))
    order = [F.col(stratum).asc_nulls_last(), F.col("_u")] + [F.col(c).asc_nulls_last() for c in key]
    numbered = global_row_number(keyed, order, "_rn", None, num_partitions)
    starts = numbered.groupBy(stratum).agg(F.min("_rn").alias("_start"))
    # One row per stratum in both lookups: their size is the number of strata.
    joined = numbered.join(F.broadcast(starts), stratum).join(F.broadcast(wanted), stratum)
    kept = joined.where(F.col("_rn") - F.col("_start") < F.col("_take"))
    return kept.select(*df.columns)
