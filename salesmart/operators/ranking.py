"""Global ranks without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
These helpers number rows in a total order across the cluster instead:

1. range-partition on the full order (tie-breaks included, so a value shared
   by a third of the rows is still split) and sort inside each partition;
2. record each row's partition and its position inside it;
3. checkpoint the result: range bounds are sampled, so a recomputation could
   cut the partitions differently, and the positions must stay consistent
   with the partition sizes counted next (also after a lost executor);
4. count rows per partition -- a table with one row per partition, whose size
   is bounded by the partition count, not the data -- turn the counts into
   offsets and broadcast them back.

A row's global number is then its partition's offset plus its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    total: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with a 1-based row number in ``order`` (which must be total for a
    deterministic result), optionally with the row count in column ``total``."""
    checkpoint_dir(df.sparkSession)
    parts = _partition_count(df, num_partitions)
    pid = F.spark_partition_id().cast("long")
    ordered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", pid)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid, _POSITION_BITS))
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_pos") + 1
    )
    if total:
        numbered = numbered.withColumn(total, F.col("_total"))
    return numbered.drop("_part", "_pos", "_offset", "_total")


def ntile_from_rank(rank, count, buckets: int) -> Column:
    """The ``ntile(buckets)`` bucket of 1-based ``rank`` among ``count`` rows:
    consecutive buckets whose sizes differ by at most one, larger ones first."""
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(count) if isinstance(count, str) else count
    k = F.lit(buckets)
    q = F.call_function("div", n, k)
    m = F.pmod(n, k)
    big = m * (q + 1)
    small_q = F.when(q > 0, q)
    return F.when(
        r <= big, F.call_function("div", r - 1, q + 1) + 1
    ).otherwise(m + F.call_function("div", r - 1 - big, small_q) + 1).cast("int")




def stacked_ntiles(
    df: DataFrame,
    key: Sequence[str],
    measures: dict[str, Column],
    buckets: int = 5,
    group: Sequence[str] = (),
    tie_break: Sequence[Column] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """``ntile(buckets)`` of every row under several orders in one pass.

    ``measures`` maps an output column to an ascending sort value (negate a
    value to sort it descending).  The rows are stacked narrowly as (group,
    key, measure, value), numbered once with :func:`global_row_number`
    (group and measure lead the order, ``tie_break`` follows the value), and
    pivoted back to one row per (group, key) with one bucket column per
    measure.  One range sort over narrow rows replaces one wide sort per
    measure."""
    tags = list(measures)
    narrow = df.select(
        *group,
        *key,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("_m"), measures[t].cast("double").alias("_v")) for i, t in enumerate(tags)])
        ).alias("_s"),
    ).select(*group, *key, "_s._m", "_s._v")
    order = [F.col(g).asc_nulls_last() for g in group] + [F.col("_m"), F.col("_v").asc_nulls_last(), *tie_break]
    numbered = global_row_number(narrow, order, "_rn", None, num_partitions)
    # One row per (group, measure): bounded by the number of groups times measures.
    starts = numbered.groupBy(*group, "_m").agg(F.min("_rn").alias("_start"), F.count(F.lit(1)).alias("_n"))
    bucketed = numbered.join(F.broadcast(starts), [*group, "_m"]).select(
        *group, *key, "_m", ntile_from_rank(F.col("_rn") - F.col("_start") + 1, F.col("_n"), buckets).alias("_b")
    )
    return bucketed.groupBy(*group, *key).agg(
        *[F.max(F.when(F.col("_m") == i, F.col("_b"))).alias(t) for i, t in enumerate(tags)]
    )


def add_dense_ranks_desc(
    df: DataFrame,
    values: dict[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with a dense rank (highest first, NULL last, no gaps) for each
    ``{rank column: value column}``, all numbered in one distributed pass
    over the stacked distinct values and joined back.  Adaptive execution
    picks each join from the measured size of its rank table."""
    names = list(values)
    stacked = None
    for i, name in enumerate(names):
        one = df.select(F.lit(i).alias("_m"), F.col(values[name]).cast("double").alias("_v")).distinct()
        stacked = one if stacked is None else stacked.unionByName(one)
    order = [F.col("_m"), F.col("_v").desc_nulls_last()]
    numbered = global_row_number(stacked, order, "_rn", None, num_partitions)
    starts = numbered.groupBy("_m").agg(F.min("_rn").alias("_start"))
    ranked = numbered.join(F.broadcast(starts), "_m").select(
        "_m", "_v", (F.col("_rn") - F.col("_start") + 1).cast("int").alias("_rank")
    )
    out = df
    for i, name in enumerate(names):
        lookup = ranked.where(F.col("_m") == i).select(F.col("_v").alias(f"_v{i}"), F.col("_rank").alias(name))
        cond = F.col(values[name]).cast("double").eqNullSafe(lookup[f"_v{i}"])
        out = out.join(lookup, cond, "left").drop(f"_v{i}")
    return out
