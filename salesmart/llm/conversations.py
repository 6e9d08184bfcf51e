"""Conversations logged as growing snapshots, collapsed to the longest.

Chat services often log a conversation again after every turn.  Each turn gets
a hash of its number, role and text; the running sum of these hashes stands for
the conversation up to there.  A conversation whose last sum appears inside a
longer one is a snapshot of it and is dropped by an anti-join.

Everything is made of Spark's own functions.  Running sums are taken in blocks
of turns and then over the blocks' totals, so that a conversation of any length
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import checkpointed

#: Turn numbers in a block.
BLOCK_TURNS = 512


def _running(turns: DataFrame) -> DataFrame:
    """Add size (turns so far) and so_far (their hash) to every turn."""
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    inside = inside.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # hashes are added as 128-bit decimals, which cannot overflow
    mark = F.xxhash64("turn", "role", "text").cast("decimal(20,0)")
    marked = turns.withColumn("mark", mark)
    totals = (
        marked.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.sum("mark").alias("m"))
        .select(
            F.col("conv_id").alias("c"), F.col("block").alias("b"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
            F.coalesce(F.sum("m").over(earlier), F.lit(0)).alias("m_before"),
        )
    )
    summed = marked.withColumn("n", F.count("*").over(inside)).withColumn("m", F.sum("mark").over(inside))
    return summed.join(totals, (F.col("conv_id") == F.col("c")) & (F.col("block") == F.col("b"))).select(
        "conv_id", "block", "turn", "role", "text", (F.col("n") + F.col("n_before")).alias("size"),
        (F.col("m") + F.col("m_before")).cast("decimal(38,0)").alias("so_far"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Keep the turns of conversations that are no snapshot of a longer one.

    Of conversations with equal turns the one with the smallest conv_id stays.
    Turns without conv_id or turn number belong nowhere and are left out; exact
    repeats of a turn count once; a null role or text counts as an empty one.
    Returns conv_id, block, turn, role and text.
    """
    turns = (
        turns.where("conv_id is not null and turn is not null")
        .select(
            F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        )
        .distinct()
        .withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    )
    running = _running(turns).select("conv_id", "size", "so_far")
    sizes = running.groupBy("conv_id").agg(F.max(F.struct("size", "so_far")).alias("last"))
    sizes = checkpointed(sizes.select("conv_id", "last.size", "last.so_far"))
    whole = sizes.groupBy("size", "so_far").agg(F.min("conv_id").alias("conv_id"))
    inner = (
        running.join(sizes.select("conv_id", F.col("size").alias("full")), "conv_id")
        .where("size < full").select("size", "so_far").distinct()
    )
    kept = whole.join(inner, ["size", "so_far"], "left_anti").select("conv_id")
    return turns.join(kept, "conv_id").select("conv_id", "block", "turn", "role", "text")


def render(turns: DataFrame) -> DataFrame:
    """Write kept conversations as training texts: conv_id, n_turns, text.

    Each turn is a role line and its text, which may be empty."""
    blocks = (
        turns.groupBy("conv_id", "block")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("all"))
        .select(
            "conv_id", "block", F.size("all").alias("n"),
            F.array_join(
                F.transform("all", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n"))), ""
            ).alias("text"),
        )
    )
    whole = blocks.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.array_sort(F.collect_list(F.struct("block", "text"))).alias("blocks")
    )
    return whole.select("conv_id", "n_turns", F.array_join("blocks.text", "").alias("text"))


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """Drop snapshots of longer conversations and render the rest."""
    return render(maximal_conversations(turns))
