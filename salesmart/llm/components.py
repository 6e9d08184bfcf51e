"""Connected components of a link table, by Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import checkpointed


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Join every node's neighbours to the smallest of them.  ``larger``: only
    the neighbours above the node, which shortens paths; otherwise those below
    it and the node itself, which merges trees."""
    if larger:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    rows = both.join(least, "a")
    if larger:
        out = rows.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = rows.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return out.where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """For links (a, b) between nodes of any ordered type, the smallest node
    of each linked node's component: columns node, root.  Nodes without links
    do not appear.  Alternates two star operations until nothing changes;
    hubs only meet map-side-combined minima and splittable joins."""
    edges = checkpointed(links.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        edges = checkpointed(_stars(_stars(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
