"""Near-duplicate documents: a forest of sorted MinHash signatures.

Texts with the same set of five-word shingles form a class and are handled
once.  Every class gets a sketch of one byte per MinHash function.  The
sketches are sorted in several orders, each starting at another byte, and
neighbours in an order, which share the longest prefixes, become candidates.
In a sparse region neighbours share two bytes, in a crowded one many more, so
the depth adapts to the region without a fixed band size, and a group of any
size is spread over tasks by range partitioning.  Candidates are confirmed on
their full shingle sets, and links are joined into components.  Texts near a
large group that found no link to it are then compared with its hubs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import component_roots
from salesmart.llm.tables import checkpointed, in_one_column, shuffle_partitions, texts_only
from salesmart.llm.words import byte_groups, mix, shingle_set, word_hashes

SKETCH_BYTES = 96
ORDERS = 16
#: Neighbours on each side that are compared in each order.
REACH = 16
#: The sketch estimates a similarity with a standard deviation of about 0.04, so
#: this lets all but one in a million similar pairs through to the full check.
SLACK = 0.2
#: Pairs within this much of the threshold that fail the full check show that a
#: text is near a group.
NEAR = 0.08

_rng = np.random.Generator(np.random.PCG64(5))
_MULTIPLY = _rng.integers(0, 2**32, SKETCH_BYTES, dtype=np.uint32) | np.uint32(1)
_FLIP = _rng.integers(0, 2**32, SKETCH_BYTES, dtype=np.uint32)


def sketch_of(shingles: np.ndarray) -> bytes:
    """One byte for the minimum under each hash function."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SKETCH_BYTES, 2**32 - 1, np.uint32)
    for at in range(0, len(x), 1024):
        np.minimum(least, ((x[at : at + 1024, None] ^ _FLIP) * _MULTIPLY).min(0), out=least)
    return ((least * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8).tobytes()


def set_id(shingles: np.ndarray) -> bytes:
    """16 bytes that name a shingle set."""
    return np.array([shingles.sum(), mix(shingles + np.uint64(1)).sum()], np.uint64).tobytes()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, sketches = [], [], []
        for _, data, offsets in byte_groups(batch["text"]):
            words, at = word_hashes(data, offsets)
            for i in range(len(at) - 1):
                shingles = shingle_set(words[at[i] : at[i + 1]])
                sizes.append(len(shingles))
                names.append(set_id(shingles) if len(shingles) else None)
                sketches.append(sketch_of(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(sketches, pa.binary())],
            ["doc_id", "text_id", "n_shingles", "set_id", "sketch"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, sets = [], []
        for _, data, offsets in byte_groups(batch["text"]):
            words, at = word_hashes(data, offsets)
            for i in range(len(at) - 1):
                shingles = shingle_set(words[at[i] : at[i + 1]])
                names.append(set_id(shingles))
                sets.append(shingles.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(sets, pa.binary())], ["set_id", "shingles"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def neighbours(percent: int):
    """Over rows sorted by (turn, sketch): pairs of near rows whose sketches
    and set sizes allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            names, sketches = _matrix(batch["set_id"]), _matrix(batch["sketch"])
            turns, sizes = batch["turn"].to_numpy(), batch["n_shingles"].to_numpy()
            old = 0
            if kept is not None:
                old = len(kept[2])
                names, sketches, turns, sizes = (np.concatenate(x) for x in zip(kept, (names, sketches, turns, sizes)))
            kept = [x[-REACH:] for x in (names, sketches, turns, sizes)]
            region = turns.astype(np.int64) << 16 | sketches[:, 0].astype(np.int64) << 8 | sketches[:, 1]
            first, second, near, at = [], [], [], np.arange(len(region))
            for k in range(1, REACH + 1):
                at = at[at + k < len(region)]
                at = at[region[at] == region[at + k]]
                new = at[at + k >= old]  # earlier pairs came with the batch before
                low, high = np.minimum(sizes[new], sizes[new + k]), np.maximum(sizes[new], sizes[new + k])
                new = new[100 * low >= percent * high]
                alike = (sketches[new] == sketches[new + k]).mean(1)
                new, alike = (x[alike >= percent / 100 - SLACK] for x in (new, alike))
                near.append(alike >= percent / 100 - NEAR)
                first.append(new)
                second.append(new + k)
            a, b = np.concatenate(first), np.concatenate(second)
            width = names.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([x.tobytes() for x in names[a].reshape(-1, width)], pa.binary()),
                    pa.array([x.tobytes() for x in names[b].reshape(-1, width)], pa.binary()),
                    pa.array(np.concatenate(near)),
                ],
                ["x", "y", "near"],
            )

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["left_set"], batch["right_set"]):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return (
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left_set")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right_set")), "b")
        .select("a", "b", "left_set", "right_set")
        .mapInArrow(_confirm(percent), "a binary, b binary")
    )


def _hub_pairs(pairs: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of texts that are near a large group, though not linked with it,
    and the group's hubs.

    In a group of more texts than a search reaches, the partner of a text on
    its edge may never be among the neighbours.  Such a text differs much from
    the common original, so its partners are those that differ least, and
    these have the most links of the group."""
    ends = links.select(F.col("a").alias("node")).union(links.select("b"))
    ranked = ends.groupBy("node").count().join(roots, "node")
    large = ranked.groupBy("root").agg(F.count("*").alias("size")).where(F.col("size") > REACH).select("root")
    order = Window.partitionBy("root").orderBy(F.desc("count"), "node")
    hubs = ranked.withColumn("n", F.row_number().over(order)).where(F.col("n") <= REACH).join(large, "root").select("root", F.col("node").alias("hub"))
    apart = pairs.where("near").select("a", "b").join(links, ["a", "b"], "left_anti")
    both = apart.union(apart.select("b", "a")).toDF("text", "near")
    own = roots.select(F.col("node").alias("text"), F.col("root").alias("own"))
    near = both.join(roots.join(large, "root").withColumnRenamed("node", "near"), "near").select("text", "root").distinct()
    near = near.join(own, "text", "left").where("own is null or own != root").select("text", "root")
    found = near.join(hubs, "root").select(F.least("text", "hub").alias("a"), F.greatest("text", "hub").alias("b")).distinct()
    return found.join(pairs, ["a", "b"], "left_anti")


def _joined(roots: DataFrame, more: DataFrame) -> DataFrame:
    """The roots (node, root) after further links between components."""
    a = roots.select(F.col("node").alias("a"), F.col("root").alias("x"))
    b = roots.select(F.col("node").alias("b"), F.col("root").alias("y"))
    between = more.join(a, "a", "left").join(b, "b", "left").select(F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b"))
    merged = component_roots(between)
    new = merged.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return roots.join(new, "root", "left").select("node", F.coalesce("top", "root").alias("root")).union(
        merged.join(roots, "node", "left_anti").select("node", "root")
    )


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, text_id, n_shingles, root (names the group; null: no words) and
    component_id of every row."""
    docs = texts_only(docs)
    spark = docs.sparkSession
    found = checkpointed(
        docs.withColumn("text_id", F.xxhash64("text")).mapInArrow(
            _sketches, "doc_id long, text_id long, n_shingles long, set_id binary, sketch binary"
        )
    )
    classes = checkpointed(
        found.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    step = SKETCH_BYTES // ORDERS
    turned = [
        F.struct(F.lit(k).alias("turn"), F.concat(F.substring("sketch", k * step + 1, SKETCH_BYTES), F.substring("sketch", 1, k * step)).alias("sketch"))
        for k in range(ORDERS)
    ]
    pairs = (
        classes.select("set_id", "n_shingles", F.explode(F.array(*turned)).alias("t"))
        .select("set_id", "n_shingles", "t.turn", "t.sketch")
        .repartitionByRange(shuffle_partitions(spark), "turn", "sketch", "set_id")
        .sortWithinPartitions("turn", "sketch", "set_id")
        .mapInArrow(neighbours(percent), "x binary, y binary, near boolean")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "near")
        .distinct()
    )
    pairs = checkpointed(pairs)
    members = pairs.select(F.col("a").alias("set_id")).union(pairs.select(F.col("b").alias("set_id"))).distinct()
    wanted = classes.join(members, "set_id").select(F.col("first_id").alias("doc_id")).distinct()
    # a repeated doc_id can bring texts of other classes, which join no pair
    sets = docs.join(wanted, docs.doc_id.eqNullSafe(wanted.doc_id), "left_semi").mapInArrow(
        _sets, "set_id binary, shingles binary"
    )
    sets = checkpointed(sets.dropDuplicates(["set_id"]))
    links = checkpointed(_linked(pairs, sets, percent))
    roots = component_roots(links)
    more = _linked(_hub_pairs(pairs, links, roots), sets, percent)
    roots = _joined(roots, more)
    rooted = classes.join(roots, classes.set_id == roots.node).select("set_id", "first_id", "root")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = rooted.join(least, "root").select("set_id", "root", "component_id")
    alone = classes.join(linked, "set_id", "left_anti").select("set_id", F.col("set_id").alias("root"), F.col("first_id").alias("component_id"))
    return found.join(linked.union(alone), "set_id", "left").select(
        "doc_id", "text_id", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity
    of at least ``percent`` / 100, over any chain of such links.

    Returns one row per document: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (true where both are the same).
    Texts without words, empty or null, are linked with nothing and kept.
    Rows repeated as a whole come back as often as they came, each with the
    same values.  Other columns are ignored.
    """
    return _grouped(docs, percent).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def deduplicate(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one document of each group, with all its columns: the one with the
    smallest doc_id, a null id last.  Texts without words all stay, except
    rows that repeat both id and text."""
    rows = _grouped(docs, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_id")).alias("x")
    chosen = rows.where("root is not null").groupBy("root").agg(first).select("x.doc_id", "x.text_id")
    chosen = chosen.union(rows.where("root is null").select("doc_id", "text_id").distinct())
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"))
    return (
        in_one_column(docs)
        .withColumns({"doc_id": F.col("document.doc_id"), "text_id": F.xxhash64(F.col("document.text").cast("string"))})
        .join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_id") == F.col("_text")), "left_semi")
        .dropDuplicates(["doc_id", "text_id"])
        .select("document.*")
    )
