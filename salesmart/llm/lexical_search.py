"""Ranked search for the documents that share the rarest terms with a query.

Documents are indexed in blocks.  A block holds a posting list per query term:
the documents with the term and the score that it adds to each.  Sparse tables
over the lists give the greatest score in any interval of documents, so the sum
over a query's terms bounds every document there.  The search goes on with the
intervals of the highest bounds, scores the document with the greatest score of
one term, and splits the interval there, until no bound reaches the best
documents found so far.

Blocks are searched where they lie, and every task sends its best documents for
each query.  Queries are taken in groups of a limited size, which are sent to
all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import checkpointed, texts_only
from salesmart.llm.words import SIGNS, UNCASED, byte_groups, word_hashes

BLOCK_DOCS = 4096
#: Postings after which a block is closed early.
BLOCK_POSTINGS = 1 << 20
#: Bytes of query texts that are searched for at once.
QUERY_BYTES = 8 << 20
#: Intervals split at the same time.
STEP = 128

INDEX = "n_docs long, n_terms long, doc_ids array<long>, sizes array<long>, terms array<int>, docs array<int>, counts array<int>"


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in byte_groups(column):
        yield row, *word_hashes(data, offsets, UNCASED, SIGNS)


class Queries:
    """The terms of a group of queries, by the place of each query."""

    def __init__(self, texts: pa.Array):
        found = []
        for _, hashes, at in _terms(texts):
            found += [np.unique(hashes[at[i] : at[i + 1]], return_counts=True) for i in range(len(at) - 1)]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(terms for terms, _ in found)]))
        self.terms = [(np.searchsorted(self.vocabulary, terms), counts) for terms, counts in found]


def _indexed(queries):
    def packed(ids, sizes, postings):
        sizes, postings = np.concatenate(sizes), np.concatenate(postings, axis=1)
        terms, docs, counts = postings[:, np.lexsort((postings[1], postings[0]))]
        one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]),
                one(pa.concat_arrays(ids), pa.int64()), one(sizes, pa.int64()),
                one(terms, pa.int32()), one(docs, pa.int32()), one(counts, pa.int32()),
            ],
            [f.split()[0] for f in INDEX.split(", ")],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = queries.value.vocabulary
        ids, sizes, postings, n_docs, n_postings = [], [], [], 0, 0
        for batch in batches:
            for row, hashes, at in _terms(batch["text"]):
                n = len(at) - 1
                term = np.searchsorted(vocabulary, hashes)
                known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == hashes
                doc = np.repeat(np.arange(n_docs, n_docs + n), np.diff(at))[known]
                pairs, counts = np.unique(doc * len(vocabulary) + term[known], return_counts=True)
                ids.append(batch["doc_id"].slice(row, n))
                sizes.append(np.diff(at))
                postings.append(np.array([pairs % len(vocabulary), pairs // len(vocabulary), counts]))
                n_docs, n_postings = n_docs + n, n_postings + len(pairs)
                if n_docs >= BLOCK_DOCS or n_postings >= BLOCK_POSTINGS:
                    yield packed(ids, sizes, postings)
                    ids, sizes, postings, n_docs, n_postings = [], [], [], 0, 0
        if n_docs:
            yield packed(ids, sizes, postings)

    return run


class Block:
    """Posting lists of some documents, one after another, with sparse tables
    of the places of greatest scores."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray, n_terms: int):
        # documents with the same strongest term lie together, which keeps bounds low elsewhere
        strongest = np.full(len(sizes), -1)
        order = np.argsort(scores, kind="stable")
        strongest[docs[order]] = terms[order]
        self.docs = np.argsort(strongest, kind="stable")
        place = np.empty(len(sizes), np.int64)
        place[self.docs] = np.arange(len(sizes))
        keys = terms * len(sizes) + place[docs]
        order = np.argsort(keys)
        self.n, self.keys, self.scores = len(sizes), keys[order], scores[order]
        self.starts = np.searchsorted(self.keys, np.arange(n_terms + 1) * len(sizes))
        longest = int(np.diff(self.starts).max(initial=1))
        levels = [np.arange(len(keys), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            a, b = levels[-1].copy(), levels[-1][1 << k :]
            a[: len(b)] = np.where(self.scores[a[: len(b)]] >= self.scores[b], a[: len(b)], b)
            levels.append(a)
        self.greatest = np.array(levels)

    def bounds(self, left: np.ndarray, right: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals of posting lists, a row per interval and a column per
        term: the sum of their greatest scores, and the place of the greatest."""
        size = right - left
        level = np.frexp(np.maximum(size, 1))[1] - 1
        some = size > 0
        a = self.greatest[level, np.where(some, left, 0)]
        b = self.greatest[level, np.where(some, right - (1 << level), 0)]
        best = np.where(self.scores[a] >= self.scores[b], a, b)
        scores = np.where(some, self.scores[best] * repeats, 0)
        return scores.sum(1), best[np.arange(len(best)), scores.argmax(1)]

    def search(self, terms: np.ndarray, repeats: np.ndarray, least: int, found) -> None:
        """Call ``found`` with documents and their scores until no other one can
        have ``least``.  ``found`` returns the new least score."""
        here = self.starts[terms + 1] > self.starts[terms]
        terms, repeats = terms[here], repeats[here]
        if not len(terms):
            return
        left, right = self.starts[terms][None], self.starts[terms + 1][None]
        bound, top = self.bounds(left, right, repeats)
        while True:
            open_ = bound >= max(least, 1)
            left, right, bound, top = left[open_], right[open_], bound[open_], top[open_]
            if not len(bound):
                return
            order = np.argsort(-bound)
            now, later = order[:STEP], order[STEP:]
            doc = self.keys[top[now]] % self.n
            wanted = terms * self.n + doc[:, None]
            at = np.searchsorted(self.keys, wanted)
            there = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            scores = np.where(there, self.scores[np.minimum(at, len(self.keys) - 1)] * repeats, 0).sum(1)
            least = found(self.docs[doc], scores)
            new_left, new_right = np.concatenate([left[now], at + there]), np.concatenate([at, right[now]])
            new_bound, new_top = self.bounds(new_left, new_right, repeats)
            left, right = np.concatenate([left[later], new_left]), np.concatenate([right[later], new_right])
            bound, top = np.concatenate([bound[later], new_bound]), np.concatenate([top[later], new_top])


def term_weight(n_docs: int, frequencies: np.ndarray) -> np.ndarray:
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequencies + 1))).astype(np.int64)


def _searched(queries, names: pa.Array, weights, n_docs: int, n_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of, weight = queries.value.terms, weights.value
        empty = np.zeros(0, np.int64)
        best = {}  # for each query: scores, ids and whether they are null
        for batch in batches:
            for row in range(len(batch)):
                ids, sizes, terms, docs, counts = (batch[c][row].values for c in ("doc_ids", "sizes", "terms", "docs", "counts"))
                known, ids = ids.is_valid().to_numpy(False), ids.fill_null(0).to_numpy(False)
                sizes, terms, docs, counts = (x.to_numpy(False).astype(np.int64) for x in (sizes, terms, docs, counts))
                length = 75 + 25 * sizes * n_docs // max(n_terms, 1)
                scores = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[docs]))
                block = Block(sizes, terms, docs, scores, len(weight))
                for query, (wanted, repeats) in enumerate(terms_of):

                    def found(docs, scores):
                        old = best.get(query, (empty, empty, empty.astype(bool)))
                        new = [np.concatenate(x) for x in zip(old, (scores, ids[docs], ~known[docs]))]
                        order = np.lexsort((new[1], new[2], -new[0]))[:k]
                        best[query] = [x[order] for x in new]
                        return int(new[0][order[-1]]) if len(order) == k else 1

                    least = int(best[query][0][-1]) if query in best and len(best[query][0]) == k else 1
                    block.search(wanted, repeats, least, found)
        for query, (scores, ids, unknown) in best.items():
            place = pa.array(np.full(len(ids), query))
            yield pa.RecordBatch.from_arrays(
                [place, names.take(place), pa.array(ids, mask=unknown), pa.array(scores)], ["query", "item_id", "doc_id", "score"]
            )

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for every item (item_id, text).

    Terms are runs of ASCII digits, letters and all characters beyond ASCII,
    with A-Z lower-cased.  A document scores more for rare terms, for repeated
    ones and for being short.  All scores are whole numbers.

    Returns item_id, rank (from 1), doc_id and score, only for scores above 0;
    equal scores come by doc_id, null last.  Null and empty texts have no terms.
    Every row counts as a document or an item of its own, also one that repeats
    another.  Other columns are ignored.
    """
    spark, docs = docs.sparkSession, texts_only(docs)
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, out = total // QUERY_BYTES + 1, None
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow()
        names = part["item_id"].combine_chunks()
        queries = spark.sparkContext.broadcast(Queries(part["text"].combine_chunks()))
        n_vocabulary = len(queries.value.vocabulary)
        index = checkpointed((docs if n_vocabulary else docs.limit(0)).mapInArrow(_indexed(queries), INDEX))
        n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        frequencies = np.zeros(n_vocabulary, np.int64)
        counted = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        frequencies[counted["term"].to_numpy()] = counted["count"].to_numpy()
        weights = spark.sparkContext.broadcast(term_weight(n_docs or 0, frequencies))
        kind = items.schema["item_id"].dataType.simpleString()
        found = index.mapInArrow(
            _searched(queries, names, weights, n_docs or 0, n_terms or 0, k), f"query long, item_id {kind}, doc_id long, score long"
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.union(found)
    return out
