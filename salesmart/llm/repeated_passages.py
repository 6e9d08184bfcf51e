"""Passages that occur in an earlier document, cut out byte by byte.

A passage of 50 bytes repeats if the same bytes start in a document with a
smaller id.  Every passage has an anchor: the run of 16 bytes in it with the
smallest hash.  Neighbouring passages mostly share their anchor and are handled
together, as a segment of text.  Equal passages have equal anchors, so they meet
by a shuffle on it:

1. Blocks of documents send their anchors to buckets, which answer with those
   that occur in several documents.
2. Blocks send the segments around these, each distinct one once.  Where an
   anchor has different segments, the bucket builds a run-length index of them:
   the Burrows-Wheeler transform, of which only the runs are kept, and the
   smallest document of each stretch of suffixes that agree on 50 bytes.  Every
   segment is then streamed through the index from its end, which tells the
   first document of each of its passages.
3. Blocks cut out what was answered.

Around an anchor that very many documents have, for instance in a common line,
single passages are sent instead, spread by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import shuffle_partitions, texts_only
from salesmart.llm.words import BASE, CASED, GROUP_BYTES, _power_tables, byte_groups, mix

PASSAGE, ANCHOR = 50, 16
BLOCK_BYTES = 2 << 20
#: Bytes of text per bucket, and symbols per index in it.
BUCKET_BYTES = 16 << 20
INDEX_SYMBOLS = 1 << 20
#: Documents with an anchor from which on its passages are spread one by one.
CROWD = 5000

_LAST = np.iinfo(np.int64).max  # stands for a null doc_id, which comes after all others
_HALF = np.uint64(32)
_PLACE = np.uint64((1 << 20) - 1)
_WEIGHTS = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(PASSAGE - 1, BASE)]))


class Segments:
    """Runs of passages with one anchor, in all texts of a block.

    The upper half of an anchor is its bucket, the lower half names it there.
    Different anchors can share a name, which only makes them one group."""

    def __init__(self, docs: pa.Table, n_buckets: int):
        self.texts = docs["text"].combine_chunks()
        self.ids = docs["doc_id"].combine_chunks().fill_null(_LAST).to_numpy(False)
        self.data, parts = [], []
        at = 0
        for row, data, offsets in byte_groups(self.texts):
            self.data.append(data)
            for start, *found in _segments(data, offsets):
                parts.append((start + at, *found[:-1], found[-1] + row))
            at += len(data)
        self.data = np.concatenate([np.zeros(0, np.uint8), *self.data])
        kinds = (np.int64, np.int64, np.uint64, np.uint64, np.int64)
        columns = zip(*parts) if parts else ([],) * 5
        self.start, self.passages, anchor, self.hash, self.text = (np.concatenate([np.zeros(0, k), *c]) for k, c in zip(kinds, columns))
        self.anchor = (anchor >> _HALF) % np.uint64(n_buckets) << _HALF | anchor & np.uint64(2**32 - 1)

    def take(self, chosen: np.ndarray) -> None:
        for name in ("start", "passages", "anchor", "hash", "text"):
            setattr(self, name, getattr(self, name)[chosen])

    def split(self, crowded: np.ndarray) -> np.ndarray:
        """Part the given segments into single passages, and return which
        segments these are now."""
        times = np.where(crowded, self.passages, 1)
        step = _ramp(times)
        self.take(np.repeat(np.arange(len(times)), times))
        single = np.repeat(crowded, times)
        self.start = self.start + step
        self.passages = np.where(single, 1, self.passages)
        where = np.flatnonzero(single)
        for i in range(0, len(where), 1 << 14):
            some = where[i : i + (1 << 14)]
            self.hash[some] = mix((CASED[self.data[self.start[some, None] + np.arange(PASSAGE)]] * _WEIGHTS).sum(1))
        return single


def _ramp(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after another."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _segments(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """Start, number of passages, anchor hash, hash and text of each segment."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for begin in range(0, len(data) - PASSAGE + 1, GROUP_BYTES):
        part = data[begin : begin + GROUP_BYTES + PASSAGE - 1]
        n = len(part) - PASSAGE + 1
        up, down = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(CASED[part] * up[: len(part)], out=total[1:])
        grams = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[: len(part) - ANCHOR + 1])
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, wanted = 1, PASSAGE - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = least & _PLACE
        end = ends[begin : begin + n]
        inside = np.arange(begin + PASSAGE, begin + PASSAGE + n) <= end
        new = np.ones(n, bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (end[1:] != end[:-1]) | (inside[1:] != inside[:-1])
        start = np.flatnonzero(new)
        stop = np.append(start[1:], n)
        start, stop = start[inside[start]], stop[inside[start]]
        name = mix((total[stop + PASSAGE - 1] - total[start]) * down[start])
        yield start + begin, stop - start, grams[anchors[start].astype(np.int64)], name, np.searchsorted(offsets, start + begin, "right") - 1


def _table(columns: dict[str, list], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array(columns[name], kinds[kind]) for name, kind in fields})


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(buckets, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        if len(rows):
            yield int(buckets[rows[0]]), rows


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


SENT_ANCHORS = "bucket int, block long, names binary, counts binary"
SHARED = "block long, anchors binary, crowded binary"
SENT_SEGMENTS = "bucket int, block long, hashes binary, docs binary, several binary, names binary, sizes binary, bytes binary, crowded binary"
FIRST = "block long, hashes binary, docs binary, earlier binary, crowded binary"


def _names(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


def _send_anchors(n_buckets: int):
    """Each distinct anchor of a block with the number of its documents, at most 255."""

    def run(docs: pa.Table) -> pa.Table:
        found, out = Segments(docs, n_buckets), {name: [] for name in _names(SENT_ANCHORS)}
        order = np.lexsort((found.text, found.anchor))
        anchor, text = found.anchor[order], found.text[order]
        new = np.ones(len(order), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        anchor, counts = np.unique(anchor[new], return_counts=True)
        for bucket, rows in _by_bucket(anchor >> _HALF):
            values = (bucket, docs["block"][0].as_py(), anchor[rows].astype(np.uint32).tobytes(), np.minimum(counts[rows], 255).astype(np.uint8).tobytes())
            for name, value in zip(out, values):
                out[name].append(value)
        return _table(out, SENT_ANCHORS)

    return run


def _find_shared(sent: pa.Table) -> pa.Table:
    """Tell every block which of its anchors occur in several documents, and in a crowd."""
    names, group = np.unique(_joined(sent["names"], np.uint32), return_inverse=True)
    counts = np.bincount(group, _joined(sent["counts"], np.uint8))
    anchors = names.astype(np.uint64) | np.uint64(sent["bucket"][0].as_py()) << _HALF
    out = {"block": sent["block"].to_pylist(), "anchors": [], "crowded": []}
    for part in np.split(group, np.cumsum([len(x) for x in sent["counts"].to_pylist()])[:-1]):
        part = part[counts[part] > 1]
        out["anchors"].append(anchors[part].tobytes())
        out["crowded"].append((counts[part] >= CROWD).tobytes())
    return _table(out, SHARED)


def _member(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a sorted table, and whether the values are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _send_segments(n_buckets: int):
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        out = {name: [] for name in _names(SENT_SEGMENTS)}
        known = _joined(shared["anchors"], np.uint64)
        if not len(known) or not len(docs):
            return _table(out, SENT_SEGMENTS)
        order = np.argsort(known)
        found = Segments(docs, n_buckets)
        at, there = _member(found.anchor, known[order])
        found.take(there)
        crowded = found.split(_joined(shared["crowded"], bool)[order][at[there]])
        ids = found.ids[found.text]
        order = np.lexsort((ids, found.hash))
        names = found.hash[order]
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
        last = np.append(first[1:], len(names)) - 1
        several = ids[order[last]] > ids[order[first]]
        one = order[first]
        # single passages are a group each
        names = np.where(crowded[one], found.hash[one], found.anchor[one])
        buckets = np.where(crowded[one], (names >> _HALF) % np.uint64(n_buckets), names >> _HALF)
        for bucket, rows in _by_bucket(buckets):
            mine = one[rows]
            sizes = found.passages[mine] + PASSAGE - 1
            values = (
                bucket, docs["block"][0].as_py(), found.hash[mine].tobytes(), ids[mine].tobytes(), several[rows].tobytes(),
                names[rows].astype(np.uint32).tobytes(), sizes.astype(np.uint8).tobytes(),
                found.data[np.repeat(found.start[mine], sizes) + _ramp(sizes)].tobytes(),
                np.unique(found.anchor[mine][crowded[mine]]).tobytes(),
            )
            for name, value in zip(out, values):
                out[name].append(value)
        return _table(out, SENT_SEGMENTS)

    return run


class RunLengthIndex:
    """The Burrows-Wheeler transform of texts, kept as its runs.

    Suffixes are sorted with the texts' ends first, in the order of the texts.
    ``documents`` belong to the texts, and each stretch of suffixes that agree on
    a passage keeps the smallest of them."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, documents: np.ndarray):
        ends = np.cumsum(sizes + 1) - 1
        n = int(ends[-1]) + 1
        left = np.repeat(ends, sizes + 1) - np.arange(n)  # symbols up to the text's end
        symbols = np.full(n, -1, np.int16)
        symbols[left > 0] = data
        order, passage = self._sorted(symbols, left)
        before = symbols[order - 1]
        self.run_start = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        symbol, length = before[self.run_start], np.diff(np.append(self.run_start, n))
        by_symbol = np.argsort(symbol, kind="stable")
        # suffixes that start with a run's symbols follow each other in the same order
        self.run_goes_to = np.empty(len(symbol), np.int64)
        self.run_goes_to[by_symbol] = np.cumsum(length[by_symbol]) - length[by_symbol]
        first, rest = passage[0][order], passage[1][order]
        self.stretch = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])))
        self.first_document = np.minimum.reduceat(np.repeat(documents, sizes + 1)[order], self.stretch)

    @staticmethod
    def _sorted(symbols: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """The order of all suffixes, equal ones by place, and two ranks that
        together tell their first 50 symbols apart.

        Sorted by their first 7 symbols, then those that are still equal by
        twice as many, and so on."""
        n, width = len(symbols), 7
        key = np.minimum(left, width).astype(np.uint64)
        padded = np.append(np.maximum(symbols, 0), np.zeros(width, np.int16)).astype(np.uint64)
        for i in range(width):
            key |= np.where(left > i, padded[i : i + n], np.uint64(0)) << np.uint64(8 * (width - i))
        order = np.argsort(key)
        key = key[order]
        rank, equal, passage = np.empty(n, np.int64), np.arange(n), None
        suffixes = order
        while True:
            start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
            size = np.diff(np.append(start, len(key)))
            rank[suffixes] = np.repeat(equal[start], size)
            equal = equal[np.repeat(size > 1, size)]
            suffixes = order[equal]
            if width <= PASSAGE < 2 * width:
                more = PASSAGE - width
                passage = rank.copy(), np.where(left > more, np.append(rank[more:], np.zeros(more, np.int64)), -1)
            if passage and (not len(equal) or width > left[suffixes].max()):
                break
            following = np.where(left[suffixes] > width, rank[np.minimum(suffixes + width, n - 1)] + 1, 0)
            key = rank[suffixes] * (n + 1) + following
            by_key = np.argsort(key)
            key, suffixes = key[by_key], suffixes[by_key]
            order[equal] = suffixes
            width *= 2
        order[equal] = suffixes[np.argsort(rank[suffixes] * n + suffixes)]
        return order, passage

    def stream(self, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Read all texts from their ends.  Yields texts, the start of a passage
        in each, and the first document that has it."""
        texts = np.arange(len(sizes))
        at = texts
        for read in range(1, int(sizes.max()) + 1):
            texts, at = texts[sizes[texts] >= read], at[sizes[texts] >= read]
            run = np.searchsorted(self.run_start, at, "right") - 1
            at = self.run_goes_to[run] + at - self.run_start[run]
            if read >= PASSAGE:
                yield texts, sizes[texts] - read, self.first_document[np.searchsorted(self.stretch, at, "right") - 1]


def _find_first(sent: pa.Table) -> pa.Table:
    """For each segment the first document that has all of it, and as bits the
    passages that occur even before that one."""
    kinds = {"hashes": np.uint64, "docs": np.int64, "names": np.uint32, "sizes": np.uint8, "several": bool, "bytes": np.uint8}
    hashes, docs, names, sizes, several, data = (_joined(sent[c], kind) for c, kind in kinds.items())
    sizes = sizes.astype(np.int64)
    order = np.lexsort((docs, hashes, names))
    new = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (names[order][1:] != names[order][:-1]))
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    one = order[new]  # distinct segments, sorted by anchor
    earlier = np.zeros(len(one), np.uint64)
    anchor = np.cumsum(np.append(False, names[one][1:] != names[one][:-1]))
    mixed = np.flatnonzero(np.bincount(anchor)[anchor] > 1)
    # an index holds all segments of some anchors
    symbols = np.cumsum(np.bincount(anchor, sizes[one] + 1))[anchor[mixed]] // INDEX_SYMBOLS
    starts = np.cumsum(sizes) - sizes
    for part in np.split(mixed, np.flatnonzero(np.diff(symbols)) + 1):
        if len(part):
            mine, size = one[part], sizes[one[part]]
            index = RunLengthIndex(data[np.repeat(starts[mine], size) + _ramp(size)], size, docs[mine])
            for texts, place, document in index.stream(size):
                earlier[part[texts]] |= (document < docs[mine[texts]]).astype(np.uint64) << place.astype(np.uint64)
    repeats = (np.bincount(group) > 1) | (np.bincount(group, several) > 0) | (earlier > 0)
    out = {name: [] for name in _names(FIRST)}
    lengths = [len(x) for x in sent["sizes"].to_pylist()]
    for block, crowded, rows in zip(sent["block"].to_pylist(), sent["crowded"].to_pylist(), np.split(np.arange(len(group)), np.cumsum(lengths)[:-1])):
        rows = rows[repeats[group[rows]]]
        if len(rows):
            mine = group[rows]
            for name, value in zip(out, (block, hashes[rows].tobytes(), docs[one[mine]].tobytes(), earlier[mine].tobytes(), crowded)):
                out[name].append(value)
    return _table(out, FIRST)


def _cut(n_buckets: int):
    return lambda docs, first: _without_repeats(docs, first, n_buckets)


def _without_repeats(docs: pa.Table, first: pa.Table, n_buckets: int) -> pa.Table:
    texts = docs["text"].combine_chunks()
    sizes = np.array([len(x) for x in texts.cast(pa.binary()).fill_null(b"").to_pylist()], np.int64)
    ends = np.cumsum(sizes)
    removed = np.zeros(int(sizes.sum()) + 1, np.int32)
    data = None
    if len(first):
        found = Segments(docs, n_buckets)
        data = found.data
        hashes = _joined(first["hashes"], np.uint64)
        order = np.argsort(hashes)
        hashes, owner, earlier = hashes[order], _joined(first["docs"], np.int64)[order], _joined(first["earlier"], np.uint64)[order]
        crowded = np.unique(_joined(first["crowded"], np.uint64))
        found.split(_member(found.anchor, crowded)[1])
        at, there = _member(found.hash, hashes)
        found.take(there)
        at = at[there]
        bits = np.where(found.ids[found.text] > owner[at], np.uint64(2**64 - 1), earlier[at])
        place = _ramp(found.passages)
        gone = (np.repeat(bits, found.passages) >> place.astype(np.uint64)) & np.uint64(1) > 0
        start = (np.repeat(found.start, found.passages) + place)[gone]
        np.add.at(removed, start, 1)
        np.add.at(removed, start + PASSAGE, -1)
    gone = np.cumsum(removed[:-1]) > 0
    kept, n_removed, n_spans = [], [], []
    for text, end, size in zip(texts, ends, sizes):
        mine = gone[end - size : end]
        n_removed.append(int(mine.sum()))
        n_spans.append(int((mine[1:] & ~mine[:-1]).sum() + (size > 0 and mine[0])))
        kept.append(data[end - size : end][~mine].tobytes() if n_removed[-1] else (text.as_py() or "").encode())
    columns = {"n_bytes": sizes, "n_removed": n_removed, "n_spans": n_spans}
    return pa.table({"doc_id": docs["doc_id"], **{k: pa.array(v, pa.int64()) for k, v in columns.items()}, "kept": pa.array(kept, pa.binary())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every 50-byte passage out of a text that also starts in a document
    with a smaller doc_id.

    Texts are UTF-8 bytes, matches never cross documents, and what repeats is
    judged on the texts as they came.  Returns doc_id, n_bytes, n_removed,
    n_spans (runs of removed bytes) and kept, the remaining bytes, which can
    begin or end inside a character.  Null texts are empty.  A null doc_id comes
    after all others; rows with equal ids don't repeat each other.  Other
    columns are ignored.
    """
    docs = texts_only(docs)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(total // BUCKET_BYTES + 1, shuffle_partitions(docs.sparkSession))
    # used three times; Spark shuffles it once
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(total // BLOCK_BYTES + 1))).groupBy("block")
    anchors = blocks.applyInArrow(_send_anchors(n_buckets), SENT_ANCHORS)
    shared = anchors.groupBy("bucket").applyInArrow(_find_shared, SHARED)
    segments = blocks.cogroup(shared.groupBy("block")).applyInArrow(_send_segments(n_buckets), SENT_SEGMENTS)
    first = segments.groupBy("bucket").applyInArrow(_find_first, FIRST)
    return blocks.cogroup(first.groupBy("block")).applyInArrow(_cut(n_buckets), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
