"""Personal data, and the words around it that give it away.

Patterns find addresses and numbers.  Each one's value is a protected entity.
Other words can reveal it too: for every word of a text with an entity, the
corpus shows in how many texts the two stand together and in how many the word
stands at all.  Their pointwise mutual information, as a share of the most that
the entity allows, measures the disclosure.  A word over the threshold is marked
wherever it stands, in texts without the entity as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import checkpointed, in_one_column, texts_only
from salesmart.llm.words import byte_groups, word_hashes

KINDS = ("email", "ip", "card", "phone", "term")
#: Texts in which a word and an entity must stand together.
LEAST_TEXTS = 3
#: Share of the highest mutual information from which a word is marked.
DISCLOSURE = 0.9
#: Bits of a filter for hashes.  It only spares rows that a join would drop.
FILTER_BITS = 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
#: A number's first digit stands after no other digit, so each is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all matches that pass their test, by kind and start."""
    found = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((0, start, m.end()))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append((3, *m.span()))
    return found


def _hashes(values: list[str]) -> np.ndarray:
    column = pa.array([v.replace(" ", "") for v in values], pa.string())
    return np.concatenate([np.zeros(0, np.uint64), *(word_hashes(d, o)[0] for _, d, o in byte_groups(column))])


def _words_apart(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of each word, with (0, 0) for one that touches an entity."""
    taken = sorted((a, b) for _, a, b in found)
    out, k, last = [], 0, 0
    for m in _WORD.finditer(text):
        start, end = m.span()
        while k < len(taken) and taken[k][0] < end:
            last = max(last, taken[k][1])
            k += 1
        out.append((0, 0) if last > start else (start, end))
    return out


_SPANS = "array<struct<kind:int,start:int,end:int>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entities of each text, and its other words if it has any entity."""
    spans = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        all_spans, names, others = [], [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            found = entities(text)
            all_spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            names.append(np.unique(_hashes([text[a:b] for _, a, b in found])).view(np.int64))
            apart = np.array([b > 0 for _, b in _words_apart(text, found)], bool) if found else np.zeros(0, bool)
            others.append(np.unique(_text_words(text)[apart]).view(np.int64) if found else names[-1])
        hashes = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_id"], pa.array(all_spans, spans), pa.array(names, hashes), pa.array(others, hashes)],
            ["doc_id", "text_id", "found", "entities", "words"],
        )


def _text_words(text: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(word_hashes(d, o)[0] for _, d, o in byte_groups(pa.array([text], pa.string())))])


def _filter_of(hashes: DataFrame, name: str):
    """A broadcast table of bits in which those of all hashes are set."""
    place = F.shiftrightunsigned(name, 64 - FILTER_BITS) + 1
    rows = hashes.groupBy(F.bitmap_bucket_number(place).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros((2**FILTER_BITS // 32768, 4096), np.uint8)
    for r in rows:
        out[r.k - 1] = np.frombuffer(r.bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(out.ravel())


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _count_texts(copied, of_copied: bool):
    """In how many texts each word stands.  Texts that can have copies are left
    out, or else are the only ones and give one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_passes(copied.value, batch["text_id"].to_numpy()) == of_copied))
            held = [np.zeros(0, np.uint64)]
            for _, data, offsets in byte_groups(batch["text"]):
                words, at = word_hashes(data, offsets)
                held += [np.unique(words[a:b]) for a, b in zip(at[:-1], at[1:])]
            if of_copied:
                yield pa.RecordBatch.from_arrays([batch["text_id"], pa.array([w.view(np.int64) for w in held[1:]], pa.list_(pa.int64()))], ["text_id", "words"])
            else:
                k, n = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    return run


def disclosing_words(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The words whose disclosure of any entity reaches the threshold.  Copies
    of a text count once everywhere, so copying changes nothing."""
    copies = checkpointed(found.groupBy("text_id").count())
    total = float(max(copies.count(), 2))
    texts = found.where("size(entities) > 0").select("text_id", "entities", "words").dropDuplicates(["text_id"])
    named = texts.select("text_id", F.explode("entities").alias("entity"))
    often = named.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= LEAST_TEXTS)
    named = checkpointed(named.join(often, "entity"))
    copied = _filter_of(copies.where("count > 1"), "text_id")
    single = docs.select("text_id", "text").mapInArrow(_count_texts(copied, False), "word long, n long")
    once = docs.select("text_id", "text").mapInArrow(_count_texts(copied, True), "text_id long, words array<long>").dropDuplicates(["text_id"])
    counts = single.union(once.select(F.explode("words").alias("word"), F.lit(1).cast("long").alias("n")))
    counts = counts.groupBy("word").agg(F.sum("n").alias("n_word")).where(F.col("n_word") >= LEAST_TEXTS)
    words = texts.join(named.select("text_id").distinct(), "text_id", "left_semi").select("text_id", F.explode("words").alias("word"))
    most = F.log(F.lit(total) / F.col("n_entity"))
    shared = lambda together: F.log(together * F.lit(total) / F.col("n_entity") / F.col("n_word"))
    # a pair stands together in no more texts than the entity has
    pairs = words.join(counts, "word").join(named, "text_id").where((most > 0) & (shared(F.col("n_entity")) >= DISCLOSURE * most))
    together = pairs.groupBy("entity", "word", "n_entity", "n_word").agg(F.count("*").alias("together"))
    return together.where((F.col("together") >= LEAST_TEXTS) & (shared(F.col("together")) >= DISCLOSURE * most)).select("word").distinct()


def _places(wanted):
    """Where words that pass the filter stand, outside entities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[int]] = [[], [], [], []]
            for first, data, offsets in byte_groups(batch["text"]):
                words, at = word_hashes(data, offsets)
                hits = np.flatnonzero(_passes(wanted.value, words))
                of = np.searchsorted(at, hits, "right") - 1
                for i in np.unique(of).tolist():
                    text = batch["text"][first + i].as_py()
                    spans = _words_apart(text, entities(text))
                    for hit in hits[of == i].tolist():
                        start, end = spans[hit - at[i]]
                        if end:
                            for column, value in zip(out, (batch["text_id"][first + i].as_py(), int(words[hit : hit + 1].view(np.int64)[0]), start, end)):
                                column.append(value)
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], ["text_id", "word", "start", "end"])

    return run


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data and disclosing words in every whole text.

    Returns doc_id, text_id (a hash of the text) and spans, an array of (kind,
    start, end) by kind as in KINDS and then start, in characters with the end
    exclusive; one row per input row.  Null and empty texts have none.
    """
    docs = texts_only(docs).withColumn("text_id", F.xxhash64("text"))
    found = checkpointed(docs.mapInArrow(_find, f"doc_id long, text_id long, found {_SPANS}, entities array<long>, words array<long>"))
    disclosing = checkpointed(disclosing_words(found, docs))
    terms = (
        docs.select("text_id", "text").mapInArrow(_places(_filter_of(disclosing, "word")), "text_id long, word long, start int, end int")
        .join(disclosing, "word")
        .groupBy("text_id")
        .agg(F.collect_set(F.struct(F.lit(4).alias("kind"), "start", "end")).cast(_SPANS).alias("terms"))
    )
    spans = F.array_sort(F.concat("found", F.coalesce("terms", F.array().cast(_SPANS))))
    kind = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return found.select("doc_id", "text_id", "found").join(terms, "text_id", "left").select("doc_id", "text_id", spans.alias("s")).select(
        "doc_id", "text_id",
        F.transform("s", lambda x: F.struct(kind(x).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("spans"),
    )


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data generalised to its kind, as in
    ``[email]``, and disclosing words removed.  All columns stay.
    Null and empty texts stay as they are."""
    text = F.col("document.text")
    found = find_personal_data(docs).where("size(spans) > 0").select(F.col("text_id").alias("_id"), "spans").dropDuplicates(["_id"])

    def cut(s: Column, x: Column) -> Column:
        mark = F.when(x["kind"] == "term", "").otherwise(F.concat(F.lit("["), x["kind"], F.lit("]")))
        part = F.substring(text, s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0)))
        out = F.when(x["start"] >= s["at"], F.concat(s["out"], part, mark)).otherwise(s["out"])
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), out.alias("out"))

    by_place = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate(by_place, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = in_one_column(docs).join(found, F.xxhash64(text) == F.col("_id"), "left")
    cleaned = F.when(F.size("spans") > 0, cleaned).otherwise(text)
    return joined.select(*(cleaned.alias("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))
