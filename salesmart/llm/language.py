"""Language identification by rank-order n-gram profiles.

A profile is a language's most frequent character n-grams in order of their
counts over all labelled training texts.  A text's own n-grams are ranked in
the same way and compared with each profile: every n-gram costs the distance
between its two ranks, or the full profile length if the profile lacks it.  The
language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and of a text at most.
PROFILE_SIZE = 400
LONGEST_GRAM = 3
#: Characters counted at a time; only a word of more letters is ever cut.
BLOCK = 1 << 20

_LOWER = np.arange(0x110000, dtype=np.uint32)
_LETTER = np.zeros(0x110000, bool)
for _c in range(0x110000):
    if _c < 0xD800 or _c > 0xDFFF:
        _s = chr(_c)
        if _s.isalpha():
            _LETTER[_c] = True
            _l = _s.lower()
            if len(_l) == 1:
                _LOWER[_c] = ord(_l)
_LOWER[~_LETTER] = 32


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the text's n-grams of one to three characters and their counts.
    Anything but a letter separates words; a word's edges are part of it."""
    codes, counts = [], []
    points = _LOWER[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    at = 0
    while at < len(points):
        end = min(at + BLOCK, len(points))
        if end < len(points) and len(gaps := np.flatnonzero(points[at:end] == 32)):
            end = at + int(gaps[-1]) + 1
        x = np.concatenate([[32], points[at:end], [32]]).astype(np.uint64)
        at = end
        x = x[np.concatenate([[True], (x[1:] != 32) | (x[:-1] != 32)])]
        n = len(x)
        if n < 2:
            continue
        two = x[:-1] << np.uint64(21) | x[1:]
        three = two[:-1] << np.uint64(21) | x[2:]
        inside = x[1:-1] != 32  # a space only at the edge of an n-gram
        found = np.concatenate([x[x != 32], two, three[inside]])
        c, k = np.unique(found, return_counts=True)
        codes.append(c)
        counts.append(k)
    if len(codes) < 2:
        return (codes[0], counts[0]) if codes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    c, at = np.unique(np.concatenate(codes), return_inverse=True)
    return c, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language, added up over each batch."""
    for batch in batches:
        held: dict[str, list] = {}
        for text, lang in zip(batch["text"], batch["lang"]):
            held.setdefault(lang.as_py(), []).append(grams(text.as_py()))
        for lang, found in held.items():
            c, at = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
            k = np.bincount(at, np.concatenate([x[1] for x in found]), len(c)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(c), pa.string()), pa.array(c.astype(np.int64)), pa.array(k)], ["lang", "gram", "n"]
            )


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Profiles from all rows that have a text and a language.  The result has
    PROFILE_SIZE numbers for each language."""
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        docs.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(_count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= PROFILE_SIZE)
        .collect()
    )
    out: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.place)):
        out.setdefault(r.lang, []).append(r.gram)
    return {lang: np.array(g, np.uint64) for lang, g in out.items()}


def _identify(profiles: dict[str, np.ndarray], names: tuple[str, str]):
    langs = sorted(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
        ranks = np.full((len(known) + 1, len(langs)), -1, np.int64)
        for j, lang in enumerate(langs):
            ranks[np.searchsorted(known, profiles[lang]), j] = np.arange(len(profiles[lang]))
        for batch in batches:
            best, scores = [], []
            for text in batch["text"]:
                codes, counts = grams(text.as_py() or "")
                if not len(codes) or not langs:
                    best.append("und")
                    scores.append(0.0)
                    continue
                top = codes[np.lexsort((codes, -counts))[:PROFILE_SIZE]]
                at = np.searchsorted(known, top)
                at[at < len(known)] = np.where(known[at[at < len(known)]] == top[at < len(known)], at[at < len(known)], len(known))
                of = ranks[at]
                apart = np.where(of < 0, PROFILE_SIZE, np.abs(of - np.arange(len(top))[:, None])).sum(0)
                j = int(apart.argmin())
                best.append(langs[j])
                scores.append(1 - float(apart[j]) / (PROFILE_SIZE * len(top)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, *names],
            )

    return run


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language and its score to every row, under the given names;
    columns that had these names are replaced.

    The score is 1 less the mean distance as a share of the largest one.  A
    text that is null or has no letter is ``und`` with score 0; equal distances
    go to the first language by name.  Without profiles all texts are ``und``.
    """
    docs = docs.drop(*names)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"{names[0]} string, {names[1]} double"])
    return docs.mapInArrow(_identify(profiles, names), schema)


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by a checksum of its id; a null id
    counts as an empty one."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold
