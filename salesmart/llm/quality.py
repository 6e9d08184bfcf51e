"""Quality rules from labelled lines.

A linear-chain conditional random field labels every line of a text as content
or boilerplate: simple counts describe a line, and a line's label depends on
the one before.  The most likely labels of a whole text are decoded by
Viterbi's algorithm, and a text is retained if enough of its words are content.

The model is fitted on the driver from the lines of a bounded sample of
documents with a quality label.  Bad documents have good lines too, and the
other way round.  So a line keeps its document's label only if a classifier of
single lines isn't sure of the other one, and the chain learns from texts with
both labels how often they change.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import texts_only
from salesmart.llm.words import CASED, SPACES, byte_groups, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
FEATURES = 10
#: Labelled documents that the model is fitted on, and the lines that one may have.
SAMPLE_DOCUMENTS = 2000
SAMPLE_LINES = 400
#: Lines of a text that the chain is fitted on at a time.
PIECE_LINES = 40
#: Log-odds from which a line's own label counts more than its document's: 3 to 1.
SURE = log(3)
#: Least share of words in content lines.
CONTENT_SHARE = 0.5

_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def line_features(text: bytes) -> tuple[list[tuple[float, ...]], list[int], int]:
    """Features and word counts of the lines that have a word, and how many of
    these lines equal an earlier one."""
    rows, sizes, seen = [], [], set()
    repeated = 0
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        old = line in seen
        seen.add(line)
        repeated += old
        n, length = len(words), len(line)
        rows.append(
            (
                1.0,
                log(n) / 5,
                (length - len(line.translate(None, SYMBOLS))) / n,
                (length - len(line.translate(None, _UPPER))) / n / 4,
                (length - len(line.translate(None, _DIGITS))) / n / 4,
                line.count(b"!") / n,
                len(set(words)) / n,
                float(words[-1][-1:] in b".?!"),
                float(old),
                length / n / 10,
            )
        )
        sizes.append(n)
    return rows, sizes, repeated


def line_labels(features: np.ndarray, inherited: np.ndarray, steps: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """A logistic regression of the inherited labels on single lines: its
    weights, and the labels with those replaced that it is sure are others."""
    weights, ridge = np.zeros(features.shape[1]), 1e-3 * len(features) * np.eye(features.shape[1])
    for _ in range(steps):
        odds = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (inherited - odds) - ridge @ weights
        weights += np.linalg.solve((features * (odds * (1 - odds))[:, None]).T @ features + ridge, slope)
    own = features @ weights
    return weights, np.where(np.abs(own) >= SURE, own > 0, inherited).astype(int)


class LineModel:
    """Weights of a two-label chain: for each line (features, label) and for
    each pair of neighbouring labels.  Label 1 is content."""

    def __init__(self, lines: np.ndarray, links: np.ndarray):
        self.lines, self.links = lines, links

    def decode(self, features: np.ndarray) -> list[int]:
        """The most likely label sequence; ties go to content."""
        own = (features @ self.lines).tolist()
        (aa, ab), (ba, bb) = self.links.tolist()
        junk, content = own[0]
        back = []
        for x, y in own[1:]:
            stay, left = junk + aa, content + ba
            enter, keep = junk + ab, content + bb
            back.append((left >= stay, keep >= enter))
            junk, content = x + max(stay, left), y + max(enter, keep)
        label = int(content >= junk)
        out = [label]
        for from_content in reversed(back):
            label = int(from_content[label])
            out.append(label)
        return out[::-1]

    @classmethod
    def fit(cls, texts: list[np.ndarray], labels: list[int], steps: int = 100) -> LineModel:
        """Maximise the likelihood of the lines' labels by gradient steps.
        ``texts``: the features of each text's lines; ``labels``: one for each text."""
        model = cls(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
        if not texts:
            return model
        weights, by_line = line_labels(np.concatenate(texts), np.repeat(labels, [len(t) for t in texts]))
        model.lines[:] = np.stack([-weights, weights], 1) / 2
        starts = np.cumsum([0, *map(len, texts)])
        cuts = [(a, min(a + PIECE_LINES, end)) for start, end in zip(starts, starts[1:]) for a in range(start, end, PIECE_LINES)]
        features, longest = np.concatenate(texts), max(b - a for a, b in cuts)
        x = np.zeros((len(cuts), longest, FEATURES))
        there = np.zeros((len(cuts), longest), bool)
        gold = np.zeros((len(cuts), longest, 2))
        for i, (a, b) in enumerate(cuts):
            x[i, : b - a], there[i, : b - a], gold[i, : b - a] = features[a:b], True, np.eye(2)[by_line[a:b]]
        pairs = np.einsum("tla,tlb->ab", gold[:, :-1], gold[:, 1:])
        lines = there.sum()
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.lines, model.links)]
        for step in range(1, steps + 1):
            own = x @ model.lines
            ahead, behind = own.copy(), np.zeros_like(own)
            for i in range(1, longest):
                came = np.logaddexp.reduce(ahead[:, i - 1, :, None] + model.links, 1)
                ahead[:, i] = np.where(there[:, i, None], own[:, i] + came, ahead[:, i - 1])
            total = np.logaddexp.reduce(ahead[:, -1], 1)
            for i in range(longest - 2, -1, -1):
                goes = np.logaddexp.reduce((own[:, i + 1] + behind[:, i + 1])[:, None] + model.links, 2)
                behind[:, i] = np.where(there[:, i + 1, None], goes, 0)
            odds = np.exp(ahead + behind - total[:, None, None]) * there[..., None]
            both = np.exp(
                ahead[:, :-1, :, None] + model.links + (own + behind)[:, 1:, None] - total[:, None, None, None]
            ) * there[:, 1:, None, None]
            slopes = (
                np.einsum("tlf,tlk->fk", x, gold - odds) / lines - 1e-4 * model.lines,
                (pairs - both.sum((0, 1))) / lines - 1e-4 * model.links,
            )
            for weights, slope, (mean, spread) in zip((model.lines, model.links), slopes, moments):
                mean += 0.1 * (slope - mean)
                spread += 0.01 * (slope**2 - spread)
                weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        return model


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.array(line_features(t.as_buffer().to_pybytes())[0][:SAMPLE_LINES]) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["quality"], pa.array([f.tobytes() for f in found], pa.binary())], ["quality", "lines"])


def learn_lines(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit the line model on SAMPLE_DOCUMENTS labelled documents, chosen by a
    hash of their ids.  Without labels every line counts as content."""
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    rows = (
        texts_only(docs).where("text is not null").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
        .select("quality", "text").mapInArrow(_sample, "quality int, lines binary").where("length(lines) > 0").collect()
    )
    return LineModel.fit([np.frombuffer(r.lines).reshape(-1, FEATURES) for r in rows], [r.quality for r in rows])


def _rules(model: LineModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            for _, data, offsets in byte_groups(batch["text"]):
                words, at = word_hashes(data, offsets, CASED)
                in_words = np.concatenate([[0], np.cumsum(((data & 0xC0) != 0x80) & ~SPACES[data])])
                symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[data])])
                out[0] += np.diff(at).tolist()
                out[1] += np.diff(in_words[offsets]).tolist()
                out[2] += np.diff(symbols[offsets]).tolist()
                for i in range(len(at) - 1):
                    rows, sizes, repeated = line_features(data[offsets[i] : offsets[i + 1]].tobytes())
                    out[3].append(repeated)
                    out[4].append(repeated_words(words[at[i] : at[i + 1]]))
                    labels = model.decode(np.array(rows)) if rows else []
                    out[5].append(sum(n for n, k in zip(sizes, labels) if k) / max(sum(sizes), 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in out[:5]), pa.array(out[5], pa.float64())],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"],
            )

    return run


def repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words inside any run of ``size`` words that occurs more than once."""
    runs = window_hashes(words, size)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    marks = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    marks[again] += 1
    marks[again + size] -= 1
    return int(np.count_nonzero(np.cumsum(marks)))


def quality(docs: DataFrame, model: LineModel, content_share: float = CONTENT_SHARE) -> DataFrame:
    """Count what the rules need in every whole text and decide on it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, content_share, base_failed (fewer than ten words, or over a
    fifth of them in repeated runs) and kept, one row per input row.  Null and
    empty texts have no words and fail.
    """
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        texts_only(docs).mapInArrow(_rules(model), schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("content_share") >= content_share))
    )
