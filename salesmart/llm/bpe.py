"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens and accepts exactly the sequences that the merge
rules produce.  It starts as one state in which every base symbol may follow,
and each merge (u, v) -> w adds a gadget:

* the state reached by u is replaced with a copy in which v cannot follow,
  since the pair is now always merged;
* w may follow wherever u may, and leads to the state that v leads to.

A state is thus the one it was copied from, less one arc, so the whole table
has two numbers for each merge, and one arc is looked up by going back through
the gadgets.  Looked-up arcs are kept in a transition table.  A word is encoded
by following arcs whose labels spell it; only one path reaches its end.
Decoding emits the labels of the arcs.

The tables are compiled once from a tokenizer file on the driver and broadcast;
their size is that of the vocabulary, whatever the corpus.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from salesmart.llm.tables import texts_only

#: Encoded pieces after which a process keeps only those that it used since.
KEPT_PIECES = 300_000
KEPT_ARCS = 4_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary:
    itself if it is printable in Latin-1, else the next one from U+0100 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


@dataclass
class Automaton:
    """Arcs between tokens, with one version of a state for each merge."""

    ids: dict[str, int]
    #: The first part and the time of making of each merged token.
    first: dict[int, int]
    made: dict[int, int]
    #: The state reached by each token; absent ones lead to state 0.
    state: dict[int, int]
    #: For state k: the state that it copies and the token that cannot follow.
    copied: list[int]
    barred: list[int]
    #: Tokens inside a word, and those that end one, without the mark of the end.
    inner: dict[str, int]
    final: dict[str, int]
    #: For three symbols: the lengths of inner tokens that start with them or are their start, longest first.
    lengths: dict[str, tuple[int, ...]]
    ways: dict[int, tuple[dict[int, int], list[int]]] = field(default_factory=dict)

    @classmethod
    def compile(cls, ids: dict[str, int], merges: list[tuple[str, str]], word_end: str = "") -> Automaton:
        first: dict[int, int] = {}
        made: dict[int, int] = {}
        state: dict[int, int] = {}
        copied, barred = [0], [-1]
        for left, right in merges:
            u, v, w = ids[left], ids[right], ids[left + right]
            copied.append(state.get(u, 0))
            barred.append(v)
            now = len(copied) - 1
            first[w], made[w], state[w] = u, now, state.get(v, 0)
            state[u] = now
        inner = {t: i for t, i in ids.items() if not (word_end and t.endswith(word_end))}
        final = {t.removesuffix(word_end): i for t, i in ids.items() if t.endswith(word_end)} if word_end else inner
        starts: dict[str, set[int]] = {}
        for t in inner:
            starts.setdefault(t[:3], set()).add(len(t))
        lengths = {
            start: tuple(sorted(found | {n for n in (1, 2) if start[:n] in inner}, reverse=True)) for start, found in starts.items()
        }
        return cls(ids, first, made, state, copied, barred, inner, final, lengths)

    def _gadgets(self, state: int) -> tuple[dict[int, int], list[int]]:
        """The tokens barred on the way to a state, and the states on that way."""
        found = self.ways.get(state)
        if found is None:
            bars, way = {}, [state]
            while way[-1]:
                bars[self.barred[way[-1]]] = way[-1]
                way.append(self.copied[way[-1]])
            found = self.ways[state] = (bars, way[::-1])
        return found

    def follows(self, state: int, token: int) -> bool:
        """Whether the state has an arc for the token."""
        bars, way = self._gadgets(state)
        while state:
            if bars.get(token, len(self.copied)) <= state:
                return False
            made = self.made.get(token, 0)
            if not made:
                return True
            # when the token was made, it could follow wherever its first part could
            state = way[bisect_right(way, made) - 1] if made < state else state
            token = self.first[token]
        return True

    def encode(self, symbols: str, arcs: dict[tuple[int, int], bool]) -> list[int]:
        """Token ids of one word, given as byte symbols.  ``arcs`` is the
        transition table built so far."""
        state, inner, final, lengths = self.state, self.inner, self.final, self.lengths
        out: list[int] = []
        back: list[tuple[int, int, Iterator[int]]] = []  # position, state and lengths that are left to try
        closed = set()  # the tokens before a position are fixed, so it fails once for all
        at, here, rest = 0, 0, len(symbols)
        while rest:
            token = final.get(symbols[at:])
            if token is not None:
                ok = arcs.get((here, token))
                if ok is None:
                    ok = arcs[here, token] = self.follows(here, token)
                if ok:
                    out.append(token)
                    return out
            start = symbols[at : at + 3]
            left = iter(lengths.get(start) or lengths.get(start[:2]) or (1,))
            while True:
                for size in left:
                    if size >= rest or at + size in closed:
                        continue
                    token = inner.get(symbols[at : at + size])
                    if token is None:
                        continue
                    ok = arcs.get((here, token))
                    if ok is None:
                        ok = arcs[here, token] = self.follows(here, token)
                    if ok:
                        break
                else:
                    closed.add(at)
                    at, here, left = back.pop()
                    rest = len(symbols) - at
                    out.pop()
                    continue
                break
            back.append((at, here, left))
            out.append(token)
            at, here, rest = at + size, state.get(token, 0), rest - size
        return out


@dataclass
class Tokenizer:
    """A lower-casing word tokenizer file, compiled."""

    automaton: Automaton
    special: dict[str, int]
    labels: list[str]

    @cached_property
    def pieces(self) -> _Pieces:
        """Encoded pieces, kept for all tasks of a worker process."""
        return _Pieces(self)

    @classmethod
    def read(cls, path: str) -> Tokenizer:
        """Compile a ``tokenizers`` file whose words are split at white space
        and end in a marked symbol."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        labels = [""] * (max([*model["vocab"].values(), *special.values()]) + 1)
        for label, i in [*model["vocab"].items(), *special.items()]:
            labels[i] = label
        return cls(Automaton.compile(model["vocab"], merges, model["end_of_word_suffix"] or ""), special, labels)


#: Words as the tokenizer splits them: contractions, letters, single digits, other signs.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SPLIT = regex.compile(r"\p{White_Space}+")
#: Python's ``split`` also splits at these, which are no Unicode white space.
_ODD_SPACE = regex.compile("[\x1c-\x1f]")
_SYMBOLS = byte_symbols()


class _Pieces(dict):
    """For each piece between white space: its ids as bytes, and its decoded labels."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.older: dict[str, tuple[bytes, str]] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[bytes, str]] = {}

    def __missing__(self, piece: str) -> tuple[bytes, str]:
        out = self.older.get(piece)
        if out:
            self[piece] = out
            return out
        # each character is lowered by itself: no special form of a final sigma
        text = piece.lower() if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        found = [self.words.get(word) or self._word(word) for word in _WORD.findall(text)]
        out = found[0] if len(found) == 1 else (b"".join([x[0] for x in found]), " ".join([x[1] for x in found]))
        self[piece] = out
        return out

    def _word(self, word: str) -> tuple[bytes, str]:
        # printable ASCII stands for itself
        symbols = word if word.isascii() and word.isprintable() else "".join([_SYMBOLS[b] for b in word.encode()])
        ids = self.tokenizer.automaton.encode(symbols, self.arcs)
        labels = self.tokenizer.labels
        out = self.words[word] = (_packed(ids), " ".join([labels[i] for i in ids]))
        return out

    def tidy(self) -> None:
        if len(self) > KEPT_PIECES:
            self.older = dict(self)
            self.clear()
            self.words.clear()
        if len(self.arcs) > KEPT_ARCS:
            self.arcs.clear()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encoded(text: str, pieces: _Pieces, special) -> tuple[bytes, str]:
    """Ids of a whole text as little-endian 32-bit numbers, and its decoded form."""
    ids, labels = [], []
    for k, part in enumerate(special.split(text) if special else [text]):
        if k % 2:
            token = pieces.tokenizer.special[part]
            found = [(_packed([token]), part)]
        else:
            words = _SPLIT.split(part) if _ODD_SPACE.search(part) else part.split()
            found = [pieces[w] for w in words if w]
        ids += [x[0] for x in found]
        labels += [x[1] for x in found if x[0]]
    return b"".join(ids), " ".join(labels)


def _encode_batches(broadcast, whole: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = broadcast.value
        pieces = tokenizer.pieces
        special = regex.compile("(" + "|".join(map(regex.escape, tokenizer.special)) + ")") if tokenizer.special else None
        for batch in batches:
            for at in range(0, max(len(batch), 1), 256):
                part = batch.slice(at, 256)
                counts, first, second = [], [], []
                for text in part["text"].to_pylist():
                    ids, decoded = _encoded(text or "", pieces, special)
                    counts.append(len(ids) // 4)
                    first.append(ids if whole else hashlib.sha256(ids).hexdigest())
                    second.append(decoded if whole else hashlib.sha256(decoded.encode()).hexdigest())
                    pieces.tidy()
                kinds = (pa.binary(), pa.string()) if whole else (pa.string(), pa.string())
                names = ["ids", "decoded"] if whole else ["ids_sha256", "decoded_sha256"]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(first, kinds[0]), pa.array(second, kinds[1])],
                    ["doc_id", "n_tokens", *names],
                )

    return run


def _run(docs: DataFrame, tokenizer_path: str, whole: bool, schema: str) -> DataFrame:
    tables = docs.sparkSession.sparkContext.broadcast(Tokenizer.read(tokenizer_path))
    return texts_only(docs).mapInArrow(_encode_batches(tables, whole), f"doc_id long, n_tokens long, {schema}")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit numbers) and
    decoded (the token labels, joined by spaces), one row per input row.  Null
    and empty texts have no tokens and decode to an empty text.  The strings of
    special tokens count as those tokens.
    """
    return _run(docs, tokenizer_path, True, "ids binary, decoded string")


def encoded_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """As ``encode``, with SHA-256 digests in place of ids and decoded text,
    for comparing encodings without moving them."""
    return _run(docs, tokenizer_path, False, "ids_sha256 string, decoded_sha256 string")
