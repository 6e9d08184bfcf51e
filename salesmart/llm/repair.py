"""Repair of conversations whose turns are missing, repeated or mislabelled.

A conversation should have the roles (system? (user assistant)+)?.  A
generalised parser reads its turns in order and keeps several readings at once:
each turn may be kept, given another role or deleted, and empty turns may be
inserted, at a cost.  Readings whose stacks have the same top are merged, and
the cheaper one stays; with equal costs, the one whose edits come first in
alphabetical order.

Conversations are grouped and sorted by Spark and streamed through the parser.
It holds at most four readings and the turns since they parted.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of edits.  A turn that breaks off costs extra unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Any reading can go on like any other one for less than this.
HOPELESS = 16
#: Turns between two attempts to settle what all readings share.
SETTLE_EVERY = 32

#: What may follow each stack top: the start, or a system, user or assistant turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

REPAIRED = "conv_id long, place long, edit string, cost int, turn long, role string, text string, fault string, illegal boolean"


def with_faults(turns: DataFrame) -> DataFrame:
    """Add fault: the first of blank (no visible character), duplicate (role
    and text occurred earlier in the conversation) and truncated (no final
    stop) that holds, or an empty string."""
    order = [F.col("turn").asc_nulls_first()]
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(*order)) > 1
    return turns.withColumn(
        "fault",
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank")
        .when(again, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "truncated")
        .otherwise(""),
    )


Reading = tuple[int, int, str]  # cost, base, edits since then


def _better(tops: dict[str, Reading], top: str, reading: Reading) -> bool:
    if top in tops and tops[top] <= reading:
        return False
    tops[top] = reading
    return True


def _with_inserts(tops: dict[str, Reading]) -> dict[str, Reading]:
    todo = list(tops)
    while todo:
        top = todo.pop()
        cost, base, edits = tops[top]
        new = "a" if top == "u" else "u"
        if _better(tops, new, (cost + INSERT, base, edits + "I")):
            todo.append(new)
    return tops


class Parser:
    """The readings of one conversation and its turns that are not settled.

    A reading's edits are kept in pieces, so that they are not copied for every
    turn: the base that it started from, and the edits since.  Bases are
    numbered in the alphabetical order of their edits.  None is the beginning
    of another one, since all of them end at the same turn."""

    def __init__(self):
        self.bases: list[tuple] = [()]  # each one is (earlier base, edits), or empty
        self.tops = _with_inserts({"": (0, 0, "")})
        self.settled_top = ""
        self.turns: list[tuple] = []
        self.unread = SETTLE_EVERY
        self.place = 0

    def read(self, turn: tuple) -> Iterator[tuple]:
        """Go on with (turn number, role, text, fault, illegal), and yield what
        is settled now."""
        _, role, _, fault, _ = turn
        self.turns.append(turn)
        tops: dict[str, Reading] = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for top, (cost, base, edits) in self.tops.items():
            _better(tops, top, (cost + DELETE, base, edits + "D"))
            if fault not in ("blank", "duplicate"):
                if role[:1] and role[:1] in FOLLOWS[top]:
                    _better(tops, role[:1], (cost + extra, base, edits + "K"))
                _better(tops, "a" if top == "u" else "u", (cost + REROLE + extra, base, edits + "R"))
        least = min(x[0] for x in tops.values())
        tops = {top: x for top, x in tops.items() if x[0] < least + HOPELESS}
        self.unread -= 1
        if not self.unread:
            self.unread = SETTLE_EVERY
            if len({base for _, base, _ in tops.values()}) == 1:
                base = next(iter(tops.values()))[1]
                yield from self._settled(self.bases[base])
                self.bases[base] = ()
            ranked = sorted(tops, key=lambda top: tops[top][1:])
            self.bases = [(self.bases[tops[top][1]], tops[top][2]) for top in ranked]
            tops = {top: (tops[top][0], i, "") for i, top in enumerate(ranked)}
        self.tops = _with_inserts(tops)

    def finish(self) -> Iterator[tuple]:
        """Yield the rest of the best complete reading."""
        _, base, edits = min(x for top, x in self.tops.items() if top in ("", "a"))
        yield from self._settled((self.bases[base], edits))

    def _settled(self, base: tuple) -> Iterator[tuple]:
        pieces = []
        while base:
            base, edits = base
            pieces.append(edits)
        at = 0
        for edit in "".join(reversed(pieces)):
            number, role, text, fault, illegal = (None, None, "", None, None) if edit == "I" else self.turns[at]
            at += edit != "I"
            cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit in "RI":
                role = ROLES["a" if self.settled_top == "u" else "u"]
            if edit != "D":
                self.settled_top = role[:1]
            yield self.place, edit, cost, number, role, text, fault, illegal
            self.place += 1
        del self.turns[:at]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in REPAIRED.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_()]

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    parser, conv, before, out = None, None, "", []
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if parser is None or row[0] != conv:
                if parser is not None:
                    out += [(conv, *x) for x in parser.finish()]
                parser, conv, before = Parser(), row[0], None
            initial = row[2][:1]
            illegal = before is not None and before + initial not in LEGAL_NEIGHBOURS
            out += [(conv, *x) for x in parser.read((*row[1:], illegal))]
            before = initial
            if len(out) >= 1024:
                yield packed(out)
                out = []
    if parser is not None:
        out += [(conv, *x) for x in parser.finish()]
    if out:
        yield packed(out)


def repair(turns: DataFrame) -> DataFrame:
    """Repair every conversation at the least cost.

    Takes conv_id, turn, role and text; other columns are ignored.  Turns are
    read by number (null first), then role, then text.  A null role or text
    counts as one space, and turns without conv_id form one conversation.

    Returns one row per edit, also for deleted turns: conv_id, place (from 0),
    edit (Keep, Rerole, Delete or Insert, by initial), its cost, turn (null if
    inserted), role and text after the edit, fault (see :func:`with_faults`) and
    illegal (the role may not follow that of the turn before, as read).  The
    rows of a conversation lie together, in order, in one partition.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault") == "duplicate"]
    return with_faults(rows).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repaired, REPAIRED)


SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in SUMMARY.split(", ")]
    conv, started = None, False

    def begin():
        return Counter(), [], hashlib.sha256(), []

    def packed():
        gaps = numbers[-1] - numbers[0] + 1 - counts["turns"] if numbers else 0
        values = [conv, gaps, *(counts[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")), "".join(audit), digest.hexdigest()]
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    counts, audit, digest, numbers = begin()
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("conv_id", "edit", "cost", "turn", "role", "text", "fault", "illegal"))
        for owner, edit, cost, turn, role, text, fault, illegal in zip(*columns):
            if started and owner != conv:
                yield packed()
                counts, audit, digest, numbers = begin()
            conv, started = owner, True
            counts["cost"] += cost
            counts["illegal"] += bool(illegal)
            if fault:
                counts[fault] += 1
            if turn is not None and (not numbers or turn != numbers[-1]):  # turns come in order
                numbers = [*numbers[:1], turn]
                counts["turns"] += 1
            audit.append(edit)
            if edit != "D":
                digest.update(f"{chr(10) if counts['kept'] else ''}{role}:{text}".encode())
                counts["kept"] += 1
    if started:
        yield packed()


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`: gaps (missing turn numbers
    between the first and the last), the number of turns with each fault and of
    illegal ones, the cost and initials of all edits, and the SHA-256 digest of
    the repaired ``role:text`` lines.  Reads the rows in the order in which
    ``repair`` returns them."""
    return repaired.mapInArrow(_summaries, SUMMARY)
