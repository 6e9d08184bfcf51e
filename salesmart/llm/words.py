"""Word and shingle hashes of many texts at once.

Python loops over single words are the slow part of text jobs.  Here the UTF-8
bytes of a whole group of texts are hashed together with a few numpy
operations: a polynomial over per-byte random values gives each word a 64-bit
hash that is the same on every executor and in every Python version.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: Texts are taken in groups of about this many bytes, so that the temporary
#: arrays stay small; a longer text makes a group of its own.
GROUP_BYTES = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240229))
CASED = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same values, with A-Z valued like a-z.
UNCASED = CASED.copy()
UNCASED[65:91] = CASED[97:123]

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True


#: Everything in ASCII but digits and letters.
SIGNS = np.zeros(256, bool)
SIGNS[:128] = [not chr(b).isalnum() for b in range(128)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_tables = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _tables["n"] < n:
        size = max(n, GROUP_BYTES + 1)
        _tables.update(n=size, up=_powers(BASE, size), down=_powers(INVERSE, size))
    return _tables["up"], _tables["down"]


def byte_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into groups: (first row, bytes, row offsets into
    those bytes).  Null texts have no bytes."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, values: np.ndarray = UNCASED, between: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's offsets into them.  ``between``
    marks the bytes that part words, by default white space."""
    n = len(data)
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = ~between[data]
    step = np.diff(inside)
    # a text ends a word even where no space follows
    joints = offsets[1:-1]
    joints = joints[(joints > 0) & (joints < n)]
    joints = np.unique(joints[(inside[joints] == 1) & (inside[joints + 1] == 1)])
    starts = np.sort(np.concatenate([np.flatnonzero(step == 1), joints]))
    ends = np.sort(np.concatenate([np.flatnonzero(step == -1), joints]))
    up, down = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= BASE
        out += words[k : k + n]
    return mix(out)


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text has
    its whole word sequence as the one member, and no words give an empty set."""
    if 0 < len(words) < size:
        return window_hashes(words, len(words))
    found = window_hashes(words, size)
    found.sort()
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
