"""Whole batches of texts as NumPy arrays of UTF-8 bytes: words, lines and their 64-bit hashes.

Arrow hands a batch of texts over as one byte buffer with offsets. Word borders, counts and hashes
are computed on that buffer at once, so that no Python object exists per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: White space that parts words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
NEWLINE = np.arange(256) == 10
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LETTER = UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)
DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
#: The first byte of each code point.
CODE_POINT = (np.arange(256) & 0xC0) != 0x80

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offset of each text; null counts as empty."""
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut to about ``size`` bytes of text each, at least one whole row."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


class Spans:
    """Maximal runs of member bytes (words or lines) of each text.

    ``start`` and ``end`` are byte positions, ``text`` the row of each run, and the runs of row
    ``i`` are ``first[i]:first[i + 1]``. ``hash`` gives any byte range's 64-bit hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, member: np.ndarray):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = member[data]
        before, after = inside[:-2].copy(), inside[2:].copy()
        filled = offsets[:-1] < offsets[1:]
        before[offsets[:-1][filled]] = False
        after[offsets[1:][filled] - 1] = False
        self.start = np.flatnonzero(inside[1:-1] & ~before)
        self.end = np.flatnonzero(inside[1:-1] & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.data = data
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    def hash(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """A polynomial hash of the bytes of each range; equal bytes have equal hashes anywhere."""
        n = len(self.data)
        if len(_powers[0]) <= n:
            for i, x in enumerate((_BASE, _INVERSE)):
                _powers[i] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * n, x)]))
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTES[self.data] * _powers[0][:n], out=self._sums[1:])
        start = self.start if start is None else start
        end = self.end if end is None else end
        return mix((self._sums[end] - self._sums[start]) * _powers[1][start])


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of values[first[i]:first[i + 1]] for each i, also of empty ranges."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def windows(spans: Spans, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``width`` words that lies in one text."""
    n = max(0, len(spans) - width + 1)
    at = np.flatnonzero(spans.text[:n] == spans.text[width - 1 : width - 1 + n])
    value = np.zeros(len(at), np.uint64)
    for i in range(width):
        value = mix(value * np.uint64(3) + hashes[at + i])
    return at, value


def repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its text has it twice or more, and whether an equal one came before."""
    key = mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def repeated_words(spans: Spans, hashes: np.ndarray, width: int = 3) -> np.ndarray:
    """Whether each word lies in a run of ``width`` words that its text has twice or more."""
    at, value = windows(spans, hashes, width)
    twice, _ = repeated(spans.text[at], value)
    found = np.zeros(len(spans), bool)
    for i in range(width):
        found[at[twice] + i] = True
    return found


def run_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each run ``hashes[start:end]``; equal runs have equal hashes anywhere."""
    power, inverse = (np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), x)]) for x in (_BASE, _INVERSE))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:-1], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])
