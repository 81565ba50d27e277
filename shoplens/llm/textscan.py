"""Vectorised scans over Arrow text columns: words, lines and hashes of spans.

Texts are read as UTF-8 bytes.  Words are runs of bytes other than space, tab,
newline, vertical tab, form feed and carriage return.  Hashes are 64-bit and
the same on every machine, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # text handled at once; a longer document is handled alone

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which `hashes_between` reads the hash of any span of codes."""
    n = len(codes)
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n + 1, SLICE_BYTES * 5 // 4), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * _powers[0][:n], out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _powers[1][start])


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for every span, in time that does not depend on span length."""
    return hashes_between(prefix_sums(codes), start, end)


class Texts:
    """The bytes of several documents, one after the other; bounds has each one's start, and the end."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def chars_before(self) -> np.ndarray:
        """Code points before each byte position."""
        out = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=out[1:])
        return out


def text_slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into slices of bounded text size; a null text is read as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(column), "")
        if pa.types.is_large_string(text.type):
            text = text.cast(pa.string())
        _, offsets, data = text.buffers()
        offsets = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(text):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at), Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


class Words:
    """Word positions: start and end bytes, and first, the index of each document's first word (and the end)."""

    def __init__(self, texts: Texts, lower: bool = False):
        self.data = LOWER[texts.data] if lower else texts.data
        gap = np.ones(len(self.data) + 1, bool)
        gap[:-1] = SPACE[self.data]
        inner = texts.bounds[texts.bounds < len(self.data)]
        begins = ~gap[:-1]
        begins[1:] &= gap[:-2]
        begins[inner] = ~gap[inner]
        ends = ~gap[:-1] & gap[1:]
        last = inner[inner > 0] - 1
        ends[last] = ~gap[last]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, texts.bounds)
        # an empty document shares its bound with the next one, and so has no words between

    def hashes(self) -> np.ndarray:
        return span_hashes(BYTE_CODES[self.data], self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of `size` consecutive words inside one document."""
        room = np.repeat(self.first[1:], self.counts()) - np.arange(len(hashes))
        start = np.flatnonzero(room >= size)
        return start, span_hashes(hashes, start, start + size)


class Lines:
    """Lines between newlines; every document has one at least. first is as in Words."""

    def __init__(self, texts: Texts):
        breaks = np.flatnonzero(texts.data == 10)
        self.start = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]), kind="stable")
        self.end = np.sort(np.concatenate([breaks, texts.bounds[1:]]), kind="stable")
        self.first = np.searchsorted(breaks, texts.bounds) + np.arange(len(texts.bounds))

    def stripped(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each line without white space at both ends; equal for a blank line."""
        solid = np.flatnonzero(~SPACE[data])
        a, b = np.searchsorted(solid, self.start), np.searchsorted(solid, self.end)
        full = a < b
        start, end = self.start.copy(), self.start.copy()
        start[full], end[full] = solid[a[full]], solid[b[full] - 1] + 1
        return start, end


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Mark positions that lie in a window of `size` positions beginning at one of `starts`."""
    opened = np.cumsum(np.bincount(starts, minlength=total))
    open_before = np.concatenate([np.zeros(size, np.int64), opened[:-size]])[:total]
    return opened > open_before


def binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Cut an array into binary cells, each holding the next `counts` values."""
    ends = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts * values.itemsize, out=ends[1:])
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def joined_cells(column: pa.Array, kind: type) -> np.ndarray:
    """All values of a binary column, one cell after the other."""
    if not len(column):
        return np.zeros(0, kind)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind) if offsets[-1] > offsets[0] else np.zeros(0, kind)
