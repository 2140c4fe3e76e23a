"""Vectorised word positions and 64-bit hashes for Arrow text columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, or other than any given set of bytes. Everything here works on slices of a
column that hold a bounded number of bytes, so memory does not depend on how
many rows an Arrow batch carries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
U64 = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = U64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256)
    if lower:
        codes[65:91] += 32
    return mix((codes + 1).astype(U64) * _STEP)


_VALUES = {True: _byte_values(True), False: _byte_values(False)}
_powers: dict[bool, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse modulo 2**64."""
    known = _powers.get(inverse)
    if known is None or len(known) < n:
        steps = np.full(1 << n.bit_length(), _BASE_INVERSE if inverse else _BASE)
        steps[0] = 1
        known = _powers[inverse] = np.multiply.accumulate(steps)
    return known[:n]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` text bytes, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and each text's offset; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a text column: ``start`` and ``end`` bytes, ``hash``, and each text's word range in ``first``.

    ``gaps`` tells for each of the 256 byte values whether it separates words.
    """

    def __init__(self, column: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE):
        self.data, self.offsets = text_bytes(column)
        data, offsets = self.data, self.offsets
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~gaps[data]
        start = inside[1:-1] & ~inside[:-2]
        end = inside[1:-1] & ~inside[2:]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        start[heads] = inside[1:-1][heads]
        end[tails] = inside[1:-1][tails]
        self.start = np.flatnonzero(start)
        self.end = np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.start, offsets)
        sums = np.zeros(len(data) + 1, U64)
        np.cumsum(_VALUES[lower][data] * powers(len(data)), out=sums[1:])
        value = (sums[self.end] - sums[self.start]) * powers(len(data) + 1, inverse=True)[self.start]
        self.hash = mix(value + (self.end - self.start).astype(U64))

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``width`` consecutive words of one text by first word, and which of them exist."""
        n = len(self.hash)
        value = np.zeros(n, U64)
        factor = _STEP
        for k in range(width):
            value[:max(0, n - k)] += self.hash[k:] * factor
            factor = U64((int(factor) * int(_STEP)) & (2 ** 64 - 1))
        last = np.repeat(self.first[1:], np.diff(self.first))
        return mix(value), np.arange(n) + width <= last
