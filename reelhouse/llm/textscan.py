"""Vectorised word scanning over Arrow text columns.

Texts stay UTF-8 bytes in one buffer per batch; words, their hashes and the
hashes of runs of words come from numpy passes over that buffer, so no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20270109).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


class Alphabet:
    """Which bytes make words, and the value each byte has in a hash (A-Z count as a-z)."""

    def __init__(self, separators: bytes):
        self.word = np.ones(256, bool)
        self.word[list(separators)] = False
        self.value = _BYTE_VALUES.copy()
        self.value[65:91] = self.value[97:123]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``limit`` text bytes (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the n + 1 offsets of the rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, ...]:
    """Start, end, hash and row of every word.  Works block by block, so memory follows the words, not the bytes."""
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    out: list[tuple[np.ndarray, ...]] = []
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data):
            stop = ~alphabet.word[data[end:end + 4096]] | first[end:min(end + 4096, len(data))]
            if stop.any():
                end += int(stop.argmax())
                break
            end = min(len(data), end + 4096)
        block = data[at:end]
        inside = alphabet.word[block]
        edge = first[at:end]
        start = np.flatnonzero(inside & (edge | ~np.concatenate(([False], inside[:-1]))))
        after = np.concatenate((inside[1:], [False]))
        stop = np.flatnonzero(inside & (~after | np.append(edge[1:], True))) + 1
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(alphabet.value[block] * powers(_BASE, len(block)), dtype=np.uint64)))
        h = mix((total[stop] - total[start]) * powers(_INVERSE, len(block) + 1)[start])
        out.append((start + at, stop + at, h))
        at = end
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    start, stop, h = (np.concatenate(x) for x in zip(*out))
    return start, stop, h, np.searchsorted(offsets, start, side="right") - 1


def runs(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items; run i starts at item i."""
    n = max(0, len(h) - length + 1)
    out = h[:n].copy()
    for k in range(1, length):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + h[k:k + n]
    return mix(out + np.uint64(length))
