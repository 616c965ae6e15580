"""Words and five-word shingles of many texts at once, as 64-bit hashes.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. Hashes depend on the word alone, so they
agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes of text that are hashed together; a longer text is hashed on its own.
SLICE_BYTES = 1 << 18

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A to Z in lower case, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between texts; null is empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, bytes, offsets."""
    data, offsets = utf8(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of ``inside`` bytes within a text, in order."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bounds = offsets[(offsets > 0) & (offsets < len(inside))]
    before = np.concatenate([[False], inside[:-1]])
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[bounds - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and the row it stands in."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts, ends = word_spans(~IS_SPACE[data], offsets)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words and its row. A text with fewer
    words has one shingle of them all; a text without words has none."""
    if not len(words):
        return words, rows
    total = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        step = np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
        same = rows[k:] == rows[:len(rows) - k]
        total[:len(words) - k] += np.where(same, words[k:] * step, np.uint64(0))
    first = np.searchsorted(rows, rows)
    short = np.searchsorted(rows, rows, "right") - first < size
    at = np.arange(len(rows))
    full = np.zeros(len(rows), bool)
    full[:len(rows) - size + 1] = rows[size - 1:] == rows[:len(rows) - size + 1] if len(rows) >= size else False
    keep = full | (short & (at == first))
    return mix(total[keep]), rows[keep]
