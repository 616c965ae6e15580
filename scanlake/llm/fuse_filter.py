"""Static binary-fuse filters: which digests a fixed set may hold.

A filter takes 9 to 10 bits for each digest and wrongly admits about one in
256 others. It never misses one of its own. Each digest owns three cells in
neighbouring segments; the cells are filled so that their exclusive or gives
the digest's fingerprint. All steps work on whole arrays.
"""

from __future__ import annotations

import math

import numpy as np

from scanlake.llm.words import mix

_HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])


def _cells(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three cells of each hash, one row for each hash."""
    low = np.uint64(segment - 1)
    start = ((hashes >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    second = (start + np.uint64(segment)) ^ ((hashes >> np.uint64(18)) & low)
    third = (start + np.uint64(2 * segment)) ^ (hashes & low)
    return np.stack([start, second, third], 1).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) & np.uint64(255)).astype(np.uint8)


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Waves of (hash, cell), where each cell belongs to that hash alone once
    the earlier waves are gone; None if some hashes never come free."""
    count = np.bincount(cells.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)  # sum of the hashes' positions: the position itself where one is left
    np.add.at(owner, cells.ravel(), np.repeat(np.arange(len(cells)), 3))
    waves, left = [], len(cells)
    free = np.flatnonzero(count == 1)
    while len(free):
        hashes, at = np.unique(owner[free], return_index=True)
        waves.append((hashes, free[at]))
        left -= len(hashes)
        touched = cells[hashes].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(owner, touched, np.repeat(hashes, 3))
        touched = np.unique(touched)
        free = touched[count[touched] == 1]
    return waves if not left else None


def build(digests: np.ndarray) -> bytes:
    """The filter of these 64-bit digests; repeated ones count once."""
    digests = np.unique(digests.astype(np.uint64))
    n = max(len(digests), 2)
    segment = 1 << min(18, math.floor(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(room / segment) - 2)
    seed = 0
    while True:
        hashes = mix(digests ^ np.uint64(seed))
        cells = _cells(hashes, segment, segments)
        if (waves := _peel(cells, segment * (segments + 2))) is not None:
            break
        seed += 0x9E3779B97F4A7C15
        seed %= 1 << 64
        segments += segments // 20 + (n < 100)
    table = np.zeros(segment * (segments + 2), np.uint8)
    marks = _fingerprints(hashes)
    for own, cell in reversed(waves):
        table[cell] = marks[own] ^ table[cells[own, 0]] ^ table[cells[own, 1]] ^ table[cells[own, 2]]
    return np.array([(seed, segment, segments)], _HEADER).tobytes() + table.tobytes()


def may_hold(filter_bytes: bytes, digests: np.ndarray) -> np.ndarray:
    """For each digest, whether the set may hold it."""
    head = np.frombuffer(filter_bytes, _HEADER, 1)[0]
    table = np.frombuffer(filter_bytes, np.uint8, offset=_HEADER.itemsize)
    hashes = mix(digests.astype(np.uint64) ^ head["seed"])
    cells = _cells(hashes, int(head["segment"]), int(head["segments"]))
    return _fingerprints(hashes) == table[cells[:, 0]] ^ table[cells[:, 1]] ^ table[cells[:, 2]]
