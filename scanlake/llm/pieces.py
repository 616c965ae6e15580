"""Token ids of texts by way of their pieces.

Tokenizers work on pieces of a text (words, runs of marks) on their own, and
the same pieces come back again and again. ``PieceTable`` asks the tokenizer
once for each new piece and puts the ids of whole texts together in numpy.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np

# Pieces remembered by one Python worker, some 200 bytes each.
MAX_PIECES = 1 << 18


def single_threaded() -> None:
    """Keep the tokenizer to the one core that its task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


class _Numbers(dict):
    """Numbers pieces in the order in which they first appear."""

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        return n


class PieceTable:
    """``encode`` maps a list of pieces to a list of id lists."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], max_pieces: int = MAX_PIECES):
        self.encode, self.max_pieces = encode, max_pieces
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self) -> None:
        new = list(self.numbers)[len(self.starts):]
        if not new:
            return
        found = self.encode(new)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.int32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, lengths])

    def texts(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as lists of pieces, and the offsets between texts."""
        if len(self.numbers) > self.max_pieces:
            self._clear()
        counts, numbers = [], []
        for pieces in texts:
            counts.append(len(pieces))
            numbers.extend(map(self.numbers.__getitem__, pieces))
        self._learn()
        at = np.array(numbers, np.int64)
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[at] - (ends - lengths), lengths)]
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
