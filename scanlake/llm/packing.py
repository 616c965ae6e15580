"""Packing tokenised documents into training windows of equal size.

A document longer than a window is first cut into full windows; what is left
of each document goes, longest first, into the open window in which it leaves
the least room. A segment tree over the room left finds that window in a few
steps. Each task packs the documents it reads, block by block, and keeps its
open windows from block to block: a number for each window with room left.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from scanlake.llm.pieces import PieceTable, single_threaded
from scanlake.llm.words import slices

WINDOW = 2048
# A comma or full stop after a letter that ends a word.
MARK = re.compile(r"[.,](?<=[A-Za-z].)(?![^ \n])")
# Bytes of text whose documents are ordered by length together.
BLOCK_BYTES = 1 << 23


class OpenWindows:
    """Windows by the room they have left. ``tree`` is a segment tree over
    room: a node is true if a window below it is open. Room for a whole window
    is always there, as a new window can be opened."""

    def __init__(self, size: int, numbers: Iterator[int]):
        self.size, self.numbers = size, numbers
        self.leaves = 1 << size.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]
        self._mark(size)

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        while node and not self.tree[node]:
            self.tree[node] = True
            node //= 2

    def _unmark(self, room: int) -> None:
        node = self.leaves + room
        self.tree[node] = False
        while node > 1 and not self.tree[node ^ 1]:
            node //= 2
            self.tree[node] = False

    def place(self, length: int) -> tuple[int, int]:
        """Window and offset for a piece of 1 to ``size`` tokens."""
        node = self.leaves + length
        while not self.tree[node]:
            while node % 2:
                node //= 2
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        if self.windows[room]:
            window = self.windows[room].pop()
            if not self.windows[room] and room < self.size:
                self._unmark(room)
        else:
            window = next(self.numbers)
        if left := room - length:
            self.windows[left].append(window)
            self._mark(left)
        return window, self.size - room


def pack(lengths: np.ndarray, windows: OpenWindows) -> tuple[np.ndarray, ...]:
    """Cut and place documents of these lengths. Returns, by piece: document,
    start in the document, length, window, offset in the window."""
    size = windows.size
    counts = -(-lengths // size)
    docs = np.repeat(np.arange(len(lengths)), counts)
    starts = (np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)) * size
    pieces = np.minimum(lengths[docs] - starts, size)
    window, offset = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    for i in np.argsort(-pieces, kind="stable").tolist():
        window[i], offset[i] = windows.place(int(pieces[i]))
    return docs, starts, pieces, window, offset


class Pieces:
    """Cuts texts at spaces, and between a word and the comma or full stop behind
    it if the tokenizer separates them. Capitals become small letters if it does
    so itself. So most words are tokenised once, wherever they stand."""

    def __init__(self, tokenizer: Tokenizer):
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda x: [(x, None)]
        self.lowers = all(normal(chr(i)) == chr(i).lower() for i in range(33, 127))
        self.separates = all([x for x, _ in split(normal(f"Word{mark}"))] == [normal("Word"), mark] for mark in ".,")

    def cut(self, texts: Iterable[str | None]) -> Iterator[list[str]]:
        for text in texts:
            text = text or ""
            if self.lowers and text.isascii():
                text = text.lower()
            if self.separates:
                text = MARK.sub(r" \g<0>", text)
            yield text.replace("\n", " ").split(" ")


@functools.lru_cache(maxsize=2)
def _table(content: bytes) -> tuple[Pieces, PieceTable]:
    tokenizer = Tokenizer.from_buffer(content)
    return Pieces(tokenizer), PieceTable(lambda new: [x.ids for x in tokenizer.encode_batch_fast(new, add_special_tokens=False)])


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """One row for each piece of a document: the key, ``start`` (tokens of the
    document before it), ``length``, ``tokens`` (ids, little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    The tokenizer must drop white space, as texts are tokenised word by word.
    ``end_id`` closes each document, so null and empty texts are one piece of
    one token. Rows are packed as they are: a repeated row is packed again.
    Other columns are left out, whatever their names. An empty table gives an
    empty result. Sequences are gapless from offset 0; what is missing up to
    ``window`` is for the reader to pad.
    """
    with open(tokenizer_path, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([
        docs.schema[key], T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_threaded()
        pieces, table = _table(content.value)
        # Each task numbers its sequences in a range of its own.
        open_windows = OpenWindows(window, itertools.count(TaskContext.get().partitionId() << 33))
        for batch in batches:
            for first, _, ends in slices(batch[1], BLOCK_BYTES):
                rows = batch.slice(first, len(ends) - 1)
                ids, at = table.texts(pieces.cut(rows[1].to_pylist()))
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                doc, start, length, sequence, offset = pack(np.diff(at), open_windows)
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                tokens = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows[0].take(pa.array(doc)), pa.array(start), pa.array(length), tokens, pa.array(np.diff(at)[doc]),
                     pa.array(sequence), pa.array(offset)], names=schema.names)

    return docs.select(docs[key], docs[text].alias("_text")).mapInArrow(run, schema)
