"""Byte-level BPE: texts to token ids with offsets, and back.

Byte-level vocabularies name every byte by one printable character. The
tokenizer is built from a file of ranks; encoding maps the bytes of a text to
these characters, decoding reverses the table. A character of several bytes
may be split between tokens, so ids are turned into bytes first and bytes into
text last.
"""

from __future__ import annotations

import base64
import codecs
import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from scanlake.llm.pieces import PieceTable, single_threaded
from scanlake.llm.words import slices

# Splits a text before merging: contractions, words, numbers, marks, spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes of text that are encoded together; their words are Python strings meanwhile.
SLICE_BYTES = 1 << 20

MATCHES = regex.compile(PATTERN).findall
AFTER_SPACE = re.compile(r"\s ")


def byte_characters() -> list[str]:
    """The character of each byte: itself if it prints, else the next one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


def coarse_pieces(text: str) -> list[str]:
    """Parts of a text whose tokens do not depend on each other.

    No match of the pattern runs on into a lone space, so most texts can be
    cut there; a text with runs of white space is cut match by match."""
    if AFTER_SPACE.search(text):
        return MATCHES(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class TokenBytes:
    """The bytes of every token id; all that decoding needs."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.bytes[at].tobytes()

    def decode_parts(self, parts: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of consecutive runs of ids; a character split between two
        runs comes with the later one."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield decoder.decode(self.decode(ids))
        if rest := decoder.decode(b"", True):
            yield rest


class ByteBpe(TokenBytes):
    """A tokenizer over ranks; a lower rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        named = byte_characters()
        name = lambda token: "".join(named[b] for b in token)
        merges = [(name(token[:k]), name(token[k:]))
                  for token, _ in sorted(ranks.items(), key=lambda x: x[1])
                  for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        model = models.BPE(vocab={name(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.pieces = PieceTable(lambda new: [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)])

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the offsets between texts."""
        return self.pieces.texts(map(coarse_pieces, texts))

    def character_starts(self, data: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """For each token of the text with these UTF-8 bytes, the character in which it starts."""
        lengths = self.lengths[ids]
        characters = np.cumsum((data & 0xC0) != 0x80) - 1
        return characters[np.cumsum(lengths) - lengths].astype(np.int32)


@functools.lru_cache(maxsize=2)
def load(content: bytes) -> ByteBpe:
    """The tokenizer of a rank file's content, built once in each Python worker."""
    return ByteBpe(read_ranks(content))


@functools.lru_cache(maxsize=2)
def load_bytes(content: bytes) -> TokenBytes:
    return TokenBytes(read_ranks(content))


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", keep: list[str] | None = None,
                     offsets: bool = True) -> DataFrame:
    """Columns ``keep`` (default: all but the text) plus ``ids`` and, if asked
    for, ``char_starts``, the character at which each token starts.

    Null counts as empty; an empty text has no ids. A column of ``docs`` named
    like a new one gives way to it. Every row is one row of the result.
    """
    with open(ranks_path, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    new = ["ids", "char_starts"][:1 + offsets]
    keep = [c for c in (keep or docs.columns) if c not in (text, *new)]
    schema = T.StructType([*(docs.schema[c] for c in keep), *(T.StructField(c, T.ArrayType(T.IntegerType(), False)) for c in new)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_threaded()
        bpe = load(content.value)
        for batch in batches:
            for first, data, ends in slices(batch["_text"], SLICE_BYTES):
                rows = batch.slice(first, len(ends) - 1)
                ids, at = bpe.encode(x or "" for x in rows["_text"].to_pylist())
                out = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))]
                if offsets:
                    starts = [bpe.character_starts(data[a:b], ids[i:j]) for a, b, i, j in zip(ends, ends[1:], at, at[1:], strict=False) if j > i]
                    out.append(pa.ListArray.from_arrays(out[0].offsets, pa.array(np.concatenate(starts or [np.zeros(0, np.int32)]))))
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in keep), *out], names=[*keep, *new])

    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` plus ``decoded``, the bytes of its ids."""
    with open(ranks_path, "rb") as f:
        content = encoded.sparkSession.sparkContext.broadcast(f.read())
    keep = [c for c in encoded.columns if c != "decoded"]
    schema = T.StructType([*(encoded.schema[c] for c in keep), T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load_bytes(content.value)
        for batch in batches:
            column = batch[ids]
            flat, at = np.asarray(column.values), np.asarray(column.offsets)
            out = [table.decode(flat[i:j]) for i, j in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(out, pa.binary())], names=[*keep, "decoded"])

    return encoded.select(*keep).mapInArrow(run, schema)
