"""Conversations as training text with a loss mask.

Each turn becomes a marked block. The bytes of a batch are put together in
one buffer: numpy computes the length and place of every segment and copies
marks, roles and texts there, without a string for each turn. Control marks
inside a text are escaped, so the template can always be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.llm.words import slices, utf8

START, END = b"<|im_start|>", b"<|im_end|>\n"
LEARNED_ROLE = "assistant"
# A turn as formatted; escaped texts hold no mark.
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
SLICE_BYTES = 1 << 22


def escape(texts: pa.Array) -> pa.Array:
    """One more backslash between ``<`` and ``|``, so no mark is left."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    """A role stands on one line."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _copy(out: np.ndarray, data: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> None:
    """Put consecutive runs of ``data`` at ``places``."""
    starts = np.cumsum(lengths) - lengths
    out[np.arange(len(data)) + np.repeat(places - starts, lengths)] = data


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer, the offsets between them, and where each text starts and ends."""
    role_data, role_ends = utf8(_escape_role(roles))
    text_data, text_ends = utf8(escape(texts))
    n = len(roles)
    lengths = np.empty((n, 5), np.int64)
    lengths[:] = len(START), 0, 1, 0, len(END)
    lengths[:, 1], lengths[:, 3] = np.diff(role_ends), np.diff(text_ends)
    ends = np.cumsum(lengths.ravel())
    places = (ends - lengths.ravel()).reshape(n, 5)
    buffer = pa.allocate_buffer(int(ends[-1]) if n else 0)
    out = np.frombuffer(buffer, np.uint8)
    for column, mark in ((0, START), (2, b"\n"), (4, END)):
        out[places[:, column, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    _copy(out, role_data, lengths[:, 1], places[:, 1])
    _copy(out, text_data, lengths[:, 3], places[:, 3])
    return buffer, np.append(places[:, 0], len(out)), places[:, 3], places[:, 4]


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learned_role: str = LEARNED_ROLE) -> DataFrame:
    """``conv_id``, ``part``, ``formatted`` and ``loss_starts`` and
    ``loss_ends``: the byte ranges of ``formatted`` a model learns from.

    Most conversations are one row. A very long one goes through its task as
    a stream and comes out as several parts, in order. Turns are ordered by
    number, then role and text, null first; a repeated turn is formatted
    again. Null roles and texts are empty. Turns without a conversation form
    one of their own, with a null id. Other columns are ignored.
    """
    kind = turns.schema[conversation].dataType
    numbers = T.ArrayType(T.LongType(), False)
    schema = T.StructType([T.StructField("conv_id", kind), T.StructField("part", T.LongType()), T.StructField("formatted", T.StringType()),
                           T.StructField("loss_starts", numbers), T.StructField("loss_ends", numbers)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = (), 0
        for batch in batches:
            for first, _, ends in slices(batch["text"], SLICE_BYTES):
                rows = batch.slice(first, len(ends) - 1)
                buffer, turn_at, text_at, text_end = assemble(rows["role"].fill_null(""), rows["text"].fill_null(""))
                ids = rows["conv_id"].to_pylist()
                heads = [i for i, x in enumerate(ids) if not i or x != ids[i - 1]]
                parts = [0] * len(heads)
                parts[0] = part + 1 if last == (ids[0],) else 0
                last, part = (ids[-1],), parts[-1]
                edges = np.array([*heads, len(ids)])
                learned = np.flatnonzero(np.asarray(pc.equal(rows["role"].fill_null(""), learned_role).to_numpy(zero_copy_only=False), bool))
                owner = np.searchsorted(edges, learned, "right") - 1
                base = turn_at[edges[owner]]
                offsets = pa.array(np.searchsorted(learned, edges), pa.int32())
                spans = [pa.ListArray.from_arrays(offsets, pa.array(x[learned] - base)) for x in (text_at, text_end)]
                formatted = pa.Array.from_buffers(pa.string(), len(heads), [None, pa.py_buffer(turn_at[edges].astype(np.int32)), buffer])
                yield pa.RecordBatch.from_arrays([rows["conv_id"].take(pa.array(heads)), pa.array(parts, pa.int64()), formatted, *spans],
                                                 names=schema.names)

    narrow = turns.select(turns[conversation].alias("conv_id"), turns[turn].alias("turn"), turns[role].alias("role"), turns[text].alias("text"))
    ordered = narrow.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, schema)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn, as they were before formatting."""
    for m in TURN.finditer(formatted):
        yield _unescape_role(m[1]), unescape(m[2])
