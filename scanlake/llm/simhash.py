"""Near-duplicate documents by SimHash fingerprints of 64 bits.

A fingerprint has a bit set where more than half of the text's three-word
shingles have it set in their hashes, so texts with most shingles in common
differ in few bits. All pairs that differ in at most ``RADIUS`` bits are found
with covering masks: each bit gets a label, a non-zero vector of ``RADIUS + 1``
bits, and each non-zero vector v gives a mask of the bits whose label has an odd
product with v. The labels of ``RADIUS`` bits never span the whole space, so
some v is at right angles to all of them, and its mask leaves all of these bits
out. Two fingerprints within the radius are therefore equal under at least one
mask. No chance is involved.

A group with too many members to compare is divided again by masks over the
bits that are still free. Every division fixes more bits, so groups end up
small whatever the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.words import IS_SPACE, LOWER, slices, word_spans
from scanlake.operators.graph import connected_components
from scanlake.operators.joins import dimension_join
from scanlake.operators.storage import discard, keep

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
# Groups of more fingerprints are divided before they are compared.
LARGE = 2048
# Groups up to this size give all their links, larger ones a spanning tree.
SMALL = 8
# Shingles whose bits are counted together (64 bytes each).
COUNTED = 1 << 16


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts with one space between them, and where in there
    each shingle starts and ends and which text it belongs to."""
    inside = ~IS_SPACE[data]
    starts, ends = word_spans(inside, offsets)
    rows = np.searchsorted(offsets, starts, "right") - 1
    lengths = ends - starts
    joined = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    joined[np.arange(len(joined) - len(lengths)) + np.repeat(np.arange(len(lengths)), lengths)] = LOWER[data[inside]]
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    # A text of fewer words is one shingle, which starts at its first word.
    last = np.minimum(np.arange(len(rows)) + SHINGLE_WORDS, np.searchsorted(rows, rows, "right")) - 1
    first = np.searchsorted(rows, rows) == np.arange(len(rows))
    whole = (last - np.arange(len(rows)) == SHINGLE_WORDS - 1) | first
    return joined.tobytes(), starts[whole], ends[last[whole]], rows[whole]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Fingerprint of each text; zero for a text without words."""
    out = np.zeros(len(texts), np.uint64)
    for first, data, offsets in slices(texts):
        joined, starts, ends, rows = shingles(data, offsets)
        found = np.zeros((len(offsets) - 1, 64), np.int64)
        for at in range(0, len(rows), COUNTED):
            spans = zip(starts[at:at + COUNTED].tolist(), ends[at:at + COUNTED].tolist(), strict=True)
            hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
            heads = np.flatnonzero(np.diff(rows[at:at + COUNTED], prepend=-1))
            found[rows[at + heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
        total = np.bincount(rows, minlength=len(found))[:, None]
        out[first:first + len(found)] = np.packbits(2 * found > total, axis=1).view(np.uint64).ravel()
    return out


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (its 64 bits as a long) of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(fingerprints(batch[1]).view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(sign, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def covering_masks(free: int, radius: int = RADIUS) -> list[int]:
    """Masks over the set bits of ``free``; of any ``radius`` of these bits or
    fewer, at least one mask has none."""
    bits = [i for i in range(64) if free >> i & 1]
    labels = {bit: k % (2 ** (radius + 1) - 1) + 1 for k, bit in enumerate(bits)}
    return [sum(1 << bit for bit in bits if (labels[bit] & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _divide(rows: DataFrame, radius: int) -> DataFrame:
    """Each row once for each mask over its ``free`` bits, in the ``bucket`` of
    the fingerprints that are equal under the mask."""
    frees = [r.free for r in rows.select("free").distinct().collect()]  # one value for each mask before
    masks = [(free, _signed(mask), _signed(free % (1 << 64) & ~mask)) for free in frees for mask in covering_masks(free % (1 << 64), radius)]
    table = rows.sparkSession.createDataFrame(masks, "free long, mask long, left long")
    return rows.join(F.broadcast(table), "free").select(
        "fingerprint", F.xxhash64("bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"), F.col("left").alias("free"))


def close_links(members: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all members of a group within the radius of each other.
    Groups follow one another in ``members``."""
    bounds = np.cumsum(sizes)
    ends = np.repeat(bounds, sizes)
    at = np.flatnonzero(np.repeat(sizes <= SMALL, sizes))
    a, b = [], []
    for step in range(1, SMALL):
        at = at[at + step < ends[at]]
        near = at[np.bitwise_count(members[at] ^ members[at + step]) <= radius]
        a.append(members[near])
        b.append(members[near + step])
    for group in np.flatnonzero(sizes > SMALL):
        rest = members[bounds[group] - sizes[group]:bounds[group]]
        while len(rest):  # one connected part after the other
            root, front, rest = rest[0], rest[:1], rest[1:]
            while len(front) and len(rest):
                close = np.zeros(len(rest), bool)
                for x in front:
                    close |= np.bitwise_count(rest ^ x) <= radius
                front, rest = rest[close], rest[~close]
                a.append(np.full(len(front), root))
                b.append(front)
    return np.concatenate(a), np.concatenate(b)


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS, large: int = LARGE) -> DataFrame:
    """``id`` and ``component`` of all fingerprints (one column, each once) that
    are linked to another one by steps of at most ``radius`` differing bits."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["members"]
            a, b = close_links(groups.flatten().to_numpy().view(np.uint64), np.diff(groups.offsets.to_numpy()), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    rows = distinct.select("fingerprint", F.lit(0).cast("long").alias("bucket"), F.lit(-1).cast("long").alias("free"))
    links = []
    while rows is not None:
        divided = _divide(rows, radius)
        crowded = keep(divided.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large).select("bucket"))
        last, rows = rows, None
        if not crowded.isEmpty():
            rows = keep(dimension_join(divided, crowded, "bucket", "left_semi"))
            divided = dimension_join(divided, crowded, "bucket", "left_anti")
        groups = divided.groupBy("bucket").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
        links.append(keep(groups.select("members").mapInArrow(compare, "a long, b long").distinct()))
        discard(last, crowded)
    edges = links[0]
    for more in links[1:]:
        edges = edges.unionAll(more)
    found = connected_components(edges)
    discard(*links)
    return found


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest document id that can
    be reached by steps between fingerprints of at most ``radius`` differing bits.

    Upper-case A to Z count as lower case and all white space as one space. A
    text of one or two words is a single shingle. Null, empty and blank texts
    have fingerprint zero, which links like any other. Repeated rows each get
    their row. Rows without an id take part, but never give a component its
    id, which is null if no row of it has one. Other columns are ignored.
    """
    signed = keep(fingerprint_documents(docs, key, text), "simhash")
    firsts = keep(signed.groupBy("fingerprint").agg(F.min("id").alias("first")))
    groups = link_fingerprints(firsts.select("fingerprint"), radius).withColumnRenamed("id", "fingerprint")
    # Fingerprints on their own need no further look.
    linked = firsts.join(groups, "fingerprint")
    roots = linked.groupBy("component").agg(F.min("first").alias("root"))
    roots = linked.join(roots, "component").select("fingerprint", "root")
    named = keep(firsts.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "first").alias("component_id")))
    discard(firsts)
    return signed.join(named, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
