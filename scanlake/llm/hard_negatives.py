"""Hard negatives for contrastive training: close vectors of another label.

Components become whole numbers, so scores (inner products) are exact and
rank alike on every machine. To take several candidates at once, their
components are made non-negative and put side by side into the fields of one wide
integer. One multiplication by an anchor's component then serves all fields,
and the sums are read off the fields again (a Kronecker product). Wide integers
are kept in doubles, exact up to 53 bits, for which matrix products are fast.

Candidates and anchors are dealt into blocks by a hash of their ids, and each
pair of blocks is one task's work. Blocks have a bounded size, whatever the
labels are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.operators.storage import discard, keep

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score is between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95
# Vectors in a block, and anchors whose scores are held at once.
CANDIDATES, ANCHORS, AT_ONCE = 8192, 4096, 256
EXACT_BITS = 53
LIMIT = 1 << 62


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, a row for each anchor.
    Those beyond ``LIMIT`` count as ``LIMIT``."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)))
    low_a, low_c = anchors.min(), candidates.min()
    a, c = anchors - low_a, candidates - low_c
    width = max(1, (int(a.max()) * int(c.max()) * a.shape[1]).bit_length())
    fields = EXACT_BITS // width
    if not fields:  # too wide for a double: Python's own integers
        whole = np.vectorize(int, otypes=[object])
        products = whole(anchors) @ whole(candidates).T
        return np.clip(products, -LIMIT, LIMIT).astype(np.int64)
    size = -(-len(c) // fields)
    packed = np.zeros((size, c.shape[1]))
    for k in range(fields):
        part = c[k * size:(k + 1) * size]
        packed[:len(part)] += part * 2.0 ** (k * width)
    sums = a @ packed.T
    out = np.empty((len(a), size * fields))
    for k in reversed(range(fields)):
        field = out[:, k * size:(k + 1) * size]
        np.floor(sums * 2.0 ** -(k * width), out=field)
        sums -= field * 2.0 ** (k * width)
    # (x + p)(y + q) = xy + qx + py + pq, summed over the components.
    out = out[:, :len(c)]
    out += low_c * a.sum(1)[:, None] + (low_a * c.sum(1) + low_a * low_c * c.shape[1])
    return out


class _Vectors:
    """A block's vectors in the order of their ids, each id once."""

    def __init__(self, table: pa.Table, labels: pa.Array):
        flat = table["vector"].combine_chunks()
        sizes = pc.list_value_length(flat).to_numpy()
        rows = np.repeat(np.arange(len(table)), sizes)
        columns = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        values = np.zeros((len(table), max([1, *sizes])))
        values[rows, columns] = np.floor(SCALE * flat.flatten().to_numpy().astype(float))
        labels = pc.index_in(table["label"].combine_chunks(), labels).to_numpy()
        coded = table["id"].combine_chunks().dictionary_encode()
        order = pc.array_sort_indices(coded.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        ids = place[coded.indices.to_numpy()]
        by = np.lexsort((labels, ids) if len(order) == len(ids) else (*values.T[::-1], labels, ids))
        self.rows = by[np.flatnonzero(np.diff(ids[by], prepend=-1))]
        self.ids, self.labels, self.values = coded.dictionary.take(pa.array(order)), labels[self.rows], values[self.rows]


def _blocks(candidates: pa.Table, anchors: pa.Table) -> tuple[_Vectors, _Vectors]:
    labels = pa.concat_arrays([t["label"].combine_chunks() for t in (candidates, anchors)]).unique().sort()
    c, a = _Vectors(candidates, labels), _Vectors(anchors, labels)
    wide = max(c.values.shape[1], a.values.shape[1])  # missing components are zero
    for block in (c, a):
        block.values = np.pad(block.values, ((0, 0), (0, wide - block.values.shape[1])))
    return c, a


def _table(schema: list[str], *columns) -> pa.Table:
    return pa.table([c if isinstance(c, pa.Array) else pa.array(c.astype(np.int64)) for c in columns], names=schema)


def _positives(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best candidates of each anchor's own label in this block."""
    c, a = _blocks(candidates, anchors)
    itself = pc.fill_null(pc.index_in(a.ids, c.ids), -1).to_numpy()
    found = [np.zeros((3, 0))]
    for label in np.intersect1d(a.labels, c.labels):
        theirs, mine = np.flatnonzero(c.labels == label), np.flatnonzero(a.labels == label)
        for start in range(0, len(mine), AT_ONCE):
            own = mine[start:start + AT_ONCE]
            scores = inner_products(a.values[own], c.values[theirs])
            # One more than needed, as the anchor itself may be among them.
            least = np.partition(scores, -POSITIVES - 1)[:, [-POSITIVES - 1]] if len(theirs) > POSITIVES else scores.min(1, keepdims=True)
            i, j = np.nonzero(scores >= least)
            i, j, score = own[i], theirs[j], scores[i, j]
            other = itself[i] != j
            i, j, score = i[other], j[other], score[other]
            by = np.lexsort((j, -score, i))
            i, j, score = i[by], j[by], score[by]
            best = np.arange(len(i)) - np.searchsorted(i, i) < POSITIVES
            found.append(np.array([i[best], j[best], score[best].astype(np.int64)]))
    i, j, score = np.concatenate(found, axis=1).astype(np.int64)
    return _table(["anchor_id", "positive_id", "positive_score"], a.ids.take(pa.array(i)), c.ids.take(pa.array(j)), score)


def _negatives(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best candidates of other labels in this block, for each positive of each anchor."""
    c, a = _blocks(candidates, anchors)
    positives = anchors["positives"].combine_chunks().take(pa.array(a.rows))
    owner, flat = pc.list_parent_indices(positives).to_numpy(), positives.flatten()
    score = flat.field("positive_score").to_numpy()
    # Percentages of whole numbers, rounded into the range.
    highest, lowest = score // 100 * HIGHEST + score % 100 * HIGHEST // 100, -(-score // 100 * LOWEST + -score % 100 * LOWEST // 100)
    at, chosen, scored = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(a.labels), AT_ONCE):
        own = slice(start, start + AT_ONCE)
        asked = np.flatnonzero((owner >= start) & (owner < start + AT_ONCE))
        if not len(asked):
            continue
        scores = inner_products(a.values[own], c.values)
        low, high = np.full((len(scores), 1), LIMIT), np.full((len(scores), 1), -LIMIT)
        np.minimum.at(low[:, 0], owner[asked] - start, lowest[asked])
        np.maximum.at(high[:, 0], owner[asked] - start, highest[asked])
        i, j = np.nonzero((scores >= low) & (scores <= high) & (a.labels[own][:, None] != c.labels))
        s = scores[i, j].astype(np.int64)
        # Questions and candidates in one order; a question comes right before its first answer.
        is_answer = np.repeat([False, True], [len(asked), len(i)])
        by = np.lexsort((np.append(asked, j), is_answer, -np.append(highest[asked], s), np.append(owner[asked] - start, i)))
        answers, before = by[is_answer[by]] - len(asked), np.cumsum(is_answer[by])[~is_answer[by]]
        questions = asked[by[~is_answer[by]]]
        for k in range(NEGATIVES):
            inside = before + k < len(answers)
            question, answer = questions[inside], answers[before[inside] + k]
            fits = (i[answer] == owner[question] - start) & (s[answer] >= lowest[question])
            at.append(question[fits])
            chosen.append(j[answer[fits]])
            scored.append(s[answer[fits]])
    at, chosen, scored = (np.concatenate(x) for x in (at, chosen, scored))
    return _table(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], a.ids.take(pa.array(owner[at])),
                  flat.field("positive_id").take(pa.array(at)), score[at], c.ids.take(pa.array(chosen)), scored)


def _ranked(rows: DataFrame, by: list[str], score: str, other: str, top: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    An anchor's positives are the ``POSITIVES`` other rows of its label with the
    highest scores. For each of them the ``NEGATIVES`` rows of other labels are
    returned that score highest within ``LOWEST`` to ``HIGHEST`` percent of the
    positive. Ties go to the smaller id. Each component x counts as
    floor(SCALE * x).

    Rows take no part if their id, label or vector is null or a component is null
    or not finite. Shorter vectors are filled up with zeros. Of rows with
    the same id, the one with the smallest label counts, then the one with the
    smallest vector. Other columns are ignored.
    """
    usable = F.forall(vectors[vector], lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < float("inf"), F.lit(False)))
    rows = vectors.select(vectors[key].alias("id"), vectors[label].alias("label"), vectors[vector].alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & vectors[vector].isNotNull() & usable)
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    chunks, blocks = (max(1, -(-n // size)) for n, size in ((total, CANDIDATES), (asking, ANCHORS)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    candidates = rows.select("id", "label", "vector", part(chunks).alias("chunk"), each(blocks).alias("block")).groupBy("chunk", "block")
    # Fresh names, as both sides of the grouping come from the same rows.
    asked = rows.where("anchor").select(*(F.col(c).alias(c) for c in ("id", "label", "vector")), part(blocks).alias("block"), each(chunks).alias("chunk"))
    kind = rows.schema["id"].dataType.simpleString()
    pairs = f"anchor_id {kind}, positive_id {kind}, positive_score long"
    found = candidates.cogroup(asked.groupBy("chunk", "block")).applyInArrow(_positives, pairs)
    best = _ranked(found, ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    best = keep(best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    asked = asked.join(best, "id").select("id", "label", "vector", "positives", "chunk", "block").groupBy("chunk", "block")
    found = candidates.cogroup(asked).applyInArrow(_negatives, f"{pairs}, negative_id {kind}, negative_score long")
    mined = keep(_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES), "negatives")
    discard(best)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
