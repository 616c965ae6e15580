"""A quality score from an additive model with pairwise interactions.

Each measure of a text is cut into bins and has a table with one value for
each bin; some pairs of measures have a table over both. The score is the sum
of the values a text meets, so it can be read off the tables. Training goes
round the measures again and again and adds a small shallow tree to one table
at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.words import IS_SPACE, shingle_hashes, slices, word_hashes

# Labelled documents the model is fitted on, at most.
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7

MEASURES = ("log_words", "word_bytes", "upper_share", "mark_share", "pause_share", "digit_share", "other_script_share",
            "loose_mark_share", "stutter_share", "distinct_share", "repeat_share", "line_words")

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_PAUSE = np.isin(_BYTES, list(b".,;:?'\"-()"))
_MARK = ~(_LETTER | _DIGIT | _PAUSE | IS_SPACE) & (_BYTES > 32)


def _distinct(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of each row, for fewer than 2**20 rows."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    return np.bincount((keys[first] >> np.uint64(44)).astype(np.int64), minlength=n)


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The measures of some texts, given as UTF-8; one row for each text."""
    n = len(offsets) - 1
    count = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets]).astype(float)
    hashes, rows = word_hashes(data, offsets)
    windows, window_rows = shingle_hashes(hashes, rows)
    words, shingles = np.bincount(rows, minlength=n), np.bincount(window_rows, minlength=n)
    letters, marks, solid = count(_LETTER), count(_MARK), count(~IS_SPACE)
    # Words that begin with a mark stand out from marks within a word.
    loose = _MARK[data] & np.concatenate([[True], IS_SPACE[data[:-1]]]) if len(data) else np.zeros(0, bool)
    loose = np.diff(np.concatenate([[0], np.cumsum(loose)])[offsets])
    again = np.bincount(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])], minlength=n)
    share = lambda a, b: a / np.maximum(b, 1)
    return np.stack([
        np.log1p(words), share(solid, words), share(count(_UPPER), letters), share(marks, solid), share(count(_PAUSE), solid),
        share(count(_DIGIT), solid), share(count(_BYTES >= 128), solid), share(loose, words), share(again, words),
        share(_distinct(rows, hashes, n), words), 1 - share(_distinct(window_rows, windows, n), shingles),
        share(words, count(_BYTES == 10) + 1)], 1)


@dataclass
class AdditiveModel:
    """Tables over bins; ``edges`` are the inner bounds of each measure's bins."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    base: float = 0.0
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row."""
        at = self.bins(x)
        total = self.base + sum(t[b] for t, b in zip(self.tables, at, strict=True))
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total = total + table[at[i], at[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


_CALM = 5.0  # added to the weight of each leaf, so small ones move little


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + _CALM)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value for each bin from a tree over the order of bins; ``g`` and
    ``h`` are the bins' sums of gradients and of their weights."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + _CALM))


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of both measures into four leaves: its gain and its values."""
    corner = lambda x: x.cumsum(0).cumsum(1)
    a, b = corner(g), corner(h)
    parts = lambda c: (c[:-1, :-1], c[:-1, -1:] - c[:-1, :-1], c[-1:, :-1] - c[:-1, :-1], c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + c[:-1, :-1])
    gain = sum(_gain(x, y) for x, y in zip(parts(a), parts(b), strict=True))
    if not gain.size:
        return 0.0, np.zeros_like(g)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = [x[i, j] / (y[i, j] + _CALM) for x, y in zip(parts(a), parts(b), strict=True)]
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gain[i, j]), out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 0.1, bins: int = 32, pairs: int = 6) -> AdditiveModel:
    """Fit the tables to labels 0 and 1. Without rows of both labels the score is constant."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges])
    mean = (y.sum() + 0.5) / (len(y) + 1)
    model.base = float(np.log(mean / (1 - mean)))
    at = model.bins(x)
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for b, table in zip(at, model.tables, strict=True):
            g, h = slopes()
            step = rate * _tree(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)))
            table += step
            total += step[b]

    shape = lambda i, j: (len(model.tables[i]), len(model.tables[j]))
    grid = lambda i, j, v: np.bincount(at[i] * shape(i, j)[1] + at[j], v, np.prod(shape(i, j))).reshape(shape(i, j))
    g, h = slopes()
    ranked = sorted(itertools.combinations(range(len(edges)), 2), key=lambda p: -_cross(grid(*p, g), grid(*p, h))[0])
    model.pairs = ranked[:pairs]
    model.pair_tables = [np.zeros(shape(*p)) for p in model.pairs]
    for _ in range(rounds // 4):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            g, h = slopes()
            step = rate * _cross(grid(i, j, g), grid(i, j, h))[1]
            table += step
            total += step[at[i], at[j]]
    return model


def _measured(batch_texts: pa.Array) -> np.ndarray:
    parts = [measure(data, offsets) for _, data, offsets in slices(batch_texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(MEASURES)))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit a model on at most ``max_rows`` labelled documents, chosen by a hash of their key."""
    chosen = (labels.where(labels[label].isin(0, 1) & labels[key].isNotNull()).select(labels[key].alias("_key"), labels[label].cast("double").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch[0], *(pa.array(c) for c in _measured(batch[1]).T)], names=["label", *MEASURES])

    rows = (docs.select(docs[key].alias("_key"), docs[text].alias("_text")).join(F.broadcast(chosen), "_key").select("_label", "_text")
            .mapInArrow(run, ", ".join(f"{c} double" for c in ("label", *MEASURES))).limit(2 * max_rows).toPandas())
    rows = rows.sort_values(list(rows.columns))  # the order of tasks does not matter
    return fit(rows[list(MEASURES)].to_numpy(), rows["label"].to_numpy())


def score_documents(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``score``, from 0 to 1, over whole texts.

    Null counts as empty; an empty text has a score like any other. All rows
    and columns stay; a column named ``score`` gives way."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c != "score"]
    # Texts go to the workers once, also if they stay in the result.
    rows = docs.select(*keep) if text in keep else docs.select(*keep, text)
    at = rows.columns.index(text)
    schema = docs.select(*keep).schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.score(_measured(batch[at])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], scores], names=schema.names)

    return rows.mapInArrow(run, schema)
