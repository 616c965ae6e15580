"""Mined negatives against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanlake.llm import hard_negatives


def plain_negatives(rows, anchor):
    kept = {}
    for i, label, vector in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        kept[i] = min(kept.get(i, row), row)
    labels = defaultdict(list)
    for i, (label, _) in kept.items():
        labels[label].append(i)
    out = []
    for a in filter(anchor, kept):
        own, v = kept[a]
        score = {i: sum(x * y for x, y in zip(v, w, strict=False)) for i, (_, w) in kept.items()}
        for p in sorted((i for i in labels[own] if i != a), key=lambda i: (-score[i], i))[:5]:
            fits = [i for i in kept if kept[i][0] != own and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k, n, score[p], score[n]) for k, n in enumerate(sorted(fits, key=lambda i: (-score[i], i))[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [1, 100, 2**20, 2**40])
def test_products_are_exact(top):
    rng = np.random.default_rng(top)
    a, c = rng.integers(-top, top + 1, (7, 9)), rng.integers(-top, top + 1, (11, 9))
    got = hard_negatives.inner_products(a.astype(float), c.astype(float))
    want = [[max(-2**62, min(2**62, sum(int(x) * int(y) for x, y in zip(p, q, strict=True)))) for q in c] for p in a]
    assert [[int(x) for x in row] for row in got] == want


@pytest.mark.parametrize("block", [hard_negatives.CANDIDATES, 60])
def test_negatives_of_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block // 4)
    rng = random.Random(8)
    # Made-up vectors: near each other, many equal ones, missing and odd values.
    centre = [rng.gauss(0, 0.1) for _ in range(12)]
    rows = [(i, rng.randrange(4), [x + rng.gauss(0, 0.06) for x in centre]) for i in range(300)]
    rows += [(300 + i, i % 2, centre) for i in range(60)]
    rows += [(400, None, centre), (401, 1, None), (402, 1, [None] * 12), (403, 1, [math.nan] * 12), (404, 1, [math.inf] * 12), (405, 1, centre[:5]),
             (406, 2, []), (410, 9, centre), (None, 1, centre), rows[10], rows[20], (30, 0, centre)]
    vectors = spark.createDataFrame([(*r, 0, "clash") for r in rows], "vec_id long, label int, embedding array<double>, rank int, anchor string")
    got = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r)[:2] + tuple(r)[2:] for r in got.collect()) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_negatives_of_stored_vectors_with_text_ids(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").withColumn("vec_id", F.col("vec_id").cast("string"))
    rows = [tuple(r) for r in vectors.select("vec_id", "label", "embedding").collect()]
    got = hard_negatives.mine(vectors, F.col("vec_id").endswith("50"))
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, lambda i: i.endswith("50"))
