"""Positions and ranks agree with a plain Python sort, whatever the partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scanlake.operators.ordering import number_rows, prefix_sum, rank_by_integer


def test_prefix_sum_matches_running_sum(spark):
    rng = random.Random(7)
    rows = [(g, o, rng.randint(0, 5)) for g in range(3) for o in rng.sample(range(10_000), 400)]
    df = spark.createDataFrame(rows, "g int, o long, w long").repartition(5)
    got = {(r.g, r.o): r.before for r in prefix_sum(df, ["g"], "o", "w", "before", block=64).collect()}
    for g in range(3):
        total = 0
        for _, o, w in sorted(r for r in rows if r[0] == g):
            assert got[(g, o)] == total
            total += w


def test_rank_by_integer_is_dense_per_group(spark):
    # Made-up keys for the test.
    df = spark.createDataFrame([(1, 50), (1, 7), (1, 300000), (2, 3)], "g int, o long")
    got = sorted((r.g, r.o, r.position) for r in rank_by_integer(df, ["g"], "o", block=16).collect())
    assert got == [(1, 7, 1), (1, 50, 2), (1, 300000, 3), (2, 3, 1)]


def test_number_rows_follows_order_across_partitions(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 1000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    got = number_rows(df, [F.col("v").desc()], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 5001))
    assert [r.v for r in got] == sorted(values, reverse=True)
