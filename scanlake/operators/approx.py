"""Approximate and heavy-hitter aggregates with bounded error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.operators.storage import reliable_checkpoint

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside a 5% band.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10000


def distinct_per_group(df: DataFrame, group: Column, value: Column, out: str) -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per group (mergeable partials)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd=DISTINCT_RSD).cast("double").alias(out))


def heavy_hitters(keys: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counting is map-side combined, so the shuffle carries one partial count
    per key and partition; the counts are exact, which meets any error bound.
    The counts are checkpointed and the total is their sum, so the rows are
    read once.
    """
    counts = reliable_checkpoint(keys.groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select(key, F.col("n").cast("double").alias("count_estimate"))


def quantiles(df: DataFrame, group: str, value: str, probs=(0.5, 0.9, 0.99),
              names=("p50", "p90", "p99")) -> DataFrame:
    """Approximate percentiles of ``value`` per ``group`` (rank error 1/accuracy)."""
    q = F.percentile_approx(value, list(probs), PERCENTILE_ACCURACY)
    return df.groupBy(group).agg(q.alias("_q")).select(
        group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
