"""Shards that keep rows with similar metadata together.

Several columns are quantised into cells and the cells are visited along a
Hilbert curve, which moves to a neighbouring cell at each step. Sorted that way
and cut into runs of equal length, each shard covers a small range of every
column, so readers can skip most files by their column statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.operators.ordering import number_rows, prefix_sum
from scanlake.operators.storage import new_store, persist

# Each column is cut into 2**BITS cells.
BITS = 5


def curve_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of ``cells`` (integers below ``2**bits``) on the curve."""
    x = [c.astype(np.int64) for c in cells.T]
    top = 1 << (bits - 1)
    # Undo the turns of the curve, from the largest squares to the smallest.
    for q in (top >> s for s in range(bits - 1)):
        for i in range(len(x)):
            turned = (x[i] & q) != 0
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(turned, x[0] ^ (q - 1), x[0] ^ swapped)
            x[i] = x[i] ^ swapped if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros(len(cells), np.int64)
    for q in (top >> s for s in range(bits - 1)):
        flip = np.where((x[-1] & q) != 0, flip ^ (q - 1), flip)
    out = np.zeros(len(cells), np.int64)
    for b in reversed(range(bits)):
        for c in x:
            out = (out << 1) | (((c ^ flip) >> b) & 1)
    return out


def _edges(df: DataFrame, column: str, cells: int) -> list:
    """The lowest value of each cell but the first, so that cells hold about equal numbers of rows."""
    if isinstance(df.schema[column].dataType, T.NumericType):
        steps = [i / cells for i in range(1, cells)]
        return sorted(set(df.agg(F.percentile_approx(column, steps, 10_000)).first()[0] or []))
    # Anything else by the place of the whole value among all rows.
    values = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")).where("value is not null")
    placed = prefix_sum(number_rows(values, ["value"]), [], "row_no", "rows", "before", materialize=True)
    total = placed.agg(F.sum("rows")).first()[0]
    cell = F.floor(F.col("before") * cells / F.lit(total or 1))
    return sorted(r.low for r in placed.groupBy(cell.alias("cell")).agg(F.min("value").alias("low")).where("cell > 0").collect())


def shard(df: DataFrame, dimensions: Sequence[str], shards: int, tie: str, bits: int = BITS) -> DataFrame:
    """``df`` plus ``shard``, from 0, and ``slot``, the row's place in it.

    Shards differ by at most one row. Cells hold about equal numbers of rows; a
    null in a dimension lies with the lowest values.
    Rows of one cell are ordered by ``tie`` and then by all other columns, so
    equal rows may change places only with each other. All rows stay; columns
    named ``shard`` or ``slot`` give way. With fewer rows than shards some shards
    are empty.
    """
    names = [c for c in df.columns if c not in ("shard", "slot")]
    # At most 2**bits - 1 edges for each dimension, whatever the number of rows.
    cells = [reduce(Column.__add__, ((F.col(c) >= F.lit(e)).cast("int") for e in _edges(df, c, 2**bits)), F.lit(0)) for c in dimensions]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        return pd.Series(curve_index(np.stack(columns, 1), bits))

    # The row as one column, so that none of its names can clash.
    rows = df.select(F.struct(*names).alias("row"), place(*(F.coalesce(c, F.lit(0)) for c in cells)).alias("curve"))
    order = ["curve", *(F.col("row").getField(c) for c in (tie, *(c for c in names if c != tie)))]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition and the row's place in it.
    placed = persist(ranged.withColumn("id", F.monotonically_increasing_id()), f"{new_store(df.sparkSession, 'shards')}/sorted")
    part = F.shiftright("id", 33)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())  # one row for each partition
    before = np.cumsum([0, *(c for _, c in counts)]).tolist()
    total = before[-1]
    offsets = df.sparkSession.createDataFrame([(int(p), b) for (p, _), b in zip(counts, before, strict=False)], "part long, before long")
    rank = F.col("before") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("rank", rank)
    whole = f"((rank * {shards}) div {max(total, 1)})"
    return ranked.select(*(F.col("row").getField(c).alias(c) for c in names), F.expr(whole).cast("int").alias("shard"),
                         F.expr(f"rank - ({whole} * {total} + {shards - 1}) div {shards}").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One sorted folder for each shard; ``path`` must not exist yet."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
