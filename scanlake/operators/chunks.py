"""Cutting ordered rows into numbered pieces of at most ``row_limit`` rows.

Rows are ordered by an integer line number; copies of a line (rows landed
twice) sit next to each other. Positions come from per-line counts and
their block prefix sums, so a delivery is never gathered into one task, and
a line's copies are expanded piece by piece, never more than ``row_limit``
rows at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.operators.ordering import prefix_sum


def line_offsets(rows: DataFrame, by: list[str], line: str = "line_no") -> DataFrame:
    """Per group and line: copies ``c`` and zero-based offset ``o`` of its
    first copy in line order."""
    per_line = rows.groupBy(*by, line).agg(F.count(F.lit(1)).alias("c"))
    return prefix_sum(per_line, by, line, "c", "o", materialize=True)


def line_spans(offsets: DataFrame, row_limit: int) -> DataFrame:
    """Each line split over the pieces its copies fall in: piece (from 1),
    n (copies in that piece) and start (position of the first of them)."""
    L = F.lit(row_limit)
    p0 = F.floor(F.col("o") / L)
    p1 = F.floor((F.col("o") + F.col("c") - 1) / L)
    spans = offsets.withColumn("_p", F.explode(F.sequence(p0, p1)))
    lo = F.greatest(F.col("o"), F.col("_p") * L)
    hi = F.least(F.col("o") + F.col("c"), (F.col("_p") + 1) * L)
    return (spans.withColumn("start", lo).withColumn("n", hi - lo)
            .withColumn("piece", (F.col("_p") + 1).cast("int")).drop("_p"))


def piece_summary(rows: DataFrame, by: list[str], row_limit: int, line: str = "line_no") -> DataFrame:
    """Per group and piece: rows, first and last line number."""
    spans = line_spans(line_offsets(rows, by, line), row_limit)
    return spans.groupBy(*by, "piece").agg(F.sum("n").cast("bigint").alias("rows"),
                                           F.min(line).alias("first_line"), F.max(line).alias("last_line"))


def positioned_rows(rows: DataFrame, by: list[str], row_limit: int, line: str = "line_no") -> DataFrame:
    """Every row (copies included) with piece and zero-based position.

    One representative per line is kept (copies are identical) and expanded
    per piece after a shuffle on the piece, so the expansion is spread over
    tasks even when one line has very many copies."""
    spans = line_spans(line_offsets(rows, by, line), row_limit)
    reps = rows.dropDuplicates([*by, line])
    placed = reps.join(spans.select(*by, line, "piece", "start", "n"), [*by, line])
    spread = placed.repartition(*by, "piece")
    return (spread.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
            .withColumn("position", F.col("start") + F.col("_k")).drop("_k", "start", "n"))
