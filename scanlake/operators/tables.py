"""Appending literal rows to a stored table by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_rows(spark: SparkSession, header: list[str], values: list[list]) -> DataFrame:
    """Literal rows given as a header list and value lists, all as text."""
    schema = ", ".join(f"`{h}` string" for h in header)
    return spark.createDataFrame([[None if v is None else str(v) for v in row] for row in values], schema)


def append_by_name(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` plus ``rows`` matched by column name; columns the rows do not
    name are null, and values are cast to the table's types."""
    types = dict(table.dtypes)
    unknown = [c for c in rows.columns if c not in types]
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")
    cast = rows.select(*[F.col(c).cast(types[c]).alias(c) for c in rows.columns])
    return table.unionByName(cast, allowMissingColumns=True)
