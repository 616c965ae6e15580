"""Lookups built from one scan and upserted into the host-name store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.operators.ordering import rank_by_integer


def distinct_in_order(findings: DataFrame, key: str, group: str = "delivery_id",
                      order: str = "line_no") -> DataFrame:
    """Distinct ``key`` values per group, with the first line holding each and
    its 1-based rank by that line (null is one value)."""
    firsts = findings.groupBy(group, key).agg(F.min(order).alias("first_line"))
    return rank_by_integer(firsts, [group], "first_line", "position", materialize=True)


def first_value(findings: DataFrame, key: Column, value: str, by: list[str],
                order: Column, key_name: str, value_name: str) -> DataFrame:
    """Per group and non-null key, ``value`` on the key's first row by
    ``order``, kept even when that value is null."""
    return (findings.withColumn(key_name, key).where(F.col(key_name).isNotNull())
            .groupBy(*by, key_name).agg(F.min_by(F.col(value), order).alias(value_name)))


def upsert(store: DataFrame, items: DataFrame, key: str, value: str) -> DataFrame:
    """Items replace store entries with the same key; other entries stay.

    Adds ``updated``: true for keys taken from ``items``.
    """
    kept = (store.join(items.select(key), key, "left_anti")
            .select(key, value, F.lit(False).alias("updated")))
    return kept.unionByName(items.select(key, value, F.lit(True).alias("updated")))


def unnamed_hosts(directory: DataFrame) -> DataFrame:
    """Store entries whose name is null, blank or the text 'nan' (any case)."""
    h = F.col("hostname")
    return directory.where(h.isNull() | (F.trim(h) == "") | (F.lower(h) == "nan"))
