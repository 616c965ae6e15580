"""Partitioned tables are written without sorting or shuffling more than needed."""

from __future__ import annotations

import tempfile
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scanlake.operators.loadstore import LoadStore
from scanlake.operators.storage import discard, keep, persist


@pytest.fixture
def rows(spark):
    """Three loads, each spread over all of eight partitions."""
    return spark.range(0, 2400, 1, 8).select((F.col("id") % 3).alias("load_id"), F.col("id").alias("line_no"), (F.col("id") % 5 > 0).alias("valid"))


def last_plan(spark) -> str:
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    return runs.apply(runs.size() - 1).physicalPlanDescription()


def test_few_folders_need_no_sort(spark, rows, tmp_path):
    files = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    stored = persist(rows, f"{tmp_path}/checked", "valid")
    assert "Execute InsertInto" in (plan := last_plan(spark)) and "Sort" not in plan and "Exchange" not in plan
    assert sorted(stored.collect()) == sorted(rows.collect())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == files


def test_each_load_is_dealt_out_once(spark, rows, tmp_path):
    store, ids = LoadStore(spark, str(tmp_path)), rows.select("load_id").distinct()
    store.write_loads("raw", rows, ids, "first")
    assert len(list(Path(tmp_path, "raw").rglob("*.parquet"))) == 3
    schema = rows.drop("load_id").schema
    want = sorted(rows.select("line_no", "valid", "load_id").collect())
    store.copy_loads("raw", "archive", schema, ids, "first")
    for table in ("raw", "archive"):
        assert sorted(store.rows(table, schema).select("line_no", "valid", "load_id").collect()) == want


def test_intermediate_tables_leave_no_shuffle_files(spark, rows, tmp_path):
    shuffled = lambda: set(Path(spark.conf.get("spark.local.dir", tempfile.gettempdir())).glob("blockmgr-*/*/shuffle_*"))
    counts = rows.groupBy("load_id").count()
    before = shuffled()
    persist(counts, f"{tmp_path}/counts")
    plain = shuffled()
    assert plain - before
    kept = keep(counts)
    end = time.time() + 20
    while shuffled() - plain and time.time() < end:  # deleted in the background
        time.sleep(0.2)
    assert not shuffled() - plain
    assert sorted(kept.collect()) == sorted(counts.collect())
    discard(kept)
