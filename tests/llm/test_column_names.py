"""Operators on tables whose columns are named like their own helper columns, with text ids, and without rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scanlake.llm import exact_dedup, hilbert, quality_rules

HELPERS = ["row", "part", "before", "rank", "id", "curve", "value", "symbol_share", "mean_word_chars", "dup_line_share", "_words",
           "_lang", "digest", "copies", "bucket", "delivery", "version", "doc"]


@pytest.fixture(scope="module")
def named(spark):
    """Twelve made-up words a text; each text stands in two rows, and one row has no id."""
    rows = [(f"d{i:02}" if i else None, " ".join(f"w{(i % 20) * 12 + k}" for k in range(12)), "en", f"common_source_{i % 4}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")
    return docs.select("*", *(F.lit(f"own {c}").alias(c) for c in HELPERS))


def own_columns_kept(result):
    return all(result.where(F.col(c).eqNullSafe(f"own {c}")).count() == 40 for c in HELPERS)


def test_quality_rules(named):
    got = quality_rules.judge(named).cache()
    assert got.columns == [*named.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert own_columns_kept(got) and got.where("kept and n_words = 12").count() == 40
    assert quality_rules.judge(named, carry=["doc_id"]).columns[:2] == ["doc_id", "n_words"]


def test_shards(named):
    got = hilbert.shard(named, ["source"], 4, "doc_id").cache()
    assert got.columns == [*named.columns, "shard", "slot"] and own_columns_kept(got)
    # Names that differ only in their last character still fall into shards of their own.
    assert sorted((r.shard, r.source) for r in got.select("shard", "source").distinct().collect()) == [(i, f"common_source_{i}") for i in range(4)]


def test_exact_copies(named, monkeypatch):
    ids = lambda: {r.doc_id: r.keep_id for r in exact_dedup.deduplicate(named, deliveries=3).collect()}
    assert ids() == {(f"d{i:02}" if i else None): f"d{i % 20 or 20:02}" for i in range(40)}
    # Copies of earlier deliveries are found through the filters alone.
    monkeypatch.setattr(exact_dedup, "screen", lambda incoming, filters, buckets: incoming.select("digest").limit(0))
    assert ids()["d39"] != "d19"
