"""Dimension joins give the plain join's rows on both of their paths."""

from __future__ import annotations

import pytest

from scanlake.operators.joins import dimension_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_rows", [0, 1000])
def test_salted_and_broadcast_paths_match_plain_join(spark, how, max_rows):
    # Made-up rows for the test: one hot key holds most of the fact rows and
    # key 9 has no dimension row.
    facts = spark.createDataFrame([(1, i) for i in range(500)] + [(2, 1), (3, 2), (9, 3), (1, 7)],
                                  "k bigint, v bigint")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k bigint, name string")
    got = sorted(tuple(r) for r in dimension_join(facts, dim, "k", how, max_rows=max_rows, salts=4).collect())
    want = sorted(tuple(r) for r in facts.join(dim, "k", how).collect())
    assert got == want


@pytest.mark.parametrize("name", ["new_assets", "host_risk_score", "current_exposure", "dates_to_text",
                                  "validate_findings", "streaming_new_host_alerts"])
def test_jobs_match_sql_on_the_salted_path(spark, sf001, monkeypatch, name):
    """With every broadcast bound at zero the jobs take the salted join
    used for large sides and still return the rows their SQL states."""
    from scanlake.operators import joins
    from scanlake.plans.sql import oracle_queries
    from tests.compare import diff, duck, rows_of_duck, rows_of_spark
    from tests.test_oracle_sql import job
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "WIDE_BROADCAST_ROWS", 0)
    got = rows_of_spark(job(name)(spark, sf001))
    want = rows_of_duck(duck(sf001), oracle_queries()[name])
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql


def test_csv_cells_on_the_salted_path(spark, sf001, monkeypatch):
    from scanlake.operators import joins
    from scanlake.plans import exports
    baseline = sorted(tuple(r) for r in exports.csv_scan(spark, sf001).collect())
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "WIDE_BROADCAST_ROWS", 0)
    assert sorted(tuple(r) for r in exports.csv_scan(spark, sf001).collect()) == baseline
