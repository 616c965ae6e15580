"""Each job with result SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from scanlake.plans import analytics, exports, exposure, ledger, loads, remediation, reports, streams
from scanlake.plans.sql import oracle_queries
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

MODULES = (reports, exposure, remediation, ledger, loads, exports, analytics, streams)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, data, name):
    folder = f"{data_dir}/{data}"
    got = rows_of_spark(job(name)(spark, folder))
    want = rows_of_duck(duck(folder), SQL[name])
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark} sql-only {only_sql}"
