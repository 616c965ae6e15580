"""Results do not depend on the number of shuffle partitions or on AQE."""

from __future__ import annotations

import pytest

from scanlake.plans import exports, loads, reports

JOBS = [reports.distinct_hosts, reports.host_lookup, reports.host_risk_score, reports.sort_inventory,
        reports.group_breaks, reports.current_exposure, exports.assign_chunks, loads.new_assets,
        loads.append_findings]


@pytest.fixture()
def settings(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}

    def apply(partitions, adaptive):
        spark.conf.set(keys[0], str(partitions))
        spark.conf.set(keys[1], str(adaptive).lower())

    yield apply
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_under_other_partitioning(spark, sf001, settings, job):
    base = sorted((tuple(r) for r in job(spark, sf001).collect()), key=repr)
    for partitions, adaptive in ((1, False), (13, False)):
        settings(partitions, adaptive)
        other = sorted((tuple(r) for r in job(spark, sf001).collect()), key=repr)
        assert other == base, (job.__name__, partitions)
