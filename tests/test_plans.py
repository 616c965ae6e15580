"""Physical plans: no Python UDF, no cartesian product, filters reach the scan."""

from __future__ import annotations

import pytest

from scanlake.plans import analytics, exports, ledger, loads, reports

PURE = [reports.distinct_hosts, reports.host_lookup, reports.title_lookup, reports.severity_summary_per_load,
        reports.findings_per_cve, reports.host_risk_score, reports.reopened_findings, reports.exposure_by_environment,
        reports.cross_dialect_hosts, reports.asset_name_variants, reports.scan_qid_export, reports.parse_dates,
        loads.new_assets, loads.new_vulnerabilities, loads.new_assets_r7, ledger.admit_files,
        ledger.late_deliveries, exports.assign_chunks, exports.piece_name, analytics.approx_top_qids,
        analytics.approx_finding_age_quantiles, exports.csv_scan]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{job.__name__} plans {bad}"


@pytest.mark.parametrize("job", [exports.csv_scan, exports.csv_scan_skip_banner, exports.scan_spaced_headers], ids=lambda j: j.__name__)
def test_export_text_is_parsed_where_it_is_read(spark, sf0001, job):
    assert "Exchange" not in plan_text(job(spark, sf0001))


def test_point_lookup_is_pushed_to_parquet(spark, sf0001):
    text = plan_text(reports.host_point_lookup(spark, sf0001))
    assert "PushedFilters: [IsNotNull(ip), EqualTo(ip,172.16.0.10)]" in text


def test_projection_is_pruned_at_the_scan(spark, sf0001):
    text = plan_text(reports.row_counts(spark, sf0001))
    assert "ReadSchema: struct<delivery_id:bigint>" in text


def unpartitioned_windows(text):
    """Order expressions of windows that have no partition columns."""
    import re
    out = []
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
        first = spec.split(", ")[0]
        if " ASC" in first or " DESC" in first:
            out.append(first)
    return out


@pytest.mark.parametrize("job", PURE + [reports.top_vulnerable_hosts, reports.sort_inventory, loads.snapshot_load,
                                        loads.append_findings, loads.archive_load],
                         ids=lambda j: j.__name__)
def test_no_single_partition_window_over_findings(spark, sf0001, job):
    for order in unpartitioned_windows(plan_text(job(spark, sf0001))):
        # Allowed: offsets of a range-partitioned sort (one row per
        # partition), running totals of blocks (one row per 65,536 rows)
        # and the k rows of a top-k report.
        assert order.startswith(("_part", "_blk", "score")), f"{job.__name__}: {order}"
