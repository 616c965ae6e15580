"""Masters keep each key's tuples from its first load, as a replay would."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from scanlake.operators.ordering import load_order
from scanlake.plans import loads as ld

FILES = "delivery_id bigint, folder string, file_name string, dialect string, scan_date timestamp_ntz, arrived_at timestamp_ntz"
ROWS = "delivery_id bigint, line_no bigint, ip string, dns string, os string, trackingmethod string"
D1, D2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def replay_assets(files, rows):
    """Load deliveries one by one: add distinct tuples of keys not yet seen."""
    master, seen = [], set()
    order = sorted((f for f in files if f.dialect == "qid"), key=lambda f: (f.arrived_at, f.delivery_id))
    for f in order:
        mine = {((r.ip or "").strip(), r.dns or "", r.os or "", r.trackingmethod or "")
                for r in rows if r.delivery_id == f.delivery_id}
        new = {t for t in mine if t[0] not in seen}
        master += [(t, f.delivery_id) for t in new]
        seen |= {t[0] for t in new}
    return sorted((t, d) for t, d in master)


def test_backfill_equals_replay(spark, data_dir):
    for data in ("sf0.01", "odd"):
        folder = f"{data_dir}/{data}"
        files = spark.read.parquet(f"{folder}/scan_files.parquet").collect()
        rows = spark.read.parquet(f"{folder}/qid_findings.parquet").select(
            "delivery_id", "ip", "dns", "os", "trackingmethod").collect()
        got = sorted(((r.ip, r.dns, r.os, r.tracking_method), r.load_id)
                     for r in ld.new_assets(spark, folder).collect())
        assert got == replay_assets(files, rows)


def test_history_merged_in_two_steps_equals_one(spark, sf001):
    from scanlake.operators import exposure as ex
    files = spark.read.parquet(f"{sf001}/scan_files.parquet")
    loads = load_order(files, "qid")
    obs = ex.observed_versions(spark.read.parquet(f"{sf001}/qid_findings.parquet"), loads)
    whole = sorted(tuple(r) for r in ex.merge_history(None, obs).collect())
    first = ex.merge_history(None, obs.where("load_order <= 1"))
    both = ex.merge_history(first, obs.where("load_order > 1"))
    assert sorted(tuple(r) for r in both.collect()) == whole


def test_exposure_merged_scan_by_scan_equals_all_at_once(spark, sf001):
    from scanlake.operators import exposure as ex
    from scanlake.operators.ordering import scan_order
    scans = scan_order(spark.read.parquet(f"{sf001}/scan_files.parquet"))
    findings = spark.read.parquet(f"{sf001}/qid_findings.parquet")
    whole = sorted(tuple(r) for r in ex.exposure_report(ex.merge_exposure(None, ex.exposure_candidates(findings, scans))).collect())
    stored = None
    for d in [r.delivery_id for r in scans.orderBy(F.col("scan_order").desc()).collect()]:
        stored = ex.merge_exposure(stored, ex.exposure_candidates(findings.where(F.col("delivery_id") == d), scans))
    assert sorted(tuple(r) for r in ex.exposure_report(stored).collect()) == whole
