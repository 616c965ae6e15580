"""Replaced deliveries are deleted, and many runs leave the same store as one."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import types as T

from scanlake.operators.loadstore import LoadStore
from scanlake.plans import loads as ld
from scanlake.plans import reloads
from scanlake.sources.dialects import DIALECTS, QID

RUN = dt.datetime(2027, 1, 2)


def deliveries(spark, folder):
    return sorted(spark.read.parquet(f"{folder}/scan_files.parquet").collect(), key=lambda f: (f.arrived_at, f.delivery_id))


def rows_per_delivery(spark, folder):
    return {name: {r.delivery_id: r["count"] for r in spark.read.parquet(f"{folder}/{d.findings_table}.parquet").groupBy("delivery_id").count().collect()}
            for name, d in DIALECTS.items()}


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.1"])
def test_replaced_deliveries_leave_no_file(spark, data_dir, tmp_path, data):
    folder, store = f"{data_dir}/{data}", str(tmp_path / "store")
    files, rows = deliveries(spark, folder), rows_per_delivery(spark, folder)
    last = {(f.dialect, f.file_name): f.delivery_id for f in files if f.dialect in DIALECTS}
    want = {f.delivery_id: (kept, *((n, 0) if kept != f.delivery_id else (0, n)))
            for f in files if f.dialect in DIALECTS for kept, n in [(last[f.dialect, f.file_name], rows[f.dialect].get(f.delivery_id, 0))]}
    got = {r.delivery_id: tuple(r)[1:] for r in reloads.remove_superseded_loads(spark, folder, store).collect()}
    assert got == want
    for name in DIALECTS:
        for table in (f"raw_{name}", f"archive_{name}"):
            # Every file there is, not only what readers of the store see.
            on_disk = spark.read.schema("delivery_id long").parquet(f"{store}/{table}").groupBy("delivery_id").count().collect()
            assert {r.delivery_id: r["count"] for r in on_disk} == {d: rows[name][d] for d in last.values() if rows[name].get(d)}
    again = {r.delivery_id: tuple(r)[1:] for r in reloads.remove_superseded_loads(spark, folder, store).collect()}
    assert again == {d: (kept, 0, left) for d, (kept, _, left) in want.items()}


def contents(spark, store):
    ls = LoadStore(spark, store)
    out = {"ledger": Counter(tuple(r) for r in ls.ledger().drop("run_date", "prev_run_date", "time_taken", "prev_time_taken", "prev_status").collect())}
    for table in ("raw_qid", "archive_qid"):
        schema = T.StructType().add("delivery_id", "long").add("line_no", "long").add("results", "string")
        out[table] = Counter(tuple(r) for r in ls.rows(table, schema).collect())
    for table, columns in (("assets_qid", "ip string, dns string, os string"), ("vulnerabilities_qid", "qid long, title string")):
        schema = T._parse_datatype_string(f"{columns}, load_id long, status string, scan_date timestamp_ntz")
        out[table] = Counter(tuple(r) for r in ls.version(table, schema).collect())
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_monthly_runs_equal_one(spark, data_dir, tmp_path, data):
    folder = f"{data_dir}/{data}"
    files, rows = [f for f in deliveries(spark, folder) if f.dialect == "qid"], rows_per_delivery(spark, folder)["qid"]
    keys = {}
    for r in spark.read.parquet(f"{folder}/qid_findings.parquet").select(
            "delivery_id", ld.blank_host_key("ip").alias("ip"), ld.digits_bigint("qid").alias("qid")).distinct().collect():
        keys.setdefault(r.delivery_id, (set(), set()))[0].add(r.ip)
        if r.qid is not None:
            keys[r.delivery_id][1].add(r.qid)
    want, current, hosts, vulns = {}, {}, set(), set()
    for f in files:
        month = f.arrived_at.date().replace(day=1)
        loads, again = want.get(month, (0, 0))[:2]
        known = f.file_name in current
        current[f.file_name] = rows.get(f.delivery_id, 0)
        hosts |= keys.get(f.delivery_id, (set(), set()))[0]
        vulns |= keys.get(f.delivery_id, (set(), set()))[1]
        want[month] = (loads + (not known), again + known, sum(current.values()), len(hosts), len(vulns))
    many = str(tmp_path / "many")
    got = {r.run_month: tuple(r)[1:] for r in reloads.scheduled_load_runs(spark, folder, many, RUN).collect()}
    assert got == want
    one = str(tmp_path / "one")
    ld.incremental_load(LoadStore(spark, one), spark.read.parquet(f"{folder}/scan_files.parquet"), spark.read.parquet(f"{folder}/qid_findings.parquet"), QID, RUN)
    assert contents(spark, many) == contents(spark, one)
    assert LoadStore(spark, many).obsolete("raw_qid").isEmpty()
