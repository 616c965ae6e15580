"""Loads agree with replaying the deliveries one by one in plain Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.operators import ledger as lg
from scanlake.operators.loadstore import LoadStore, with_field
from scanlake.operators.storage import new_store
from scanlake.plans import loads as ld
from scanlake.sources.dialects import QID

RUN = dt.datetime(2027, 1, 2, 3, 4, 5)


def replay(files, ledger):
    """Sequential admission and loading of QID deliveries in arrival order."""
    entries = {}
    for r in ledger:
        entries.setdefault(r.file_name, []).append([r.load_id, r.status])
    top = max([r.load_id for r in ledger] or [0])
    out = {}
    for f in sorted((f for f in files if f.dialect == "qid"), key=lambda f: (f.arrived_at, f.delivery_id)):
        rows = entries.get(f.file_name, [])
        if not rows:
            top += 1
            entries[f.file_name] = [[top, "C"]]
            out[f.delivery_id] = (lg.INSERTED, True)
        elif len(rows) > 1:
            out[f.delivery_id] = (lg.MANUAL, False)
        else:
            status = rows[0][1]
            decision = {"C": lg.RELOADING, "I": lg.RELOADING_ALREADY, "R": lg.RELOADING_ALREADY,
                        "L": lg.PARTIALLY_LOADED, "P": lg.PARTIALLY_LOADED}.get(status, lg.MANUAL)
            out[f.delivery_id] = (decision, decision == lg.RELOADING)
    return out


def test_incremental_load_matches_replay(spark, data_dir):
    for data in ("sf0.01", "odd", "sf0.1"):
        folder = f"{data_dir}/{data}"
        files = spark.read.parquet(f"{folder}/scan_files.parquet").collect()
        ledger = spark.read.parquet(f"{folder}/load_ledger.parquet").collect()
        counts = {r.delivery_id: r["count"] for r in
                  spark.read.parquet(f"{folder}/qid_findings.parquet").groupBy("delivery_id").count().collect()}
        store = new_store(spark, "test-load")
        got = {r.delivery_id: r for r in ld.incremental_load_qid(spark, folder, RUN, store).collect()}
        want = replay(files, ledger)
        assert set(got) == set(want)
        top = max([r.load_id for r in ledger] or [0])
        new_ids = set()
        for d, (decision, loads) in want.items():
            assert got[d].decision == decision, (data, d)
            assert (got[d].rows_loaded is not None) == loads
            if loads:
                assert got[d].rows_loaded == counts.get(d, 0)
            if decision == lg.INSERTED:
                assert got[d].load_id > top
                new_ids.add(got[d].load_id)
        assert len(new_ids) == sum(1 for v in want.values() if v[0] == lg.INSERTED)
        ls = LoadStore(spark, store)
        final = {r.load_id: r for r in ls.ledger().collect()}
        for r in got.values():
            if r.load_id is not None:
                assert (final[r.load_id].status, final[r.load_id].load_status) == ("C", "FL")
        raw = ls.rows("raw_qid", with_field(spark.read.parquet(f"{folder}/qid_findings.parquet").schema, "run_date", T.TimestampNTZType()))
        per_load = {r.load_id: r["count"] for r in raw.groupBy("load_id").count().collect()}
        last = {}
        for r in sorted(got.values(), key=lambda r: next(f.arrived_at for f in files if f.delivery_id == r.delivery_id)):
            if r.load_id is not None:
                last[r.load_id] = r.rows_loaded
        assert per_load == {k: v for k, v in last.items() if v}


def test_reload_twice_keeps_one_copy(spark, sf001):
    findings = spark.read.parquet(f"{sf001}/qid_findings.parquet").withColumn("run_date", F.lit(None).cast("timestamp_ntz"))
    files = spark.read.parquet(f"{sf001}/scan_files.parquet")
    ledger = spark.read.parquet(f"{sf001}/load_ledger.parquet")
    ls = LoadStore(spark, new_store(spark, "test-reload"))
    ls.seed_ledger(ledger)
    done = ledger.where("status = 'C'").select("file_name", "load_id").collect()
    target = files.join(spark.createDataFrame(done, "file_name string, load_id bigint"), "file_name").first()
    first = ld.reload_delivery(ls, files, findings, target.delivery_id, QID, RUN).first()
    second = ld.reload_delivery(ls, files, findings, target.delivery_id, QID, RUN).first()
    assert first.load_id == second.load_id == target.load_id
    assert (second.status, second.load_status, second.prev_status) == ("C", "FL", "C")
    n = findings.where(F.col("delivery_id") == target.delivery_id).count()
    for table in ("raw_qid", "archive_qid"):
        assert ls.rows(table, findings.schema).where(F.col("load_id") == target.load_id).count() == n


def test_resume_is_idempotent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    files = spark.read.parquet(f"{folder}/scan_files.parquet")
    findings = spark.read.parquet(f"{folder}/qid_findings.parquet")
    ls = LoadStore(spark, new_store(spark, "test-resume"))
    ls.seed_ledger(spark.read.parquet(f"{folder}/load_ledger.parquet"))
    first = ld.resume(ls, files, findings, QID, RUN).collect()
    ledger_once = sorted(tuple(r) for r in ls.ledger().collect())
    raw_once = ls.rows("raw_qid", with_field(findings.schema, "run_date", T.TimestampNTZType())).count()
    second = ld.resume(ls, files, findings, QID, RUN).collect()
    assert all(not r.resumed or r.new_status == "C" for r in first)
    resumed = [r for r in second if r.resumed]
    assert resumed == []
    assert sorted(tuple(r) for r in ls.ledger().collect()) == ledger_once
    assert ls.rows("raw_qid", with_field(findings.schema, "run_date", T.TimestampNTZType())).count() == raw_once


def test_archive_holds_each_load_once(spark):
    # Made-up findings of two loads for the test.
    rows = [(1, i, f"10.0.0.{i}") for i in range(3)] + [(2, i, f"10.0.1.{i}") for i in range(2)]
    df = spark.createDataFrame(rows, "delivery_id bigint, line_no bigint, ip string").withColumn("load_id", F.col("delivery_id"))
    ls = LoadStore(spark, new_store(spark, "test-archive"))
    ids = df.select("load_id").distinct()
    ls.write_loads("archive_qid", df.where("load_id = 1"), ids.where("load_id = 1"), "a1")
    ls.write_loads("archive_qid", df.where("load_id = 2"), ids.where("load_id = 2"), "a2")
    ls.write_loads("archive_qid", df.where("load_id = 2"), ids.where("load_id = 2"), "a3")
    assert ls.rows("archive_qid", df.drop("load_id").schema).count() == 5
    ls.purge("archive_qid", ids.where("load_id = 1"))
    assert ls.rows("archive_qid", df.drop("load_id").schema).count() == 2


def test_snapshot_load_matches_replay(spark, data_dir):
    for data in ("sf0.01", "odd", "sf0.1"):
        folder = f"{data_dir}/{data}"
        files = spark.read.parquet(f"{folder}/scan_files.parquet").collect()
        ledger = spark.read.parquet(f"{folder}/load_ledger.parquet").collect()
        rows = {}
        for r in spark.read.parquet(f"{folder}/qid_findings.parquet").select("delivery_id", "line_no").collect():
            rows.setdefault(r.delivery_id, []).append(r.line_no)
        decisions = replay(files, ledger)
        current, previous = [], []
        for f in sorted((f for f in files if f.dialect == "qid"), key=lambda f: (f.arrived_at, f.delivery_id)):
            decision, loads = decisions[f.delivery_id]
            if not loads:
                continue
            if decision == lg.RELOADING and f.scan_date is not None:
                previous = [r for r in previous if r[3] is None or r[3] != f.scan_date]
            previous += [("previous",) + r[1:] for r in current]
            current = [("current", f.delivery_id, n, f.scan_date) for n in rows.get(f.delivery_id, [])]
        want = sorted(current + previous, key=repr)
        got = sorted((tuple(r) for r in ld.snapshot_load(spark, folder, RUN).collect()), key=repr)
        assert got == want, data


def test_reload_with_fewer_rows_then_none(spark):
    # Made-up deliveries of one file and a ledger row for the test.
    cols = "delivery_id bigint, line_no bigint, ip string"
    files = spark.createDataFrame([(1, "f.csv", None), (2, "f.csv", None), (3, "f.csv", None)],
                                  "delivery_id bigint, file_name string, scan_date timestamp_ntz")
    others = {c: F.lit("7") for c in (*QID.host_attributes, QID.vuln_key, *QID.vuln_attributes)}
    findings = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "a")], cols).withColumns(
        others | {"run_date": F.lit(None).cast("timestamp_ntz")})
    ledger = spark.createDataFrame([(7, "f.csv", RUN, None, "C", "FL", 10, None, None, None)],
                                   "load_id bigint, file_name string, run_date timestamp_ntz, scan_date timestamp_ntz, "
                                   "status string, load_status string, time_taken bigint, prev_run_date timestamp_ntz, "
                                   "prev_time_taken bigint, prev_status string")
    ls = LoadStore(spark, new_store(spark, "test-fewer"))
    ls.seed_ledger(ledger)
    for delivery, expected in ((1, 3), (2, 1), (3, 0)):
        row = ld.reload_delivery(ls, files, findings, delivery, QID, RUN).first()
        assert row.load_id == 7 and row.prev_status == "C"
        assert ls.rows("raw_qid", findings.schema).count() == expected
        assert ls.rows("archive_qid", findings.schema).count() == expected
        master = spark.read.parquet(f"{ls.root}/assets_qid/version={ls.current_attempts('version:assets_qid').first().attempt}")
        assert sorted(r.ip for r in master.collect()) == ["a", "b", "c"]


def test_dialects_share_one_ledger(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    store = new_store(spark, "test-shared")
    qid = ld.incremental_load_qid(spark, folder, RUN, store).collect()
    ls = LoadStore(spark, store)
    files = spark.read.parquet(f"{folder}/scan_files.parquet")
    r7 = ld.incremental_load(ls, files, spark.read.parquet(f"{folder}/r7_findings.parquet"), ld.R7, RUN).collect()
    new_qid = {r.load_id for r in qid if r.decision == lg.INSERTED}
    new_r7 = {r.load_id for r in r7 if r.decision == lg.INSERTED}
    assert new_qid and new_r7 and not (new_qid & new_r7)
    ledger = ls.ledger().collect()
    assert len({r.load_id for r in ledger}) == len(ledger)
    assert min(new_r7) > max(r.load_id for r in spark.read.parquet(f"{folder}/load_ledger.parquet").collect())
