"""The streaming jobs count every delivery once across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from scanlake.operators.loadstore import LoadStore
from scanlake.operators.ordering import load_order
from scanlake.plans import streams
from scanlake.streaming import deliveries as sd


def land(spark, files, folder, start=0):
    """Write each delivery notice as its own Parquet file, in arrival order."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    ordered = load_order(files).orderBy("load_order").collect()
    for n, r in enumerate(ordered, start=start):
        table = pa.table({c: [r[c]] for c in sd.NOTICE_SCHEMA.names})
        pq.write_table(table, f"{folder}/notice-{n:05d}.parquet")
    return len(ordered)


def test_ingest_survives_restart(spark, sf001):
    files = spark.read.parquet(f"{sf001}/scan_files.parquet")
    findings = {"qid": spark.read.parquet(f"{sf001}/qid_findings.parquet"),
                "r7": spark.read.parquet(f"{sf001}/r7_findings.parquet")}
    root = tempfile.mkdtemp(prefix="scanlake-test-stream-")
    landing = f"{root}/landing"
    first = files.orderBy("arrived_at", "delivery_id").limit(2)
    land(spark, first, landing)
    ls = LoadStore(spark, f"{root}/store")
    sd.ingest_deliveries(spark, landing, findings, ls, files_per_batch=1, pattern="*.parquet")
    land(spark, files.join(first.select("delivery_id"), "delivery_id", "left_anti"), landing, start=100)
    sd.ingest_deliveries(spark, landing, findings, ls, files_per_batch=1, pattern="*.parquet")
    sd.ingest_deliveries(spark, landing, findings, ls, files_per_batch=1, pattern="*.parquet")
    got = {r.delivery_id: r.rows for r in sd.ingest_summary(ls, files, findings).collect()}
    want = {}
    for name, df in findings.items():
        for r in df.groupBy("delivery_id").count().collect():
            want[r.delivery_id] = r["count"]
    for r in files.collect():
        assert got[r.delivery_id] == want.get(r.delivery_id, 0)
    assert os.path.basename(landing) == "landing"


def test_alerts_follow_arrival_order(spark, sf001):
    files = spark.read.parquet(f"{sf001}/scan_files.parquet")
    findings = spark.read.parquet(f"{sf001}/qid_findings.parquet")
    root = tempfile.mkdtemp(prefix="scanlake-test-alerts-")
    land(spark, files, f"{root}/landing")
    sd.new_host_alerts(spark, f"{root}/landing", findings, f"{root}/out", files_per_batch=1, pattern="*.parquet")
    sd.new_host_alerts(spark, f"{root}/landing", findings, f"{root}/out", files_per_batch=1, pattern="*.parquet")
    got = {r.ip: r.alert_delivery_id for r in sd.read_alerts(spark, f"{root}/out").collect()}
    order = {r.delivery_id: r.load_order for r in load_order(files, "qid").collect()}
    first = {}
    for r in findings.select(F.trim("ip").alias("ip"), "delivery_id").distinct().collect():
        if r.ip and r.delivery_id in order:
            if r.ip not in first or order[r.delivery_id] < order[first[r.ip]]:
                first[r.ip] = r.delivery_id
    assert got == first


def test_replayed_batch_is_not_counted_twice(spark, sf001):
    files = spark.read.parquet(f"{sf001}/scan_files.parquet").select(*sd.NOTICE_SCHEMA.names)
    findings = {"qid": spark.read.parquet(f"{sf001}/qid_findings.parquet"),
                "r7": spark.read.parquet(f"{sf001}/r7_findings.parquet")}
    ls = LoadStore(spark, tempfile.mkdtemp(prefix="scanlake-test-replay-"))
    handle = sd.ingest_handler(ls, findings)
    handle(files, 0)
    handle(files, 0)
    got = {r.delivery_id: r.rows for r in sd.ingest_summary(ls, files, findings).collect()}
    for name, df in findings.items():
        for r in df.groupBy("delivery_id").count().collect():
            assert got[r.delivery_id] == r["count"]
    ledger = ls.ledger().collect()
    assert len(ledger) == files.count()
    assert all((r.status, r.load_status) == ("C", "FL") for r in ledger)


def test_notices_in_a_folder_of_files(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/scan_files.parquet")
    files.repartition(3).write.parquet(f"{tmp_path}/scan_files.parquet")
    for name in ("qid_findings", "r7_findings"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    for job in (streams.streaming_new_host_alerts, streams.streaming_delivery_ingest):
        got, want = (sorted(map(tuple, job(spark, folder).collect()), key=str) for folder in (str(tmp_path), sf0001))
        assert got == want and any(row[2] for row in got)


def test_late_notices_correct_alerts(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    notices = [(i, "f", f"{i}.csv", "qid", day, day + dt.timedelta(days=i)) for i in (1, 2)]
    findings = spark.createDataFrame([(1, 1, "10.0.0.1", "a"), (2, 1, "10.0.0.1", "b"), (2, 2, "10.0.0.2", "c")],
                                     "delivery_id long, line_no long, ip string, dns string")
    assert sd.read_alerts(spark, str(tmp_path)).count() == 0
    handle = sd.alerts_handler(spark, findings, f"{tmp_path}/alerts")
    for batch, notice in enumerate((notices[1], notices[0], notices[1])):
        handle(spark.createDataFrame([notice], sd.NOTICE_SCHEMA), batch)
    got = sorted((r.ip, r.alert_delivery_id, r.dns) for r in sd.read_alerts(spark, str(tmp_path)).collect())
    assert got == [("10.0.0.1", 1, "a"), ("10.0.0.2", 2, "c")]
