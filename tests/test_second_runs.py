"""Jobs that keep state give the same result in several runs as in one."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from scanlake.operators.graph import connected_components
from scanlake.operators.loadstore import LoadStore
from scanlake.plans import loads as ld
from scanlake.plans import analytics, reports
from scanlake.sources.dialects import QID

RUN = dt.datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def halves(spark, sf001, tmp_path_factory):
    """The data folder cut in two by arrival: earlier and later deliveries."""
    files = spark.read.parquet(f"{sf001}/scan_files.parquet")
    ordered = files.orderBy("arrived_at", "delivery_id").collect()
    qid = [f.delivery_id for f in ordered if f.dialect == "qid"]
    early = qid[:max(1, len(qid) // 2)]
    out = []
    for keep in (F.col("delivery_id").isin(early), ~F.col("delivery_id").isin(early)):
        folder = str(tmp_path_factory.mktemp("half"))
        for name in ("scan_files", "qid_findings"):
            spark.read.parquet(f"{sf001}/{name}.parquet").where(keep).write.parquet(f"{folder}/{name}.parquet")
        spark.read.parquet(f"{sf001}/load_ledger.parquet").write.parquet(f"{folder}/load_ledger.parquet")
        out.append(folder)
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [reports.current_exposure, reports.asset_history_scd])
def test_two_runs_equal_one(spark, sf001, halves, tmp_path, job):
    store = str(tmp_path / "store")
    job(spark, halves[0], store=store)
    assert rows(job(spark, halves[1], store=store)) == rows(job(spark, sf001))


def test_masters_after_two_runs_equal_one(spark, sf001, halves, tmp_path):
    def masters(store):
        ls = LoadStore(spark, store)
        return [rows(spark.read.parquet(f"{store}/{t}/version={ls.current_attempts(f'version:{t}').first().attempt}").select(
            key, "status", "scan_date").distinct()) for t, key in (("assets_qid", QID.host_column), ("vulnerabilities_qid", QID.vuln_key))]

    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    ld.incremental_load_qid(spark, sf001, RUN, store=one)
    for half in halves:
        ld.incremental_load_qid(spark, half, RUN, store=two)
    assert masters(one) == masters(two)


def test_reported_rows_stay_reported_when_their_file_is_loaded_again(spark, tmp_path):
    # Made-up deliveries: a and b are loaded, then a alone once more.
    def folder(name, files):
        out = str(tmp_path / name)
        day = dt.datetime(2026, 1, 1)
        spark.createDataFrame([(i, "in", f, "qid", day + dt.timedelta(i), day + dt.timedelta(i)) for i, f in files],
                              "delivery_id long, folder string, file_name string, dialect string, scan_date timestamp_ntz, arrived_at timestamp_ntz"
                              ).write.parquet(f"{out}/scan_files.parquet")
        return out

    ls = LoadStore(spark, str(tmp_path / "store"))
    columns = ["ip", *QID.host_attributes, QID.vuln_key, *QID.vuln_attributes]
    columns = list(dict.fromkeys(columns))

    def load(name, files):
        findings = spark.createDataFrame([(i, 1, *("7" if c == QID.vuln_key else f if c == "ip" else "x" for c in columns)) for i, f in files],
                                         "delivery_id long, line_no long, " + ", ".join(f"{c} string" for c in columns))
        ld.incremental_load(ls, spark.read.parquet(folder(name, files) + "/scan_files.parquet"), findings, QID, RUN)
        path = f"{ls.root}/assets_qid/version={ls.current_attempts('version:assets_qid').first().attempt}"
        return {r.ip: r.status for r in spark.read.parquet(path).collect()}

    assert load("first", [(1, "a"), (2, "b")]) == {"a": "Reported", "b": "New"}
    assert load("second", [(3, "a")]) == {"a": "Reported", "b": "Reported"}


def test_long_chain_is_one_component(spark):
    names = list(range(400))
    random.Random(3).shuffle(names)
    links = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "a long, b long")
    found = connected_components(links).collect()
    assert len(found) == 400 and {r.component for r in found} == {0}


def test_host_store_keeps_its_names_between_runs(spark, halves, tmp_path):
    store = str(tmp_path / "hosts")
    for half in halves:
        spark.createDataFrame([("10.9.9.9", "retired", RUN)], "ip string, hostname string, updated_at timestamp_ntz").write.parquet(
            f"{half}/host_directory.parquet")
    first = {r.ip: r.hostname for r in analytics.upsert_lookup(spark, halves[0], store).collect()}
    second = {r.ip: (r.hostname, r.updated) for r in analytics.upsert_lookup(spark, halves[1], store).collect()}
    assert set(first) <= set(second) and second["10.9.9.9"] == ("retired", False)
    assert all(name == first[ip] for ip, (name, updated) in second.items() if not updated)
