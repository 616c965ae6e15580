"""Folders of export files load as reading them one by one would."""

from __future__ import annotations

import csv
import io
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.functions.cells import MISSING_TOKENS
from scanlake.operators.loadstore import LoadStore
from scanlake.plans import inbox
from scanlake.sources.dialects import DIALECTS


def plain_report(files):
    """{(dialect, id): text} loaded in order of id."""
    seen, out = set(), {}
    for (dialect, i), text in sorted(files.items(), key=lambda f: f[0][1]):
        if text.startswith("Scan Report"):
            text = text.partition("\n")[2]
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        names = [h.replace(" ", "").lower() for h in records[0]] if records else []
        good, new = 0, {"host": 0, "vulnerability": 0}
        for r in records[1:]:
            row = dict(zip(reversed(names), reversed(r + [""] * (len(names) - len(r))), strict=False))
            cell = lambda c: None if row.get(c, "").strip(" ") in MISSING_TOKENS else row[c].strip(" ")
            ip, key = (cell(c) for c in (("ip", "qid") if dialect == "qid" else ("assetipaddress", "rapidid")))
            if not ip or not re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", ip) or max(map(int, ip.split("."))) > 255 or not key or (dialect == "qid" and not re.fullmatch("[0-9]+", key)):
                continue
            good += 1
            for kind, value in (("host", ip), ("vulnerability", key)):
                new[kind] += (dialect, kind, value) not in seen
                seen.add((dialect, kind, value))
        out[i, dialect] = (good, max(0, len(records) - 1) - good, new["host"], new["vulnerability"])
    return out


def write(folder, files):
    for (dialect, i), text in files.items():
        path = folder / dialect / f"{i}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def report(df):
    return {(r.file_id, r.dialect): (r.rows_loaded, r.rows_quarantined, r.new_hosts, r.new_vulnerabilities) for r in df.collect()}


def stored(spark, root):
    """Every stored file under its name, to see that nothing was written."""
    return sorted(str(p) for p in root.rglob("*"))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_a_folder_loads_once(spark, data_dir, tmp_path, data):
    given = {(f.dialect, f.file_id): f.content for f in spark.read.parquet(f"{data_dir}/{data}/export_files.parquet").collect()}
    # Odd files made up for the test: empty, header only, a banner alone, repeats.
    top = max(i for _, i in given)
    given |= {("qid", top + 1): "", ("r7", top + 2): "assetipaddress,rapidid\r\n", ("qid", top + 3): "Scan Report",
              ("qid", top + 4): 'IP,Q ID,results\n10.1.1.1,7,"a\n""b"""\n10.1.1.1,7,x\n10.1.1.1,seven,x\n300.1.1.1,7,x\n'}
    late = max((k for k in given if k[0] == "qid" and k[1] <= top), key=lambda k: k[1])
    folder, store = tmp_path / "in box", tmp_path / "store"
    write(folder, {k: v for k, v in given.items() if k != late})
    (folder / "notes.csv").write_text("not an export")
    got = report(inbox.load_export_folder(spark, str(folder), str(store)))
    assert got == plain_report({k: v for k, v in given.items() if k != late})
    before = stored(spark, store)
    assert report(inbox.load_export_folder(spark, str(folder), str(store))) == got
    assert stored(spark, store) == before

    write(folder, {late: given[late]})
    more = report(inbox.load_export_folder(spark, str(folder), str(store)))
    assert {k: v for k, v in more.items() if k in got} == got
    # It came last, so only what the store lacks is new.
    others = plain_report({k: v for k, v in given.items() if k != late} | {("qid", top + 99): given[late]})
    assert more[late[1], "qid"] == others[top + 99, "qid"]

    ls = LoadStore(spark, str(store))
    assert {(r.status, r.load_status) for r in ls.ledger().collect()} == {("C", "FL")}
    for name, dialect in DIALECTS.items():
        want = sum(n for (_, d), (n, *_) in more.items() if d == name)
        for table in (f"raw_{name}", f"archive_{name}"):
            rows = spark.read.schema("run_date timestamp_ntz").parquet(str(store / table))
            assert rows.count() == want and rows.where(F.col("run_date").isNull()).count() == 0
        hosts = ls.version(f"assets_{name}", T.StructType().add(dialect.host_column, "string"))
        assert hosts.distinct().count() == sum(v[2] for (_, d), v in more.items() if d == name)
    assert spark.read.parquet(str(store / "quarantine")).where("reason is not null").count() == sum(v[1] for v in more.values())


def test_a_stopped_run_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    # A made-up file; the first run stops while it refreshes the masters.
    files = {("qid", 1): "ip,qid\n10.0.0.1,5\n10.0.0.2,6\n"}
    write(tmp_path / "inbox", files)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(inbox, "refresh_masters", stop)
        with pytest.raises(RuntimeError):
            inbox.load_export_folder(spark, str(tmp_path / "inbox"), str(tmp_path / "store"))
    for _ in range(2):
        assert report(inbox.load_export_folder(spark, str(tmp_path / "inbox"), str(tmp_path / "store"))) == {(1, "qid"): (2, 0, 2, 2)}
    ls = LoadStore(spark, str(tmp_path / "store"))
    assert [(r.load_id, r.status) for r in ls.ledger().collect()] == [(1, "C")]
    again = inbox.load_export_folder(spark, str(tmp_path / "inbox"), str(tmp_path / "store"), reload=True)
    assert report(again) == {(1, "qid"): (2, 0, 2, 2)} and ls.ledger().first().prev_status is not None
