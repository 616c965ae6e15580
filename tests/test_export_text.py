"""The CSV text parser agrees with Python's csv module."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from scanlake.functions.cells import CSV_NULL_TOKENS
from scanlake.plans import exports
from scanlake.sources import export_text as et

# Made-up export text for the test: quoting, doubled quotes, embedded line
# breaks, CRLF line ends, a banner holding a comma and a quote, a short
# record and a trailing blank line.
TRICKY = {
    1: 'ip,dns,results\r\n10.0.0.1,a.example,"x, y"\r\n10.0.0.2,,"say ""hi""\r\nnext line"\r\n 10.0.0.3 ,b\r\n',
    2: 'Scan Report, "generated" today\nip,qid\n10.0.0.9,"12"\n\n10.0.0.8,N/A\n',
    3: 'ip,qid\n',
}


def python_records(text: str):
    lines = text.split("\n")
    if lines and lines[0].startswith(et.BANNER_PREFIX):
        text = "\n".join(lines[1:])
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def python_cells(file_id, text):
    recs = python_records(text)
    if not recs:
        return []
    header, out = recs[0], []
    for n, rec in enumerate(recs[1:], start=1):
        for i, h in enumerate(header):
            v = rec[i] if i < len(rec) else None
            out.append((file_id, n, h, None if v is None or v in CSV_NULL_TOKENS else v))
    return out


@pytest.fixture()
def tricky(spark):
    return spark.createDataFrame([(k, f"f{k}.csv", "qid", v) for k, v in TRICKY.items()],
                                 "file_id long, file_name string, dialect string, content string")


def test_records_match_python_csv(tricky):
    got = {}
    for r in et.records(tricky).collect():
        got.setdefault(r.file_id, []).append((r.record_no, list(r.fields)))
    for k, text in TRICKY.items():
        want = python_records(text)
        assert [f for _, f in sorted(got.get(k, []))] == want


def test_cells_match_python_csv(tricky):
    got = sorted(tuple(r) for r in et.cells(et.records(tricky)).collect())
    want = sorted(c for k, v in TRICKY.items() for c in python_cells(k, v))
    assert got == want


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_export_files_match_python_csv(spark, data_dir, data):
    folder = f"{data_dir}/{data}"
    files = spark.read.parquet(f"{folder}/export_files.parquet").collect()
    plain = sorted(tuple(r) for r in exports.csv_scan(spark, folder).collect())
    banner = sorted(tuple(r) for r in exports.csv_scan_skip_banner(spark, folder).collect())
    want_plain = sorted(c for f in files if not f.content.startswith(et.BANNER_PREFIX)
                        for c in python_cells(f.file_id, f.content))
    want_banner = sorted(c for f in files if f.content.startswith(et.BANNER_PREFIX)
                         for c in python_cells(f.file_id, f.content))
    assert plain == want_plain
    assert banner == want_banner


def test_headers_map_to_canonical_names(spark, sf001):
    rows = exports.scan_spaced_headers(spark, sf001).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_id, []).append(r)
    for recs in by_file.values():
        names = [r.canonical for r in recs if r.canonical]
        assert len(names) == len(set(names))
    cve = [r for r in rows if r.header == "CVE ID"]
    assert all(r.canonical == "cveid" for r in cve)


def test_ingest_routes_invalid_records(spark, sf001):
    rows = exports.ingest_export_files(spark, sf001).collect()
    assert rows
    for r in rows:
        if r.valid:
            assert r.ip is not None and r.key is not None
    junk = [r for r in rows if r.ip is None]
    assert all(not r.valid for r in junk)


def test_split_csv_pieces_decode_to_records(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = exports.split_csv(spark, folder, row_limit=7)
    rows = sorted(out.collect(), key=lambda r: (r.file_id, r.piece, r.row_in_piece))
    files = {f.file_id: f.content for f in spark.read.parquet(f"{folder}/export_files.parquet").collect()
             if not f.content.startswith(et.BANNER_PREFIX)}
    for fid, text in files.items():
        mine = [r for r in rows if r.file_id == fid]
        decoded = [next(csv.reader(io.StringIO(r.record, newline=""))) if r.record else [""] for r in mine]
        assert decoded == python_records(text)[1:]
        counts = {}
        for r in mine:
            counts[r.piece] = counts.get(r.piece, 0) + 1
        pieces = sorted(counts)
        assert all(counts[p] == 7 for p in pieces[:-1])
        assert all(r.piece_name == f"output_{r.piece}.csv" for r in mine)
    assert F is not None


def test_ingest_writes_typed_tables_and_quarantine(spark, sf001, tmp_path):
    store = str(tmp_path / "ingest")
    rows = exports.ingest_export_files(spark, sf001, store=store).collect()
    qid = spark.read.parquet(f"{store}/qid_findings")
    types = dict(qid.dtypes)
    assert types["qid"] == "bigint" and types["severity"] == "int" and types["firstdetected"] == "timestamp_ntz"
    quarantine = spark.read.parquet(f"{store}/quarantine")
    valid = sum(r.valid for r in rows)
    written = qid.count()
    r7 = f"{store}/r7_findings"
    written += spark.read.parquet(r7).count()
    assert written == valid
    assert quarantine.count() == len(rows) - valid
    assert {r.reason for r in quarantine.collect()} <= {"bad_ip", "missing_key"}
