"""Pieces of bounded size keep line order, copies included."""

from __future__ import annotations

import csv
import glob

from scanlake.operators import chunks
from scanlake.plans import exports


def test_chunk_edges(spark):
    # Made-up line numbers of two deliveries for the test.
    rows = spark.createDataFrame([(1, n) for n in range(1, 5)] + [(2, n) for n in range(1, 6)],
                                 "delivery_id bigint, line_no bigint")
    got = sorted((r.delivery_id, r.piece, r.rows, r.first_line, r.last_line)
                 for r in chunks.piece_summary(rows, ["delivery_id"], 2).collect())
    assert got == [(1, 1, 2, 1, 2), (1, 2, 2, 3, 4), (2, 1, 2, 1, 2), (2, 2, 2, 3, 4), (2, 3, 1, 5, 5)]


def test_copies_are_adjacent_and_split_across_pieces(spark):
    # Made-up line numbers with repeated lines for the test.
    lines = [1, 2, 2, 2, 2, 2, 3, 4, 4]
    rows = spark.createDataFrame([(1, n) for n in lines], "delivery_id bigint, line_no bigint")
    placed = sorted((r.position, r.piece, r.line_no) for r in chunks.positioned_rows(rows, ["delivery_id"], 4).collect())
    assert [p for p, _, _ in placed] == list(range(9))
    assert [n for _, _, n in placed] == lines
    assert [pc for _, pc, _ in placed] == [1, 1, 1, 1, 2, 2, 2, 2, 3]


def test_split_export_files_round_trip(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    manifest = sorted(exports.split_export(spark, sf001, row_limit=500, store=store).collect())
    first = manifest[0]
    assert first.piece == 1 and first.file_name == "output_1.csv"
    assert all(m.rows == 500 for m in manifest[:-1])
    rows = []
    for m in manifest:
        files = glob.glob(f"{store}/pieces/piece={m.piece}/*.csv")
        assert len(files) == 1
        with open(files[0], newline="") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            piece_rows = list(reader)
        assert len(piece_rows) == m.rows
        rows += piece_rows
    from scanlake.operators.ordering import load_order
    d = load_order(spark.read.parquet(f"{sf001}/scan_files.parquet"), "qid").where("load_order = 1").first().delivery_id
    src = (spark.read.parquet(f"{sf001}/qid_findings.parquet").where(f"delivery_id = {d}")
           .orderBy("line_no").select(*header).collect())
    assert len(rows) == len(src)
    for got, want in zip(rows, sorted(src, key=lambda r: 0)):
        assert [g if g != "" else None for g in got] == [w if w != "" else None for w in want]
