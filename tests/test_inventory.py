"""The inventory tree and its text rendering against plain Python."""

from __future__ import annotations

import os

from scanlake.operators import inventory as inv
from scanlake.plans import reports


def render(rows):
    """The indented tree of sorted (env, hostname, sid) rows, blanks as ''."""
    rows = sorted(tuple(v or "" for v in r) for r in rows)
    lines = ["all:", "  children:"]
    env = host = None
    for e, h, s in rows:
        if e != env:
            lines += [f"    {e}:", "      hosts:"]
            env, host = e, None
        if h != host:
            lines += [f"        {h}:", "          databases:"]
            host = h
        lines.append("            - sid:" + (s if len(s) >= 30 else s.rjust(30)))
    return lines


def test_tree_text_matches_python(spark, data_dir):
    for data in ("sf0.01", "odd"):
        folder = f"{data_dir}/{data}"
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/inventory.parquet").collect()]
        got = [r.line for r in sorted(reports.inventory_rollup(spark, folder).collect(), key=lambda r: r.line_no)]
        assert got == render(rows)


def test_shared_sid_and_shared_host_are_kept(spark):
    # Made-up inventory rows for the test.
    df = spark.createDataFrame([("prod", "h1", "db"), ("prod", "h2", "db"), ("dev", "h1", "a"), ("prod", "h1", "b"),
                                ("prod", "h1", "b")], "env string, hostname string, sid string")
    tree = {r.env: [(h.hostname, list(h.databases)) for h in r.hosts] for r in inv.tree(df).collect()}
    assert tree == {"dev": [("h1", ["a"])], "prod": [("h1", ["b", "b", "db"]), ("h2", ["db"])]}
    lines = [r.line for r in sorted(inv.tree_lines(df).collect(), key=lambda r: r.line_no)]
    assert lines == render([tuple(r) for r in df.collect()])


def test_rollup_writes_the_lines_in_order(spark, tmp_path):
    lines = reports.inventory_rollup(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01", store=str(tmp_path)).orderBy("line_no").collect()
    written = "".join(p.read_text() for p in tmp_path.glob("inventory_tree/part-*"))
    assert written == "".join(f"{r.line}\n" for r in lines)
