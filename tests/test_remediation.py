"""What the remediation reports write, and how they read solution texts."""

from __future__ import annotations

import pytest

from scanlake.plans import remediation
from scanlake.sources import tables


def test_worklists_read_back_in_order(spark, odd, tmp_path):
    rows = remediation.team_worklists(spark, odd, store=str(tmp_path / "lists"))
    stored = (spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "lists/worklists")))
    columns = ["team", "position", "ip", "qid", "title", "solution"]
    text = lambda df: sorted((tuple(str(v) for v in r) for r in df.select(*columns).collect()))
    assert text(stored) == text(rows)
    folders = sorted((tmp_path / "lists/worklists").glob("worklist=*"))
    assert len(folders) == rows.select("team").distinct().count()
    for folder in folders:
        files = sorted(folder.glob("*.csv"))
        places = [int(r.position) for f in files for r in spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(str(f)).collect()]
        assert places == list(range(1, len(places) + 1))


# Solution texts made up for the test.
@pytest.mark.parametrize("text, product, version", [
    ("Upgrade Foo Server to version 9.30 or later.", "foo server", "9.30"),
    ("UPGRADE the host. Then upgrade  Bar to Version 3 OR LATER", "bar", "3"),
    ("Upgrade  to version 3 or later", None, None),
    ("Upgrade A to version 1.x or later; upgrade B\nC to version 2 or later", "b\nc", "2"),
    ("Upgrade A to version 1 to version 2 or later", "a to version 1", "2"),
    ("Remove the service", None, None), ("", None, None), (None, None, None)])
def test_upgrades_in_solution_texts(spark, text, product, version):
    found = spark.createDataFrame([(text,)], "solution string").select(remediation.asked_upgrade("solution").alias("u")).first().u
    assert (found.product, found.version) == (product, version)


def test_truncated_deliveries_are_held_back(spark, tmp_path):
    """Six made-up deliveries of one folder: the fourth lost most rows, the last is empty."""
    sizes = [10, 12, 11, 3, 10, 0]
    files = spark.range(len(sizes)).selectExpr("id as delivery_id", "'site' as folder", "'f' as file_name", "'qid' as dialect",
                                               "timestamp_ntz'2024-01-01' as scan_date", "timestampadd(DAY, id, timestamp_ntz'2024-01-01') as arrived_at")
    files.write.parquet(str(tmp_path / f"{tables.SCAN_FILES}.parquet"))
    rows = [(d, n) for d, size in enumerate(sizes) for n in range(size)]
    spark.createDataFrame(rows + rows[:20], "delivery_id long, line_no long").write.parquet(str(tmp_path / f"{tables.QID_FINDINGS}.parquet"))
    spark.createDataFrame([(99, 1)], "delivery_id long, line_no long").write.parquet(str(tmp_path / f"{tables.R7_FINDINGS}.parquet"))
    got = {r.delivery_id: (r.findings, r.usual_findings, r.suspect) for r in
           remediation.suspect_deliveries(spark, str(tmp_path), store=str(tmp_path / "store")).collect()}
    assert got == {0: (10, None, False), 1: (12, 10.0, False), 2: (11, 11.0, False), 3: (3, 11.0, True), 4: (10, 10.5, False), 5: (0, 10.0, True)}
    stored = spark.read.parquet(str(tmp_path / "store" / tables.QID_FINDINGS))
    assert {r.delivery_id for r in stored.where("suspect = 'true'").collect()} == {3}
    assert stored.count() == len(rows) + 20
