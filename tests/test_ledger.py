"""Admission decisions and status folding of the load ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scanlake.operators import ledger as lg
from scanlake.plans import ledger as pl

LEDGER = ("load_id bigint, file_name string, run_date timestamp_ntz, scan_date timestamp_ntz, status string, "
          "load_status string, time_taken bigint, prev_run_date timestamp_ntz, prev_time_taken bigint, prev_status string")
FILES = "delivery_id bigint, file_name string, arrived_at timestamp_ntz"
T0 = dt.datetime(2026, 1, 1)


def ledger_rows(spark, rows):
    """Made-up ledger rows for the tests."""
    return spark.createDataFrame([(i, n, T0, T0, s, "XX", 100, None, None, None) for i, n, s in rows], LEDGER)


def test_every_admission_outcome(spark):
    ledger = ledger_rows(spark, [(1, "two", "C"), (2, "two", "C"), (3, "done", "C"), (4, "init", "I"),
                                 (5, "again", "R"), (6, "half", "L"), (7, "part", "P"), (8, "odd", "X"),
                                 (9, "lower", "c")])
    names = ["new", "two", "done", "init", "again", "half", "part", "odd", "lower", "new2"]
    files = spark.createDataFrame([(i + 1, n, T0 + dt.timedelta(hours=i)) for i, n in enumerate(names)], FILES)
    got = {r.delivery_id: (r.decision, r.load_id, r.loads) for r in pl.admit(files, ledger).collect()}
    assert got[1] == (lg.INSERTED, 10, True)
    assert got[10] == (lg.INSERTED, 11, True)
    assert got[2] == (lg.MANUAL, 0, False)
    assert got[3] == (lg.RELOADING, 3, True)
    assert got[4] == (lg.RELOADING_ALREADY, 0, False)
    assert got[5] == (lg.RELOADING_ALREADY, 0, False)
    assert got[6] == (lg.PARTIALLY_LOADED, 0, False)
    assert got[7] == (lg.PARTIALLY_LOADED, 0, False)
    assert got[8] == (lg.MANUAL, 0, False)
    assert got[9] == (lg.MANUAL, 0, False)


def test_reload_start_shifts_prev_columns_once(spark):
    ledger = ledger_rows(spark, [(1, "a", "C"), (2, "b", "C")])
    updates = spark.createDataFrame(
        [(lid, i + 1, s, ls, sec) for lid in (1, 2)
         for i, (s, ls, sec) in enumerate([("R", "RS", 10), ("P", "RE", 20), ("R", "AE", 30), ("C", "FL", 40)])],
        "load_id bigint, seq bigint, status string, load_status string, seconds long")
    run = dt.datetime(2027, 1, 1, 8, 30, 15, 999)
    out = {r.load_id: r for r in pl.apply_status_updates(ledger, updates, run).collect()}
    for r in out.values():
        assert (r.status, r.load_status, r.time_taken) == ("C", "FL", 40)
        assert r.run_date == dt.datetime(2027, 1, 1, 8, 30, 15)
        assert (r.prev_run_date, r.prev_time_taken, r.prev_status) == (T0, 100, "C")


def test_register_numbers_new_names_by_first_delivery(spark):
    ledger = ledger_rows(spark, [(5, "known", "C")])
    files = spark.createDataFrame([(1, "b", T0 + dt.timedelta(hours=2)), (2, "a", T0 + dt.timedelta(hours=1)),
                                   (3, "b", T0), (4, "known", T0)], FILES).withColumn(
        "scan_date", F.lit(None).cast("timestamp_ntz"))
    got = sorted((r.load_id, r.file_name, r.status, r.load_status, r.time_taken)
                 for r in pl.register(files, ledger, T0).collect())
    assert got == [(6, "b", "I", "LS", 0), (7, "a", "I", "LS", 0)]


def test_late_deliveries_counts_overtaking_scans(spark):
    # Made-up deliveries for the test; delivery 4 arrives before its scan date.
    files = spark.createDataFrame([
        (1, "late.csv", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 20)),
        (2, "x.csv", dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 6)),
        (3, "y.csv", dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 25)),
        (4, "early.csv", dt.datetime(2026, 2, 1), dt.datetime(2026, 1, 3))],
        "delivery_id bigint, file_name string, scan_date timestamp_ntz, arrived_at timestamp_ntz")
    folder_free = files.withColumns({"folder": F.lit("/in"), "dialect": F.lit("qid")})
    from scanlake.plans import ledger as module
    original = module._files
    module._files = lambda spark_, folder: folder_free
    try:
        got = {r.delivery_id: r.overtaken for r in module.late_deliveries(spark, "unused").collect()}
    finally:
        module._files = original
    assert got == {1: 2, 3: 1}
