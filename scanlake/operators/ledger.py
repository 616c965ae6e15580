"""The load ledger: one row per registered file with its load status.

Parquet has no UPDATE, so status changes are events (load_id, seq, ...)
folded into the current row: the latest event wins, and the start of a
reload (status R, load status RS) copies the row's run date, elapsed time and
status into the prev columns once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Admission decisions for a landed file.
INSERTED = "INSERTED"
RELOADING = "RELOADING"
RELOADING_ALREADY = "RELOADING ALREADY"
PARTIALLY_LOADED = "PARTIALLY LOADED"
MANUAL = "MANUAL INTERVENTION NEEDED"

LEDGER_COLUMNS = ("load_id", "file_name", "run_date", "scan_date", "status", "load_status",
                  "time_taken", "prev_run_date", "prev_time_taken", "prev_status")

# Status and load status written at each stage of a first load and a reload.
FIRST_LOAD_STAGES = (("I", "LS"), ("L", "LE"), ("L", "AE"), ("C", "FL"))
RELOAD_STAGES = (("R", "RS"), ("P", "RE"), ("P", "AE"), ("C", "FL"))


def entries_by_name(ledger: DataFrame) -> DataFrame:
    """Per file name: number of ledger rows, and the status and id of the row
    when there is exactly one."""
    return ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("entries"), F.first("status").alias("entry_status"),
        F.first("load_id").alias("entry_load_id"))


def decision(entries: Column, status: Column) -> Column:
    """Admission decision from the file's ledger rows (status compared exactly)."""
    return (F.when(entries.isNull() | (entries == 0), F.lit(INSERTED))
            .when(entries > 1, F.lit(MANUAL))
            .when(status == "C", F.lit(RELOADING))
            .when(status.isin("I", "R"), F.lit(RELOADING_ALREADY))
            .when(status.isin("L", "P"), F.lit(PARTIALLY_LOADED))
            .otherwise(F.lit(MANUAL)))


def loads(decision_col: Column) -> Column:
    return decision_col.isin(INSERTED, RELOADING)


def max_load_id(ledger: DataFrame) -> int:
    """Largest load id in the ledger (0 when empty): one scalar aggregate."""
    v = ledger.agg(F.max("load_id")).first()[0]
    return int(v or 0)


def as_events(ledger: DataFrame) -> DataFrame:
    """Ledger rows as base events (seq -1) that keep their prev columns."""
    return ledger.select(
        "load_id", F.lit(-1).cast("bigint").alias("seq"), "file_name", "status", "load_status",
        "run_date", "scan_date", "time_taken", "prev_run_date", "prev_time_taken", "prev_status")


def fold(base: DataFrame, events: DataFrame) -> DataFrame:
    """Current ledger rows from base rows plus status events.

    ``events``: load_id, seq, file_name, status, load_status, run_date,
    scan_date, time_taken (null file_name or scan_date keep the earlier value).
    A window per load_id spans only that load's events.
    """
    ev = events.select("load_id", F.col("seq").cast("bigint"), "file_name", "status", "load_status",
                       "run_date", "scan_date", F.col("time_taken").cast("bigint"),
                       F.lit(None).cast("timestamp_ntz").alias("prev_run_date"),
                       F.lit(None).cast("bigint").alias("prev_time_taken"),
                       F.lit(None).cast("string").alias("prev_status"))
    allev = as_events(base).unionByName(ev)
    w = Window.partitionBy("load_id").orderBy("seq")
    before = F.lag(F.struct(F.col("run_date").alias("r"), F.col("time_taken").alias("t"),
                            F.col("status").alias("s"))).over(w)
    tagged = allev.withColumns({
        "_before": before,
        "_start": (F.col("seq") >= 0) & (F.col("status") == "R") & (F.col("load_status") == "RS"),
        "_fn": F.last("file_name", ignorenulls=True).over(w),
        "_sd": F.last("scan_date", ignorenulls=True).over(w),
    })
    start_seq = F.when(F.col("_start"), F.col("seq"))
    folded = tagged.groupBy("load_id").agg(
        F.max_by(F.struct("_fn", "status", "load_status", "run_date", "_sd", "time_taken",
                          "prev_run_date", "prev_time_taken", "prev_status"), "seq").alias("cur"),
        F.max_by(F.when(F.col("_start"), F.col("_before")), start_seq).alias("shift"),
        F.min_by(F.struct("prev_run_date", "prev_time_taken", "prev_status"), "seq").alias("base_prev"))
    shifted = F.col("shift").isNotNull()
    return folded.select(
        "load_id", F.col("cur._fn").alias("file_name"), F.col("cur.run_date").alias("run_date"),
        F.col("cur._sd").alias("scan_date"), F.col("cur.status").alias("status"),
        F.col("cur.load_status").alias("load_status"), F.col("cur.time_taken").alias("time_taken"),
        F.when(shifted, F.col("shift.r")).otherwise(F.col("base_prev.prev_run_date")).alias("prev_run_date"),
        F.when(shifted, F.col("shift.t")).otherwise(F.col("base_prev.prev_time_taken")).alias("prev_time_taken"),
        F.when(shifted, F.col("shift.s")).otherwise(F.col("base_prev.prev_status")).alias("prev_status"))


def lookup(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows for requests (delivery_id, load_id, file_name): by id when
    it is positive, else every row of the file name."""
    cols = ["load_id", "status", "load_status", "run_date", "time_taken", "prev_status"]
    by_id = (requests.where(F.col("load_id") > 0).select("delivery_id", "load_id")
             .join(ledger.select(*cols), "load_id"))
    by_name = (requests.where(F.coalesce(F.col("load_id"), F.lit(0)) <= 0).select("delivery_id", "file_name")
               .join(ledger.select("file_name", *cols), "file_name").drop("file_name"))
    return by_id.select("delivery_id", *cols).unionByName(by_name.select("delivery_id", *cols))
