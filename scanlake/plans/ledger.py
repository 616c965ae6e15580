"""Jobs over the load ledger and the delivered files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.dates import seconds_between
from scanlake.functions.text import clock_text, hhmmss_digits, hhmmss_to_clock, hhmmss_to_seconds
from scanlake.operators import ledger as lg
from scanlake.operators.findings import run_clock
from scanlake.operators.ordering import number_rows
from scanlake.operators.loadstore import LEDGER_SCHEMA, LoadStore, new_attempt
from scanlake.operators.storage import new_store
from scanlake.sources import tables as t


def _ledger(spark, folder):
    return t.read_table(spark, folder, t.LOAD_LEDGER)


def _files(spark, folder):
    return t.read_table(spark, folder, t.SCAN_FILES)


def admit(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Judge each delivered file alone against the ledger as given."""
    top = lg.max_load_id(ledger)
    judged = (files.select("delivery_id", "file_name", "arrived_at")
              .join(lg.entries_by_name(ledger), "file_name", "left")
              .withColumn("decision", lg.decision(F.col("entries"), F.col("entry_status"))))
    inserted = number_rows(judged.where(F.col("decision") == lg.INSERTED).select("delivery_id", "arrived_at"),
                           ["arrived_at", "delivery_id"], "_n").select("delivery_id", "_n")
    return (judged.join(inserted, "delivery_id", "left")
            .select("delivery_id", "decision",
                    F.when(F.col("decision") == lg.INSERTED, F.lit(top) + F.col("_n"))
                    .when(F.col("decision") == lg.RELOADING, F.col("entry_load_id"))
                    .otherwise(F.lit(0)).cast("bigint").alias("load_id"),
                    lg.loads(F.col("decision")).alias("loads")))


def admit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: load, reload or hand to a person."""
    return admit(_files(spark, folder), _ledger(spark, folder))


def register(files: DataFrame, ledger: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Ledger rows for names not yet registered, in order of first delivery."""
    top = lg.max_load_id(ledger)
    firsts = (files.join(ledger.select("file_name"), "file_name", "left_anti")
              .groupBy("file_name").agg(F.min_by(F.struct("arrived_at", "delivery_id", "scan_date"),
                                                 F.struct("arrived_at", "delivery_id")).alias("f")))
    numbered = number_rows(firsts.select("file_name", F.col("f.arrived_at").alias("a"),
                                         F.col("f.delivery_id").alias("d"), F.col("f.scan_date").alias("scan_date")),
                           ["a", "d"], "_n")
    return numbered.select(
        (F.lit(top) + F.col("_n")).cast("bigint").alias("load_id"), "file_name",
        run_clock(run_time).alias("run_date"), "scan_date", F.lit("I").alias("status"),
        F.lit("LS").alias("load_status"), F.lit(0).cast("bigint").alias("time_taken"),
        F.lit(None).cast("timestamp_ntz").alias("prev_run_date"),
        F.lit(None).cast("bigint").alias("prev_time_taken"), F.lit(None).cast("string").alias("prev_status"))


def register_load(spark: SparkSession, folder: str, run_time: dt.datetime | None = None,
                  store: str | None = None) -> DataFrame:
    """Register newly landed files as initiated loads and write the ledger.

    A run on an existing ``store`` goes on from the ledger in it."""
    ls = LoadStore(spark, store or new_store(spark, "ledger"))
    ledger = ls.version("ledger", LEDGER_SCHEMA)
    if ledger.isEmpty():
        ledger = _ledger(spark, folder).select(*lg.LEDGER_COLUMNS)
    new_rows = register(_files(spark, folder), ledger, run_time or dt.datetime.now())
    ls.write_version("ledger", ledger.unionByName(new_rows), new_attempt())
    return ls.version("ledger", LEDGER_SCHEMA).select(
        "load_id", "file_name", "status", "load_status", "run_date", "scan_date", "time_taken")


def apply_status_updates(ledger: DataFrame, updates: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Apply updates (load_id, seq, status, load_status, seconds) in seq order.

    Each update stamps the run's clock and the elapsed seconds as HHMMSS."""
    events = updates.select(
        "load_id", "seq", F.lit(None).cast("string").alias("file_name"), "status", "load_status",
        run_clock(run_time).alias("run_date"), F.lit(None).cast("timestamp_ntz").alias("scan_date"),
        hhmmss_digits("seconds").cast("bigint").alias("time_taken"))
    return lg.fold(ledger, events)


def ledger_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Six ledger columns for each delivered file, looked up by file name."""
    requests = _files(spark, folder).select("delivery_id", F.lit(0).cast("bigint").alias("load_id"), "file_name")
    return lg.lookup(requests, _ledger(spark, folder))


def duplicate_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    """File names registered more than once."""
    return (_ledger(spark, folder).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_list("load_id")).alias("load_ids"))
            .where(F.col("entries") > 1))


def reconcile_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries against delivered files, by exact file name."""
    led = _ledger(spark, folder).groupBy("file_name").agg(F.count(F.lit(1)).alias("ledger_rows"))
    dl = _files(spark, folder).groupBy("file_name").agg(F.count(F.lit(1)).alias("deliveries"))
    both = led.join(dl, "file_name", "full").fillna(0, ["ledger_rows", "deliveries"])
    return both.withColumn("state", F.when(F.col("deliveries") == 0, "ledger_only")
                           .when(F.col("ledger_rows") == 0, "files_only").otherwise("both"))


def load_durations(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's HHMMSS elapsed digits as seconds and clock text."""
    return _ledger(spark, folder).select(
        "load_id", "status", hhmmss_to_seconds("time_taken").cast("bigint").alias("seconds"),
        hhmmss_to_clock("time_taken").alias("elapsed"),
        hhmmss_to_seconds("prev_time_taken").cast("bigint").alias("prev_seconds"))


def elapsed_texts(df: DataFrame, seconds: str = "seconds") -> DataFrame:
    """Add HHMMSS digits and HH:MM:SS text of elapsed seconds (24 h wrap)."""
    return df.withColumns({"hhmmss": hhmmss_digits(seconds), "clock": clock_text(seconds)})


def run_timestamp(spark: SparkSession, folder: str, clock: dt.datetime | None = None) -> DataFrame:
    """The run's single clock reading, to the second, on every delivery."""
    run = run_clock(clock or dt.datetime.now())
    return _files(spark, folder).select("delivery_id", run.alias("run_date"),
                                        F.date_format(run, "yyyy-MM-dd HH:mm:ss").alias("run_text"))


def _day(c):
    return F.unix_date(F.to_date(c))


def late_deliveries(spark: SparkSession, folder: str, max_lag_hours: float = 24.0) -> DataFrame:
    """Files that landed long after their scan date, with the number of
    deliveries of a later scan that arrived before them.

    Overtaking files are counted by whole days of arrival and scan; only
    those that share one of these days with the late file are compared one by one.
    """
    files = _files(spark, folder).select("delivery_id", "file_name", "scan_date", "arrived_at")
    lag = seconds_between(F.col("arrived_at"), F.col("scan_date")) / 3600
    scanned = files.where(F.col("scan_date").isNotNull()).withColumns(
        {"lag_hours": lag, "scan_day": _day("scan_date"), "arrival_day": _day("arrived_at")})
    late = scanned.where(F.col("lag_hours") > max_lag_hours)
    # A file may arrive before its scan date, at most this many days.
    early = scanned.agg(F.max(F.col("scan_day") - F.col("arrival_day"))).first()[0]
    slack = max(int(early or 0), 0)
    by_day = scanned.groupBy("arrival_day", F.col("scan_day").alias("other_day")).agg(F.count(F.lit(1)).alias("n"))
    first_day, last_day = F.col("scan_day") - slack, F.col("until") - 1
    days = late.select("scan_day", F.col("arrival_day").alias("until")).distinct().where(first_day <= last_day)
    whole_days = (days.withColumn("arrival_day", F.explode(F.sequence(first_day, last_day))).join(by_day, "arrival_day")
                  .where("other_day > scan_day").groupBy("scan_day", F.col("until").alias("arrival_day")).agg(F.sum("n").alias("whole")))
    other = scanned.select(*(F.col(c).alias(f"other_{c}") for c in ("scan_date", "arrived_at", "scan_day", "arrival_day")))
    later_scan = F.col("other_scan_date") > F.col("scan_date")
    same_arrival = late.join(other, (F.col("arrival_day") == F.col("other_arrival_day")) & later_scan
                             & (F.col("other_arrived_at") < F.col("arrived_at")))
    same_scan = late.join(other, (F.col("scan_day") == F.col("other_scan_day")) & later_scan
                          & (F.col("other_arrival_day") < F.col("arrival_day")))
    single = (same_arrival.select("delivery_id").unionAll(same_scan.select("delivery_id"))
              .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("single")))
    counted = late.join(whole_days, ["scan_day", "arrival_day"], "left").join(single, "delivery_id", "left")
    return counted.select("delivery_id", "file_name", "lag_hours",
                          (F.coalesce("whole", F.lit(0)) + F.coalesce("single", F.lit(0))).cast("bigint").alias("overtaken"))


# What a load passes on its way, by the states its events name, and the stages between.
POINTS = {"admitted": ("LS", "RS"), "loaded": ("LE", "RE"), "archived": ("AE",), "completed": ("FL",)}
STAGES = (("load", "admitted", "loaded"), ("archive", "loaded", "archived"), ("masters", "archived", "completed"))


def delivery_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Start, end and seconds of each stage of every load attempt, from the
    earliest event of each point. A stage without an end is still running or
    was stopped."""
    firsts = t.read_table(spark, folder, t.LOAD_EVENTS).groupBy("load_id", "attempt").agg(
        *(F.min(F.when(F.col("load_status").isin(*codes), F.col("logged_at"))).alias(point) for point, codes in POINTS.items()))
    stages = F.array(*(F.struct(F.lit(name).alias("stage"), F.col(a).alias("started_at"), F.col(b).alias("ended_at")) for name, a, b in STAGES))
    return (firsts.select("load_id", "attempt", F.inline(stages)).where("started_at is not null")
            .withColumn("seconds", seconds_between(F.col("ended_at"), F.col("started_at"))))
