"""Loading a folder of CSV export files end to end.

Files lie in the folder as ``<dialect>/<file_id>.csv``. Each is registered in the
ledger under that name, parsed where it is read, and checked record by record.
Valid records go to the raw and archived findings of their dialect and feed its
masters, the others go to a quarantine with the reason. A file's ledger row
says it is complete only after all of that, so a run that was stopped is finished
by the next one, and files that are complete are not even read again.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.operators import ledger as lg
from scanlake.operators.findings import run_clock
from scanlake.operators.joins import dimension_join
from scanlake.operators.loadstore import LoadStore, new_attempt
from scanlake.operators.ordering import number_rows
from scanlake.operators.storage import discard, keep, new_store
from scanlake.plans.exports import checked_rows
from scanlake.plans.loads import archive_table, raw_table, refresh_masters, stage_events
from scanlake.sources.dialects import DIALECTS

FILE_NAME = re.compile(rf"(?:^|/)(({'|'.join(DIALECTS)})/([0-9]+)\.csv)$")

REPORT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("dialect", T.StringType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("rows_quarantined", T.LongType()),
    T.StructField("new_hosts", T.LongType()), T.StructField("new_vulnerabilities", T.LongType()),
])
# Keys that valid records brought in, by the load that had them first.
KEYS_SCHEMA = T.StructType([
    T.StructField("dialect", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("value", T.StringType()),
])


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files in a folder, by name alone: path, file_name, dialect, file_id."""
    paths = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder).inputFiles()
    found = [(unquote(p), m) for p in paths if (m := FILE_NAME.search(unquote(p)))]
    return spark.createDataFrame([(p, m[1], m[2], int(m[3])) for p, m in found], "path string, file_name string, dialect string, file_id long")


def read_files(spark: SparkSession, plan: DataFrame) -> DataFrame:
    """The text of the files in ``plan``, as one row per file."""
    paths = [r.path for r in plan.select("path").collect()]  # names only
    name = F.regexp_extract(F.url_decode("_metadata.file_path"), FILE_NAME.pattern, 1)
    texts = spark.read.text(paths, wholetext=True).select(name.alias("file_name"), F.col("value").alias("content"))
    return dimension_join(texts, plan.select("file_name", "file_id", "dialect"), "file_name")


def plan_files(store: LoadStore, files: DataFrame, reload: bool) -> DataFrame:
    """Files to load now, in order of file_id: new ones, those an earlier run
    left unfinished and, with ``reload``, complete ones too."""
    entries = store.ledger().select("file_name", F.col("load_id").alias("known_id"), "status")
    due = files.join(entries, "file_name", "left").where(F.col("known_id").isNull() | (F.col("status") != "C") | F.lit(reload))
    return number_rows(due, ["file_id", "dialect"], "load_order").select(
        "path", "file_name", "dialect", "file_id", "load_order", F.col("file_id").alias("delivery_id"),
        F.coalesce("known_id", F.lit(store.max_load_id()) + F.col("load_order")).alias("load_id"),
        F.when(F.col("known_id").isNull(), lg.INSERTED).otherwise(lg.RELOADING).alias("decision"),
        F.lit(True).alias("loads"), F.lit(None).cast("timestamp_ntz").alias("scan_date"))


def first_keys(store: LoadStore, rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Addresses and vulnerability ids of valid records that no earlier file of
    the dialect has, with the load that brings them in."""
    keys = rows.where("valid").select("file_id", "dialect", F.inline(F.array(
        F.struct(F.lit("host").alias("kind"), F.col("use_ip").alias("value")),
        F.struct(F.lit("vulnerability").alias("kind"), F.col("use_key").alias("value")))))
    first = keys.groupBy("dialect", "kind", "value").agg(F.min("file_id").alias("file_id"))
    reloaded = plan.select("load_id")
    known = store.rows("first_keys", KEYS_SCHEMA).join(reloaded, "load_id", "left_anti")
    return first.join(known, ["dialect", "kind", "value"], "left_anti").join(plan.select("file_id", "dialect", "load_id"), ["file_id", "dialect"])


def load_export_folder(spark: SparkSession, folder: str, store: str | None = None, run_time: dt.datetime | None = None,
                       reload: bool = False) -> DataFrame:
    """Load the export files in ``folder`` into ``store`` and report on each:
    file_id, dialect, rows_loaded, rows_quarantined, and the addresses and
    vulnerability ids it was the first of its dialect to have.

    The report covers every file in the folder, also those loaded by earlier
    runs. Files under other names are left alone. A file must fit into one row (2 GB).
    """
    ls = LoadStore(spark, store or new_store(spark, "inbox-load"))
    files = list_files(spark, folder)
    plan = keep(plan_files(ls, files, reload))
    if not plan.isEmpty():
        _load(ls, plan, run_clock(run_time or dt.datetime.now()))
    discard(plan)
    return dimension_join(ls.rows("file_reports", REPORT_SCHEMA).drop("load_id"), files.select("file_id", "dialect"), ["file_id", "dialect"], "left_semi")


def _load(ls: LoadStore, plan: DataFrame, run_date) -> None:
    attempt, base = new_attempt(), ls.next_seq()
    ls.add_events(stage_events(plan, "admit", run_date, base=base))
    rows = keep(dimension_join(checked_rows(read_files(ls.spark, plan)), plan.select("file_id", "dialect", "load_id"), ["file_id", "dialect"]))
    findings = {}
    for name, dialect in DIALECTS.items():
        ids = plan.where(F.col("dialect") == name).select("load_id")
        found = rows.where(F.col("valid") & (F.col("dialect") == name)).select(
            F.col("file_id").alias("delivery_id"), F.col("record_no").alias("line_no"), *dialect.columns, run_date.alias("run_date"), "load_id")
        findings[name] = found
        ls.write_loads(raw_table(dialect), found, ids, attempt)
    ls.write_loads("quarantine", rows.where("not valid").select("file_id", "record_no", "dialect", "reason", "load_id"), plan.select("load_id"), attempt)
    ls.add_events(stage_events(plan, "raw", run_date, base=base))
    for name, dialect in DIALECTS.items():
        ls.write_loads(archive_table(dialect), findings[name], plan.where(F.col("dialect") == name).select("load_id"), attempt)
    ls.add_events(stage_events(plan, "archive", run_date, base=base))
    for name, dialect in DIALECTS.items():
        loads = plan.where(F.col("dialect") == name).select("delivery_id", "load_order", "load_id", "scan_date")
        refresh_masters(ls, findings[name], loads, dialect, attempt)

    keys = keep(first_keys(ls, rows, plan))
    brought = keys.groupBy("file_id", "dialect").agg(F.count_if(F.col("kind") == "host").alias("new_hosts"),
                                                     F.count_if(F.col("kind") == "vulnerability").alias("new_vulnerabilities"))
    counts = rows.groupBy("file_id", "dialect").agg(F.count_if("valid").alias("rows_loaded"), F.count_if(~F.col("valid")).alias("rows_quarantined"))
    report = (plan.select("file_id", "dialect", "load_id").join(counts, ["file_id", "dialect"], "left").join(brought, ["file_id", "dialect"], "left")
              .fillna(0).select(*REPORT_SCHEMA.names, "load_id"))
    ls.write_loads("first_keys", keys.select(*KEYS_SCHEMA.names, "load_id"), plan.select("load_id"), attempt)
    ls.write_loads("file_reports", report, plan.select("load_id"), attempt)
    ls.add_events(stage_events(plan, "complete", run_date, base=base))
    discard(rows, keys)
