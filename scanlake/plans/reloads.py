"""Keeping a store right while files are delivered again and again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.operators import ledger as lg
from scanlake.operators.joins import dimension_join
from scanlake.operators.loadstore import LoadStore, new_attempt
from scanlake.operators.storage import discard, keep, new_store
from scanlake.plans.loads import archive_table, incremental_load, raw_table
from scanlake.sources import tables as t
from scanlake.sources.dialects import DIALECTS, QID


def _load_rows(store: LoadStore, table: str) -> DataFrame:
    """Stored rows of each load that readers see."""
    return store.rows(table, T.StructType()).groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"))


def remove_superseded_loads(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Delete deliveries that a later one of the same file replaced.

    The raw and archived findings of a new ``store`` start with every delivery
    as a load of its own. Readers first stop seeing the replaced loads, then
    their files are deleted. In a store filled by earlier runs they only stop
    being seen; ``LoadStore.obsolete`` names what is left to delete there.
    Returns delivery_id, kept_delivery_id, removed_rows and remaining_rows."""
    ls = LoadStore(spark, store or new_store(spark, "superseded"))
    files = t.read_table(spark, folder, t.SCAN_FILES).where(F.col("dialect").isin(*DIALECTS))
    latest = files.groupBy("dialect", "file_name").agg(F.max_by("delivery_id", F.struct("arrived_at", "delivery_id")).alias("kept_delivery_id"))
    plan = keep(files.join(latest, ["dialect", "file_name"]).select("dialect", F.col("delivery_id").alias("load_id"), "kept_delivery_id"))
    before, after = [], []
    for name, dialect in DIALECTS.items():
        tables = raw_table(dialect), archive_table(dialect)
        loads = plan.where(F.col("dialect") == name)
        if ls.current_attempts(tables[0]).isEmpty():
            rows = dimension_join(t.read_table(spark, folder, dialect.findings_table), loads.select(F.col("load_id").alias("delivery_id")), "delivery_id")
            attempt = new_attempt()
            ls.write_loads(tables[0], rows.withColumn("load_id", F.col("delivery_id")), loads.select("load_id"), attempt)
            ls.copy_loads(*tables, rows.schema, loads.select("load_id"), attempt)
        before.append(keep(_load_rows(ls, tables[0])))
        for table in tables:
            stored = ls.current_attempts(table).select("load_id")
            replaced = keep(loads.where("load_id != kept_delivery_id").select("load_id").join(stored, "load_id"))
            if not replaced.isEmpty():
                ls.purge(table, replaced)
                ls.delete_obsolete(table)
            discard(replaced)
        after.append(_load_rows(ls, tables[0]))
    had, left = before[0].unionAll(before[1]), after[0].unionAll(after[1]).withColumnRenamed("rows", "remaining_rows")
    return (plan.join(had, "load_id", "left").join(left, "load_id", "left").fillna(0, ["rows", "remaining_rows"])
            .select(F.col("load_id").alias("delivery_id"), "kept_delivery_id", (F.col("rows") - F.col("remaining_rows")).alias("removed_rows"), "remaining_rows"))


def scheduled_load_runs(spark: SparkSession, folder: str, store: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Load QID deliveries in one run for each calendar month of arrival.

    Each run goes on from the ledger, findings and masters that the one before
    left in ``store``. A file that was loaded before is reloaded: its old rows
    leave the findings and its load id stays. Returns run_month, loads,
    reloads, raw_rows, hosts and vulnerabilities after each run."""
    ls = LoadStore(spark, store or new_store(spark, "scheduled"))
    month = F.trunc("arrived_at", "month")
    files = t.read_table(spark, folder, t.SCAN_FILES).where(F.col("dialect") == QID.name)
    findings = t.read_table(spark, folder, QID.findings_table)
    keys = T.StructType().add(QID.host_column, "string"), T.StructType().add(QID.vuln_key, "long")
    report = []
    for (run_month,) in files.select(month).distinct().orderBy(month).collect():
        done = incremental_load(ls, files.where(month == F.lit(run_month)), findings, QID, run_time or dt.datetime.now())
        for table in (raw_table(QID), archive_table(QID)):
            ls.delete_obsolete(table)
        loads, reloads = done.agg(F.count_if(F.col("decision") == lg.INSERTED), F.count_if(F.col("decision") == lg.RELOADING)).first()
        report.append((run_month, loads, reloads, ls.rows(raw_table(QID), T.StructType()).count(), *(
            ls.version(f"{name}_{QID.name}", key).distinct().count() for name, key in zip(("assets", "vulnerabilities"), keys, strict=True))))
    return spark.createDataFrame(report, "run_month date, loads long, reloads long, raw_rows long, hosts long, vulnerabilities long")
