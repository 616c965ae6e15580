"""Loading deliveries into the store: raw, archive, masters and ledger.

The loaders compute, for all deliveries of a run at once, what loading them
one by one in arrival order would do: each delivery is admitted against
the ledger as earlier deliveries of the run left it, the last delivery of
each load id supplies that load's rows, and masters keep the tuples of each
key's first load. The work is then written stage by stage (raw, archive,
masters, ledger completion), each stage recorded in the ledger.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.functions.cells import blank_host_key, digits_bigint
from scanlake.functions.text import seconds_to_hhmmss_number
from scanlake.operators import ledger as lg
from scanlake.operators import masters as ms
from scanlake.operators.findings import run_clock
from scanlake.operators.joins import dimension_join
from scanlake.operators.loadstore import LoadStore, new_attempt
from scanlake.operators.ordering import last_delivery, load_order, number_rows, prefix_sum
from scanlake.operators.storage import new_store, persist, read_as, write_parts
from scanlake.sources import tables as t
from scanlake.sources.dialects import QID, R7, Dialect

STAGE_SEQ = {"admit": 1, "raw": 2, "archive": 3, "complete": 5}


def _files(spark, folder):
    return t.read_table(spark, folder, t.SCAN_FILES)


def _findings(spark, folder, dialect: Dialect):
    return t.read_table(spark, folder, dialect.findings_table)


def raw_table(dialect: Dialect) -> str:
    return f"raw_{dialect.name}"


def archive_table(dialect: Dialect) -> str:
    return f"archive_{dialect.name}"


def plan_admissions(deliveries: DataFrame, ledger: DataFrame, top: int | None = None) -> DataFrame:
    """Decision and load id of each delivery (in ``load_order``), admitting
    each against the ledger as the earlier deliveries of the run leave it.

    A name without ledger rows is INSERTED on its first delivery and every
    later delivery reloads it; otherwise the ledger rows decide, and a
    completed reload leaves the row at C so the decision repeats. Windows
    here span the deliveries of one file name only.
    """
    top = lg.max_load_id(ledger) if top is None else top
    w = Window.partitionBy("file_name").orderBy("load_order")
    judged = (deliveries.join(lg.entries_by_name(ledger), "file_name", "left")
              .withColumn("_nth", F.row_number().over(w)))
    fresh = F.col("entries").isNull()
    judged = judged.withColumn(
        "decision", F.when(fresh & (F.col("_nth") == 1), F.lit(lg.INSERTED))
        .when(fresh, F.lit(lg.RELOADING)).otherwise(lg.decision(F.col("entries"), F.col("entry_status"))))
    # New names are numbered on from the largest id in the order of their first
    # deliveries, so several runs give the same ids as one.
    judged = prefix_sum(judged.withColumn("_starts", (F.col("decision") == lg.INSERTED).cast("bigint")), [], "load_order", "_starts", "_before")
    first = F.min(F.when(F.col("_starts") == 1, F.col("_before"))).over(Window.partitionBy("file_name"))
    return (judged.withColumn("_new_id", F.lit(top + 1) + first)
            .withColumn("load_id", F.when(fresh, F.col("_new_id"))
                        .when(F.col("decision") == lg.RELOADING, F.col("entry_load_id")).cast("bigint"))
            .withColumn("loads", lg.loads(F.col("decision")))
            .withColumn("load_id", F.when(F.col("loads"), F.col("load_id")))
            .drop("_nth", "_starts", "_before", "_new_id", "entries", "entry_status", "entry_load_id"))


def stage_events(plan: DataFrame, stage: str, run_date, time_taken=None, base: int = 0) -> DataFrame:
    idx = {"admit": 0, "raw": 1, "archive": 2, "complete": 3}[stage]
    first, again = lg.FIRST_LOAD_STAGES[idx], lg.RELOAD_STAGES[idx]
    is_first = F.col("decision") == lg.INSERTED
    return plan.where("loads").select(
        "load_id", (F.lit(base) + F.col("load_order") * 10 + STAGE_SEQ[stage]).cast("bigint").alias("seq"),
        "file_name", F.when(is_first, first[0]).otherwise(again[0]).alias("status"),
        F.when(is_first, first[1]).otherwise(again[1]).alias("load_status"),
        run_date.alias("run_date"), "scan_date",
        (time_taken if time_taken is not None else F.lit(0)).cast("bigint").alias("time_taken"))


def refresh_masters(store: LoadStore, findings: DataFrame, loaded: DataFrame, dialect: Dialect,
                    attempt: str) -> None:
    """Promote, then add the first-seen tuples of keys new to each master.

    ``loaded``: delivery_id, load_order, load_id, scan_date of the loads.
    Rows added by the last streak of one load id stay 'New'; the rest are
    'Reported' with their load's scan date.
    """
    last_id = loaded.agg(F.max_by("load_id", "load_order")).first()[0]
    if last_id is None:
        return
    differs = loaded.where(F.col("load_id") != F.lit(last_id)).agg(F.max("load_order")).first()[0]
    cut = int(differs or 0)
    loads = (loaded.withColumn("is_last", F.col("load_order") > F.lit(cut))
             .select("delivery_id", "load_order", "load_id", "scan_date", "is_last"))
    ledger = store.ledger().select("load_id", "scan_date")
    for name, key, key_col, attrs in (
            ("assets", dialect.host_column, ms.host_key_of(dialect), list(dialect.host_attributes)),
            ("vulnerabilities", dialect.vuln_key, ms.vuln_key_of(dialect), list(dialect.vuln_attributes))):
        fresh = ms.with_status(ms.first_seen(findings, loads, key_col, attrs, key))
        fresh = fresh.select(key, *attrs, "load_id", "status", "scan_date")
        table = f"{name}_{dialect.name}"
        prior = store.version(table, fresh.schema)
        # Rows of the last load stay new only if no other load came before it in this run.
        promoted = ms.promote(prior, ledger, last_id if cut == 0 else -1)
        added = fresh.join(prior.select(key), key, "left_anti")
        store.write_version(table, promoted.unionByName(added), attempt)


def incremental_load(store: LoadStore, files: DataFrame, findings: DataFrame, dialect: Dialect,
                     run_time: dt.datetime) -> DataFrame:
    """Load every delivery of ``dialect`` in arrival order; return one row per
    delivery: delivery_id, file_name, decision, load_id, rows_loaded."""
    spark = store.spark
    started = time.monotonic()
    attempt = new_attempt()
    run_date = run_clock(run_time)
    deliveries = load_order(files, dialect.name)
    # Only the run's deliveries are read: a semi-join on delivery_id, which
    # prunes landing files partitioned by delivery.
    findings = dimension_join(findings, deliveries.select("delivery_id"), "delivery_id", "left_semi")
    counts = findings.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_rows"))
    plan = (plan_admissions(deliveries, store.ledger(), store.max_load_id()).join(counts, "delivery_id", "left")
            .withColumn("rows_loaded", F.when(F.col("loads"), F.coalesce("_rows", F.lit(0))).cast("bigint"))
            .drop("_rows"))
    plan = persist(plan, store.path("runs", attempt, "plan"))
    base = store.next_seq()
    store.add_events(stage_events(plan, "admit", run_date, base=base))

    loaded = plan.where("loads").select("delivery_id", "load_order", "load_id", "scan_date")
    winners = (loaded.groupBy("load_id").agg(F.max_by("delivery_id", "load_order").alias("delivery_id")))
    load_ids = winners.select("load_id")
    rows = dimension_join(findings, winners, "delivery_id").withColumn("run_date", run_date)
    store.write_loads(raw_table(dialect), rows, load_ids, attempt)
    store.add_events(stage_events(plan, "raw", run_date, base=base))

    store.copy_loads(raw_table(dialect), archive_table(dialect), rows.drop("load_id").schema, load_ids, attempt)
    store.add_events(stage_events(plan, "archive", run_date, base=base))

    loaded_findings = dimension_join(findings, loaded.select("delivery_id"), "delivery_id", "left_semi")
    refresh_masters(store, loaded_findings, loaded, dialect, attempt)
    elapsed = int(time.monotonic() - started)
    store.add_events(stage_events(plan, "complete", run_date, seconds_to_hhmmss_number(F.lit(elapsed)), base))
    return plan.select("delivery_id", "file_name", "decision", "load_id", "rows_loaded")


def _load_job(spark, folder, dialect, run_time, store):
    ls = LoadStore(spark, store or new_store(spark, f"load-{dialect.name}"))
    ls.seed_ledger(t.read_table(spark, folder, t.LOAD_LEDGER))
    return incremental_load(ls, _files(spark, folder), _findings(spark, folder, dialect), dialect,
                            run_time or dt.datetime.now())


def incremental_load_qid(spark: SparkSession, folder: str, run_time: dt.datetime | None = None,
                         store: str | None = None) -> DataFrame:
    """Incremental load of every QID-dialect delivery against the ledger."""
    return _load_job(spark, folder, QID, run_time, store)


def incremental_load_r7(spark: SparkSession, folder: str, run_time: dt.datetime | None = None,
                        store: str | None = None) -> DataFrame:
    """Incremental load of every R7-dialect delivery against the shared ledger."""
    return _load_job(spark, folder, R7, run_time, store)


# --- masters over all deliveries -----------------------------------------

def _loads_of(files: DataFrame, dialect: Dialect) -> DataFrame:
    ordered = last_delivery(load_order(files, dialect.name))
    return ordered.select("delivery_id", "load_order", F.col("delivery_id").alias("load_id"), "scan_date", "is_last")


def masters(spark: SparkSession, folder: str, dialect: Dialect):
    loads = _loads_of(_files(spark, folder), dialect)
    return ms.masters_for(dialect, _findings(spark, folder, dialect), loads)


def new_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Asset master of the QID dialect: host tuples as first seen."""
    assets, _ = masters(spark, folder, QID)
    return assets.select("ip", "dns", "os", F.col("trackingmethod").alias("tracking_method"),
                         "load_id", "status", "scan_date")


def new_vulnerabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Vulnerability master of the QID dialect: descriptive tuples as first seen."""
    _, vulns = masters(spark, folder, QID)
    return vulns.select("qid", *QID.vuln_attributes, "load_id", "status", "scan_date")


def new_assets_r7(spark: SparkSession, folder: str) -> DataFrame:
    """Asset master of the R7 dialect, keyed on the asset address."""
    assets, _ = masters(spark, folder, R7)
    return assets.select("assetipaddress", *R7.host_attributes, "load_id", "status", "scan_date")


def new_vulnerabilities_r7(spark: SparkSession, folder: str) -> DataFrame:
    """Vulnerability master of the R7 dialect, keyed on rapid id."""
    _, vulns = masters(spark, folder, R7)
    return vulns.select("rapidid", *R7.vuln_attributes, "load_id", "status", "scan_date")


def backfill_masters(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Both QID masters built from all deliveries at once, written, and
    summarised per key."""
    assets, vulns = masters(spark, folder, QID)
    store = store or new_store(spark, "backfill")
    a = persist(assets, f"{store}/assets_qid").select(
        F.lit("asset").alias("master"), F.col("ip").alias("item_key"), "load_id", "status", "scan_date")
    v = persist(vulns, f"{store}/vulnerabilities_qid").select(
        F.lit("vulnerability").alias("master"), F.col("qid").cast("string").alias("item_key"),
        "load_id", "status", "scan_date")
    return (a.unionByName(v).groupBy("master", "item_key")
            .agg(F.first("load_id").alias("first_load_id"), F.count(F.lit(1)).alias("tuples"),
                 F.first("status").alias("status"), F.first("scan_date").alias("scan_date")))


# --- raw, archive and snapshot tables --------------------------------------

def _running_totals(per_load: DataFrame, count_col: str, total_col: str) -> DataFrame:
    """Running sum of ``count_col`` in load order (block prefix sums)."""
    summed = prefix_sum(per_load, [], "load_order", count_col, "_before")
    return summed.withColumn(total_col, (F.col("_before") + F.col(count_col)).cast("bigint")).drop("_before")


def _per_delivery_rows(spark, folder, dialect=QID):
    deliveries = load_order(_files(spark, folder), dialect.name)
    counts = _findings(spark, folder, dialect).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_n"))
    return deliveries.join(counts, "delivery_id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)).cast("bigint"))


def append_findings(spark: SparkSession, folder: str, run_time: dt.datetime | None = None,
                    store: str | None = None) -> DataFrame:
    """Append each QID delivery as its own load; rows and running raw total."""
    ls = LoadStore(spark, store or new_store(spark, "append"))
    attempt = new_attempt()
    files = _files(spark, folder)
    qids = files.where(F.col("dialect") == "qid").select(F.col("delivery_id").alias("load_id"))
    rows = (dimension_join(_findings(spark, folder, QID), files.where(F.col("dialect") == "qid").select("delivery_id"),
                           "delivery_id")
            .withColumns({"load_id": F.col("delivery_id"), "run_date": run_clock(run_time or dt.datetime.now())}))
    ls.write_loads(raw_table(QID), rows, qids, attempt)
    stored = ls.attempt_rows(raw_table(QID), rows.drop("load_id").schema, attempt)
    counts = stored.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_appended"))
    per = (load_order(files, "qid").select(F.col("delivery_id").alias("load_id"), "load_order")
           .join(counts, "load_id", "left").withColumn("rows_appended", F.coalesce("rows_appended", F.lit(0)).cast("bigint")))
    return _running_totals(per, "rows_appended", "raw_total").select("load_id", "rows_appended", "raw_total")


def archive_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Archive each QID load's own rows once; rows and running archive total."""
    ls = LoadStore(spark, store or new_store(spark, "archive"))
    files = _files(spark, folder)
    qid_files = files.where(F.col("dialect") == "qid").select("delivery_id")
    rows = dimension_join(_findings(spark, folder, QID), qid_files, "delivery_id").withColumn(
        "load_id", F.col("delivery_id"))
    ids = qid_files.select(F.col("delivery_id").alias("load_id"))
    ls.write_loads(archive_table(QID), rows, ids, new_attempt())
    archived = ls.rows(archive_table(QID), _findings(spark, folder, QID).schema)
    counts = archived.groupBy("load_id").agg(F.count(F.lit(1)).alias("archived_rows"))
    per = (load_order(files, "qid").select(F.col("delivery_id").alias("load_id"), "load_order")
           .join(counts, "load_id"))
    return _running_totals(per, "archived_rows", "archive_total").select("load_id", "archived_rows", "archive_total")


def _raw_all_loads(spark, folder, ls: LoadStore) -> None:
    files = _files(spark, folder)
    qid_files = files.where(F.col("dialect") == "qid").select("delivery_id")
    rows = dimension_join(_findings(spark, folder, QID), qid_files, "delivery_id").withColumn(
        "load_id", F.col("delivery_id"))
    ids = qid_files.select(F.col("delivery_id").alias("load_id"))
    attempt = new_attempt()
    ls.write_loads(raw_table(QID), rows, ids, attempt)
    ls.copy_loads(raw_table(QID), archive_table(QID), rows.drop("load_id").schema, ids, attempt)


def purge_load(spark: SparkSession, folder: str, load_id: int | None = None,
               store: str | None = None) -> DataFrame:
    """Delete one load from raw and archive; rows of each remaining load."""
    ls = LoadStore(spark, store or new_store(spark, "purge"))
    _raw_all_loads(spark, folder, ls)
    if load_id is None:
        first = load_order(_files(spark, folder), "qid").where(F.col("load_order") == 1).select("delivery_id").first()
        load_id = None if first is None else first[0]
    if load_id is not None:
        victim = spark.createDataFrame([(int(load_id),)], "load_id bigint")
        ls.purge(raw_table(QID), victim)
        ls.purge(archive_table(QID), victim)
    raw = ls.rows(raw_table(QID), _findings(spark, folder, QID).schema)
    return raw.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"))


def _stamped_with_scan_date(spark, folder) -> DataFrame:
    files = _files(spark, folder).where(F.col("dialect") == "qid").select("delivery_id", F.col("scan_date").alias("run_date"))
    return dimension_join(_findings(spark, folder, QID), files, "delivery_id")


def purge_run_date(spark: SparkSession, folder: str, run_date: dt.datetime | None = None,
                   store: str | None = None) -> DataFrame:
    """Delete previous-snapshot rows of one run date; rows left per delivery."""
    previous = _stamped_with_scan_date(spark, folder)
    if run_date is None:
        first = load_order(_files(spark, folder), "qid").where(F.col("load_order") == 1).select("scan_date").first()
        run_date = None if first is None else first[0]
    keep = F.col("run_date").isNull() | ~(F.col("run_date") == F.lit(run_date).cast("timestamp_ntz")) \
        if run_date is not None else F.lit(True)
    store = store or new_store(spark, "snapshots")
    kept = previous.where(keep)
    write_parts(kept, f"{store}/previous", ["delivery_id"])
    return read_as(kept, f"{store}/previous").groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows"))


def rotate_snapshot(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Final current and previous snapshots after rotating every QID delivery.

    What ``store`` holds from an earlier run moves to previous."""
    ordered = last_delivery(load_order(_files(spark, folder), "qid")).select("delivery_id", "is_last")
    rows = dimension_join(_stamped_with_scan_date(spark, folder), ordered, "delivery_id")
    ls = LoadStore(spark, store or new_store(spark, "rotate"))
    rows = rows.withColumn("snapshot", F.when(F.col("is_last"), "current").otherwise("previous")).drop("is_last")
    stored = ls.version("snapshots", rows.schema)
    if not rows.isEmpty():
        stored = stored.withColumn("snapshot", F.lit("previous"))
    ls.write_version("snapshots", rows.unionByName(stored), new_attempt())
    return ls.version("snapshots", rows.schema).groupBy("snapshot", "delivery_id").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_load(spark: SparkSession, folder: str, run_time: dt.datetime | None = None,
                  store: str | None = None) -> DataFrame:
    """Older load mode: current holds the newest loaded file only.

    Loading moves current to previous; a reload first deletes the previous
    rows of its scan date. A delivery's rows end in previous unless it is the
    last loaded one or a reload two or more loads later shares its scan date.
    A run on an existing ``store`` goes on from its snapshots and masters.
    """
    run_time = run_time or dt.datetime.now()
    ls = LoadStore(spark, store or new_store(spark, "snapshot"))
    ls.seed_ledger(t.read_table(spark, folder, t.LOAD_LEDGER))
    plan = plan_admissions(load_order(_files(spark, folder), "qid"), ls.ledger(), ls.max_load_id())
    attempt = new_attempt()
    plan = persist(plan, ls.path("runs", attempt, "plan"))
    loaded = number_rows(plan.where("loads").select("delivery_id", "load_order", "load_id", "scan_date", "decision"),
                         ["load_order"], "step")
    last_step = loaded.agg(F.max("step")).first()[0] or 0
    reload_by_date = (loaded.where((F.col("decision") == lg.RELOADING) & F.col("scan_date").isNotNull())
                      .groupBy("scan_date").agg(F.max("step").alias("_purge_step")))
    fate = (loaded.join(reload_by_date, "scan_date", "left")
            .withColumn("snapshot", F.when(F.col("step") == last_step, "current")
                        .when(F.col("_purge_step") >= F.col("step") + 2, None).otherwise("previous")))
    rows = dimension_join(_findings(spark, folder, QID),
                          fate.where(F.col("snapshot").isNotNull()).select(
                              "delivery_id", "snapshot", F.col("scan_date").alias("run_date")), "delivery_id")
    stored = ls.version("snapshots", rows.schema)
    if last_step:
        # The stored current rows move at the first load, so only later reloads delete them.
        purge = reload_by_date.withColumnRenamed("scan_date", "run_date")
        first_purge = F.when(F.col("snapshot") == "current", 2).otherwise(1)
        stored = (stored.join(purge, "run_date", "left").where(F.coalesce(F.col("_purge_step") < first_purge, F.lit(True)))
                  .withColumn("snapshot", F.lit("previous")).select(*rows.columns))
    ls.write_version("snapshots", rows.unionByName(stored), attempt)
    run_date = run_clock(run_time)
    base = ls.next_seq()
    for stage in ("admit", "raw", "archive", "complete"):
        ls.add_events(stage_events(plan, stage, run_date, base=base))
    loads = loaded.select("delivery_id", "load_order", "load_id", "scan_date",
                          F.lit(True).alias("is_last"))
    findings = _findings(spark, folder, QID)
    for name, key, key_col, attrs in (
            ("assets", "ip", blank_host_key("ip"), list(QID.host_attributes)),
            ("vulnerabilities", "qid", digits_bigint("qid"), list(QID.vuln_attributes))):
        m = ms.first_seen(findings, loads, key_col, attrs, key)
        m = m.select(key, *attrs, "load_id", F.lit("New").alias("status"))
        prior = ls.version(f"{name}_qid", m.schema)
        ls.write_version(f"{name}_qid", prior.unionByName(m.join(prior.select(key), key, "left_anti")), attempt)
    return ls.version("snapshots", rows.schema).select("snapshot", "delivery_id", "line_no", "run_date")



# --- reloads and restarts ----------------------------------------------------

def reload_loads(store: LoadStore, targets: DataFrame, findings: DataFrame, dialect: Dialect,
                 run_time: dt.datetime) -> DataFrame:
    """Reload many loads in one attempt.

    ``targets``: load_id, file_name, delivery_id, scan_date. Each load's raw
    and archive rows are replaced by its delivery's rows (an empty delivery
    empties the load), both masters take in keys they lack, and the ledger walks
    every load through a reload.
    Returns load_id and rows_loaded."""
    spark = store.spark
    started = time.monotonic()
    attempt = new_attempt()
    run_date = run_clock(run_time)
    base = store.next_seq()
    targets = persist(targets, store.path("runs", attempt, "targets"))

    def events(stage, taken=F.lit(0)):
        status, load_status = lg.RELOAD_STAGES[stage]
        return targets.select("load_id", F.lit(base + [1, 2, 3, 5][stage]).cast("bigint").alias("seq"),
                              "file_name", F.lit(status).alias("status"), F.lit(load_status).alias("load_status"),
                              run_date.alias("run_date"), "scan_date", taken.cast("bigint").alias("time_taken"))

    ids = targets.select("load_id")
    store.add_events(events(0))
    rows = (dimension_join(findings, targets.select("delivery_id", "load_id"), "delivery_id")
            .withColumn("run_date", run_date))
    store.write_loads(raw_table(dialect), rows, ids, attempt)
    store.add_events(events(1))
    raw_now = store.attempt_rows(raw_table(dialect), rows.drop("load_id").schema, attempt)
    store.copy_loads(raw_table(dialect), archive_table(dialect), rows.drop("load_id").schema, ids, attempt)
    store.add_events(events(2))
    ordered = number_rows(targets, ["load_id"], "load_order")
    refresh_masters(store, dimension_join(findings, targets.select("delivery_id"), "delivery_id", "left_semi"), ordered, dialect, attempt)
    counts = raw_now.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    loaded = (ids.join(counts, "load_id", "left")
              .select("load_id", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded")))
    loaded = persist(loaded, store.path("runs", attempt, "loaded"))
    elapsed = int(time.monotonic() - started)
    store.add_events(events(3, seconds_to_hhmmss_number(F.lit(elapsed))))
    return loaded


def reload_delivery(store: LoadStore, files: DataFrame, findings: DataFrame, delivery_id: int,
                    dialect: Dialect = QID, run_time: dt.datetime | None = None) -> DataFrame:
    """Reload one delivery whose file has exactly one ledger row, at C.

    Returns that file's final ledger row, or no row (and no change) when the
    ledger is in any other state. Masters are not purged."""
    ledger = store.ledger()
    target = files.where(F.col("delivery_id") == F.lit(delivery_id)).select("file_name", "scan_date").first()
    empty = ledger.limit(0)
    if target is None:
        return empty
    entries = ledger.where(F.col("file_name") == F.lit(target["file_name"])).select("load_id", "status").collect()
    if len(entries) != 1 or entries[0]["status"] != "C":
        return empty
    load_id = entries[0]["load_id"]
    targets = store.spark.createDataFrame(
        [(int(load_id), target["file_name"], int(delivery_id), target["scan_date"])],
        "load_id bigint, file_name string, delivery_id bigint, scan_date timestamp_ntz")
    reload_loads(store, targets, findings, dialect, run_time or dt.datetime.now())
    return store.ledger().where(F.col("load_id") == F.lit(load_id))


def resume(store: LoadStore, files: DataFrame, findings: DataFrame, dialect: Dialect = QID,
           run_time: dt.datetime | None = None) -> DataFrame:
    """Finish loads the ledger shows as begun but not completed.

    A load is interrupted when its file has exactly one ledger row, with
    status I, R, L or P. The latest delivery of that file is loaded again
    under the ledger's id after purging the load's rows. Rerunning finds
    nothing left to resume, so it changes nothing."""
    ledger = store.ledger()
    single = lg.entries_by_name(ledger).where(F.col("entries") == 1).select("file_name")
    interrupted = (ledger.join(single, "file_name").where(F.col("status").isin("I", "R", "L", "P"))
                   .select("load_id", "file_name", F.col("status").alias("old_status")))
    latest = (files.where(F.col("dialect") == dialect.name)
              .groupBy("file_name").agg(F.max_by(F.struct("delivery_id", "scan_date"),
                                                 F.struct("arrived_at", "delivery_id")).alias("d")))
    joined = interrupted.join(latest, "file_name", "left")
    targets = joined.where(F.col("d").isNotNull()).select(
        "load_id", "file_name", F.col("d.delivery_id").alias("delivery_id"), F.col("d.scan_date").alias("scan_date"))
    loaded = reload_loads(store, targets, findings, dialect, run_time or dt.datetime.now())
    resumed = F.col("rows_loaded").isNotNull()
    return (joined.join(loaded, "load_id", "left")
            .select("load_id", "file_name", "old_status", resumed.alias("resumed"), "rows_loaded",
                    F.when(resumed, F.lit("C")).otherwise(F.col("old_status")).alias("new_status")))


def resume_interrupted_loads(spark: SparkSession, folder: str, run_time: dt.datetime | None = None,
                             store: str | None = None) -> DataFrame:
    """Restart after a stop: finish interrupted QID loads from the ledger."""
    ls = LoadStore(spark, store or new_store(spark, "resume"))
    ls.seed_ledger(t.read_table(spark, folder, t.LOAD_LEDGER))
    return resume(ls, _files(spark, folder), _findings(spark, folder, QID), QID, run_time)
