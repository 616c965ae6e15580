"""Reports on what is exposed, what changed and what is no longer watched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.functions.cells import host_key, severity_level, short_host_name
from scanlake.functions.dates import parse_qid_date, seconds_between
from scanlake.operators import exposure as ex
from scanlake.operators.joins import dimension_join
from scanlake.operators.ordering import delivery_places
from scanlake.operators.storage import new_store, persist
from scanlake.sources import tables as t

# Days a finding may stay open, by severity.
DEADLINES = {5: 15, 4: 30, 3: 90, 2: 180, 1: 365}
NOT_FIXED = "vulnstatus != 'Fixed'"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return t.read_table(spark, folder, name)


def exposure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Open findings by severity at each month's end, with those opened and
    closed since the month before. Findings that later scans do not report
    keep their state."""
    scans = _table(spark, folder, t.SCAN_FILES).where((F.col("dialect") == "qid") & F.col("scan_date").isNotNull())
    places = delivery_places(scans).join(scans.select("delivery_id", F.trunc("scan_date", "month").alias("month")), "delivery_id")
    per = dimension_join(ex.delivery_states(_table(spark, folder, t.QID_FINDINGS), ["vulnstatus", "severity"]),
                         places.select("delivery_id", "scan_order", "month"), "delivery_id")
    states = per.groupBy(*ex.FINDING_KEY, "month").agg(F.max_by("state", F.struct("scan_order", "line_no")).alias("state"))
    open_as = F.when(F.col("state.vulnstatus") != "Fixed", F.coalesce(severity_level(F.col("state.severity")), F.lit(0)))
    changes = ex.monthly_changes(states.select(*ex.FINDING_KEY, "month", open_as.alias("open_as")))
    # A row for each month and severity, so that months without changes count too.
    grid = places.select("month").distinct().select("month", F.explode(F.array(*map(F.lit, range(6)))).alias("severity"))
    so_far = Window.partitionBy("severity").orderBy("month")
    return (grid.join(changes, ["month", "severity"], "left").fillna(0, ["opened", "closed"])
            .withColumn("open_findings", F.sum(F.col("opened") - F.col("closed")).over(so_far))
            .where("open_findings > 0 or opened > 0 or closed > 0")
            .select("month", F.nullif("severity", F.lit(0)).alias("severity"), "open_findings", "opened", "closed"))


def site_scan_changes(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Findings that appeared, stayed open, were fixed or vanished between
    consecutive scans of a site folder. Each changed finding is written to
    ``<store>/changes`` with its change and both deliveries."""
    findings = _table(spark, folder, t.QID_FINDINGS)
    latest = (_table(spark, folder, t.SCAN_FILES).where(F.col("dialect") == "qid").groupBy("file_name")
              .agg(F.max_by(F.struct("delivery_id", "folder", "scan_date", "arrived_at"), F.struct("arrived_at", "delivery_id")).alias("d")).select("d.*"))
    scans = latest.join(findings.select("delivery_id").distinct(), "delivery_id", "left_semi")
    in_folder = Window.partitionBy("folder").orderBy(F.col("scan_date").asc_nulls_first(), "arrived_at", "delivery_id")
    chain = scans.select("delivery_id", F.lag("delivery_id").over(in_folder).alias("previous_delivery_id"), F.lead("delivery_id").over(in_folder).alias("next"))
    states = dimension_join(ex.delivery_states(findings, ["vulnstatus"]), chain, "delivery_id").withColumn("open", F.col("state.vulnstatus") != "Fixed")
    # Each state is what its own scan reports and what the next one starts from.
    roles = F.array(F.struct("delivery_id", F.col("open").alias("now"), F.lit(None).cast("boolean").alias("before")),
                    F.struct(F.col("next").alias("delivery_id"), F.lit(None).cast("boolean").alias("now"), F.col("open").alias("before")))
    merged = (states.select(*ex.FINDING_KEY, F.inline(roles)).where("delivery_id is not null")
              .groupBy("delivery_id", *ex.FINDING_KEY).agg(F.max("now").alias("now"), F.max("before").alias("before")))
    was_open = F.coalesce("before", F.lit(False))
    change = (F.when(F.col("now") & was_open, "still_open").when(F.col("now"), "appeared")
              .when(was_open & ~F.col("now"), "fixed").when(was_open, "vanished"))
    changes = dimension_join(merged.select("delivery_id", *ex.FINDING_KEY, change.alias("change")).where("change is not null"),
                             chain.select("delivery_id", "previous_delivery_id"), "delivery_id")
    written = persist(changes, f"{store or new_store(spark, 'scan-changes')}/changes", "change")
    kinds = ("appeared", "still_open", "fixed", "vanished")
    counts = written.groupBy("delivery_id").agg(*(F.count_if(F.col("change") == k).alias(k) for k in kinds))
    return chain.drop("next").join(counts, "delivery_id", "left").fillna(0, list(kinds))


def merged_scanner_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """CVEs each address is exposed to now, and which scanner says so."""
    files = _table(spark, folder, t.SCAN_FILES)
    places = delivery_places(files)
    named = lambda cell: F.filter(ex.cve_ids(cell), lambda c: c.startswith("CVE-"))
    qid = (ex.latest_states(_table(spark, folder, t.QID_FINDINGS), places, ["vulnstatus", "cveid"])
           .where(NOT_FIXED).select("ip", F.explode(named(F.col("cveid"))).alias("cve")))
    # Of the other scanner only an address's last delivery counts, also if it names no CVE.
    r7 = (_table(spark, folder, t.R7_FINDINGS)
          .select(host_key("assetipaddress").alias("ip"), "delivery_id", F.explode_outer(named(F.col("vulnerabilityreference"))).alias("cve"))
          .where("ip is not null").groupBy("ip", "delivery_id").agg(F.collect_set("cve").alias("cves")))
    r7 = dimension_join(r7, places.join(files.where(F.col("dialect") == "r7").select("delivery_id"), "delivery_id").select("delivery_id", "scan_order"), "delivery_id")
    r7 = r7.groupBy("ip").agg(F.max_by("cves", "scan_order").alias("cves")).select("ip", F.explode("cves").alias("cve"))
    sides = qid.select("*", F.lit(True).alias("q")).unionAll(r7.select("*", F.lit(False).alias("q")))
    return sides.groupBy("ip", "cve").agg(F.bool_or("q").alias("in_qid"), F.bool_or(~F.col("q")).alias("in_r7"))


def scan_coverage_gaps(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Inventory hosts and directory addresses that no delivery of the last
    ``days`` days reported, with the site folder that last did."""
    files = _table(spark, folder, t.SCAN_FILES).select("delivery_id", "folder", "arrived_at")
    item = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("item"))
    reported = [_table(spark, folder, name).select("delivery_id", F.inline(F.array(item("address", host_key(ip)), item("host", short_host_name(dns)))))
                for name, ip, dns in ((t.QID_FINDINGS, "ip", "dns"), (t.R7_FINDINGS, "assetipaddress", "assetname"))]
    seen = dimension_join(reported[0].unionAll(reported[1]).where("item is not null").distinct(), files, "delivery_id")
    last = seen.groupBy("kind", "item").agg(F.max_by(F.struct("folder", "arrived_at"), F.struct("arrived_at", "delivery_id")).alias("last"))
    wanted = (_table(spark, folder, t.INVENTORY).select(F.lit("host").alias("kind"), F.lower(F.trim("hostname")).alias("item"))
              .unionAll(_table(spark, folder, t.HOST_DIRECTORY).select(F.lit("address").alias("kind"), F.trim("ip").alias("item")))
              .where("item != ''").distinct())
    newest = files.agg(F.max("arrived_at")).first()[0]
    age = seconds_between(F.lit(newest).cast("timestamp_ntz"), F.col("last.arrived_at"))
    return (wanted.join(last, ["kind", "item"], "left").where(F.col("last").isNull() | (age >= days * 86400))
            .select("kind", "item", F.col("last.folder").alias("folder"), F.col("last.arrived_at").alias("last_arrived")))


def sla_breaches(spark: SparkSession, folder: str, deadlines: dict[int, int] | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Open findings older than the deadline of their severity, by environment,
    address and severity. ``deadlines`` maps severities to days; ages count up
    to ``as_of``, by default the latest scan."""
    files = _table(spark, folder, t.SCAN_FILES)
    as_of = as_of or files.where(F.col("dialect") == "qid").agg(F.max("scan_date")).first()[0]
    states = ex.latest_states(_table(spark, folder, t.QID_FINDINGS), delivery_places(files), ["vulnstatus", "severity", "firstdetected", "dns"])
    allowed = spark.createDataFrame(list((deadlines or DEADLINES).items()), "severity int, days int")
    age = F.floor(seconds_between(F.lit(as_of).cast("timestamp_ntz"), parse_qid_date("firstdetected")) / 86400)
    late = (states.where(NOT_FIXED).select("ip", short_host_name("dns").alias("host"), severity_level("severity").alias("severity"), age.alias("age"))
            .join(F.broadcast(allowed), "severity").where("age > days")
            .groupBy("ip", "host", "severity").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("age") - F.col("days")).alias("overdue")))
    listed = (_table(spark, folder, t.INVENTORY).select(F.lower(F.trim("hostname")).alias("host"), F.lower(F.trim("env")).alias("env"))
              .where("host != ''").distinct())
    return (late.join(listed, "host", "left").groupBy("env", "ip", "severity")
            .agg(F.sum("n").alias("breaches"), F.max("overdue").cast("int").alias("max_overdue_days")))
