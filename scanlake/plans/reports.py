"""Read-only reports over the landing tables, one job per report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.cells import digits_bigint, host_key, severity_level
from scanlake.functions import text
from scanlake.functions.dates import parse_qid_date, seconds_between
from scanlake.operators import exposure as ex
from scanlake.operators.loadstore import LoadStore, new_attempt
from scanlake.operators.ordering import delivery_places
from scanlake.operators import findings as fo
from scanlake.operators import inventory as inv
from scanlake.operators import lookups as lk
from scanlake.operators.joins import dimension_join
from scanlake.operators.ordering import load_order, scan_order
from scanlake.operators.storage import new_store, persist
from scanlake.plans.loads import masters
from scanlake.sources import tables as t
from scanlake.sources.dialects import QID


def _qid(spark, folder):
    return t.read_table(spark, folder, t.QID_FINDINGS)


def _files(spark, folder):
    return t.read_table(spark, folder, t.SCAN_FILES)


# --- lookups of one scan -------------------------------------------------

def distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Unique addresses per delivery as stored, ranked by first appearance."""
    return lk.distinct_in_order(_qid(spark, folder).select("delivery_id", "ip", "line_no"), "ip").select(
        "delivery_id", "ip", "first_line", "position")


def distinct_vulnerabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Unique vulnerability ids per delivery as stored, ranked by first appearance."""
    return lk.distinct_in_order(_qid(spark, folder).select("delivery_id", "qid", "line_no"), "qid").select(
        "delivery_id", "qid", "first_line", "position")


def host_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, address to the DNS name on the address's first row."""
    return lk.first_value(_qid(spark, folder), host_key("ip"), "dns", ["delivery_id"], F.col("line_no"),
                          "ip", "hostname")


def title_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, vulnerability id to the title on the id's first row."""
    return lk.first_value(_qid(spark, folder), digits_bigint("qid"), "title", ["delivery_id"],
                          F.col("line_no"), "qid", "title")


def hosts_without_name(spark: SparkSession, folder: str) -> DataFrame:
    """Host-store entries whose name is missing."""
    return lk.unnamed_hosts(t.read_table(spark, folder, t.HOST_DIRECTORY)).select("ip", "updated_at")


def host_point_lookup(spark: SparkSession, folder: str, ip: str = "172.16.0.10") -> DataFrame:
    """One host-store entry by exact address (pushed down to the Parquet scan)."""
    return (t.read_table(spark, folder, t.HOST_DIRECTORY).where(F.col("ip") == F.lit(ip))
            .select("ip", "hostname", "updated_at"))


def filter_by_key(spark: SparkSession, folder: str, ip: str = "172.16.0.10") -> DataFrame:
    """All findings of one host, searched over the whole table."""
    return fo.for_host(_qid(spark, folder), ip).select("delivery_id", "line_no", "qid", "title")


# --- row-level cleaning and typing ---------------------------------------

FILLED = ["ip", "dns", "os", "trackingmethod", "qid", "title", "severity", "datelastfixed"]


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Findings with null cells written as '' before storage."""
    return fo.fill_missing(_qid(spark, folder).select("delivery_id", "line_no", *FILLED), FILLED)


def stamp_lineage(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Every finding stamped with its load id and the run's clock reading."""
    run_time = run_time or dt.datetime.now()
    rows = _qid(spark, folder).select("delivery_id", "line_no")
    return fo.stamp_lineage(rows, F.col("delivery_id"), run_time)


def project_master_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The asset master's columns of every finding, status 'New'."""
    return fo.project_master_columns(_qid(spark, folder))


def filter_key_present(spark: SparkSession, folder: str) -> DataFrame:
    """Findings that carry a vulnerability id, with the id as bigint."""
    return fo.with_vuln_id(_qid(spark, folder)).select("delivery_id", "line_no", F.col("qid_id").alias("qid"))


def scan_qid_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed QID findings."""
    return fo.typed_qid(_qid(spark, folder))


def scan_r7_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed R7 findings."""
    return fo.typed_r7(t.read_table(spark, folder, t.R7_FINDINGS))


def stringify(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys and values as text for the key-value store."""
    return fo.as_text(_qid(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per delivery, plus the table total on a null delivery_id."""
    return fo.row_counts(_qid(spark, folder).select("delivery_id"))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery and date column: present and parsed cells and their range."""
    return fo.date_parse_report(_qid(spark, folder))


def dates_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Last-detected dates written back as text, per-delivery precision."""
    rows = _qid(spark, folder).select("delivery_id", "line_no", "lastdetected")
    return fo.dates_as_text(rows, "lastdetected", "lastdetected_text").select(
        "delivery_id", "line_no", "lastdetected_text")


def distinct_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per distinct (ip, dns, os, trackingmethod) as stored."""
    return fo.attribute_counts(_qid(spark, folder), ["ip", "dns", "os", "trackingmethod"])


def asset_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts reported under more than one DNS name."""
    return fo.name_variants(_qid(spark, folder))


def dedupe_findings_rows(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Report rows that landed twice and write the table without the copies."""
    qid = _qid(spark, folder)
    store = store or new_store(spark, "dedupe")
    # Ranges of rows keep the files of a delivery few, and copies meet in one range.
    fo.drop_copies(qid.repartitionByRange("delivery_id", "line_no")).write.mode("errorifexists").partitionBy("delivery_id").parquet(f"{store}/qid_findings")
    return fo.copies(qid)


def validate_findings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Check raw findings; write valid rows onward and failures to quarantine."""
    checked = fo.validate_qid(_qid(spark, folder), _files(spark, folder))
    store = store or new_store(spark, "validate")
    # One pass: the table is split by ``valid``; valid=true holds the rows
    # that go onward, valid=false is the quarantine with its reasons.
    checked = persist(checked, f"{store}/checked", "valid")
    return checked.select("delivery_id", "line_no", "reasons", "valid")


# --- exposure and risk ---------------------------------------------------

def severity_summary_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Findings, hosts and vulnerabilities per delivery and severity."""
    return ex.severity_summary(_qid(spark, folder))


def findings_per_cve(spark: SparkSession, folder: str) -> DataFrame:
    """Findings, hosts and vulnerability ids per CVE identifier."""
    return ex.per_cve(_qid(spark, folder))


def host_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per host, a severity-weighted score of open findings in its latest scan."""
    loads = load_order(_files(spark, folder))
    return ex.risk_scores(ex.latest_open_findings(_qid(spark, folder), loads))


def top_vulnerable_hosts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k hosts with the highest risk score."""
    return ex.top_hosts(host_risk_score(spark, folder), k)


def _merge_version(spark: SparkSession, store: str, name: str, previous: str | None, updates: DataFrame, merge) -> DataFrame:
    """Merge updates into the stored table and write it as a new version."""
    ls = LoadStore(spark, store)
    schema = merge(None, updates).schema
    stored = spark.read.schema(schema).parquet(previous) if previous else ls.version(name, schema)
    ls.write_version(name, merge(stored, updates), new_attempt())
    return ls.version(name, schema)


def current_exposure(spark: SparkSession, folder: str, store: str | None = None,
                     previous: str | None = None) -> DataFrame:
    """Latest state of every finding key, merged into the stored exposure table.

    The scans of ``folder`` are merged into the exposure table of ``store``,
    or into the one at the path ``previous``, and written as its next version."""
    scans = delivery_places(_files(spark, folder))
    updates = ex.exposure_candidates(
        _qid(spark, folder).select("delivery_id", "line_no", "ip", "qid", "port", "protocol",
                                   "vulnstatus", "severity"), scans)
    return ex.exposure_report(_merge_version(spark, store or new_store(spark, "exposure"), "exposure", previous, updates, ex.merge_exposure))


def remediation_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long fixed vulnerabilities stayed open, per severity."""
    return ex.remediation(_qid(spark, folder))


def reopened_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Findings fixed in one scan and open again in a later one."""
    return ex.reopened(_qid(spark, folder), load_order(_files(spark, folder)))


def stale_assets(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    """Hosts whose last scan lies more than ``days`` before the newest scan."""
    files = _files(spark, folder).select("delivery_id", "scan_date")
    hosts = (_qid(spark, folder).select(host_key("ip").alias("ip"), "delivery_id")
             .unionByName(t.read_table(spark, folder, t.R7_FINDINGS)
                          .select(host_key("assetipaddress").alias("ip"), "delivery_id"))
             .where(F.col("ip").isNotNull()).distinct())
    newest = files.agg(F.max("scan_date")).first()[0]
    last = (hosts.join(files.where(F.col("scan_date").isNotNull()), "delivery_id")
            .groupBy("ip").agg(F.max("scan_date").alias("last_scan")))
    if newest is None:
        return last.select("ip", "last_scan", F.lit(None).cast("int").alias("days_since")).limit(0)
    secs = F.timestamp_diff("SECOND", F.col("last_scan"), F.lit(newest).cast("timestamp_ntz"))
    return (last.where(secs > days * 86400)
            .select("ip", "last_scan", F.floor(secs / 86400).cast("int").alias("days_since")))


def cross_dialect_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts across both dialects: rows per dialect and first arrival."""
    q = _qid(spark, folder).select(host_key("ip").alias("ip"), "delivery_id", F.lit(1).alias("q"), F.lit(0).alias("r"))
    r = t.read_table(spark, folder, t.R7_FINDINGS).select(
        host_key("assetipaddress").alias("ip"), "delivery_id", F.lit(0).alias("q"), F.lit(1).alias("r"))
    per = (q.unionByName(r).where(F.col("ip").isNotNull())
           .groupBy("ip", "delivery_id").agg(F.sum("q").alias("q"), F.sum("r").alias("r")))
    arrivals = _files(spark, folder).select("delivery_id", "arrived_at")
    return (per.join(arrivals, "delivery_id", "left").groupBy("ip")
            .agg(F.sum("q").cast("bigint").alias("qid_rows"), F.sum("r").cast("bigint").alias("r7_rows"),
                 F.min("arrived_at").alias("first_arrival")))


def asset_history_scd(spark: SparkSession, folder: str, store: str | None = None,
                      previous: str | None = None) -> DataFrame:
    """Versions of each host's name, OS and tracking method across loads.

    Loads that arrived after those in the history table of ``store``, or in
    the one at the path ``previous``, are merged into it."""
    loads = delivery_places(_files(spark, folder).where(F.col("dialect") == "qid"))
    observations = ex.observed_versions(_qid(spark, folder), loads)
    store = store or new_store(spark, "history")
    return _merge_version(spark, store, "asset_history", previous, observations, ex.merge_history).drop("load_order")


# --- inventory -----------------------------------------------------------

def _inventory(spark, folder):
    return t.read_table(spark, folder, t.INVENTORY)


def sort_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows numbered in (env, hostname, sid) order, blanks first."""
    return inv.numbered(_inventory(spark, folder)).select("position", *inv.LEVELS)


def group_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted inventory with flags on rows starting an env or a host."""
    return inv.group_breaks(_inventory(spark, folder))


def inventory_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory nested as env, hosts, databases."""
    return inv.tree(_inventory(spark, folder))


def pad_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each sid right-aligned to width 30 for the listing."""
    return _inventory(spark, folder).select("env", "hostname", "sid", text.pad_label("sid").alias("label"))


def inventory_rollup(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The inventory as an indented text tree, written as text in line order."""
    lines = inv.tree_lines(_inventory(spark, folder))
    store = store or new_store(spark, "inventory")
    stored = persist(lines, f"{store}/tree_lines")
    # One text file has one writer, which also sorts its lines.
    stored.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(
        f"{store}/inventory_tree")
    return stored


def inventory_scan_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory hosts and whether scans name them."""
    return inv.coverage(_inventory(spark, folder), _qid(spark, folder).select("dns"))


def exposure_by_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Open exposure per inventory environment."""
    return inv.exposure_by_env(_inventory(spark, folder), _qid(spark, folder).select(
        "delivery_id", "line_no", "dns", "ip", "vulnstatus", "severity"))



# --- added reports ---------------------------------------------------------

def vulnerability_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Per vulnerability id, its open exposure in the latest known state of
    every finding: hosts affected, open finding keys, highest severity."""
    scans = scan_order(_files(spark, folder))
    state = ex.exposure_report(ex.merge_exposure(None, ex.exposure_candidates(
        _qid(spark, folder).select("delivery_id", "line_no", "ip", "qid", "port", "protocol",
                                   "vulnstatus", "severity"), scans)))
    return (state.where("open").groupBy("qid")
            .agg(F.countDistinct("ip").alias("open_hosts"), F.count(F.lit(1)).alias("open_findings"),
                 F.max("severity").alias("max_severity")))


def master_growth_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per QID delivery in load order: hosts and vulnerabilities it added to
    the masters, and the master rows those keys produced."""
    assets, vulns = masters(spark, folder, QID)
    a = assets.groupBy("load_id").agg(F.countDistinct("ip").alias("new_hosts"),
                                      F.count(F.lit(1)).alias("new_asset_rows"))
    v = vulns.groupBy("load_id").agg(F.countDistinct("qid").alias("new_vulnerabilities"),
                                     F.count(F.lit(1)).alias("new_vulnerability_rows"))
    loads = load_order(_files(spark, folder), "qid").select(F.col("delivery_id").alias("load_id"), "load_order")
    counts = ["new_hosts", "new_asset_rows", "new_vulnerabilities", "new_vulnerability_rows"]
    return (loads.join(a, "load_id", "left").join(v, "load_id", "left").fillna(0, counts)
            .select(F.col("load_id").alias("delivery_id"), "load_order", *counts))


def host_directory_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Host-store entries whose name disagrees with the latest scan.

    The scanned name of an address is the DNS on its first line in its
    latest delivery (arrival order). Kinds: 'missing_in_store' (the store
    has no name, the scan has one), 'missing_in_scan' (the reverse) and
    'changed' (names differ ignoring case)."""
    order = load_order(_files(spark, folder)).select("delivery_id", "load_order")
    rows = (_qid(spark, folder).select(host_key("ip").alias("ip"), "delivery_id", "line_no", "dns")
            .where(F.col("ip").isNotNull()).transform(lambda d: dimension_join(d, order, "delivery_id")))
    per = rows.groupBy("ip", "delivery_id", "load_order").agg(F.min_by("dns", "line_no").alias("dns"))
    latest = per.groupBy("ip").agg(F.max_by(F.struct("delivery_id", "dns"), "load_order").alias("l"))
    store = t.read_table(spark, folder, t.HOST_DIRECTORY).select("ip", "hostname")
    stored = F.when(~lk_missing_name(F.col("hostname")), F.col("hostname"))
    scanned = F.when(F.trim(F.col("l.dns")) != "", F.col("l.dns"))
    joined = store.join(latest, "ip").select("ip", stored.alias("stored_name"), scanned.alias("scanned_name"),
                                              F.col("l.delivery_id").alias("latest_delivery_id"))
    kind = (F.when(F.col("stored_name").isNull() & F.col("scanned_name").isNotNull(), "missing_in_store")
            .when(F.col("stored_name").isNotNull() & F.col("scanned_name").isNull(), "missing_in_scan")
            .when(F.lower("stored_name") != F.lower("scanned_name"), "changed"))
    return joined.withColumn("kind", kind).where(F.col("kind").isNotNull())


def lk_missing_name(c):
    """A store name is missing when null, blank or the text 'nan' (any case)."""
    return c.isNull() | (F.trim(c) == "") | (F.lower(c) == "nan")


def fix_rate_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per QID delivery in load order: findings (copies counted once), fixed
    and open rows, and the fixed share."""
    loads = load_order(_files(spark, folder), "qid").select("delivery_id", "load_order")
    rows = fo.drop_copies(_qid(spark, folder).select("delivery_id", "line_no", "vulnstatus"))
    per = rows.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("findings"),
                                          F.count_if(F.col("vulnstatus") == "Fixed").alias("fixed"))
    return (loads.join(per, "delivery_id", "left").fillna(0, ["findings", "fixed"])
            .select("delivery_id", "load_order", "findings", "fixed", (F.col("findings") - F.col("fixed")).alias("open"),
                    F.when(F.col("findings") > 0, F.col("fixed") / F.col("findings")).alias("fixed_share")))


# Upper bounds (days) of the age bands of open findings; the last band is open-ended.
AGE_BANDS = (30, 90, 180)


def open_findings_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Open finding keys in the latest state of every finding, per severity
    and age band: days from first detection to the scan date of the scan
    that reported the state (bands 0-30, 31-90, 91-180, over 180, and
    'unknown' when either date is missing)."""
    files = _files(spark, folder)
    scans = scan_order(files)
    keyed = ex.finding_key(_qid(spark, folder).select("delivery_id", "line_no", "ip", "qid", "port", "protocol",
                                                      "vulnstatus", "severity", "firstdetected"))
    per = keyed.groupBy(*ex.FINDING_KEY, "delivery_id").agg(
        F.max_by(F.struct("vulnstatus", "severity", "firstdetected"), "line_no").alias("_v"),
        F.max("line_no").alias("line_no"))
    ordered = dimension_join(per, scans.select("delivery_id", "scan_order", "scan_date"), "delivery_id")
    latest = ordered.groupBy(*ex.FINDING_KEY).agg(
        F.max_by(F.struct("_v", "scan_date"), F.struct("scan_order", "line_no")).alias("s"))
    age = F.floor(seconds_between(F.col("s.scan_date"), parse_qid_date(F.col("s._v.firstdetected"))) / 86400)
    band = F.when(age.isNull(), "unknown")
    low = 0
    for high in AGE_BANDS:
        band = band.when(age <= high, f"{low}-{high}")
        low = high + 1
    band = band.otherwise(f"over {AGE_BANDS[-1]}")
    return (latest.where(F.col("s._v.vulnstatus") != "Fixed")
            .select(severity_level(F.col("s._v.severity")).alias("severity"), band.alias("age_band"))
            .groupBy("severity", "age_band").agg(F.count(F.lit(1)).alias("open_findings")))
