"""Analytic jobs: identity clusters, approximate aggregates, the category
classifier, host-store maintenance and free SQL over the load tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.cells import digits_bigint, host_key, severity_level, trimmed_present
from scanlake.functions.dates import parse_qid_date, seconds_between
from scanlake.functions.text import nan_text
from scanlake.operators import approx, classifier, graph
from scanlake.operators import lookups as lk
from scanlake.operators.joins import dimension_join
from scanlake.operators.ordering import load_order
from scanlake.operators.loadstore import LoadStore, new_attempt
from scanlake.operators.storage import new_store, persist, reliable_checkpoint
from scanlake.sources import tables as t


def _qid(spark, folder):
    return t.read_table(spark, folder, t.QID_FINDINGS)


def _files(spark, folder):
    return t.read_table(spark, folder, t.SCAN_FILES)


def host_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses sharing host names, transitively, grouped into one identity."""
    q = _qid(spark, folder).select(host_key("ip").alias("ip"), F.lower("dns").alias("name"))
    r = t.read_table(spark, folder, t.R7_FINDINGS).select(host_key("assetipaddress").alias("ip"),
                                                           F.lower("assetname").alias("name"))
    # The distinct pairs are read by every propagation round, so they are
    # materialised once instead of rescanning the findings each round.
    pairs = reliable_checkpoint(q.unionByName(r).where(F.col("ip").isNotNull()).distinct())
    addresses = pairs.select("ip").distinct()
    edges = pairs.where(F.col("name").isNotNull() & (F.col("name") != ""))
    return graph.clusters(addresses, edges)


def approx_distinct_hosts_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts per calendar month of the scan date."""
    months = _files(spark, folder).where(F.col("scan_date").isNotNull()).select(
        "delivery_id", F.date_format("scan_date", "yyyy-MM").alias("month"))
    rows = (_qid(spark, folder).select("delivery_id", host_key("ip").alias("ip"))
            .where(F.col("ip").isNotNull()).transform(lambda d: dimension_join(d, months, "delivery_id")))
    return approx.distinct_per_group(rows, "month", "ip", "hosts_estimate")


def approx_top_qids(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Vulnerability ids holding at least ``share`` of all findings with an id."""
    ids = _qid(spark, folder).select(digits_bigint("qid").alias("qid")).where(F.col("qid").isNotNull())
    return approx.heavy_hitters(ids, "qid", share)


def approx_finding_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 age in days of findings at scan time."""
    files = _files(spark, folder).where(F.col("scan_date").isNotNull()).select("delivery_id", "scan_date")
    rows = (_qid(spark, folder).select("delivery_id", parse_qid_date("firstdetected").alias("first"),
                                       severity_level("severity").alias("severity"))
            .where(F.col("first").isNotNull()).transform(lambda d: dimension_join(d, files, "delivery_id")))
    aged = rows.withColumn("age", seconds_between(F.col("scan_date"), F.col("first")) / 86400)
    return approx.quantiles(aged, "severity", "age")


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A category for every vulnerability article that has none, learned from the others."""
    return classifier.predict_missing(t.read_table(spark, folder, t.VULN_ARTICLES))


# Default question for sql_source: findings delivered under each ledger entry.
LEDGER_FINDINGS_SQL = """
SELECT l.load_id, l.file_name, l.status, l.load_status,
       count(f.line_no) AS findings_rows,
       count(DISTINCT f.delivery_id) AS deliveries
FROM load_ledger l
LEFT JOIN scan_files s ON s.file_name = l.file_name
LEFT JOIN qid_findings f ON f.delivery_id = s.delivery_id
GROUP BY l.load_id, l.file_name, l.status, l.load_status
"""


def sql_source(spark: SparkSession, folder: str, query: str = LEDGER_FINDINGS_SQL,
               args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL (named parameters in ``args``) over the load
    tables, registered as views under their table names."""
    t.register_views(spark, folder)
    return spark.sql(query, args=args or {})


def _first_in_load_order(spark, folder) -> int | None:
    first = load_order(_files(spark, folder), "qid").where(F.col("load_order") == 1).first()
    return None if first is None else first["delivery_id"]


def upsert_lookup(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Upsert the host lookup of all findings into the host store by address.

    The name of an address is the DNS on its first row in load order;
    a missing name is stored as 'nan'. Writes the store as a new version; a
    run on an existing ``store`` goes on from its last one."""
    order = load_order(_files(spark, folder), "qid").select("delivery_id", "load_order")
    rows = (_qid(spark, folder).select("delivery_id", "line_no", trimmed_present("ip").alias("ip"), "dns")
            .transform(lambda d: dimension_join(d, order, "delivery_id", "left"))
            .withColumn("load_order", F.coalesce("load_order", F.lit(1 << 62))))
    items = lk.first_value(rows, F.col("ip"), "dns", [], F.struct("load_order", "line_no"), "ip", "dns")
    items = items.select("ip", nan_text("dns").alias("hostname"))
    directory = t.read_table(spark, folder, t.HOST_DIRECTORY).select("ip", "hostname")
    ls = LoadStore(spark, store or new_store(spark, "host-store"))
    schema = lk.upsert(directory, items, "ip", "hostname").schema
    stored = ls.version("host_directory", schema).select("ip", "hostname")
    ls.write_version("host_directory", lk.upsert(directory if stored.isEmpty() else stored, items, "ip", "hostname"), new_attempt())
    return ls.version("host_directory", schema)


def lookup_extraction(spark: SparkSession, folder: str, delivery_id: int | None = None,
                      store: str | None = None) -> DataFrame:
    """Host and title lookups of one scan (default: the first QID delivery in
    arrival order); the host lookup is upserted into the host store."""
    if delivery_id is None:
        delivery_id = _first_in_load_order(spark, folder)
    scan = _qid(spark, folder).where(F.col("delivery_id") == F.lit(delivery_id))
    hosts = lk.first_value(scan, trimmed_present("ip"), "dns", [], F.col("line_no"), "ip", "dns").select(
        "ip", nan_text("dns").alias("hostname"))
    titles = lk.first_value(scan, digits_bigint("qid"), "title", [], F.col("line_no"), "qid", "title")
    store = store or new_store(spark, "lookups")
    directory = t.read_table(spark, folder, t.HOST_DIRECTORY)
    new_dir = persist(lk.upsert(directory, hosts, "ip", "hostname").drop("updated"), f"{store}/host_directory")
    title_table = persist(titles, f"{store}/title_lookup")
    return (new_dir.select(F.lit("host").alias("kind"), F.col("ip").alias("item_key"), F.col("hostname").alias("item_value"))
            .unionByName(title_table.select(F.lit("title").alias("kind"), F.col("qid").cast("string").alias("item_key"),
                                            F.col("title").alias("item_value"))))
