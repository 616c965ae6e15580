"""Clusters, approximate aggregates and the classifier against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scanlake.operators import classifier
from scanlake.plans import analytics


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_clusters_match_union_find(spark, sf001):
    q = spark.read.parquet(f"{sf001}/qid_findings.parquet").select(F.trim("ip").alias("ip"), F.lower("dns").alias("n"))
    r = spark.read.parquet(f"{sf001}/r7_findings.parquet").select(F.trim("assetipaddress").alias("ip"),
                                                                   F.lower("assetname").alias("n"))
    rows = [x for x in q.unionByName(r).distinct().collect() if x.ip]
    ips = {x.ip for x in rows}
    names = {("n", x.n) for x in rows if x.n}
    # Addresses sort before names so each root is the smallest address.
    nodes = {("a", i) for i in ips} | names
    comp = union_find([(("a", x.ip), ("n", x.n)) for x in rows if x.n], nodes)
    got = {x.ip: x for x in analytics.host_identity_clusters(spark, sf001).collect()}
    assert set(got) == ips
    for ip in ips:
        root = comp[("a", ip)]
        members = [n for n, c in comp.items() if c == root]
        assert got[ip].cluster_id == root[1]
        assert got[ip].cluster_ips == sum(1 for m in members if m[0] == "a")
        assert got[ip].cluster_names == sum(1 for m in members if m[0] == "n")


def test_distinct_hosts_per_month_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    files = spark.read.parquet(f"{folder}/scan_files.parquet").where(F.col("scan_date").isNotNull())
    exact = (spark.read.parquet(f"{folder}/qid_findings.parquet").select("delivery_id", F.trim("ip").alias("ip"))
             .where(F.col("ip") != "").join(files, "delivery_id")
             .groupBy(F.date_format("scan_date", "yyyy-MM").alias("month")).agg(F.countDistinct("ip").alias("n")))
    want = {r.month: r.n for r in exact.collect()}
    got = {r.month: r.hosts_estimate for r in analytics.approx_distinct_hosts_per_month(spark, folder).collect()}
    assert set(got) == set(want)
    for m, n in want.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_top_qids_holds_every_heavy_hitter(spark, sf001):
    ids = [r.q for r in spark.read.parquet(f"{sf001}/qid_findings.parquet").select(F.trim("qid").alias("q")).collect()
           if r.q and r.q.isdigit()]
    counts = {}
    for q in ids:
        counts[int(q)] = counts.get(int(q), 0) + 1
    got = {r.qid: r.count_estimate for r in analytics.approx_top_qids(spark, sf001).collect()}
    for q, c in counts.items():
        if c >= 0.01 * len(ids):
            assert q in got and abs(got[q] - c) <= 0.01 * c
    assert all(counts[q] >= 0.009 * len(ids) for q in got)


def test_age_quantiles_within_rank_error(spark, sf001):
    from scanlake.functions.cells import severity_level
    from scanlake.functions.dates import parse_qid_date, seconds_between
    files = spark.read.parquet(f"{sf001}/scan_files.parquet").where(F.col("scan_date").isNotNull())
    ages = (spark.read.parquet(f"{sf001}/qid_findings.parquet")
            .select("delivery_id", parse_qid_date("firstdetected").alias("f"), severity_level("severity").alias("s"))
            .where(F.col("f").isNotNull()).join(files, "delivery_id")
            .select("s", (seconds_between(F.col("scan_date"), F.col("f")) / 86400).alias("age")).collect())
    groups = {}
    for r in ages:
        groups.setdefault(r.s, []).append(r.age)
    for r in analytics.approx_finding_age_quantiles(spark, sf001).collect():
        vals = sorted(groups[r.severity])
        n = len(vals)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v - 1e-9)
            hi = sum(1 for x in vals if x <= v + 1e-9)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.1"])
def test_blanked_categories_come_back(spark, data_dir, data):
    articles = spark.read.parquet(f"{data_dir}/{data}/vuln_articles.parquet").where("trim(category) != ''").withColumnRenamed("category", "was")
    blanked = articles.withColumn("category", F.when(F.pmod(F.xxhash64("article_id"), F.lit(10)) != 0, F.col("was")))
    got = classifier.predict_missing(blanked).withColumnRenamed("category", "found").join(articles.select("article_id", "was"), "article_id").collect()
    assert len(got) == blanked.where("category is null").count() >= 50
    assert sum(r.found == r.was for r in got) >= 0.8 * len(got)


def test_categories_of_odd_articles(spark):
    # Made-up articles: the same words in other spelling, no text, blank labels.
    rows = [(i, f"{w} server flaw", "an attacker", "upgrade", c) for i, (w, c) in enumerate([("mail", "Mail"), ("sql", "Data")] * 20 + [("mail", "Mail")])]
    rows += [(100, "MAIL  Server", None, "flaw", None), (101, "mail server", "flaw", None, " "), (102, None, None, None, None), (103, "sql", "", "", "")]
    articles = spark.createDataFrame(rows, "article_id long, title string, threat string, solution string, category string")
    assert {r.article_id: r.category for r in classifier.predict_missing(articles).collect()} == {100: "Mail", 101: "Mail", 102: "Mail", 103: "Data"}
    unlabelled = classifier.predict_missing(articles.where("article_id >= 100")).collect()
    assert len(unlabelled) == 4 and all(r.category is None for r in unlabelled)
