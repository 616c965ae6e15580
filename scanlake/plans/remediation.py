"""Reports for the people who fix findings: what to do, where, and how long it takes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.functions.cells import digits_bigint, host_key, severity_level, trimmed_present
from scanlake.functions.dates import parse_qid_date, seconds_between
from scanlake.operators import exposure as ex
from scanlake.operators.findings import drop_copies
from scanlake.operators.joins import dimension_join
from scanlake.operators.ordering import delivery_places, number_rows
from scanlake.operators.storage import new_store, persist
from scanlake.sources import tables as t

# An upgrade that a solution text asks for: the product, which holds no other
# "upgrade ", and the version. Read from lower-cased text.
UPGRADE = r"(?s)upgrade ((?:(?!upgrade ).)*?(?!upgrade )[^ ](?:(?!upgrade ).)*?) to version ([0-9]+(?:\.[0-9]+)*) or later"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return t.read_table(spark, folder, name)


def remediation_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of findings still open after each number of days, by severity.

    Findings that are still open count as at risk for as long as they were
    seen, so the share is not biased towards what was fixed fast
    (Kaplan-Meier estimate)."""
    states = ex.latest_states(_table(spark, folder, t.QID_FINDINGS), delivery_places(_table(spark, folder, t.SCAN_FILES)),
                              ["vulnstatus", "severity", "firstdetected", "lastdetected", "datelastfixed"])
    is_fixed = F.col("vulnstatus") == "Fixed"
    lasted = seconds_between(parse_qid_date(F.when(is_fixed, F.col("datelastfixed")).otherwise(F.col("lastdetected"))), parse_qid_date("firstdetected"))
    # From here on there is one row for each severity and number of days.
    ended = (states.select(severity_level("severity").alias("severity"), is_fixed.alias("is_fixed"), lasted.alias("lasted")).where("lasted >= 0")
             .groupBy("severity", F.floor(F.col("lasted") / 86400).cast("int").alias("days"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_fixed").alias("fixed")))
    by_days = Window.partitionBy("severity").orderBy("days")
    at_risk = ended.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))).where("fixed > 0")
    # A product as a sum of logarithms; it is zero from the day on which the last one was fixed.
    stayed = F.sum(F.when(F.col("fixed") < F.col("at_risk"), F.log1p(-F.col("fixed") / F.col("at_risk")))).over(by_days)
    share = F.when(F.col("fixed") == F.col("at_risk"), F.lit(0.0)).otherwise(F.exp(stayed))
    return at_risk.select("severity", "days", "at_risk", "fixed", share.alias("share_open"))


def team_worklists(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Open findings of each team, most severe and oldest first.

    Each worklist is also written as CSV files with a header, in order, to a
    folder of its own, ``<store>/worklists/worklist=<team>``. Findings without a
    team form one more worklist."""
    findings = _table(spark, folder, t.QID_FINDINGS)
    states = ex.latest_states(findings, delivery_places(_table(spark, folder, t.SCAN_FILES)),
                              ["vulnstatus", "team", "severity", "firstdetected", "delivery_id", "line_no"])
    team = F.trim("team")
    ranked = states.where(ex.OPEN).select(
        F.when(team != "", team).alias("team"), *ex.FINDING_KEY, severity_level("severity").alias("severity"),
        parse_qid_date("firstdetected").alias("firstdetected"), "delivery_id", "line_no")
    order = ["team", F.col("severity").desc_nulls_last(), F.col("firstdetected").asc_nulls_last(), *ex.FINDING_KEY]
    # Numbered over all teams, then from each team's first: one team may have a third of all findings.
    numbered = number_rows(ranked, order).withColumn("worklist", F.coalesce("team", F.lit("")))
    starts = numbered.groupBy("worklist").agg(F.min("row_no").alias("start"))
    placed = dimension_join(numbered, starts, "worklist").withColumn("position", F.col("row_no") - F.col("start") + 1)
    columns = ["team", "position", *ex.FINDING_KEY, "severity", "firstdetected", "title", "solution"]
    # The long texts join last, for open findings only.
    texts = findings.select("delivery_id", "line_no", "title", "solution")
    store = store or new_store(spark, "worklists")
    lists = persist(drop_copies(placed.join(texts, ["delivery_id", "line_no"])).select(*columns, "worklist"), f"{store}/findings")
    (lists.repartitionByRange("worklist", "position").sortWithinPartitions("worklist", "position")
     .write.mode("errorifexists").partitionBy("worklist")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{store}/worklists"))
    return lists.select(*columns)


def asked_upgrade(solution: str) -> Column:
    """``product`` and ``version`` of the first upgrade a text asks for; both null without one."""
    text = F.lower(solution)
    part = lambda i: F.nullif(F.regexp_extract(text, UPGRADE, i), F.lit(""))
    return F.struct(F.trim(part(1)).alias("product"), part(2).alias("version"))


def upgrade_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For each address and product the version that closes all open findings
    about it, and how many findings of either scanner that are."""
    files = _table(spark, folder, t.SCAN_FILES)
    places = delivery_places(files)
    # The upgrade is read where the text is read, so that no long text is shuffled.
    findings = _table(spark, folder, t.QID_FINDINGS).withColumn("upgrade", asked_upgrade("solution"))
    qid = (ex.latest_states(findings, places, ["vulnstatus", "upgrade"]).where(ex.OPEN)
           .groupBy("ip", "upgrade").agg(F.count(F.lit(1)).alias("qid_findings")).withColumn("r7_findings", F.lit(0).cast("long")))
    r7 = drop_copies(_table(spark, folder, t.R7_FINDINGS).select(
        "delivery_id", "line_no", host_key("assetipaddress").alias("ip"), asked_upgrade("vulnerabilitysolution").alias("upgrade")).where("ip is not null"))
    r7 = dimension_join(r7.groupBy("ip", "delivery_id", "upgrade").agg(F.count(F.lit(1)).alias("r7_findings")),
                        places.join(files.where(F.col("dialect") == "r7").select("delivery_id"), "delivery_id").select("delivery_id", "scan_order"), "delivery_id")
    last = r7.withColumn("last", F.max("scan_order").over(Window.partitionBy("ip"))).where("scan_order = last")
    asked = qid.unionByName(last.select("ip", "upgrade", F.lit(0).cast("long").alias("qid_findings"), "r7_findings")).select("*", "upgrade.*")
    # 9.30 comes before 10.2, and 3.0 equals 3.
    numbers = F.transform(F.split(F.regexp_replace("version", r"(\.0+)+$", ""), r"\."), lambda n: n.try_cast("decimal(38,0)"))
    counts = [F.sum(c).alias(c) for c in ("qid_findings", "r7_findings")]
    versions = asked.groupBy("ip", "product", numbers.alias("numbers")).agg(F.min(F.struct(F.length("version"), "version")).alias("text"), *counts)
    return (versions.groupBy("ip", "product").agg(F.max_by("text.version", "numbers").alias("version"), *counts))


def suspect_deliveries(spark: SparkSession, folder: str, history: int = 5, share: float = 0.5, store: str | None = None) -> DataFrame:
    """Deliveries with fewer than ``share`` of the findings that the last
    ``history`` deliveries of their folder had (median).

    Findings of suspect deliveries are written to ``<store>/<table>/suspect=true``
    and wait there; all others go on to ``suspect=false``."""
    tables = {"qid": t.QID_FINDINGS, "r7": t.R7_FINDINGS}
    counts = reduce(DataFrame.unionAll, (
        drop_copies(_table(spark, folder, name).select("delivery_id", "line_no")).groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("findings")).select("delivery_id", F.lit(dialect).alias("dialect"), "findings")
        for dialect, name in tables.items()))
    files = _table(spark, folder, t.SCAN_FILES).where(F.col("dialect").isin(*tables)).select("delivery_id", "dialect", "folder", "arrived_at").distinct()
    before = Window.partitionBy("dialect", "folder").orderBy("arrived_at", "delivery_id").rowsBetween(-history, -1)
    judged = (files.join(counts, ["delivery_id", "dialect"], "left").fillna(0, ["findings"])
              .withColumn("usual_findings", F.percentile("findings", F.lit(0.5)).over(before))
              .withColumn("suspect", F.coalesce(F.col("findings") < F.lit(share) * F.col("usual_findings"), F.lit(False))))
    store = store or new_store(spark, "suspect-deliveries")
    judged = persist(judged.select("delivery_id", "dialect", "findings", "usual_findings", "suspect"), f"{store}/deliveries")
    for dialect, name in tables.items():
        held = judged.where((F.col("dialect") == dialect) & F.col("suspect")).select("delivery_id", "suspect")
        persist(dimension_join(_table(spark, folder, name), held, "delivery_id", "left").fillna(False, ["suspect"]), f"{store}/{name}", "suspect")
    return judged.drop("dialect")


def scanner_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of QIDs and rapid ids that share a CVE or a title, with the best
    match of each rapid id."""
    def names(findings: DataFrame, key: Column, cves: str, title: str) -> DataFrame:
        name = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("name"))
        cve = F.filter(ex.cve_ids(F.col(cves)), lambda c: c.startswith("CVE-"))
        found = F.concat(F.transform(cve, lambda c: name("cve", c)), F.array(name("title", F.lower(F.trim(title)))))
        return findings.select(key.alias("id"), F.inline(found)).where("id is not null and name != ''").distinct()

    qids = names(_table(spark, folder, t.QID_FINDINGS), digits_bigint("qid"), "cveid", "title").withColumnRenamed("id", "qid")
    rapidids = names(_table(spark, folder, t.R7_FINDINGS), trimmed_present("rapidid"), "vulnerabilityreference", "vulnerabilitytitle").withColumnRenamed("id", "rapidid")
    qids, rapidids = (persist(side, f"{new_store(spark, 'crosswalk')}/names") for side in (qids, rapidids))
    known = lambda side, key: side.groupBy(key).agg(F.count_if(F.col("kind") == "cve").alias(f"{key}_cves"))
    pairs = (qids.join(rapidids, ["kind", "name"]).groupBy("qid", "rapidid")
             .agg(F.count_if(F.col("kind") == "cve").alias("shared_cves"), F.bool_or(F.col("kind") == "title").alias("same_title"))
             .join(known(qids, "qid"), "qid").join(known(rapidids, "rapidid"), "rapidid"))
    either = F.col("qid_cves") + F.col("rapidid_cves") - F.col("shared_cves")
    pairs = pairs.withColumn("cve_similarity", F.when(either > 0, F.col("shared_cves") / either).otherwise(F.lit(0.0)))
    rank = F.struct("cve_similarity", "same_title", -F.col("qid"))
    return pairs.select("qid", "rapidid", "shared_cves", "cve_similarity", "same_title",
                        (rank == F.max(rank).over(Window.partitionBy("rapidid"))).alias("best"))
