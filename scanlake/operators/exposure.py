"""Exposure reports over findings: state per finding key, risk and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.cells import digits_bigint, host_key, severity_level
from scanlake.functions.dates import parse_qid_date, seconds_between
from scanlake.operators.findings import drop_copies
from scanlake.operators.joins import dimension_join

FINDING_KEY = ("ip", "qid", "port", "protocol")
# Whether a state counts as open; one without a status does.
OPEN = "not (vulnstatus <=> 'Fixed')"


def finding_key(findings: DataFrame) -> DataFrame:
    """Add the finding key: trimmed ip (non-empty), qid as bigint, trimmed
    port or '', protocol or ''. Rows without ip or qid are dropped."""
    return (findings.withColumns({
        "_ip": host_key("ip"), "_qid": digits_bigint("qid"),
        "_port": F.coalesce(F.trim("port"), F.lit("")),
        "_protocol": F.coalesce(F.col("protocol"), F.lit("")),
    }).where(F.col("_ip").isNotNull() & F.col("_qid").isNotNull())
        .drop(*FINDING_KEY)
        .withColumnsRenamed({"_ip": "ip", "_qid": "qid", "_port": "port", "_protocol": "protocol"}))


def delivery_states(findings: DataFrame, columns: list[str]) -> DataFrame:
    """Per finding key and delivery, ``columns`` of the row on its largest line
    as the struct ``state``, with that ``line_no``."""
    return (finding_key(findings).groupBy(*FINDING_KEY, "delivery_id")
            .agg(F.max_by(F.struct(*columns), "line_no").alias("state"), F.max("line_no").alias("line_no")))


def latest_states(findings: DataFrame, places: DataFrame, columns: list[str]) -> DataFrame:
    """Per finding key, ``columns`` of the row that decides its state: the one on
    the largest line in the latest delivery by ``scan_order`` of ``places``."""
    placed = dimension_join(delivery_states(findings, columns), places.select("delivery_id", "scan_order"), "delivery_id")
    return (placed.groupBy(*FINDING_KEY).agg(F.max_by("state", F.struct("scan_order", "line_no")).alias("state"))
            .select(*FINDING_KEY, "state.*"))


def monthly_changes(states: DataFrame) -> DataFrame:
    """Finding keys opened and closed by month and severity.

    ``states``: finding key, month, and ``open_as``, the severity it is open
    with at the month's end (0 for none, null if it is not open). A key has a row
    only for months whose scans report it; between them its state stays."""
    before = F.lag("open_as").over(Window.partitionBy(*FINDING_KEY).orderBy("month"))
    moved = states.withColumn("before", before).where(~F.col("open_as").eqNullSafe(F.col("before")))
    events = F.array(F.struct(F.col("open_as").alias("severity"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                     F.struct(F.col("before").alias("severity"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    return (moved.select("month", F.inline(events)).where("severity is not null")
            .groupBy("month", "severity").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))


def exposure_candidates(findings: DataFrame, scans: DataFrame) -> DataFrame:
    """Per finding key and delivery, the state on its largest line, ordered by
    the delivery's scan order. Pre-aggregated, so copies and hot hosts are
    combined map-side."""
    per = (finding_key(findings).groupBy(*FINDING_KEY, "delivery_id")
           .agg(F.max_by(F.struct("vulnstatus", "severity"), "line_no").alias("_v"), F.max("line_no").alias("line_no")))
    keyed = dimension_join(per, scans.select("delivery_id", "scan_order"), "delivery_id")
    rank = F.struct("scan_order", "line_no")
    state = F.struct(F.col("_v.vulnstatus").alias("vulnstatus"), F.col("_v.severity").alias("severity"), "delivery_id")
    return keyed.groupBy(*FINDING_KEY).agg(F.max_by(state, rank).alias("_s"), F.max(rank).alias("_r"))


def merge_exposure(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new candidates into the stored exposure: per key the newer wins.

    Both sides carry the key, ``_s`` (state) and ``_r`` (scan order, line).
    """
    both = updates if stored is None else stored.unionByName(updates)
    return both.groupBy(*FINDING_KEY).agg(F.max_by("_s", "_r").alias("_s"), F.max("_r").alias("_r"))


def exposure_report(merged: DataFrame) -> DataFrame:
    return merged.select(
        *FINDING_KEY, F.col("_s.vulnstatus").alias("vulnstatus"),
        severity_level(F.col("_s.severity")).alias("severity"),
        F.col("_s.delivery_id").alias("last_delivery_id"),
        (F.col("_s.vulnstatus") != "Fixed").alias("open"))


def reopened(findings: DataFrame, loads: DataFrame) -> DataFrame:
    """Keys reported Fixed in one delivery and open in a later one (load order)."""
    flags = finding_key(findings).groupBy(*FINDING_KEY, "delivery_id").agg(
        F.bool_or(F.col("vulnstatus") == "Fixed").alias("fixed"),
        F.bool_or(F.col("vulnstatus") != "Fixed").alias("not_fixed"))
    per = dimension_join(flags, loads.select("delivery_id", "load_order"), "delivery_id")
    w = Window.partitionBy(*FINDING_KEY)
    first_fixed = F.min(F.when(F.col("fixed"), F.col("load_order"))).over(w)
    tagged = per.withColumn("_ff", first_fixed)
    later_open = F.when(F.col("not_fixed") & (F.col("load_order") > F.col("_ff")), F.col("load_order"))
    tagged = tagged.withColumn("_ro", F.min(later_open).over(w))
    return (tagged.where(F.col("_ro").isNotNull())
            .groupBy(*FINDING_KEY).agg(
                F.min_by(F.when(F.col("load_order") == F.col("_ff"), F.col("delivery_id")),
                         F.when(F.col("load_order") == F.col("_ff"), F.col("load_order"))).alias("fixed_delivery_id"),
                F.min_by(F.when(F.col("load_order") == F.col("_ro"), F.col("delivery_id")),
                         F.when(F.col("load_order") == F.col("_ro"), F.col("load_order"))).alias("reopened_delivery_id")))


def remediation(findings: DataFrame) -> DataFrame:
    """Days from first detection to fix, per severity, over fixed rows."""
    rows = drop_copies(findings.select("delivery_id", "line_no", "vulnstatus", "severity",
                                       "firstdetected", "datelastfixed"))
    rows = rows.withColumns({"_f": parse_qid_date("firstdetected"), "_x": parse_qid_date("datelastfixed")})
    fixed = rows.where((F.col("vulnstatus") == "Fixed") & F.col("_f").isNotNull()
                       & F.col("_x").isNotNull() & (F.col("_x") >= F.col("_f")))
    days = seconds_between(F.col("_x"), F.col("_f")) / 86400
    return (fixed.withColumn("severity", severity_level("severity")).withColumn("_d", days)
            .groupBy("severity").agg(F.count(F.lit(1)).alias("fixed_findings"),
                                     F.avg("_d").alias("mean_days"), F.max("_d").alias("max_days")))


def latest_open_findings(findings: DataFrame, loads: DataFrame) -> DataFrame:
    """Per host: its latest delivery in load order and, from that delivery,
    each (qid, port, protocol) with the highest severity of its open rows.

    Rows are first reduced to one per (host, delivery, qid, port, protocol),
    so the hot appliance address costs one row per distinct finding."""
    rows = (findings.select(host_key("ip").alias("ip"), "delivery_id",
                            F.trim("qid").alias("q"), F.trim("port").alias("p"), "protocol",
                            F.coalesce(severity_level("severity"), F.lit(0)).alias("s"),
                            (F.col("vulnstatus") != "Fixed").alias("is_open"))
            .where(F.col("ip").isNotNull()))
    per = (rows.groupBy("ip", "delivery_id", "q", "p", "protocol")
           .agg(F.max(F.when(F.col("is_open"), F.col("s"))).alias("s"),
                F.bool_or(F.coalesce("is_open", F.lit(False))).alias("is_open"))
           .transform(lambda d: dimension_join(d, loads.select("delivery_id", "load_order"), "delivery_id")))
    last = per.groupBy("ip").agg(F.max("load_order").alias("load_order"),
                                 F.max_by("delivery_id", "load_order").alias("latest_delivery_id"))
    return dimension_join(per, last, ["ip", "load_order"], materialize=True)


def risk_scores(latest: DataFrame) -> DataFrame:
    """Score = sum of 2^(s-1) over open findings with severity s >= 1; hosts
    whose latest delivery has no open finding score 0."""
    weight = F.when(F.col("s") >= 1, F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("s") - 1).cast("int")))
    return latest.groupBy("ip", "latest_delivery_id").agg(
        F.count_if("is_open").cast("bigint").alias("open_findings"),
        F.coalesce(F.sum(F.when(F.col("is_open"), weight)), F.lit(0)).cast("bigint").alias("score"),
        F.max(F.when(F.col("is_open") & (F.col("s") >= 1), F.col("s"))).cast("int").alias("max_severity"))


def top_hosts(scores: DataFrame, k: int) -> DataFrame:
    """The k highest scores; ties by more open findings, then ip. Spark plans
    this as a per-partition top-k merged once (no global sort)."""
    order = [F.col("score").desc(), F.col("open_findings").desc(), F.col("ip").asc()]
    top = scores.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ip", "score", "open_findings")


def cve_ids(c: Column) -> Column:
    """Distinct trimmed, upper-cased identifiers of a comma-separated cell."""
    ids = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: F.upper(F.trim(x)))
    return F.array_distinct(F.filter(ids, lambda x: x != ""))


def per_cve(findings: DataFrame) -> DataFrame:
    rows = drop_copies(findings.select("delivery_id", "line_no", "cveid", "ip", "qid"))
    exploded = rows.select(F.explode(cve_ids(F.col("cveid"))).alias("cve"),
                           host_key("ip").alias("h"), digits_bigint("qid").alias("q"))
    return exploded.groupBy("cve").agg(F.count(F.lit(1)).alias("findings"),
                                       F.countDistinct("h").alias("hosts"),
                                       F.countDistinct("q").alias("qids"))


def severity_summary(findings: DataFrame) -> DataFrame:
    rows = drop_copies(findings.select("delivery_id", "line_no", "severity", "ip", "qid"))
    return (rows.select("delivery_id", severity_level("severity").alias("severity"),
                        host_key("ip").alias("h"), digits_bigint("qid").alias("q"))
            .groupBy("delivery_id", "severity")
            .agg(F.count(F.lit(1)).alias("findings"), F.countDistinct("h").alias("hosts"),
                 F.countDistinct("q").alias("vulns")))


def observed_versions(findings: DataFrame, loads: DataFrame) -> DataFrame:
    """Per host and load, the (dns, os, trackingmethod) on its first line."""
    obs = (findings.select(host_key("ip").alias("ip"), "delivery_id", "line_no", "dns", "os", "trackingmethod")
           .where(F.col("ip").isNotNull())
           .groupBy("ip", "delivery_id")
           .agg(F.min_by(F.struct("dns", "os", "trackingmethod"), "line_no").alias("t")))
    return dimension_join(obs, loads.select("delivery_id", "load_order"), "delivery_id")


def version_history(observations: DataFrame) -> DataFrame:
    """Versions per host: a new one whenever the observed tuple changes
    (null equal to null). One window per host over its loads only."""
    w = Window.partitionBy("ip").orderBy("load_order")
    prev = F.lag("t").over(w)
    same = (F.col("t.dns").eqNullSafe(prev.getField("dns")) & F.col("t.os").eqNullSafe(prev.getField("os"))
            & F.col("t.trackingmethod").eqNullSafe(prev.getField("trackingmethod")))
    starts = observations.withColumn("_new", prev.isNull() | ~same).where("_new")
    nxt = F.lead("delivery_id").over(Window.partitionBy("ip").orderBy("load_order"))
    return starts.select("ip", F.col("t.dns").alias("dns"), F.col("t.os").alias("os"),
                         F.col("t.trackingmethod").alias("trackingmethod"),
                         F.col("delivery_id").alias("valid_from_load"),
                         nxt.alias("valid_to_load"), "load_order").withColumn(
        "is_current", F.col("valid_to_load").isNull())


def merge_history(stored: DataFrame | None, observations: DataFrame) -> DataFrame:
    """Merge observations of later loads into a stored version history.

    Each host's current version re-enters as its first observation, so a
    repeated tuple continues that version and a changed one closes it.
    Closed versions are kept as they are. ``stored`` carries load_order.
    """
    if stored is None:
        return version_history(observations)
    current = stored.where("is_current").select(
        "ip", F.col("valid_from_load").alias("delivery_id"), "load_order",
        F.struct("dns", "os", "trackingmethod").alias("t"))
    later = observations.join(current.select("ip", F.col("load_order").alias("_since")), "ip", "left").where(
        F.col("_since").isNull() | (F.col("load_order") > F.col("_since"))).drop("_since")
    merged = version_history(current.unionByName(later.select("ip", "delivery_id", "load_order", "t")))
    return stored.where(~F.col("is_current")).unionByName(merged)
