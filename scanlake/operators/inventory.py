"""Flat database inventory (env, hostname, sid): sorting, nesting, rendering
and matching to scanned hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.functions.cells import short_host_name
from scanlake.functions.text import pad_label
from scanlake.operators.ordering import number_rows

LEVELS = ("env", "hostname", "sid")


def with_blanks(inventory: DataFrame) -> DataFrame:
    """Missing values become '' so they sort before any text."""
    return inventory.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LEVELS])


def numbered(inventory: DataFrame, out: str = "position") -> DataFrame:
    """Rows numbered in (env, hostname, sid) binary order."""
    return number_rows(with_blanks(inventory), list(LEVELS), out)


def group_breaks(inventory: DataFrame) -> DataFrame:
    """Flag rows that start an env, and rows that start a host within it."""
    rows = numbered(inventory, "row_no")
    env_first = rows.groupBy("env").agg(F.min("row_no").alias("_e"))
    host_first = rows.groupBy("env", "hostname").agg(F.min("row_no").alias("_h"))
    return (rows.join(env_first, "env").join(host_first, ["env", "hostname"])
            .select("row_no", "env", "hostname", "sid",
                    (F.col("row_no") == F.col("_e")).alias("starts_env"),
                    (F.col("row_no") == F.col("_h")).alias("starts_host")))


def tree(inventory: DataFrame) -> DataFrame:
    """One row per env with its hosts, each with every sid sorted (repeats kept)."""
    hosts = (with_blanks(inventory).groupBy("env", "hostname")
             .agg(F.sort_array(F.collect_list("sid")).alias("databases")))
    return hosts.groupBy("env").agg(
        F.sort_array(F.collect_list(F.struct("hostname", "databases"))).alias("hosts"))


def tree_lines(inventory: DataFrame) -> DataFrame:
    """The inventory as indented text lines (line_no, line).

    Line numbers are computed, not produced by walking the sorted rows: a
    row at position p whose env is the e-th and whose (env, host) is the h-th
    sits on line 2 + 2e + 2h + p, and headings sit just above their first row.
    """
    rows = numbered(inventory, "p")
    envs = number_rows(rows.groupBy("env").agg(F.min("p").alias("p0")), ["env"], "e")
    groups = number_rows(rows.groupBy("env", "hostname").agg(F.min("p").alias("p1")),
                         ["env", "hostname"], "h")
    env_h0 = groups.groupBy("env").agg(F.min("h").alias("h0"))
    e_of_group = groups.join(envs.select("env", "e"), "env")
    sid_lines = (rows.join(e_of_group.select("env", "hostname", "e", "h"), ["env", "hostname"])
                 .select((F.lit(2) + 2 * F.col("e") + 2 * F.col("h") + F.col("p")).alias("line_no"),
                         F.concat(F.lit("            - sid:"), pad_label("sid")).alias("line")))
    env_start = envs.join(env_h0, "env").withColumn(
        "_l", F.lit(2) + 2 * (F.col("e") - 1) + 2 * (F.col("h0") - 1) + F.col("p0"))
    env_lines = env_start.select(F.inline(F.array(
        F.struct(F.col("_l").alias("line_no"), F.concat(F.lit("    "), F.col("env"), F.lit(":")).alias("line")),
        F.struct((F.col("_l") + 1).alias("line_no"), F.lit("      hosts:").alias("line")))))
    host_start = e_of_group.withColumn(
        "_l", F.lit(2) + 2 * F.col("e") + 2 * (F.col("h") - 1) + F.col("p1"))
    host_lines = host_start.select(F.inline(F.array(
        F.struct(F.col("_l").alias("line_no"), F.concat(F.lit("        "), F.col("hostname"), F.lit(":")).alias("line")),
        F.struct((F.col("_l") + 1).alias("line_no"), F.lit("          databases:").alias("line")))))
    spark = inventory.sparkSession
    head = spark.createDataFrame([(1, "all:"), (2, "  children:")], "line_no bigint, line string")
    return (head.unionByName(env_lines.select(F.col("line_no").cast("bigint"), "line"))
            .unionByName(host_lines.select(F.col("line_no").cast("bigint"), "line"))
            .unionByName(sid_lines.select(F.col("line_no").cast("bigint"), "line")))


def inventory_hosts(inventory: DataFrame) -> DataFrame:
    """Distinct (hostname, env) pairs, both trimmed and lower-cased."""
    return (inventory.select(F.lower(F.trim("hostname")).alias("hostname"),
                             F.lower(F.trim("env")).alias("env"))
            .where(F.col("hostname").isNotNull() & (F.col("hostname") != "")).distinct())


def coverage(inventory: DataFrame, findings: DataFrame) -> DataFrame:
    """Per inventory host: its environments and the scan rows naming it."""
    hosts = (inventory_hosts(inventory).groupBy("hostname")
             .agg(F.sort_array(F.collect_set("env")).alias("envs")))
    scanned = (findings.select(short_host_name("dns").alias("hostname")).where(F.col("hostname").isNotNull())
               .groupBy("hostname").agg(F.count(F.lit(1)).alias("findings")))
    return (hosts.join(scanned, "hostname", "left")
            .select("hostname", "envs", F.col("findings").isNotNull().alias("scanned"),
                    F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings")))


def exposure_by_env(inventory: DataFrame, findings: DataFrame) -> DataFrame:
    """Open exposure per environment of the inventory hosts matched by name.

    Findings are reduced to (name, ip) counts before the join, so the join
    carries one row per scanned address rather than one per finding.
    """
    rows = findings.dropDuplicates(["delivery_id", "line_no"])
    sev = F.trim("severity")
    is_open = F.col("vulnstatus") != "Fixed"
    per_ip = (rows.select(short_host_name("dns").alias("hostname"), F.trim("ip").alias("ip"),
                          is_open.alias("o"), (is_open & sev.isin("4", "5")).alias("hi"))
              .where(F.col("hostname").isNotNull())
              .groupBy("hostname", "ip")
              .agg(F.count_if("o").alias("open_findings"), F.count_if("hi").alias("high_open")))
    return (inventory_hosts(inventory).join(per_ip, "hostname")
            .groupBy("env").agg(F.countDistinct("ip").alias("hosts"),
                                F.sum("open_findings").cast("bigint").alias("open_findings"),
                                F.sum("high_open").cast("bigint").alias("high_open")))
