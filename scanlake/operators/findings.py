"""Row-level operators over findings: typing, cleaning, checks and copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.cells import (digits_bigint, digits_int, host_key, is_ipv4,
                                      is_missing, present, trimmed_present)
from scanlake.functions.dates import parse_qid_date, parse_r7_date
from scanlake.functions.text import nan_text
from scanlake.operators.joins import dimension_join
from scanlake.sources.dialects import QID_DATE_COLUMNS

ROW_ID = ("delivery_id", "line_no")


def run_clock(run_time: dt.datetime) -> Column:
    """A load's run time: one clock reading truncated to the second."""
    return F.lit(run_time.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def typed_qid(findings: DataFrame) -> DataFrame:
    """QID findings with trimmed keys, integers, parsed dates, missing as null."""
    return findings.select(
        "delivery_id", "line_no",
        F.when(is_missing("ip"), F.lit("")).otherwise(F.trim("ip")).alias("ip"),
        present("dns").alias("dns"), present("os").alias("os"),
        digits_bigint("qid").alias("qid"),
        present("title").alias("title"), present("vulnstatus").alias("vulnstatus"),
        digits_int("severity").alias("severity"), digits_int("port").alias("port"),
        digits_int("timesdetected").alias("timesdetected"),
        *[parse_qid_date(c).alias(c) for c in QID_DATE_COLUMNS],
    )


def typed_r7(findings: DataFrame) -> DataFrame:
    """R7 findings with the R7 column map, parsed dates and the site column."""
    return findings.select(
        "delivery_id", "line_no",
        F.when(is_missing("assetipaddress"), F.lit("")).otherwise(F.trim("assetipaddress")).alias("assetipaddress"),
        present("assetname").alias("assetname"), present("assetosname").alias("assetosname"),
        trimmed_present("rapidid").alias("rapidid"),
        present("vulnerabilitytitle").alias("vulnerabilitytitle"),
        digits_int("vulnerabilityseveritylevel").alias("vulnerabilityseveritylevel"),
        parse_r7_date("vulnerabilitytestdate").alias("vulnerabilitytestdate"),
        parse_r7_date("vulnerablesince").alias("vulnerablesince"),
        "sitename",
    )


def fill_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace null cells of ``columns`` with '' (other text unchanged)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in columns})


def stamp_lineage(df: DataFrame, load_id: Column, run_time: dt.datetime) -> DataFrame:
    """Add the load id and the run's single clock reading to every row."""
    return df.withColumns({"load_id": load_id.cast("bigint"), "run_date": run_clock(run_time)})


def project_master_columns(findings: DataFrame) -> DataFrame:
    """The asset master's columns of every finding row, with status 'New'."""
    return findings.select("ip", "dns", "os", "trackingmethod",
                           F.col("delivery_id").alias("load_id"), F.lit("New").alias("status"))


def with_vuln_id(findings: DataFrame) -> DataFrame:
    """Findings that carry a vulnerability id, with it as bigint ``qid_id``."""
    return findings.withColumn("qid_id", digits_bigint("qid")).where(F.col("qid_id").isNotNull())


def for_host(findings: DataFrame, ip: str) -> DataFrame:
    """All findings whose trimmed address equals ``ip``."""
    return findings.where(F.trim("ip") == F.lit(ip))


def row_counts(findings: DataFrame) -> DataFrame:
    """Rows per delivery plus a total row with a null delivery_id."""
    return findings.rollup("delivery_id").agg(F.count(F.lit(1)).alias("rows"))


def copies(findings: DataFrame) -> DataFrame:
    """Row ids that occur more than once, with the number of copies.

    Rows sharing (delivery_id, line_no) are copies of one another, so the
    check groups on those two columns only.
    """
    return (findings.groupBy(*ROW_ID).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def drop_copies(findings: DataFrame) -> DataFrame:
    """One row of each group of copies (map-side combined before the shuffle)."""
    return findings.dropDuplicates(list(ROW_ID))


# Names of the checks a raw QID finding must pass, in report order.
CHECKS = ("bad_ip", "bad_qid", "bad_severity", "bad_date", "orphan")


def validate_qid(findings: DataFrame, scan_files: DataFrame) -> DataFrame:
    """Add ``reasons`` (failed check names in order) and ``valid``."""
    known = scan_files.select("delivery_id").distinct().withColumn("_known", F.lit(True))
    sev = digits_int("severity")
    bad_date = F.lit(False)
    for c in QID_DATE_COLUMNS:
        bad_date = bad_date | (~is_missing(c) & parse_qid_date(c).isNull())
    failed = [
        ~is_ipv4(F.trim("ip")),
        digits_bigint("qid").isNull() | is_missing("qid"),
        ~is_missing("severity") & ~F.coalesce((sev >= 1) & (sev <= 5), F.lit(False)),
        bad_date,
        F.col("_known").isNull(),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in zip(failed, CHECKS)]),
                       lambda x: x.isNotNull())
    return (dimension_join(findings, known, "delivery_id", "left")
            .withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .drop("_known"))


def date_parse_report(findings: DataFrame, columns=QID_DATE_COLUMNS) -> DataFrame:
    """Per delivery and date column: present cells, parsed cells, range."""
    cells = findings.select("delivery_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (~is_missing(c)).alias("is_present"),
                 parse_qid_date(c).alias("parsed_value")) for c in columns])))
    return cells.groupBy("delivery_id", "column_name").agg(
        F.count_if("is_present").alias("present"),
        F.count("parsed_value").alias("parsed"),
        F.min("parsed_value").alias("earliest"),
        F.max("parsed_value").alias("latest"),
    )


def dates_as_text(findings: DataFrame, column: str = "lastdetected", out: str = "text") -> DataFrame:
    """Parsed dates written back as text: 'yyyy-MM-dd' when the whole
    delivery's column is at midnight, else with the time; 'NaT' when missing.

    The per-delivery midnight flag is a small aggregate joined back, so no
    window gathers a delivery into one task.
    """
    parsed = findings.withColumn("_p", parse_qid_date(column))
    midnight = (F.hour("_p") == 0) & (F.minute("_p") == 0) & (F.second("_p") == 0)
    flags = (parsed.where(F.col("_p").isNotNull()).groupBy("delivery_id")
             .agg(F.bool_and(midnight).alias("_day_only")))
    text = (F.when(F.col("_p").isNull(), F.lit("NaT"))
            .when(F.coalesce(F.col("_day_only"), F.lit(False)), F.date_format("_p", "yyyy-MM-dd"))
            .otherwise(F.date_format("_p", "yyyy-MM-dd HH:mm:ss")))
    return (dimension_join(parsed, flags, "delivery_id", "left", materialize=True)
            .withColumn(out, text).drop("_p", "_day_only"))


def attribute_counts(findings: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per distinct combination of ``columns`` (nulls equal)."""
    return findings.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))


def name_variants(findings: DataFrame, key: str = "ip", name: str = "dns") -> DataFrame:
    """Hosts reported under two or more distinct names."""
    pairs = (findings.select(host_key(key).alias("ip"), F.col(name).alias("name"))
             .where(F.col("ip").isNotNull() & F.col("name").isNotNull()).distinct())
    names = pairs.groupBy("ip").agg(F.sort_array(F.collect_list("name")).alias("names"))
    return (names.where(F.size("names") >= 2)
            .select("ip", "names", F.size("names").alias("n_names"),
                    (F.size(F.array_distinct(F.transform("names", F.lower))) == 1).alias("case_only")))


def as_text(findings: DataFrame) -> DataFrame:
    """Lookup keys and values as text, null written 'nan'."""
    return findings.select("delivery_id", "line_no",
                           F.col("delivery_id").cast("string").alias("delivery_text"),
                           nan_text("qid").alias("qid_text"), nan_text("dns").alias("dns_text"))
