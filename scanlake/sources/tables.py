"""Landing tables of a scan data set, one Parquet table each.

Every job reads its inputs through :func:`read_table`, so Catalyst sees a
plain Parquet scan and pushes filters and column pruning into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a scan data set.
SCAN_FILES = "scan_files"
QID_FINDINGS = "qid_findings"
R7_FINDINGS = "r7_findings"
LOAD_LEDGER = "load_ledger"
INVENTORY = "inventory"
HOST_DIRECTORY = "host_directory"
EXPORT_FILES = "export_files"
LOAD_EVENTS = "load_events"
VULN_ARTICLES = "vuln_articles"

LANDING_TABLES = (SCAN_FILES, QID_FINDINGS, R7_FINDINGS, LOAD_LEDGER, INVENTORY,
                  HOST_DIRECTORY, EXPORT_FILES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names=LANDING_TABLES) -> None:
    """Register the landing tables as temporary views under their names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
