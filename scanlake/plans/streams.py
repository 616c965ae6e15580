"""Streaming jobs run over a folder of landing tables until drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanlake.operators.loadstore import LoadStore
from scanlake.operators.storage import new_store
from scanlake.sources import tables as t
from scanlake.streaming import deliveries as sd


def _notices_of(folder: str) -> str:
    """The delivery notices of ``folder`` as a pattern. A table may be one file
    or a folder of files; streams read both by a pattern, but no file by its name."""
    return t.table_path(folder, t.SCAN_FILES)[:-1] + "[t]"


def streaming_delivery_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ingest the delivery notices of ``folder`` as a stream, exactly once per
    delivery; per delivery: dialect, rows in its raw table, arrival rank."""
    ls = LoadStore(spark, store or new_store(spark, "stream-ingest"))
    findings = {"qid": t.read_table(spark, folder, t.QID_FINDINGS), "r7": t.read_table(spark, folder, t.R7_FINDINGS)}
    sd.ingest_deliveries(spark, _notices_of(folder), findings, ls)
    return sd.ingest_summary(ls, t.read_table(spark, folder, t.SCAN_FILES), findings)


def streaming_new_host_alerts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Alert, as deliveries arrive, each host address no earlier file had."""
    out = store or new_store(spark, "stream-alerts")
    sd.new_host_alerts(spark, _notices_of(folder), t.read_table(spark, folder, t.QID_FINDINGS), out)
    return sd.read_alerts(spark, out)
