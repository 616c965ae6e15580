"""Continuous ingestion of delivered scan files and new-host alerts.

Delivery notices (rows of scan_files) arrive as Parquet files in a landing
folder and are read as a stream. Each micro-batch joins its deliveries to
the findings and appends them through the append-only load store: a batch
that is replayed after a restart writes a new attempt that supersedes the
first, so no delivery is counted twice and none is skipped. Progress is
kept in the stream's checkpoint under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.functions.cells import host_key
from scanlake.operators.loadstore import LoadStore, new_attempt, with_field
from scanlake.operators.joins import dimension_join
from scanlake.operators.ordering import number_rows
from scanlake.sources.dialects import DIALECTS

NOTICE_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("dialect", T.StringType()),
    T.StructField("scan_date", T.TimestampNTZType()), T.StructField("arrived_at", T.TimestampNTZType()),
])


def notices(spark: SparkSession, landing: str, files_per_batch: int | None = None,
            pattern: str | None = None) -> DataFrame:
    """Stream of delivery notices from Parquet files in the folder ``landing``
    (only names matching the glob ``pattern`` when given)."""
    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def of_batch(findings: DataFrame, mine: DataFrame) -> DataFrame:
    """``findings`` of the deliveries in ``mine``. Their range of ids reaches the
    scan, so a batch reads the files that may hold its rows, not the whole table."""
    low, high = mine.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    return dimension_join(findings.where(F.col("delivery_id").between(F.lit(low), F.lit(high))), mine, "delivery_id")


def ingest_handler(store: LoadStore, findings: dict):
    """foreachBatch handler: append each delivery's rows as load delivery_id
    and record the delivery in the ledger."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*NOTICE_SCHEMA.names).persist()
        attempt = f"batch{batch_id}-{new_attempt()}"
        for name, dialect in DIALECTS.items():
            mine = batch.where(F.col("dialect") == name).select("delivery_id", "arrived_at")
            rows = (of_batch(findings[name], mine)
                    .withColumns({"load_id": F.col("delivery_id"), "run_date": F.col("arrived_at")})
                    .drop("arrived_at"))
            store.write_loads(f"raw_{name}", rows, mine.select(F.col("delivery_id").alias("load_id")), attempt)
        base = store.next_seq()
        store.add_events(batch.select(
            F.col("delivery_id").alias("load_id"), F.lit(base).cast("bigint").alias("seq"), "file_name",
            F.lit("C").alias("status"), F.lit("FL").alias("load_status"),
            F.col("arrived_at").alias("run_date"), "scan_date", F.lit(0).cast("bigint").alias("time_taken")))
        batch.unpersist()

    return handle


def ingest_deliveries(spark: SparkSession, landing: str, findings: dict, store: LoadStore,
                      files_per_batch: int | None = None, once: bool = True, pattern: str | None = None):
    """Run the ingestion stream (until the landing folder is drained when
    ``once``); returns the streaming query."""
    return _run(notices(spark, landing, files_per_batch, pattern), ingest_handler(store, findings),
                store.path("_checkpoints", "ingest"), once)


def ingest_summary(store: LoadStore, deliveries: DataFrame, findings: dict) -> DataFrame:
    """Per delivery: rows in its dialect's raw table and its arrival rank."""
    counts = None
    for name in DIALECTS:
        raw = store.rows(f"raw_{name}", with_field(findings[name].schema, "run_date", T.TimestampNTZType()))
        c = raw.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("dialect", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    ordered = number_rows(deliveries.select("delivery_id", "dialect", "arrived_at"),
                          ["arrived_at", "delivery_id"], "load_order")
    return (ordered.join(counts, (ordered.delivery_id == counts.load_id) & (ordered.dialect == counts.dialect), "left")
            .select(ordered.delivery_id, ordered.dialect, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "load_order"))


ALERT_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()), T.StructField("alert_delivery_id", T.LongType()),
    T.StructField("alert_time", T.TimestampNTZType()), T.StructField("dns", T.StringType()),
])


def alerts_handler(spark: SparkSession, findings: DataFrame, alerts_path: str):
    """foreachBatch handler: alert hosts of the batch's QID deliveries that no
    earlier delivery had; the alerts table itself is the state. A notice that
    is read after those of later deliveries corrects their alerts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = batch.where(F.col("dialect") == "qid").select("delivery_id", "arrived_at")
        per_delivery = (findings.select(host_key("ip").alias("ip"), "delivery_id", "line_no", "dns")
                        .where(F.col("ip").isNotNull()).transform(lambda d: of_batch(d, mine))
                        .groupBy("ip", "delivery_id", "arrived_at").agg(F.min_by("dns", "line_no").alias("dns")))
        first = per_delivery.groupBy("ip").agg(F.min_by(F.struct("delivery_id", "arrived_at", "dns"),
                                                        F.struct("arrived_at", "delivery_id")).alias("a"))
        found = first.select("ip", F.col("a.delivery_id").alias("alert_delivery_id"), F.col("a.arrived_at").alias("alert_time"),
                             F.col("a.dns").alias("dns"))
        seen = _stored_alerts(spark, alerts_path).select("ip", F.struct("alert_time", "alert_delivery_id").alias("seen"))
        fresh = found.join(seen, (found.ip == seen.ip) & (seen.seen <= F.struct("alert_time", "alert_delivery_id")), "left_anti")
        fresh.write.mode("append").parquet(alerts_path)

    return handle


def _stored_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], ALERT_SCHEMA)
        raise


def new_host_alerts(spark: SparkSession, landing: str, findings: DataFrame, out: str,
                    files_per_batch: int | None = None, once: bool = True, pattern: str | None = None):
    """Run the alert stream; alerts are appended to ``out``/alerts."""
    return _run(notices(spark, landing, files_per_batch, pattern), alerts_handler(spark, findings, f"{out}/alerts"),
                f"{out}/_checkpoints/alerts", once)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One alert for each host: that of the delivery that arrived first."""
    alerts = _stored_alerts(spark, f"{out}/alerts")
    first = alerts.groupBy("ip").agg(F.min_by(F.struct("alert_delivery_id", "alert_time", "dns"), F.struct("alert_time", "alert_delivery_id")).alias("a"))
    return first.select("ip", "a.*")
