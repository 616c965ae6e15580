"""Exports: CSV pieces of a bounded size, their manifests, and the parsing
of raw export text into cells, headers and typed findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.cells import digits_bigint, is_ipv4, is_missing
from scanlake.functions.text import csv_record, join_path, piece_file_name
from scanlake.operators import chunks
from scanlake.operators.findings import typed_qid, typed_r7
from scanlake.operators.ordering import load_order
from scanlake.operators.storage import new_store, persist
from scanlake.sources import export_text as et
from scanlake.sources import tables as t
from scanlake.sources.dialects import DIALECTS, QID_COLUMNS, R7_COLUMNS

TEMPLATE = "output_%s.csv"
ROW_LIMIT = 10000


def _exports(spark, folder):
    return t.read_table(spark, folder, t.EXPORT_FILES)


def _qid(spark, folder):
    return t.read_table(spark, folder, t.QID_FINDINGS)


def assign_chunks(spark: SparkSession, folder: str, row_limit: int = ROW_LIMIT) -> DataFrame:
    """Per delivery and piece: rows, first and last line number."""
    rows = _qid(spark, folder).select("delivery_id", "line_no")
    return chunks.piece_summary(rows, ["delivery_id"], row_limit)


def piece_name(spark: SparkSession, folder: str, row_limit: int = ROW_LIMIT,
               template: str = TEMPLATE) -> DataFrame:
    """Manifest of piece paths for every QID delivery (at least one piece)."""
    files = t.read_table(spark, folder, t.SCAN_FILES).where(F.col("dialect") == "qid").select("delivery_id", "folder")
    counts = _qid(spark, folder).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n"))
    pieces = F.greatest(F.lit(1), F.ceil(F.coalesce(F.col("n"), F.lit(0)) / F.lit(row_limit)))
    return (files.join(counts, "delivery_id", "left")
            .select("delivery_id", "folder", F.explode(F.sequence(F.lit(1), pieces.cast("int"))).alias("piece"))
            .select("delivery_id", F.col("piece").cast("int"),
                    join_path(F.col("folder"), piece_file_name(template, F.col("piece"))).alias("path")))


def write_pieces(rows: DataFrame, out: str, order: list[str]) -> None:
    """Write one CSV file with a header per piece, rows in ``order``."""
    (rows.repartition("piece").sortWithinPartitions("piece", *order).drop(*order)
     .write.mode("errorifexists").partitionBy("piece")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out))


def split_export(spark: SparkSession, folder: str, delivery_id: int | None = None,
                 row_limit: int = ROW_LIMIT, template: str = TEMPLATE, store: str | None = None) -> DataFrame:
    """Export one delivery's findings as CSV pieces in line order, with a
    manifest (piece, file_name, rows). The default delivery is the first
    QID delivery in arrival order."""
    if delivery_id is None:
        first = load_order(t.read_table(spark, folder, t.SCAN_FILES), "qid").where(F.col("load_order") == 1).first()
        delivery_id = None if first is None else first["delivery_id"]
    rows = _qid(spark, folder).where(F.col("delivery_id") == F.lit(delivery_id))
    placed = chunks.positioned_rows(rows, ["delivery_id"], row_limit)
    store = store or new_store(spark, "split-export")
    write_pieces(placed.select("piece", "position", "line_no", *QID_COLUMNS), f"{store}/pieces",
                 ["position", "line_no"])
    manifest = placed.groupBy("piece").agg(F.count(F.lit(1)).alias("rows")).select(
        "piece", piece_file_name(template, F.col("piece")).alias("file_name"), "rows")
    return persist(manifest, f"{store}/manifest")


def split_csv(spark: SparkSession, folder: str, row_limit: int = ROW_LIMIT, keep_headers: bool = True,
              template: str = TEMPLATE, store: str | None = None) -> DataFrame:
    """Split each header CSV export (no banner) into pieces of at most
    ``row_limit`` records; each piece is written as its own CSV text file
    with the header first. Returns one row per file, piece and record."""
    recs = et.records(_exports(spark, folder).where(~et.has_banner("content")))
    i = F.col("record_no") - 1
    data = (recs.where(F.col("record_no") > 0)
            .select("file_id", (F.floor(i / row_limit) + 1).cast("int").alias("piece"),
                    (F.pmod(i, F.lit(row_limit)) + 1).cast("int").alias("row_in_piece"),
                    csv_record(F.col("fields")).alias("record")))
    data = data.withColumn("piece_name", piece_file_name(template, F.col("piece")))
    store = store or new_store(spark, "split-csv")
    data = persist(data, f"{store}/records")
    if keep_headers:
        header = recs.where(F.col("record_no") == 0).select("file_id", csv_record(F.col("fields")).alias("record"))
        pieces = data.select("file_id", "piece").distinct().join(header, "file_id")
        lines = pieces.select("file_id", "piece", F.lit(0).alias("row_in_piece"), "record").unionByName(
            data.select("file_id", "piece", "row_in_piece", "record"))
    else:
        lines = data.select("file_id", "piece", "row_in_piece", "record")
    (lines.repartition("file_id", "piece").sortWithinPartitions("file_id", "piece", "row_in_piece")
     .select("file_id", "piece", "record").write.mode("errorifexists")
     .partitionBy("file_id", "piece").text(f"{store}/pieces"))
    return data.select("file_id", "piece", "piece_name", "row_in_piece", "record")


def _cells(spark, folder, banner: bool):
    exports = _exports(spark, folder)
    exports = exports.where(et.has_banner("content") if banner else ~et.has_banner("content"))
    return et.cells(et.records(exports))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of header CSV exports (files without a banner line)."""
    return _cells(spark, folder, banner=False)


def csv_scan_skip_banner(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of CSV exports whose first line is a banner, skipping that line."""
    return _cells(spark, folder, banner=True)


def scan_spaced_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header names of each export file mapped to canonical column names."""
    return et.header_map(et.records(_exports(spark, folder)))


INGEST_FIELDS = {"qid": ("ip", "qid", "severity"),
                 "r7": ("assetipaddress", "rapidid", "vulnerabilityseveritylevel")}


def checked_rows(export_files: DataFrame) -> DataFrame:
    """Findings of both dialects from the text of export files: file_id,
    record_no, dialect and every dialect column as written (null where the file
    lacks it), with the address, key and severity to use (``use_ip``,
    ``use_key``, ``use_severity``), ``valid`` and the ``reason`` if it is not."""
    typed = et.typed_rows(export_files, tuple(dict.fromkeys(QID_COLUMNS + R7_COLUMNS)))

    def pick(i):
        cell = F.when(F.col("dialect") == "qid", F.col(INGEST_FIELDS["qid"][i])).otherwise(F.col(INGEST_FIELDS["r7"][i]))
        return F.when(~is_missing(cell), F.trim(cell))

    out = typed.withColumns({"use_ip": pick(0), "use_key": pick(1), "use_severity": pick(2).try_cast("int")})
    key_ok = F.col("use_key").isNotNull() & ((F.col("dialect") != "qid") | digits_bigint(F.col("use_key")).isNotNull())
    ip_ok = F.coalesce(is_ipv4(F.col("use_ip")), F.lit(False))
    reason = F.when(~ip_ok, F.lit("bad_ip")).when(~key_ok, F.lit("missing_key"))
    return out.withColumns({"valid": ip_ok & key_ok, "reason": reason})


def ingest_export_files(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Parse raw exports of both dialects into typed findings; write valid
    rows per dialect and invalid records to a quarantine with the reason."""
    rows = checked_rows(_exports(spark, folder)).drop("ip", "severity").withColumnsRenamed(
        {"use_ip": "ip", "use_key": "key", "use_severity": "severity"})
    store = store or new_store(spark, "ingest")
    rows = persist(rows, f"{store}/parsed")
    typing = {"qid": typed_qid, "r7": typed_r7}
    for name, dialect in DIALECTS.items():
        valid = (rows.where(F.col("valid") & (F.col("dialect") == name))
                 .select(F.col("file_id").alias("delivery_id"), F.col("record_no").alias("line_no"), *dialect.columns))
        (typing[name](valid).withColumnRenamed("delivery_id", "file_id").withColumnRenamed("line_no", "record_no")
         .write.mode("errorifexists").parquet(f"{store}/{dialect.findings_table}"))
    rows.where(~F.col("valid")).select("file_id", "record_no", "dialect", "reason").write.mode(
        "errorifexists").parquet(f"{store}/quarantine")
    return rows.select("file_id", "record_no", "ip", "key", "severity", "valid")
