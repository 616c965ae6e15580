"""CSV text of raw export files, parsed into records with Spark expressions.

A file's text is one cell, and everything happens within its row: a regular
expression cuts it into records (a line end inside quotes ends none), another
cuts records into fields, and the header becomes an array beside the records.
No step moves data between tasks, so files are parsed where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.cells import CSV_NULL_TOKENS
from scanlake.sources.dialects import QID_COLUMNS, R7_COLUMNS

# A first line starting with this text is a report banner, not the header.
BANNER_PREFIX = "Scan Report"

# One CSV field after its comma: quoted with doubled quotes, or bare. Records
# are matched with a comma in front, so every match consumes its comma and
# no match is empty (an empty match would let the matcher skip a comma).
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# One record with its line end. A quote without an end runs to the end of the text.
RECORD = r'((?:[^"\n]++|"[^"]*+"?+)*+)(?:\n|\z)'


def has_banner(content: str | Column) -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return c.startswith(BANNER_PREFIX)


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: str | Column) -> Column:
    """Fields of one CSV record text, unquoted (empty text gives no fields)."""
    r = F.col(record) if isinstance(record, str) else record
    fields = F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(FIELD), 1)
    return F.when(r != "", F.transform(fields, unquote)).otherwise(F.array().cast("array<string>"))


def record_texts(export_files: DataFrame) -> DataFrame:
    """One row per file: file_id, file_name, dialect, banner (it has a banner
    line), texts (its non-blank records as written, without line ends) and
    header (the unquoted fields of the first)."""
    banner = has_banner("content")
    first_end = F.locate("\n", F.col("content"))
    after_banner = F.when(first_end > 0, F.substring("content", first_end + 1, F.length("content"))).otherwise("")
    texts = F.transform(F.regexp_extract_all(F.when(banner, after_banner).otherwise(F.col("content")), F.lit(RECORD), 1),
                        lambda r: F.regexp_replace(r, "\r$", ""))
    files = export_files.select("file_id", "file_name", "dialect", banner.alias("banner"), F.filter(texts, lambda r: r != "").alias("texts"))
    return files.withColumn("header", split_fields(F.get("texts", F.lit(0))))


def records(export_files: DataFrame) -> DataFrame:
    """One row per non-blank CSV record of every file.

    Returns file_id, file_name, dialect, banner and header as in
    :func:`record_texts`, record_no (0 for the header, data from 1), text and
    fields (unquoted field texts).
    """
    files = record_texts(export_files)
    return (files.select("file_id", "file_name", "dialect", "banner", "header", F.posexplode("texts").alias("record_no", "text"))
            .withColumns({"record_no": F.col("record_no").cast("bigint"), "fields": split_fields("text")}))


def cells(recs: DataFrame) -> DataFrame:
    """One row per data record and header column: file_id, record_no, column,
    value (null when empty or a missing-value token; short records padded)."""
    pairs = F.transform("header", lambda h, i: F.struct(h.alias("column"), F.get(F.col("fields"), i).alias("value")))
    out = recs.where(F.col("record_no") > 0).select("file_id", "record_no", F.inline(pairs))
    return out.withColumn("value", F.when(~F.col("value").isin(*CSV_NULL_TOKENS), F.col("value")))


def canonical(header: Column, dialect: Column) -> Column:
    """Header with spaces removed and lower-cased, when it is a column of the
    file's dialect; else null."""
    cand = F.lower(F.replace(header, F.lit(" "), F.lit("")))
    known = (F.when(dialect == "qid", cand.isin(*QID_COLUMNS))
             .when(dialect == "r7", cand.isin(*R7_COLUMNS)).otherwise(F.lit(False)))
    return F.when(known, cand)


def canonical_names(header: Column, dialect: Column) -> Column:
    """Canonical name of each header position; a name taken by an earlier
    position is not given again."""
    names = F.transform(header, lambda h: canonical(h, dialect))
    return F.transform(names, lambda n, i: F.when(F.array_position(names, n) == i + 1, n))


def header_map(recs: DataFrame) -> DataFrame:
    """Per file and header position: header as written and canonical name."""
    names = F.arrays_zip("header", canonical_names(F.col("header"), F.col("dialect")).alias("canonical"))
    return (recs.where(F.col("record_no") == 0).select("file_id", F.posexplode(names).alias("pos", "name"))
            .select("file_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("name.header"), F.col("name.canonical")))


def typed_rows(export_files: DataFrame, columns: tuple) -> DataFrame:
    """Data records as rows of the dialect's columns, matched by header name
    (columns the file lacks are null), with file_id, record_no and dialect."""
    names = canonical_names(F.col("header"), F.col("dialect"))
    files = record_texts(export_files).withColumn("names", names)
    # Where each column stands in a record, from 1, found once for each file.
    places = F.transform(F.array(*map(F.lit, columns)), lambda c: F.coalesce(F.array_position("names", c), F.lit(0)).cast("int"))
    data = (files.withColumn("places", places).select("file_id", "dialect", "places", F.posexplode("texts").alias("record_no", "text"))
            .where("record_no > 0").withColumn("fields", split_fields("text")))
    return data.select("file_id", F.col("record_no").cast("bigint").alias("record_no"), "dialect",
                       *[F.get("fields", F.get("places", F.lit(i)) - 1).alias(c) for i, c in enumerate(columns)])
