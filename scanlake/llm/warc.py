"""Web archives with a two-level capture index.

Pages are written as WARC files in the order in which they are read, without a
shuffle. Equal payloads are stored once; other captures of them become revisit
records. Only the index is sorted: it holds the captures by URL key, which has the
host's name back to front so that a site's pages stand together, in compressed
blocks; a sparse directory has the first key of each block. A lookup searches the directory and one block, and
then reads only the byte ranges it needs.
"""

from __future__ import annotations

import bisect
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlake.operators.joins import dimension_join
from scanlake.operators.storage import discard, keep, persist

# Payloads from this size on are stored once.
MIN_SHARED_BYTES = 1000
# Bytes of payloads in one archive file, about.
FILE_BYTES = 64 << 20
# Captures in a block, at least, and blocks in the directory, at most. Blocks
# grow beyond that, so the directory fits into every task.
BLOCK_CAPTURES, MAX_BLOCKS = 1000, 100_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"


def one_line(url: Column) -> Column:
    """A URL with its line breaks percent-encoded; null as an empty one."""
    return F.regexp_replace(F.regexp_replace(F.coalesce(url, F.lit("")), "\r", "%0D"), "\n", "%0A")


def url_key(url: Column) -> Column:
    """``http://www.example.com/a`` as ``com,example,www)/a``; null as an empty
    key. Line breaks are encoded as in the archive, so such URLs are found too."""
    url = one_line(url)
    found = lambda group: F.regexp_extract(url, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)(.*)$", group)
    host = F.array_join(F.reverse(F.split(F.lower(found(1)), r"\.")), ",")
    return F.when(url == "", F.lit("")).otherwise(F.concat(host, F.lit(")"), found(2)))


def write_archive(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record for each row of ``pages`` to WARC files in ``path``.

    Of equal payloads of at least ``MIN_SHARED_BYTES`` the one with the largest
    page id is a response record and the others are revisits of it; if that
    page is repeated, one of its rows is the response. Null pages are empty.
    Line breaks in a URL are percent-encoded. Rows without an id never stand for
    others unless all rows of their payload lack one. Other columns are ignored.
    """
    rows = pages.select(
        pages[page].cast("string").alias("page"), pages[page].alias("number"), F.coalesce(pages[html], F.lit("")).alias("html"),
        one_line(pages[url]).alias("url"))
    rows = rows.withColumn("digest", F.sha1("html")).withColumn("bytes", F.octet_length("html"))
    # Only payloads that come up again need a decision. ``copies`` counts the rows
    # that repeat the page, URL and payload chosen as response.
    again = keep(rows.where(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest", "number", "url").agg(F.count(F.lit(1)).alias("copies"))
                 .groupBy("digest").agg(F.max(F.struct("number", "url", "copies")).alias("latest"), F.sum("copies").alias("captures"))
                 .where("captures > 1").select("digest", "latest"))
    size, count = rows.agg(F.sum("bytes"), F.count(F.lit(1))).first()
    joined = dimension_join(rows, again, "digest", "left")
    best = F.struct("number", "url").eqNullSafe(F.struct("latest.number", "latest.url"))
    rows = joined.withColumn("revisit", F.col("latest").isNotNull() & ~best)
    if not again.where("latest.copies > 1").isEmpty():
        repeated = F.col("latest").isNotNull() & best & (F.col("latest.copies") > 1)
        nth = F.row_number().over(Window.partitionBy("digest").orderBy("number"))
        rows = rows.where(~repeated).unionByName(rows.where(repeated).withColumn("revisit", nth > 1))
    revisit = F.col("revisit")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(RECORD_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", name(F.col("page"))), field("WARC-Target-URI", F.col("url")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(REVISIT_PROFILE)), field("WARC-Refers-To", name(F.col("latest.number"))))).otherwise(F.lit("")),
        field("Content-Type", F.lit("application/http;msgtype=response")), field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    # Spark's text writer ends each row with the record separator; commits and
    # retries of tasks are its own.
    (rows.select(record.alias("value")).write.option("lineSep", RECORD_END)
     .option("maxRecordsPerFile", max(1, FILE_BYTES * count // max(1, size or 0))).text(path))
    discard(again)


@dataclass
class Record:
    """One record: its named fields, its block, and where it lies."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def parse_records(data: bytes) -> Iterator[Record]:
    """The records of an archive, one after the other."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body - 4].decode("utf-8").split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        end = body + int(fields["Content-Length"])
        yield Record(fields, data[body:end], at, end - at)
        at = end + len(RECORD_END)


CAPTURE = "key string, file string, offset long, length long"


def _captures(spark: SparkSession, path: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                found = [(r.fields["WARC-Target-URI"], r.offset, r.length) for r in parse_records(content.as_py())]
                urls, offsets, lengths = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(urls, pa.string()), pa.array([file.as_py()] * len(found), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["url", "file", "offset", "length"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    found = files.mapInArrow(scan, "url string, file string, offset long, length long")
    return found.select(url_key(F.col("url")).alias("key"), "file", "offset", "length")


def build_index(spark: SparkSession, archive: str, index: str) -> DataFrame:
    """Index the files of ``archive``; writes and returns the blocks:
    ``block`` (their order), ``first_key``, ``last_key`` and ``captures``."""
    found = persist(_captures(spark, archive), f"{index}/captures")
    size = max(BLOCK_CAPTURES, -(-2 * found.count() // MAX_BLOCKS))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []

        def block(rows: list[dict]) -> pa.RecordBatch:
            content = zlib.compress(json.dumps([list(r.values()) for r in rows]).encode())
            return pa.RecordBatch.from_pylist([{"first_key": rows[0]["key"], "last_key": rows[-1]["key"], "captures": content}])

        for batch in batches:
            waiting += batch.to_pylist()
            while len(waiting) >= size:
                yield block(waiting[:size])
                waiting = waiting[size:]
        if waiting:
            yield block(waiting)

    ordered = found.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    blocks = ordered.mapInArrow(compress, "first_key string, last_key string, captures binary")
    return persist(blocks.withColumn("block", F.monotonically_increasing_id()), f"{index}/blocks")


def locate(blocks: DataFrame, urls: DataFrame) -> DataFrame:
    """All captures of the URLs in the only column of ``urls``: ``key``,
    ``file``, ``offset`` and ``length``. Repeated URLs count once."""
    directory = sorted((r.first_key.encode(), r.last_key.encode(), r.block) for r in blocks.select("first_key", "last_key", "block").collect())
    firsts, lasts = [x[0] for x in directory], [x[1] for x in directory]
    shared = blocks.sparkSession.sparkContext.broadcast((firsts, lasts, [x[2] for x in directory]))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, lasts, numbers = shared.value
        for batch in batches:
            keys, found = [], []
            for key in batch["key"].to_pylist():
                # A much captured URL may fill several blocks.
                span = range(bisect.bisect_left(lasts, key.encode()), bisect.bisect_right(firsts, key.encode()))
                keys += [key] * len(span)
                found += [numbers[i] for i in span]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(found, pa.int64())], names=["key", "block"])

    def search(wanted: pa.Table, block: pa.Table) -> pa.Table:
        rows = json.loads(zlib.decompress(block["captures"][0].as_py())) if len(block) else []
        keys = [r[0].encode() for r in rows]
        found = []
        for key in wanted["key"].to_pylist():
            found += rows[bisect.bisect_left(keys, key.encode()):bisect.bisect_right(keys, key.encode())]
        columns = list(zip(*found, strict=True)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                        names=["key", "file", "offset", "length"])

    keys = urls.select(url_key(urls[urls.columns[0]]).alias("key")).distinct()
    return (keys.mapInArrow(choose, "key string, block long").groupBy("block")
            .cogroup(blocks.select("block", "captures").groupBy("block")).applyInArrow(search, CAPTURE))


def _open(uri: str) -> pa.NativeFile:
    uri = re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "file:///", uri))
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def read_captures(captures: DataFrame) -> DataFrame:
    """Read the byte ranges of located captures: ``page``, ``url``,
    ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and
    ``payload``, which is null for revisits."""
    schema = ("page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")
    names = [c.split()[0] for c in schema.split(", ")]
    number = lambda name: name[len("<urn:page:"):-1] or None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for r in batch.slice(start, 500).to_pylist():
                    if r["file"] != name:
                        name, file = r["file"], _open(r["file"])
                    record = next(parse_records(file.read_at(r["length"], r["offset"])))
                    http, payload = record.block.split(b"\r\n\r\n", 1)
                    kind = record.fields["WARC-Type"]
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    refers = record.fields.get("WARC-Refers-To")
                    rows.append((number(record.fields["WARC-Record-ID"]), record.fields["WARC-Target-URI"], kind, refers and number(refers), length,
                                 record.fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload if kind == "response" else None))
                types = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    # Captures of one file go to few tasks, which read it from front to back.
    ordered = captures.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, schema)
