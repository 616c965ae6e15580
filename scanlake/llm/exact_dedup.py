"""Exact deduplication of deliveries against what was kept before.

What earlier deliveries hold is an immutable snapshot: a table of digests with
the document that stays for each, and a static filter for each bucket of
digests. A new delivery is grouped by digest first. The filters then pass most
of its digests as new without touching the snapshot; the rest joins the exact
digests, byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanlake.llm import fuse_filter
from scanlake.operators.storage import new_store, persist

# Digests in a bucket, so in one filter and one task.
BUCKET_DIGESTS = 100_000


def normalised(text: Column) -> Column:
    """Text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _place(key: Column, kind: T.DataType) -> Column:
    """A number that never falls as the key rises; text by its first six bytes."""
    if isinstance(kind, T.NumericType):
        return key.cast("double")
    return F.conv(F.rpad(F.substring(F.hex(key.cast("string")), 1, 12), 12, "0"), 16, 10).cast("double")


def digest_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``digest`` (SHA-256 of the normalised text), ``doc_id`` and ``copies``,
    the number of rows with both."""
    return (docs.select(F.unhex(F.sha2(normalised(docs[text]), 256)).alias("digest"), docs[key].alias("doc_id"))
            .groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("copies")))


def _bucketed(digests: DataFrame, buckets: int) -> DataFrame:
    return digests.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))


def _short(column: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.frombuffer(b"".join(x[:8] for x in column.to_pylist()), "<u8")


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One static filter for each bucket of the snapshot's digests."""
    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"][:1], "filter": pa.array([fuse_filter.build(_short(table["digest"]))], pa.binary())})

    return _bucketed(snapshot.select("digest"), buckets).groupBy("bucket").applyInArrow(build, "bucket int, filter binary")


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``incoming`` that the snapshot may hold."""
    def look(digests: pa.Table, filter_: pa.Table) -> pa.Table:
        digests = digests.select(["digest"])
        if not len(filter_) or not len(digests):
            return digests.slice(0, 0)
        return digests.filter(pa.array(fuse_filter.may_hold(filter_["filter"][0].as_py(), _short(digests["digest"]))))

    return (_bucketed(incoming.select("digest"), buckets).groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInArrow(look, "digest binary"))


def add_delivery(delivery: DataFrame, snapshot: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The delivery's own digests with the document that stays: that of the
    snapshot where it holds the digest, else the delivery's smallest key.

    ``delivery`` comes from :func:`digest_documents`, ``snapshot`` has
    ``digest`` and ``keep_id``. Returns ``digest``, ``keep_id``, ``rows`` (of
    the delivery) and ``known``.
    """
    groups = delivery.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.sum("copies").alias("rows"))
    known = screen(groups, filters, buckets).join(snapshot.select("digest", "keep_id"), "digest")
    return (groups.join(known.withColumn("known", F.lit(True)), "digest", "left")
            .select("digest", F.when(F.col("known"), F.col("keep_id")).otherwise(F.col("first_id")).alias("keep_id"), "rows",
                    F.coalesce("known", F.lit(False)).alias("known")))


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text", deliveries: int = 2,
                bucket_digests: int = BUCKET_DIGESTS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    Documents come in by rising key, cut into ``deliveries`` at equal steps of
    the key, and each delivery is held against the snapshot of those before.
    Of equal texts the smallest key stays, once: if that row is repeated, the
    repeats go. Null texts equal empty ones. Rows without a key come last and
    only stay if no row of their group has a key. Keys are numbers, dates or
    text. Other columns are ignored.
    """
    spark = docs.sparkSession
    store = new_store(spark, "exact-dedup")
    digests = persist(digest_documents(docs, key, text), f"{store}/digests")
    place = _place(F.col("doc_id"), digests.schema["doc_id"].dataType)
    low, high, rows = digests.agg(F.min(place), F.max(place), F.count(F.lit(1))).first()
    buckets = max(1, -(-rows // bucket_digests))
    snapshot, groups = None, None
    for i in range(deliveries):
        step = F.lit(0) if low == high or low is None else F.least(
            F.floor((place - F.lit(low)) / F.lit((high - low) / deliveries)), F.lit(deliveries - 1))
        delivery = digests.where(F.coalesce(step, F.lit(deliveries - 1)) == i)
        if snapshot is None:
            found = delivery.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("rows"))
            found = found.withColumn("known", F.lit(False))
        else:
            filters = persist(build_filters(snapshot, buckets), f"{store}/filters-{i}")
            found = add_delivery(delivery, snapshot, filters, buckets)
        found = persist(found, f"{store}/groups-{i}")
        fresh = found.where(~F.col("known")).select("digest", "keep_id")
        snapshot = fresh if snapshot is None else snapshot.unionAll(fresh)
        found = found.withColumn("delivery", F.lit(i))
        groups = found if groups is None else groups.unionAll(found)
    # The last delivery that brought a text says which document stays: the one it was found to repeat.
    totals = groups.groupBy("digest").agg(F.max_by("keep_id", "delivery").alias("keep_id"), F.sum("rows").alias("group_size"))
    # Equal rows were counted, not carried; write each out again.
    out = digests.join(totals, "digest").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return out.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
