"""Near-duplicate documents by weighted word shingles.

Each document is the set of its five-word shingles, weighted by how often they
occur in it and how few documents have them. Improved consistent weighted
sampling draws samples from such a set so that two documents draw the same one
with a probability equal to their weighted Jaccard similarity. Samples are
banded into buckets; candidates from the buckets are checked exactly.

In a bucket all documents are compared with one of them, the one with the most
neighbours. Some similar documents never meet in a bucket, or not with that one.
But two documents can only be similar if they share one of their rarest shingles.
So all documents that share one and are not connected yet are compared as well,
and no similar pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.llm.linking import led_pairs, no_labels, shared_buckets, unsettled
from scanlake.llm.words import mix, shingle_hashes, slices, word_hashes
from scanlake.operators.graph import connected_components
from scanlake.operators.joins import dimension_join
from scanlake.operators.storage import discard, keep, new_store, persist

SIMILARITY = 0.8
BANDS, ROWS = 12, 4
# Document frequencies are counted for this many classes of shingles, so the
# table has the same size for any corpus.
FREQUENCY_CLASSES = 1 << 18
# A shingle of one document weighs this much more than one that all have.
RARITY = 0.5
# Candidates up to this number are sent to every task (about 50 bytes each).
BROADCAST_IDS = 1_000_000

_HASH_BITS = np.uint64(48)


def weighted_shingles(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the distinct shingles of some texts, in order, and their weights.
    The upper 16 bits of a key are the text's row."""
    hashes, rows = shingle_hashes(*word_hashes(data, offsets))
    keys = np.sort((rows.astype(np.uint64) << _HASH_BITS) | (hashes >> np.uint64(16)))
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(heads, len(keys))).astype(np.float32)
    keys = keys[heads]
    return keys, counts if rarity is None else counts * rarity[frequency_class(keys)]


def frequency_class(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(FREQUENCY_CLASSES - 1)).astype(np.int64)


def _short_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of at most 2**16 texts."""
    for start in range(0, len(texts), 1 << 16):
        for first, data, offsets in slices(texts.slice(start, 1 << 16)):
            yield start + first, data, offsets


def class_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many rows of ``texts`` (one column) hold each class of shingles, and the number of rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = np.zeros(FREQUENCY_CLASSES, np.int64), 0
        for batch in batches:
            documents += len(batch)
            for _, data, offsets in _short_slices(batch[0]):
                found += np.bincount(frequency_class(weighted_shingles(data, offsets, None)[0]), minlength=FREQUENCY_CLASSES)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], documents))], names=["class", "documents"])

    rows = texts.mapInArrow(count, "class long, documents long").groupBy("class").agg(F.sum("documents").alias("documents")).toArrow()
    classes, found = rows["class"].to_numpy(), rows["documents"].to_numpy()
    table = np.zeros(FREQUENCY_CLASSES, np.int64)
    table[classes[classes >= 0]] = found[classes >= 0]
    return table, int(found[classes < 0].sum())


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """The rarity weight of each class of shingles, from all rows of ``texts``."""
    table, total = class_frequencies(texts)
    share = np.log1p(np.minimum(table, total)) / max(np.log1p(total), 1e-9)
    return (1 + RARITY * (1 - share)).astype(np.float32)


def _gamma_quantiles(n: int) -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, at the middles of n equal steps."""
    grid = np.linspace(0, 40, 1 << 20)
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + grid) * np.exp(-grid), grid)


class WeightedSampler:
    """Draws ``samples`` consistent weighted samples from each text's shingles."""

    def __init__(self, samples: int):
        steps = _gamma_quantiles(1 << 16)
        self.spread = steps.astype(np.float32)
        self.log_rank = np.log(_gamma_quantiles(1 << 18)).astype(np.float32)
        self.seeds = mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)

    def draw(self, keys: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
        """One row for each text. The drawn shingle's value stands for it: it
        depends on the shingle and its weight step alone. Zero: no shingles."""
        out = np.zeros((texts, len(self.seeds)), np.uint32)
        if not len(keys):
            return out
        owner = (keys >> _HASH_BITS).astype(np.int64)
        heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        shingles = mix(keys & np.uint64((1 << 48) - 1))
        log_weight = np.log(weights)
        for k, seed in enumerate(self.seeds):
            h = shingles * seed
            h ^= h >> np.uint64(29)
            spread = self.spread[(h >> np.uint64(48)).astype(np.uint16)]
            shift = ((h >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2**-16)
            step = np.floor(log_weight / spread + shift)
            value = self.log_rank[(h & np.uint64((1 << 18) - 1)).astype(np.int32)] - spread * (step - shift + 1)
            out[owner[heads], k] = np.minimum.reduceat(value, heads).view(np.uint32)
        return out


def rarest(keys: np.ndarray, weights: np.ndarray, rank: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """The rarest shingles of some texts, as many as leave less than ``similarity``
    of a text's weight. Two similar texts share one. ``rank`` orders the classes of
    shingles, 16 bits each, rare ones first. Returns by shingle: the text's row, the
    shingle and the weight from it on, which for a text's first is its whole weight."""
    rows = (keys >> _HASH_BITS).astype(np.int64)
    # Shingles of one rank stay in the order of their keys, which all texts have in common.
    order = np.argsort((rows << 16) | rank[frequency_class(keys)], kind="stable")
    weights = weights[order].astype(float)
    before = np.cumsum(weights) - weights
    total = np.bincount(rows, weights)
    rest = total[rows] - (before - before[np.searchsorted(rows, rows)])
    kept = rest >= similarity * total[rows] - 1e-3
    return rows[kept], (keys[order[kept]] & np.uint64((1 << 48) - 1)).astype(np.int64), rest[kept].astype(np.float32)


def _signatures(docs: DataFrame, rarity, bands: int, rows: int, similarity: float) -> DataFrame:
    """``id``, ``content`` (equal for texts of the same words), ``bands``, the
    bucket keys, and ``rarest`` and ``rest``, the rarest shingles and the weight from
    each on. A text without words has the keys 0 and no shingles."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(bands * rows)
        rank = ((1 + RARITY - rarity.value) / RARITY * 65535).clip(0, 65535).astype(np.int64)
        for batch in batches:
            keys = np.zeros((len(batch), bands), np.uint64)
            counts, rare, left = np.zeros(len(batch), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
            for first, data, offsets in _short_slices(batch[1]):
                n = len(offsets) - 1
                found, weights = weighted_shingles(data, offsets, rarity.value)
                owners, shingles, rest = rarest(found, weights, rank, similarity)
                counts[first:first + n] = np.bincount(owners, minlength=n)
                rare.append(shingles)
                left.append(rest)
                drawn = sampler.draw(found, weights, n).astype(np.uint64).reshape(n, bands, rows)
                band = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands))
                for r in range(rows):
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + drawn[:, :, r])
                band[~drawn.any((1, 2))] = 0
                keys[first:first + n] = band
            lists = lambda ends, flat: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            ends = np.append(0, np.cumsum(counts))
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[2], lists(np.arange(len(batch) + 1) * bands, keys.ravel().view(np.int64)),
                 lists(ends, np.concatenate(rare)), lists(ends, np.concatenate(left))], names=["id", "content", "bands", "rarest", "rest"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, content binary, bands array<long>, rarest array<long>, rest array<float>")


def _similar(pairs: DataFrame, texts: DataFrame, rarity, similarity: float) -> DataFrame:
    """The pairs whose texts have at least this weighted Jaccard similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for first, data, offsets in _short_slices(batch["text_a"]):
                n = len(offsets) - 1
                a, in_a = weighted_shingles(data, offsets, rarity.value)
                b, in_b = np.zeros(0, np.uint64), np.zeros(0, np.float32)
                for at, other, ends in _short_slices(batch["text_b"].slice(first, n)):
                    keys, weights = weighted_shingles(other, ends, rarity.value)
                    b, in_b = np.append(b, keys + (np.uint64(at) << _HASH_BITS)), np.append(in_b, weights)
                _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                of = lambda keys, weights: np.bincount((keys >> _HASH_BITS).astype(np.int64), weights, minlength=n)
                common = of(a[i], np.minimum(in_a[i], in_b[j]))
                keep[first:first + n] = common >= similarity * np.maximum(of(a, in_a) + of(b, in_b) - common, 1e-9) - 1e-6
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    kind = pairs.schema["a"].dataType.simpleString()
    side = lambda c: texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(check, f"a {kind}, b {kind}")


def _shared_shingles(signed: DataFrame) -> DataFrame:
    """``shingle``, ``id`` and ``mark`` for the rare shingles that several texts have.
    The mark has the weight from that shingle on and that of the whole text."""
    contents = signed.where("bands[0] != 0").groupBy("content").agg(F.first(F.struct("rarest", "rest")).alias("own"))
    rows = (contents.select(F.xxhash64("content").alias("key"), F.col("own.rest")[0].alias("total"), F.explode(F.arrays_zip("own.rarest", "own.rest")).alias("at"))
            .select("key", "total", F.col("at.rarest").alias("shingle"), F.col("at.rest").alias("rest")))
    # Most rare shingles are in one text only, so most rows end here.
    same = Window.partitionBy("shingle")
    shared = keep(rows.withColumns({"low": F.min("key").over(same), "high": F.max("key").over(same)}).where("low != high")
                  .select("shingle", "key", F.struct("rest", "total").alias("mark")))
    ids = signed.select(F.col("content").alias("id")).distinct().withColumn("key", F.xxhash64("id"))
    named = keep(shared.join(ids, "key").select("shingle", "id", "mark"))
    discard(shared)
    return named


def _meeting(shingles: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of rare shingles that still hold several components, with
    the ``largest`` of these and the member in which the shingle comes ``first``."""
    labelled = shingles.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = labelled.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("mark.rest", "id")).alias("first"))
    buckets = (counts.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("top"), F.max("first").alias("first"), F.count(F.lit(1)).alias("components"))
               .where("components > 1").select("shingle", F.col("top.component").alias("largest"), F.col("first.id").alias("first")))
    return keep(labelled.join(buckets, "shingle").withColumnRenamed("shingle", "bucket"))


def _bucket_links(shared: DataFrame, similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id`` and ``component`` of all texts that are similar to the one with the
    most neighbours in a bucket."""
    members = unsettled(shared, no_labels(shared))
    pairs = keep(led_pairs(members, F.col("id") == F.col("top")))
    discard(members)
    links = similar(pairs)
    labels = keep(connected_components(links))
    discard(pairs, links)
    return labels


def _all_links(labels: DataFrame, shingles: DataFrame, similar: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """``labels`` with all links added between texts of different components."""
    # From their first common shingle on, similar texts have enough weight left.
    share = similarity / (1 + similarity) * (1 - 1e-6)
    near = lambda x, y: F.least(x["rest"], y["rest"]) >= share * (x["total"] + y["total"]) - 1e-2
    # One leader for each shingle links most of what belongs together. Then all
    # texts outside a shingle's largest component look for partners there.
    for leads in (F.col("id") == F.col("first"), F.col("component") != F.col("largest")):
        meeting = _meeting(shingles, labels)
        pairs = keep(led_pairs(meeting, leads, near))
        discard(meeting)
        found = similar(pairs)
        # What is linked so far goes on as one link for each text.
        known = labels.select(F.col("id").alias("a"), F.col("component").alias("b"))
        last, labels = labels, keep(connected_components(known.unionAll(found)))
        discard(pairs, found, last)
    return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``class_id``,
    ``class_size`` and ``kept``.

    Documents of the same words, or linked by a chain of pairs of at least
    ``similarity``, are one class; its id is the smallest document id in it and
    that document is kept. A text of fewer than five words has one shingle, so
    it only matches the same words. Null, empty and blank texts are copies of each other.
    Repeated rows are copies too, and one of them is kept. Rows without an id
    are never kept in a class that has an id. Other columns are ignored.
    """
    spark = docs.sparkSession
    store = new_store(spark, "near-dedup")
    words = F.trim(F.regexp_replace(F.coalesce(docs[text], F.lit("")), r"[\x20\x09-\x0D]+", " "))
    plain = docs.select(docs[key].alias("id"), docs[text].alias("text"), F.unhex(F.md5(words)).alias("content"))
    rarity = spark.sparkContext.broadcast(shingle_rarity(docs.select(docs[text])))
    signed = persist(_signatures(plain, rarity, bands, rows, similarity), f"{store}/signatures")
    # Equal texts are one vertex, named by the hash of their words.
    contents = signed.where("bands[0] != 0").groupBy("content").agg(F.first("bands").alias("bands"))
    members = (contents.select(F.col("content").alias("id"), F.posexplode("bands").alias("band", "value"))
               .select(F.xxhash64("band", "value").alias("bucket"), "id"))
    shared = shared_buckets(members)

    def similar(pairs: DataFrame) -> DataFrame:
        wanted = keep(pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct())
        texts = keep(dimension_join(plain.select("text", "content"), wanted, "content", "left_semi", max_rows=BROADCAST_IDS)
                     .groupBy(F.col("content").alias("id")).agg(F.first("text").alias("text")), "texts")
        found = keep(_similar(pairs, texts, rarity, similarity))
        discard(wanted, texts)
        return found

    labels = _bucket_links(shared, similar)
    discard(shared)
    shingles = _shared_shingles(signed)
    links = _all_links(labels, shingles, similar, similarity)
    discard(shingles)
    copies = signed.groupBy("content", "id").agg(F.count(F.lit(1)).alias("copies"))
    found = persist(copies.join(links.withColumnRenamed("id", "content"), "content", "left")
                    .withColumn("class", F.coalesce("component", "content")), f"{store}/classes")
    place = F.struct(F.col("id").isNull(), "id", "content")
    classes = found.groupBy("class").agg(F.min("id").alias("class_id"), F.sum("copies").alias("class_size"), F.min(place).alias("first"))
    return (found.join(classes, "class").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(F.col("id").alias("doc_id"), "class_id", "class_size",
                    (place.eqNullSafe(F.col("first")) & (F.col("copy") == 1)).alias("kept"), "content", "copies"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns."""
    words = F.trim(F.regexp_replace(F.coalesce(docs[text], F.lit("")), r"[\x20\x09-\x0D]+", " "))
    kept = near_duplicates(docs, key, text).where("kept").select(F.col("doc_id").alias("_id"), F.col("content").alias("_kept"), "copies")
    kept = persist(kept, f"{new_store(docs.sparkSession, 'near-dedup')}/kept")
    rows = docs.withColumn("_content", F.unhex(F.md5(words)))
    found = rows.join(kept, rows[key].eqNullSafe(F.col("_id")) & (F.col("_content") == F.col("_kept")), "left_semi")
    if not kept.where("copies > 1").isEmpty():  # rows that repeat both id and words
        found = found.dropDuplicates([key, "_content"])
    return found.select(*docs.columns)
