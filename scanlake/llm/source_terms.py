"""How sources of a corpus differ in their words.

Terms are runs of letters A to Z and characters beyond ASCII. They are never
turned into strings to be counted: pointers to their starts in the Arrow
buffer are sorted by the text they point at, eight bytes at a time, and only
pointers that are still equal go on to the next eight bytes (a multikey
quicksort with long characters). Runs of equal pointers give the occurrences of
a term by source and the number of documents that have it. Each task sorts the
slices of its own shard; Spark adds up the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.llm.words import LOWER, slices, word_spans
from scanlake.operators.storage import discard, keep

# A term counts in a language if this many documents there have it.
MIN_DOCUMENTS = 30
# Occurrences added to each term, so that a term a source lacks has a share too.
PRIOR = 5
# Shares are whole numbers of billionths, plus one.
SCALE = 10**9
# Terms listed for each source.
TOP_TERMS = 50
# Bytes of text whose words are sorted together.
SORTED_BYTES = 1 << 22
# Terms times sources that one task compares at once (8 bytes each).
CELLS = 1 << 20

IS_TERM = np.zeros(256, bool)
IS_TERM[65:91] = IS_TERM[97:123] = IS_TERM[128:] = True


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of words by their bytes, and for each place in it whether a
    new word begins there."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    window = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def key(words: np.ndarray, depth: int) -> np.ndarray:
        """Eight bytes of each word from ``depth`` on; none past its end."""
        left = np.clip(ends[words] - starts[words] - depth, 0, 8)
        at = np.where(left > 0, starts[words] + depth, len(data))
        unused = (8 * (8 - left)).astype(np.uint64)
        return np.where(left > 0, window[at].astype(np.uint64) >> unused << unused, np.uint64(0))

    order = np.arange(len(starts))
    fresh = np.arange(len(starts)) == 0
    places, depth = order.copy(), 0
    while len(places):
        words = order[places]
        keys, runs = key(words, depth), np.cumsum(fresh)[places]
        by = np.lexsort((keys, runs)) if depth else np.argsort(keys)
        order[places] = words[by]
        keys = keys[by]
        changed = np.concatenate([[False], (keys[1:] != keys[:-1]) & (runs[1:] == runs[:-1])])
        fresh[places[changed]] = True
        # Runs of several words that are not at their end are open still.
        depth += 8
        alone = fresh & np.append(fresh[1:], True)
        places = places[~alone[places] & (keys & np.uint64(0xFF) != 0)]
    return order, fresh


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Term, group, occurrences and documents for the texts of some groups."""
    starts, ends = word_spans(IS_TERM[data], offsets)
    data = LOWER[data]
    order, fresh = sort_pointers(data, starts, ends)
    rows = (np.searchsorted(offsets, starts, "right") - 1)[order]
    # First the occurrences in each document, then those in each group.
    pairs, found = np.unique((np.cumsum(fresh) - 1) << 32 | rows, return_counts=True)
    keys, at = np.unique(pairs >> 32 << 32 | groups[pairs & 0xFFFFFFFF], return_inverse=True)
    firsts = order[fresh]
    lengths = ends[firsts] - starts[firsts]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    letters = data[np.arange(bounds[-1]) + np.repeat(starts[firsts] - bounds[:-1], lengths)]
    terms = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))
    return (terms.take(pa.array(keys >> 32)), keys & 0xFFFFFFFF, np.bincount(at, found, len(keys)).astype(np.int64), np.bincount(at, minlength=len(keys)))


def _parts(data: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """A long text in parts of about ``size`` bytes that cut no term."""
    while len(data) > size:
        breaks = np.flatnonzero(~IS_TERM[data[size:]])
        cut = size + int(breaks[0]) if len(breaks) else len(data)
        yield data[:cut]
        data = data[cut:]
    yield data


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term by ``lang`` and
    ``source``, with one row without a term for each language and source.
    ``docs`` has the columns lang, source and text, none of them null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (batch[c].dictionary_encode() for c in ("lang", "source"))
            codes = langs.indices.to_numpy().astype(np.int64) * max(1, len(sources.dictionary)) + sources.indices.to_numpy()
            names, groups = np.unique(codes, return_inverse=True)
            if not len(names):
                continue
            of = lambda table, codes: table.take(pa.array(codes))
            lang, source = of(langs.dictionary, names // len(sources.dictionary)), of(sources.dictionary, names % len(sources.dictionary))

            def rows(terms, group, n, documents):
                return pa.RecordBatch.from_arrays([of(lang, group), of(source, group), terms.cast(pa.string()), pa.array(n), pa.array(documents)],
                                                  names=["lang", "source", "term", "n", "docs"])

            none = np.zeros(len(names), np.int64)
            yield rows(pa.nulls(len(names), pa.string()), np.arange(len(names)), none, none)
            for first, data, offsets in slices(batch["text"], SORTED_BYTES):
                own = groups[first:first + len(offsets) - 1]
                if len(data) <= 2 * SORTED_BYTES:
                    yield rows(*count_terms(data, offsets, own))
                    continue
                # One long text, counted in parts; it is one document for each term.
                counted = [count_terms(part, np.array([0, len(part)]), own) for part in _parts(data, SORTED_BYTES)]
                table = pa.table({"term": pa.chunked_array([c[0] for c in counted]), "n": np.concatenate([c[2] for c in counted])})
                table = table.group_by("term").aggregate([("n", "sum")])
                yield rows(table["term"].combine_chunks(), np.full(len(table), own[0]), table["n_sum"].to_numpy(), np.ones(len(table), np.int64))

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total) for counts up to the total, digit by
    digit so that no product leaves 64 bits."""
    left, out = count, np.zeros_like(count)
    for _ in range(3):
        digit, left = np.divmod(left * 1000, total)
        out = out * 1000 + digit
    return out + 1


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Differences between the sources of one language over some of its terms,
    and the terms that each source has most in excess."""
    lang, names = sources["lang"][0], sources["source"].combine_chunks()
    found = terms["found"].combine_chunks()
    counts = np.zeros((len(terms), len(names)), np.int64)
    flat = found.flatten()
    counts[pc.list_parent_indices(found).to_numpy(), pc.index_in(flat.field("source"), names).to_numpy()] = flat.field("n").to_numpy()
    added = PRIOR * sources["terms"][0].as_py()
    own = share(counts + PRIOR, sources["n"].to_numpy() + added) if len(terms) else counts
    common = share(terms["n"].to_numpy() + PRIOR, np.int64(sources["lang_n"][0].as_py() + added))[:, None] if len(terms) else own
    place = np.empty(len(terms), np.int64)
    place[pc.array_sort_indices(terms["term"].combine_chunks()).to_numpy()] = np.arange(len(terms))
    out = []

    def add(source: int, part: str, items: pa.Array, values: np.ndarray) -> None:
        n = len(items)
        out.append(pa.table([pa.repeat(lang, n), pa.repeat(names[source], n), pa.repeat(pa.scalar(part), n), items, pa.array(values)],
                            names=["lang", "source", "part", "item", "value"]))

    for s in range(len(names)):
        others = np.flatnonzero(np.arange(len(names)) != s)
        add(s, "pair", names.take(pa.array(others)), np.abs(own - own[:, [s]]).sum(0)[others])
        excess = own[:, s] - common[:, 0] if len(terms) else np.zeros(0, np.int64)
        more = np.flatnonzero((excess > 0) & (counts[:, s] > 0))
        more = more[np.lexsort((place[more], -excess[more]))][:TOP_TERMS]
        add(s, "term", terms["term"].combine_chunks().take(pa.array(more)), excess[more])
    return pa.concat_tables(out)


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Rows of two kinds for each language and source (columns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``):

    - ``pair``: how far each other source of the language is from this one: the
      sum of the differences between their shares of each term;
    - ``term``: the terms this source has more of than the language as a whole,
      by the difference, up to rank ``TOP_TERMS``.

    Terms are those in at least ``min_documents`` documents of the language. A
    term's share is 1 + floor(SCALE * (count + PRIOR) / (all counts + PRIOR * terms)).
    Null texts, languages and sources count as empty. Repeated rows count as
    often as they come. Sources without terms take part in the pairs. Other
    columns are ignored.
    """
    filled: list[Column] = [F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counts = keep(term_counts(docs.select(*filled)), "terms")
    terms = keep(counts.where("term is not null").groupBy("lang", "term")
                 .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("found"))
                 .where(F.col("docs") >= min_documents).drop("docs"))
    totals = terms.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, "n")
    langs = (sources.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"), F.sum("n").alias("lang_n"))
             .join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0, "terms")
             # So many slices that the counts of one fit into a task.
             .withColumn("slices", F.greatest(F.lit(1), F.ceil(F.col("sources") * F.col("terms") / CELLS))))
    langs = keep(langs)
    slice_of = F.pmod(F.xxhash64("term"), F.col("slices")).alias("slice")
    left = terms.join(langs.select("lang", "slices"), "lang").select("lang", slice_of, "term", "n", "found")
    right = sources.join(langs, "lang").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
                                               "source", "n", "lang_n", "terms")
    compared = (left.groupBy("lang", "slice").cogroup(right.groupBy("lang", "slice"))
                .applyInArrow(_compare, "lang string, source string, part string, item string, value long"))
    rows = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = keep(rows.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))
    discard(counts, terms, langs)
    return ranked
