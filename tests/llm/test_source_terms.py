"""Term counts and divergence of sources against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scanlake.llm import source_terms


def terms_of(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_divergence(rows, least):
    """All result rows for (lang, source, text) rows."""
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        lang, source, terms = lang or "", source or "", terms_of(text)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    for lang in {lang for lang, _ in counts}:
        kept = {t for t, n in documents[lang].items() if n >= least}
        whole = sum((counts[g] for g in counts if g[0] == lang), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        p = {s: shares(counts[lang, s]) for g, s in counts if g == lang}
        q = shares(whole)
        for s in p:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in p if o != s]
            more = [(q[t] - p[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            out += [(lang, s, "pair", o, -v, k) for k, (v, _, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t, -v, k) for k, (v, _, t) in enumerate(sorted(more)[:50], 1)]
    return sorted(out)


def test_pointers_are_sorted_by_their_words():
    words = ["abcdefgh", "abcdefghi", "abcdefgh", "a", "", "abcdefghabcdefghx", "abcdefghabcdefgh", "é" * 9, "b", "abcdefghabcdefghx"] * 3
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    starts = ends - [len(w.encode()) for w in words]
    order, fresh = source_terms.sort_pointers(data, starts[starts < ends], ends[starts < ends])
    full = [w for w in words if w]
    assert [full[i] for i in order] == sorted(full, key=str.encode)
    assert fresh.sum() == len(set(full))


@pytest.mark.parametrize(("least", "cells"), [(30, source_terms.CELLS), (2, 500)])
def test_divergence_of_the_sources(spark, sf001, monkeypatch, least, cells):
    monkeypatch.setattr(source_terms, "CELLS", cells)
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "source", "text").collect()]
    # Odd rows made up for the test: nulls, no terms, a language of one source, repeats.
    rows += [(None, None, "alone"), ("en", None, None), ("en", "quiet", "1 2 3"), ("xx", "only", "word " * 40)] + [("en", "src1", "Ünïcode-Straße x_y")] * 40
    docs = spark.createDataFrame([(*r, 7, "clash") for r in rows], "lang string, source string, text string, n int, term string")
    got = source_terms.divergence(docs, least)
    assert sorted(tuple(r) for r in got.collect()) == plain_divergence(rows, least)
    assert source_terms.divergence(docs.limit(0)).count() == 0


def test_a_long_text_is_counted_in_parts(spark, monkeypatch):
    text = "some words Some more wörds, " * 2000
    monkeypatch.setattr(source_terms, "SORTED_BYTES", 1000)
    docs = spark.createDataFrame([("en", "a", text), ("en", "a", "words only")], "lang string, source string, text string")
    got = {r.term: (r.n, r.docs) for r in source_terms.term_counts(docs).collect()}
    assert got == {None: (0, 0), "some": (4000, 1), "words": (2001, 2), "more": (2000, 1), "wörds": (2000, 1), "only": (1, 1)}
