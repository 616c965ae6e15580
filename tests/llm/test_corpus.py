"""Deduplication, quality, archives and sharding against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scanlake.llm import exact_dedup, fuse_filter, hilbert, line_dedup, near_dedup, quality_model, quality_rules, warc

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lan", "mer", "tis", "ro")]


def sentence(rng, n=30):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: originals, copies, variants, odd and repeated rows."""
    rng = random.Random(5)
    rows = [(i, "\n".join(sentence(rng) for _ in range(4))) for i in range(60)]
    for i in range(20):
        words = rows[i][1].split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows.append((100 + i, " ".join(words)))
    rows += [(200 + i, rows[7][1].replace(" ", "  ")) for i in range(5)]
    return [*rows, (300, None), (301, ""), (302, " \n"), (303, "two words"), (303, "two words"), (None, rows[3][1]), (304, rows[8][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*r, "en" if r[0] else None, "s", "clash") for r in texts], "doc_id long, text string, lang string, source string, kept string")


def test_filter_holds_its_digests():
    for n in (0, 1, 2, 50, 5000):
        own = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
        built = fuse_filter.build(own)
        assert fuse_filter.may_hold(built, own).all()
        others = np.random.default_rng(99).integers(0, 2**63, 20_000).astype(np.uint64)
        assert fuse_filter.may_hold(built, others).mean() < 0.01


def test_exact_copies_keep_the_smallest_id(docs, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()].append(i)
    got = exact_dedup.deduplicate(docs, deliveries=3, bucket_digests=20).collect()
    assert len(got) == len(texts)
    for r in got:
        members = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(i for i in members if i is not None), len(members))
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(dict.fromkeys(groups, 1))
    assert exact_dedup.deduplicate(docs.limit(0)).count() == 0


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_are_one_class(docs, texts):
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(texts)
    of = {r.doc_id: r.class_id for r in got if r.doc_id is not None}
    own = {i: shingles(t) for i, t in texts if i is not None}
    for a, b in itertools.combinations(own, 2):
        similarity = len(own[a] & own[b]) / max(1, len(own[a] | own[b]))
        if similarity >= 0.85 or not own[a] | own[b]:
            assert of[a] == of[b]
        elif similarity < 0.5:
            assert of[a] != of[b]
    assert Counter(r.class_id for r in got if r.kept) == Counter({c: 1 for c in {r.class_id for r in got}})
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()) == sorted(r.doc_id for r in got if r.kept)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_similar_texts_need_no_common_bucket(spark):
    # Made-up texts and variants with one run of changed words; a single bucket for each text misses many.
    rng = random.Random(21)
    rows = []
    for i in range(40):
        words = sentence(rng, 120).split()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:60], *(f"new{i}x{k}" for k in range(5)), *words[65:]]))]
    rows.append((99, "two words"))
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bands=1).collect()}
    assert got == {i: i - i % 2 if i < 99 else i for i, _ in rows}
    alone = near_dedup.near_duplicates(spark.createDataFrame(rows[-1:], "doc_id long, text string")).collect()
    assert [(r.class_id, r.kept) for r in alone] == [(99, True)]


def test_repeated_lines_stay_once(spark, docs, texts):
    got = line_dedup.deduplicate_lines(docs).collect()
    assert len(got) == len(texts) and got[0].kept == "clash"
    by_id = {r.doc_id: r for r in got}
    assert by_id[50].text == dict(texts)[50] and by_id[300].text is None and by_id[303].text == "two words"
    assert by_id[304].text == "" and by_id[304].dropped_lines == 4
    rng = random.Random(9)
    common, lone = sentence(rng, 60), sentence(rng, 60)
    rows = [(1, f"{common}\n{lone}"), (2, f"short line\n{common}"), (3, f"{common} more\nshort line"), (4, f"{common}\n{common}")]
    # A row that comes twice, with a line to drop and one to keep.
    own = sentence(rng, 60)
    rows += [(5, f"{common}\n{own}")] * 2
    found = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    small = {r.doc_id: r.text for r in found}
    assert [(r.text, r.dropped_lines) for r in found if r.doc_id == 5] == [(own, 1)] * 2
    assert small[1] == rows[0][1] and small[2] == small[3] == "short line" and small[4] == ""
    assert line_dedup.deduplicate_lines(docs.limit(0)).count() == 0


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_lines_of_stored_documents_meet(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    lines = defaultdict(int)
    for r in docs.orderBy("doc_id").collect():
        for line in (r.text or "").lower().split("\n"):
            if 5 <= len(line.split()) <= 400:
                lines[tuple(line.split())] += 1
    lines, runs = list(lines), defaultdict(set)
    # Lines with four of five words in common share three in a row, but for the shortest.
    for i, words in enumerate(lines):
        for k in range(len(words) - 2):
            runs[words[k:k + 3]].add(i)
    near = set()
    for pair in {p for group in runs.values() if len(group) < 100 for p in itertools.combinations(sorted(group), 2)}:
        a, b = (lines[i] for i in pair)
        allowed = max(len(a), len(b)) // 5
        if abs(len(a) - len(b)) <= allowed and sum((Counter(a) - Counter(b)).values()) <= allowed and word_edits(a, b) <= allowed:
            near.add(pair)
    later = {b for _, b in near}
    one_each = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")
    dropped = {r.doc_id for r in line_dedup.deduplicate_lines(one_each).collect() if r.dropped_lines}
    assert len(later) > 50 and len(dropped & later) >= 0.9 * len(later) and len(dropped - later) <= 0.02 * len(later)


def test_no_similar_line_is_missed(spark):
    # Made-up lines and copies with as many edits as are allowed, spread evenly.
    rng = random.Random(12)
    rows = []
    for i in range(300):
        words = sentence(rng, rng.choice([5, 9, 10, 20, 34, 60])).split()
        edited, n = list(words), len(words) // 5
        for k in range(n):
            edited[k * len(words) // n + 2] = f"new{i}x{k}"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(edited))]
    # Words added in front shift all parts of a long line.
    long = sentence(rng, 3000)
    rows += [(600, long), (601, f"{sentence(rng, 700)} {long}"), (602, f"{sentence(rng, 800)} {long}")]
    got = {r.doc_id: r.dropped_lines for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i, n in got.items() if n != (i % 2 if i < 602 else 1)] == []


def test_lines_of_any_script_and_length(spark):
    # Made-up lines: no spaces, tabs for spaces, very long, and columns named like the job's own.
    rng = random.Random(6)
    long = sentence(rng, 60_000).split()
    other = [w if i % 50 else "changed" for i, w in enumerate(long)]
    rows = [(1, "\u6f22\u5b57" * 150), (2, "\u6f22\u5b57" * 150 + "\nkept"), (3, "a\tb\tc\td\te f"), (4, "A b c d e\tf"), (5, " ".join(long)), (6, " ".join(other))]
    docs = spark.createDataFrame([(*r, 1, "x", "y", 2) for r in rows], "doc_id long, text string, version int, doc string, marks string, dropped_lines int")
    got = {r.doc_id: (r.text, r.dropped_lines, r.version, r.doc) for r in line_dedup.deduplicate_lines(docs).collect()}
    assert {i: n for i, (_, n, *_) in got.items()} == {1: 0, 2: 1, 3: 0, 4: 1, 5: 0, 6: 1}
    assert got[2] == ("kept", 1, 1, "x")


def test_counts_of_the_quality_rules(spark, docs, texts):
    # Made-up rows with repeated runs, lines and symbols.
    rows = [*texts, (400, "a b c d e f a b c d e g"), (401, "x\n\nx\n x\nx"), (402, "w " * 50), (403, "#a *b | <c>")]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame([(*r, "en", "s") for r in rows], "doc_id long, text string, lang string, source string")).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert got[50].kept and not got[402].kept
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_scores_hold_on_held_out_documents(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng) if i % 3 else " ".join(w.upper() + "!!" for w in sentence(rng).split())) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score_documents(docs, quality_model.train(docs, labels)).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == (i % 3 > 0) for i in range(300, 600)]) > 0.98
    untrained = quality_model.train(docs, labels.limit(0))
    assert quality_model.score_documents(docs.limit(0), untrained).count() == 0


def test_pairs_of_measures_are_learned():
    x = np.random.default_rng(1).uniform(0, 1, (4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)  # neither measure says anything alone
    model = quality_model.fit(x[:3000], y[:3000])
    assert (0, 2) in model.pairs and np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95


def test_pages_are_found_and_read_back(spark, tmp_path):
    # Made-up pages: shared and small payloads, record ends inside a payload, odd URLs.
    shared = "<p>é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://b.example.com/x", shared), (2, "https://a.example.com", shared), (3, None, None), (4, "http://b.example.com/x", "small"),
            (5, "no\nurl", "small"), (2, "https://a.example.com", shared), (6, "http://b.example.com/x", shared + "!"),
            (7, "http://b.example.com/\r\ny", "small")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/warc")
    blocks = warc.build_index(spark, f"{tmp_path}/warc", f"{tmp_path}/index")
    got = warc.read_captures(warc.locate(blocks, pages.select("url"))).collect()
    assert sorted(int(r.page) for r in got) == [1, 2, 2, 3, 4, 5, 6, 7]
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for r in got:
        payload = html[int(r.page)]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.record_type == "revisit" or bytes(r.payload) == payload
    assert sorted((int(r.page), r.refers_to) for r in got if r.record_type == "revisit") == [(1, "2"), (2, "2")]
    only = warc.locate(blocks, spark.createDataFrame([("http://b.example.com/x",), ("http://nowhere.example",)], "url string"))
    assert sorted(int(r.page) for r in warc.read_captures(only).collect()) == [1, 4, 6]


def test_the_curve_moves_one_cell_at_a_time():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dims)))
        index = hilbert.curve_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_gapless(spark, docs, texts):
    got = hilbert.shard(docs.drop("text"), ["lang", "doc_id"], 7, "doc_id").collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(texts) and len(slots) == 7
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert.shard(docs.limit(0), ["lang", "doc_id"], 7, "doc_id").count() == 0


def test_chance_matches_of_lines_are_left_out_early(spark):
    # Made-up lines: one pair of long words in lines of very different lengths.
    rng = random.Random(14)
    rare = "extraordinarily-uncommon incomprehensibilities"
    texts = [f"{rare} {' '.join(sentence(rng, 400).split()[:n])}" for n in (6, 20, 60, 61)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = line_dedup._unconnected(rows, spark.createDataFrame([], "id long, component long"), line_dedup.SIMILARITY)
    assert {r.id for r in found.collect()} == {2, 3}
    together = spark.createDataFrame([(2, 2), (3, 2)], "id long, component long")
    assert line_dedup._unconnected(rows.where("id > 1"), together, line_dedup.SIMILARITY).isEmpty()


def test_texts_are_scored_without_a_second_copy(spark):
    model = quality_model.fit(np.zeros((0, len(quality_model.MEASURES))), np.zeros(0))
    docs = spark.createDataFrame([(1, "some words of a short text", "x")], "doc_id long, text string, score string")
    scored = quality_model.score_documents(docs, model)
    assert scored.columns == ["doc_id", "text", "score"] and scored.first().text == "some words of a short text"
    assert "_text" not in scored._jdf.queryExecution().optimizedPlan().toString()
