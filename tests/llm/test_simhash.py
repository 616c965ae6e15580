"""Fingerprints and their groups against plain Python."""

from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash

from scanlake.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=3):
    """Smallest id reachable, for {id: fingerprint}."""
    of = {i: i for i in prints}

    def top(i):
        while of[i] != i:
            i = of[i]
        return i

    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            low, high = sorted((top(a), top(b)))
            of[high] = low
    return {i: top(i) for i in prints}


def test_some_mask_leaves_out_any_bits_within_the_radius():
    rng = random.Random(1)
    for free in ((1 << 64) - 1, 0x0F0F_3355_0000_FFFF, 0b1011):
        bits = [i for i in range(64) if free >> i & 1]
        masks = simhash.covering_masks(free)
        assert len(masks) == 15 and all(m & ~free == 0 for m in masks)
        for _ in range(3000):
            changed = sum(1 << b for b in rng.sample(bits, 3))
            assert any(m & changed == 0 for m in masks)


@pytest.mark.parametrize("large", [simhash.LARGE, 20])
def test_crowded_groups_lose_no_link(spark, large):
    rng = random.Random(4)
    # Made-up fingerprints: one crowd of near ones, some chains, some far apart.
    centre = rng.getrandbits(64)
    prints = {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(7))}) for _ in range(400)}
    prints |= {rng.getrandbits(64) for _ in range(200)}
    chain = rng.getrandbits(64)
    for k in range(20):
        chain ^= 0b111 << 3 * k
        prints.add(chain)
    want = plain_components({p: p for p in prints})
    rows = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long")
    got = {r.id % (1 << 64): r.component % (1 << 64) for r in simhash.link_fingerprints(rows, large=large).collect()}
    sets = lambda of: {frozenset(k for k in of if of[k] == c) for c in set(of.values())}
    assert sets(got) == {s for s in sets(want) if len(s) > 1}


def test_documents_fall_into_the_right_groups(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    # Odd rows made up for the test.
    rows += [(10**6, None), (10**6 + 1, " \t"), (10**6 + 2, "One two"), (10**6 + 3, "one\r\nTWO"), (10**6 + 4, "É a b c d"), (10**6 + 5, "w " * 200_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in [*rows, rows[5], (None, "one two")]],
                                 "doc_id long, text string, fingerprint int, component_id string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = plain_components(prints)
    for r in got:
        if r.doc_id is None:
            assert r.component_id == 10**6 + 2
        else:
            assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], want[r.doc_id])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
