"""Near-duplicate texts against all pairs of shingle sets, over words made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookpulse.llm import minhash

SCHEMA = "doc_id long, text string, component_id string"


def plain_groups(rows, percent=85):
    """The smallest id reachable from every id, from comparing all pairs of rows."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    of = {i: i for i, _ in rows}
    links = [(a, b) for (a, _), x in zip(rows, sets, strict=True) for (b, _), y in zip(rows, sets, strict=True)
             if x and 100 * len(x & y) >= percent * len(x | y)]
    while True:
        before = dict(of)
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
        if of == before:
            return of, sets


def versions(rng):
    """Texts in versions with up to a tenth of the words changed, so that many pairs lie near the limit."""
    texts = []
    for size in (3, 5, 9, 40, 60, 90, 150, 400):
        words = [f"w{n}" for n in rng.integers(0, 500, size)]
        for _ in range(14):
            changed = list(words)
            for at in rng.integers(0, size, rng.integers(0, max(2, size // 40 + 1))):
                changed[at] = f"v{rng.integers(0, 500)}"
            texts.append(" ".join(changed))
    return texts


@pytest.mark.parametrize("crowd", [4, 4096])
def test_groups_match_all_pairs(spark, monkeypatch, crowd):
    plain = minhash.similar_links
    monkeypatch.setattr(minhash, "similar_links", lambda *args, **named: plain(*args, **named, crowd=crowd))
    rng = np.random.default_rng(6)
    texts = versions(rng) + [None, "", " \n\t", None, "a", "A", "a b c d", "é È a b c", "long " * 20_000, "LONG " * 20_000]
    rows = [(int(i), texts[k]) for i, k in enumerate(rng.permutation(len(texts)))]
    rows += [rows[0], (7, "another text under a known id"), (900, rows[9][1] or "a")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    of, sets = plain_groups(rows)
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(docs).collect())
    assert got == sorted((i, len(s), of[i]) for (i, _), s in zip(rows, sets, strict=True))


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "some words that have no id", ""), (3, "some words that have no id", "")], SCHEMA)
    assert {(r["doc_id"], r["component_id"]) for r in minhash.near_duplicates(docs).collect()} == {(None, 3), (3, 3)}
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_all_signatures_within_the_radius_meet(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 1 << 16, minhash.CHUNKS * minhash.CHUNK, dtype=np.uint16)
    rows = [(0, base.tobytes())]
    for i in range(1, 80):
        changed = base.copy()
        changed[rng.permutation(len(base))[: minhash.RADIUS]] ^= np.uint16(1)
        rows.append((i, changed.tobytes()))
    keys = minhash.chunk_keys(spark.createDataFrame(rows, "doc_id long, signature binary"))
    mine = keys.where("doc_id = 0").select("key")
    assert keys.join(mine, "key").agg(F.count_distinct("doc_id")).first()[0] == len(rows)


def test_similar_texts_stay_within_the_radius():
    rng = np.random.default_rng(8)
    for size in (13, 60, 500):
        shared = int(0.85 * size + 0.99)
        pairs = [rng.integers(0, 1 << 64, size, dtype=np.uint64) for _ in range(400)]
        cut = (size - shared) // 2
        apart = minhash.signatures([p[: size - cut] for p in pairs]) != minhash.signatures([p[size - shared - cut :] for p in pairs])
        assert apart.sum(axis=1).max() <= minhash.RADIUS


def test_sketches_reject_no_similar_pair_and_most_others():
    rng = np.random.default_rng(9)
    kept = []
    for size in (1, 7, 100, 900, 5000):
        for percent in (85, 70):
            shared = -(-percent * size // 100)
            cut = (size - shared) // 2
            pairs = [rng.integers(0, 1 << 64, size, dtype=np.uint64) for _ in range(50)]
            a, b = [p[: size - cut] for p in pairs], [p[size - shared - cut :] for p in pairs]
            x, y = ([minhash.parity_sketch(s).tobytes() for s in side] for side in (a, b))
            total = np.array([len(p) + len(q) for p, q in zip(a, b, strict=True)])
            near = minhash.possible_pairs(x, y, minhash._short_sketches(x), minhash._short_sketches(y), np.arange(50), np.arange(50), total, 85)
            if percent == 85:
                assert near.all()
            elif size >= 100:
                kept.append(near.mean())
    assert max(kept) < 0.05
