"""Periodic runs against a plain search of every period, over words made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from bookpulse.llm import periodic


def plain_runs(words, repeats=4, least=6):
    """Every longest stretch with a period, tried from the shortest period on."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(least, repeats * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def mixture(rng):
    """Pieces of random words, each repeated up to eight times and cut anywhere."""
    parts = []
    for _ in range(rng.integers(1, 6)):
        piece, times = rng.integers(0, rng.integers(1, 6) + 1, rng.integers(1, 40)), rng.integers(1, 9)
        parts.append(np.tile(piece, times)[: rng.integers(1, len(piece) * times + 1)])
    return np.concatenate(parts).astype(np.int64)


@pytest.mark.parametrize("short_lag", [1, 16])
@pytest.mark.parametrize(("repeats", "least"), [(4, 6), (3, 3), (6, 20)])
def test_lag_scan_finds_every_run(monkeypatch, short_lag, repeats, least):
    monkeypatch.setattr(periodic, "SHORT_LAG", short_lag)
    rng = np.random.default_rng(4)
    for _ in range(400):
        words = mixture(rng)
        assert periodic.lag_scan(words, repeats, least) == plain_runs(words.tolist(), repeats, least)


def test_one_word_repeated_a_hundred_thousand_times_is_one_run():
    assert periodic.lag_scan(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]


def test_runs_and_collapsed_texts(spark):
    rng = np.random.default_rng(8)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "x a b a b\ta b a b y", "é 1 é 1 é 1 é 1", "word " * 30_000]
    texts += [" ".join(f"w{n}" for n in mixture(rng)) for _ in range(60)] + ["a a a a a a"]
    rows = [(i % 60, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, searched int")
    got = sorted((r["doc_id"], r["text"] or "", [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic.periodic_runs(docs).collect())
    want = []
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        want.append((i, text or "", runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert got == sorted(want)
    assert periodic.periodic_runs(docs.where("false")).count() == 0


def test_longest_run_takes_the_first_of_equal_ones(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b b b b b b"), (2, "none")], "doc_id long, text string")
    found = periodic.periodic_runs(docs)
    got = {r["doc_id"]: r["longest"] for r in found.select("doc_id", periodic.longest_run(found["runs"]).alias("longest")).collect()}
    assert tuple(got[1]) == (0, 6, 1) and got[2] is None
