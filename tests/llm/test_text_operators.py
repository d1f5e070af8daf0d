"""Operators on document texts against plain versions of their rules, over small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import tracemalloc
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookpulse.llm import bpe, jobs, licenses, lines, packing, quality, simhash, toxicity
from bookpulse.sources.tables import Scratch

SCHEMA = "doc_id long, text string, words int, component string, n_removed int"
LINE = "one common line of words that many documents share in this small test"
# Made-up texts: empty, null, repeated, very long, with odd characters and invented personal data.
TEXTS = [None, "", " \n\t ", "a", "a b c d", LINE, LINE, LINE + "\n" + LINE.replace("many", "most"), "x " * 3000, "é" * 5000,
         "Write to ann@mail.example.com or +1 (202) 555-0143, from 10.0.0.1 or 999.1.1.1.", "card 4111 1111 1111 1111 token",
         "don't SHOUT 123 <|endoftext|> \x01     ok", LINE.upper() + "!", "Released under the MIT Licence"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "clash", 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_statistics_match_plain_counts(docs, empty):
    got = {r["doc_id"]: r for r in quality.text_statistics(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = split(text)
        windows = list(zip(words, words[1:], words[2:]))
        inside = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)} if len(windows) < 500 else set(range(len(words)))
        kept = [x for x in (text or "").split("\n") if split(x)]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(kept) - len(set(kept)), len(inside))
        assert got[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert quality.text_statistics(empty).count() == 0


def test_rules_find_the_junk_and_nothing_without_labels(spark, docs):
    good = [(i, f"plain words number {i} " * 5, 1) for i in range(60)]
    junk = [(100 + i, f"bad*** text### number{i}$$$ " * 5, 0) for i in range(60)]
    table = spark.createDataFrame(good + junk, "doc_id long, text string, quality int")
    stats = quality.text_statistics(table).join(table.select("doc_id", "quality"), "doc_id")
    rules = quality.learn_rules(stats)
    assert rules
    assert {r["doc_id"] for r in stats.where(quality.rejects(rules).isNotNull()).collect()} == {r[0] for r in junk}
    assert quality.learn_rules(stats.where("false")) == []


def test_fingerprints_and_groups(docs, empty):
    def plain(text):
        words = split("".join(c.lower() if c.isascii() else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    for i, value in enumerate(prints):
        assert got[i]["fingerprint"] % (1 << 64) == value
        assert got[i]["component_id"] == group[i]
    assert simhash.near_duplicates(empty).count() == 0


def test_near_pairs_miss_nothing():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 64, 1500, dtype=np.uint64)
    values[700:800] = values[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100, dtype=np.uint64))
    got = {(min(a, b), max(a, b)) for x, y in simhash.near_pairs(values, None, 4) for a, b in zip(x.tolist(), y.tolist()) if a != b}
    close = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1))
    assert got == {tuple(p) for p in close.tolist()}


def test_repeated_lines_keep_the_first_occurrence(docs, empty):
    got = {r["doc_id"]: r for r in lines.remove_repeated_lines(docs).collect()}
    assert got[0]["text"] is None and got[1]["text"] == "" and got[3]["text"] == "a"
    assert got[5]["text"] == LINE
    # The second line of document 7 differs in one word of thirteen.
    assert [got[i]["n_removed"] for i in (5, 6, 7, 13)] == [0, 1, 2, 1]
    assert got[5]["component"] == "clash"
    assert lines.remove_repeated_lines(empty).count() == 0


def alike(a, b, least):
    return lines.similar(np.concatenate([a, b]), np.array([len(a), len(b)]), np.array([0]), np.array([1]), least)[0]


@pytest.mark.parametrize("few", [2, 12])
def test_similar_lines_match_all_pairs(spark, few):
    rng = np.random.default_rng(11)
    texts = []
    for size in [4, 5, 6, 8, 10, 12, 12, 15, 20, 25, 30, 41, 60, 150]:  # invented lines in versions up to and beyond the limit
        words = [f"w{n}" for n in rng.integers(0, 60, size)]
        for _ in range(10):
            changed = list(words)
            for _ in range(rng.integers(0, size // 5 + 2)):
                at, kind = rng.integers(0, len(changed)), rng.integers(0, 3)
                changed[at : at + int(kind > 0)] = [] if kind == 1 else [f"v{rng.integers(0, 60)}"]
            texts.append(" ".join(changed))
    order = rng.permutation(len(texts))
    docs = spark.createDataFrame([(i, texts[k]) for i, k in enumerate(order.tolist())], "doc_id long, text string")
    table = lines.summed_up(lines.line_table(docs).select("digest", F.struct("doc_id", "line").alias("node"), "words", F.col("doc_id").alias("id")))
    rows = sorted(table.collect(), key=lambda r: r["id"])
    place = {r["id"]: i for i, r in enumerate(rows)}
    words = [np.frombuffer(r["words"], np.uint32) for r in rows]

    def groups(links):
        of = list(range(len(rows)))
        for _ in rows:
            for a, b in links:
                of[a] = of[b] = min(of[a], of[b])
        return of

    near = [(i, j) for i in range(len(rows)) for j in range(i) if alike(words[i], words[j], 0.8)]
    runs = {i: set() for i in range(len(rows))}
    for r in lines.rare_runs(table).collect():
        runs[place[r["id"]]].add(r["run"])
    assert all(runs[i] & runs[j] for i, j in near if rows[i]["digest"] != rows[j]["digest"])
    with Scratch(spark) as scratch:
        found = lines.line_links(table, scratch, few=few, crowd=8).collect()
    links = [(place[r["a"]["doc_id"]], place[r["b"]["doc_id"]]) for r in found]
    same = [(i, j) for i, j in near if rows[i]["digest"] == rows[j]["digest"]]
    assert groups(links + same) == groups(near)
    got = {r["doc_id"]: r["n_removed"] for r in lines.remove_repeated_lines(docs).collect()}
    assert [got[r["id"]] for r in rows] == [int(g != i) for i, g in enumerate(groups(near))]


def test_lines_that_quote_one_passage_meet_in_few_crowds(spark):
    rng = np.random.default_rng(7)
    # Made up: 300 lines quote one passage at 40 of its runs, and each line has one of two very different lengths.
    rows = [(run, i, int(60 + 140 * (i % 2))) for run in range(40) for i in range(300) if rng.random() < 0.98]
    found = lines._split_meetings(spark.createDataFrame(rows, "run long, id long, size int"), 0.8, 64).collect()
    meetings = {}
    for r in found:
        assert r["many"]
        meetings.setdefault(r["meeting"], set()).add(r["id"])
    assert all(len({i % 2 for i in ids}) == 1 for ids in meetings.values())
    assert len(found) < len(rows) / 4
    met = [{i for run, i, _ in rows if run == k and i % 2 == half} for k in range(40) for half in (0, 1)]
    assert all(any(ids <= other for other in meetings.values()) for ids in met)


def test_edit_similarity_matches_the_full_table():
    rng = np.random.default_rng(5)
    pairs, wanted = [], []
    for _ in range(300):
        a, b = (rng.integers(0, 3, rng.integers(1, 12)).astype(np.uint32) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        table[0], table[:, 0] = np.arange(len(b) + 1), np.arange(len(a) + 1)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = min(table[i, j + 1] + 1, table[i + 1, j] + 1, table[i, j] + (a[i] != b[j]))
        want = table[-1, -1] <= int(0.4 * max(len(a), len(b)) + 1e-9)
        assert alike(a, b, 0.6) == want
        pairs += [a, b]
        wanted.append(want)
    first = np.arange(0, len(pairs), 2)
    together = lines.similar(np.concatenate(pairs), np.array([len(p) for p in pairs]), first, first + 1, 0.6)
    assert together.tolist() == wanted


def test_one_long_line_does_not_widen_the_table_of_all_pairs():
    size = np.array([4] * 20_000 + [4_000] * 2)
    flat, first = np.arange(size.sum(), dtype=np.uint32) % 4, np.arange(0, len(size), 2)
    tracemalloc.start()
    try:
        found = lines.similar(flat, size, first, first + 1, 0.8)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.all() and peak < 100e6


def test_license_scan(spark, docs):
    got = {r["doc_id"]: r for r in licenses.scan(docs, licenses.known_digests(spark)).collect()}
    assert got[14]["license_id"] == "MIT" and got[14]["notices"] == ["MIT"]
    assert got[5]["license_id"] is None and got[0]["notices"] == [] and len(got) == len(TEXTS)


def test_whole_license_files_are_known(spark):
    def text(name):
        return files("bookpulse.llm").joinpath("license_texts", f"{name}.txt").read_text(encoding="utf-8")

    line = "Copyright (c) 2021 Example Authors"  # an invented owner
    apache = text("Apache-2.0")
    cases = [(name, text(name)) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")] + [
        ("MIT", f"MIT License\n\n{line}\n\n{text('MIT')}"), ("MIT", f"The MIT License (MIT)\n{line}\n{text('MIT')}"), ("MIT", f"{line}\n\n{text('MIT')}"),
        ("ISC", f"ISC License\n\n{line}\n\n{text('ISC')}"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\n{line}\nAll rights reserved.\n\n{text('BSD-3-Clause')}"),
        ("BSD-2-Clause", f"{line}\n{text('BSD-2-Clause')}"),
        ("Apache-2.0", apache.replace("Copyright [yyyy] [name of copyright owner]", line)),
        ("Apache-2.0", apache[: apache.index("APPENDIX")]),
        ("GPL-3.0", text("GPL-3.0").replace("https://", "http://")),
        (None, text("GPL-3.0") + "with one more condition"),
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r["license_id"] for r in licenses.scan(docs, licenses.known_digests(spark)).collect()}
    assert [got[i] for i in range(len(cases))] == [name for name, _ in cases]


def test_byte_tokens_match_the_reference_encoder(docs):
    definition = jobs.tokenizer_definition("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in definition.splitlines())}
    encoder = tiktoken.Encoding("plain", pat_str=bpe.SPLIT.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    table = bpe.read_ranks(definition)
    short = docs.where("doc_id not in (9)")
    encoded = bpe.encode(short, table)
    for r in encoded.withColumn("back", bpe.decode(encoded["ids"], table)).collect():
        assert r["ids"] == encoder.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]).decode() == (r["text"] or "")


def test_packing_holds_every_token_once(docs, empty):
    definition = jobs.tokenizer_definition()
    plain = Tokenizer.from_str(definition)
    rows = packing.pack_documents(docs, definition, max_tokens=64).collect()
    sizes = {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    for i, size in sizes.items():
        own = sorted((r["piece"], r["start"], r["length"]) for r in rows if r["doc_id"] == i)
        assert own == [(k, 64 * k, min(64, size - 64 * k)) for k in range(-(-size // 64))]
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(sizes.values()) // 64) + 2
    assert packing.pack_documents(empty, definition).count() == 0


def test_toxicity_finds_unseen_spellings_and_held_out_texts(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = jobs.toxicity_job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    right = np.mean([r["predicted"] == r["toxic"] for r in scored])
    assert right > 0.93
    model = toxicity.fit(["a plain text"], np.array([0.0]))
    assert toxicity.score(docs, model).where("toxicity >= 0 and toxicity <= 1").count() == len(TEXTS)
