"""Near-duplicate texts by the Jaccard similarity of their word shingles, found through MinHash signatures.

A signature holds the last bits of the smallest hash value under each of many hash functions. It is split into chunks. If
two signatures differ in no more places than the radius, the pigeonhole principle leaves a chunk in which they differ in
at most one place. So each chunk is entered once for every place left out, and all pairs within the radius meet. The
radius is set so wide that similar texts exceed it about once in a million pairs. What meets by chance is sorted out by
parity sketches, which never reject a similar pair, before pairs are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.components import connected_components
from bookpulse.llm.words import joined, ranges, split_words
from bookpulse.sources.tables import materialize

CHUNKS, CHUNK = 13, 5
#: With one difference allowed in each chunk, all pairs with at most this many differences meet.
RADIUS = 2 * CHUNKS - 1
TILE = 256
SKETCH_BITS = 1024
PRIME = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(20).integers(1 << 62, 1 << 63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, shingle: int = 5) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    ASCII letters are lower-cased and words split at ASCII white space. Fewer words than a shingle make one shingle; a text
    without words has none.
    """
    words, codes, starts = split_words(pc.ascii_lower(texts))
    if not len(codes):
        return [np.zeros(0, np.uint64)] * len(texts)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in joined(words).split(" ")], np.uint64)
    size = np.diff(starts)
    padded = np.where(size > 0, np.maximum(size, shingle), 0)
    first = np.cumsum(padded) - padded
    flat = np.zeros(int(padded.sum()), np.uint64)
    flat[ranges(first, size)] = hashes[codes]
    count = np.where(size > 0, padded - shingle + 1, 0)
    at, mixed = ranges(first, count), np.zeros(int(count.sum()), np.uint64)
    for i in range(shingle):
        mixed = (mixed ^ flat[at + i]) * PRIME + np.uint64(i + 1)
        mixed ^= mixed >> np.uint64(32)
    ends = np.cumsum(count).tolist()
    return [np.unique(mixed[a:b]) for a, b in zip([0, *ends], ends, strict=False)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit values for each set that is not empty."""
    sets = [s for s in sets if len(s)]
    if not sets:
        return np.zeros((0, len(FACTORS)), np.uint16)
    flat = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(flat * f >> np.uint64(32), first).astype(np.uint16) for f in FACTORS], axis=1)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """For each value of the hashes' last bits, whether an odd number of them has it: at least one bit for every hash."""
    width = 1 << max(SKETCH_BITS.bit_length() - 1, (len(hashes) - 1).bit_length())
    return np.packbits(np.bincount((hashes % np.uint64(width)).astype(np.int64), minlength=width).astype(np.uint8) & 1)


def _short_sketches(sketches: list[bytes]) -> np.ndarray:
    """The sketches as if all had been made with ``SKETCH_BITS`` bits."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, SKETCH_BITS // 64), axis=0) for x in sketches]
                    or [np.zeros(SKETCH_BITS // 64, np.uint64)])[: len(sketches)]


def possible_pairs(a: list[bytes], b: list[bytes], short_a: np.ndarray, short_b: np.ndarray, x: np.ndarray, y: np.ndarray,
                   total: np.ndarray, percent: int) -> np.ndarray:
    """False where sketches ``a[x[i]]`` and ``b[y[i]]`` rule out that the sets, of ``total[i]`` shingles together, are similar.

    Every bit in which they differ is a shingle that only one of the sets has.
    """
    room = (100 - percent) * total // (100 + percent)
    near = np.bitwise_count(short_a[x] ^ short_b[y]).sum(axis=1, dtype=np.int64) <= room
    for i in np.flatnonzero(near & (total > SKETCH_BITS)).tolist():
        one, two = np.frombuffer(a[x[i]], np.uint64), np.frombuffer(b[y[i]], np.uint64)
        width = min(len(one), len(two))
        one, two = (np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in (one, two))
        near[i] = np.bitwise_count(one ^ two).sum(dtype=np.int64) <= room[i]
    return near


def signed_sets(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """``doc_id``, the number of distinct shingles, and a digest, the signature and the parity sketch of the set, which are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                sets = shingle_sets(batch.column(1), shingle)
                rows = iter(signatures(sets))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(np.fromiter(map(len, sets), np.int64, len(sets))),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                    pa.array([parity_sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], ["doc_id", "n_shingles", "digest", "signature", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature binary, sketch binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, CHUNKS * CHUNK)


def chunk_keys(distinct: DataFrame) -> DataFrame:
    """``key, doc_id``: every chunk of every signature with each of its places left out in turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column(1)).astype(np.uint64)
            for c in range(CHUNKS):
                for out in range(CHUNK):
                    key = np.full(len(values), c * CHUNK + out + 1, np.uint64)
                    for i in range(CHUNK):
                        if i != out:
                            key = (key ^ values[:, c * CHUNK + i]) * PRIME
                            key ^= key >> np.uint64(29)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], ["key", "doc_id"])

    return distinct.select("doc_id", "signature").mapInArrow(run, "key long, doc_id long")


def _sizes_allow(a, b, percent: int):
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * np.minimum(a, b) >= percent * np.maximum(a, b)


def _across_groups(percent: int):
    def pairs(table: pa.Table) -> pa.Table:
        """Pairs that may be similar and lie in different groups; the members of the largest group are never compared with each other."""
        group, own = table["component"].to_numpy(), table["own"].to_numpy()
        _, kind, count = np.unique(group, return_inverse=True, return_counts=True)
        order = np.lexsort((kind, count[kind]))
        size, sketch = table["n_shingles"].to_numpy()[order], table["sketch"].to_pylist()
        sketch = [sketch[i] for i in order]
        short = _short_sketches(sketch)
        doc, kind, own = table["doc_id"].to_numpy()[order], kind[order], own[order]
        halves, found = own.any(), [np.zeros((0, 2), np.int64)]
        last = int(np.searchsorted(-(kind == kind[-1]).astype(int)[::-1], 0)) if len(kind) else 0
        for i in range(0, len(doc) - last, TILE):
            mine = slice(i, min(i + TILE, len(doc) - last))
            for j in range(i, len(doc), TILE):
                other = slice(j, j + TILE)
                x, y = np.nonzero((kind[mine, None] != kind[None, other]) & _sizes_allow(size[mine, None], size[None, other], percent)
                                  & ((own[mine, None] != own[None, other]) | (not halves)))
                x, y = x + mine.start, y + other.start
                near = possible_pairs(sketch, sketch, short, short, x, y, size[x] + size[y], percent)
                found.append(np.stack([doc[x[near]], doc[y[near]]], axis=1))
        both = np.concatenate(found)
        return pa.table({"a": both.max(axis=1), "b": both.min(axis=1)})

    return pairs


def confirmed(pairs: DataFrame, docs: DataFrame, *, shingle: int = 5, percent: int = 85, pairs_per_copy: int = 1000) -> DataFrame:
    """The pairs ``a, b`` of document ids whose full sets share at least ``percent`` of their union.

    A text that takes part in very many pairs is sent out in several copies, so that no task gets all of them.
    """
    needed = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    texts = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(needed, "doc_id"), "compared_texts")

    def similar(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in columns:
            result = []
            for i in range(0, len(left), 200):
                for x, y in zip(shingle_sets(left[i : i + 200], shingle), shingle_sets(right[i : i + 200], shingle), strict=True):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    result.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.array(result, pa.bool_())

    for side in ("a", "b"):
        copies = pairs.groupBy(side).agg(F.ceil(F.count("*") / pairs_per_copy).cast("int").alias("copies"))
        spread = (texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")).join(copies, side)
                  .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies"))
        pairs = (pairs.join(copies, side).withColumn("copy", F.pmod(F.xxhash64("a", "b"), F.col("copies")).cast("int")).drop("copies")
                 .join(spread, [side, "copy"]).drop("copy"))
    return pairs.where(F.arrow_udf(similar, "boolean")("text_a", "text_b")).select("a", "b").distinct()


def similar_links(distinct: DataFrame, docs: DataFrame, *, shingle: int = 5, percent: int = 85, crowd: int = 4096) -> DataFrame:
    """Links that connect all different texts that are similar.

    First every document that meets others is compared with the one of smallest id there. That connects most groups of
    copies with about as many comparisons as members. Then only documents that met and are not connected are compared.
    """
    keys = materialize(chunk_keys(distinct), "chunk_keys")
    meetings = materialize(
        keys.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bit_xor(F.xxhash64("doc_id")).alias("all"))
        .where("low < high").groupBy("n", "low", "high", "all").agg(F.min("key").alias("key")), "meetings")
    met = materialize(keys.join(meetings.select("key", "low", "n"), "key"), "met")
    signed = distinct.select("doc_id", "n_shingles", "sketch")

    def near(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for x, y, total in columns:
            x, y = x.to_pylist(), y.to_pylist()
            row = np.arange(len(x))
            yield pa.array(possible_pairs(x, y, _short_sketches(x), _short_sketches(y), row, row, total.to_numpy(), percent))

    one = met.where("doc_id <> low").select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct()
    for side in ("a", "b"):
        one = one.join(signed.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
    one = one.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).where(
        F.arrow_udf(near, "boolean")("sketch_a", "sketch_b", F.col("n_a") + F.col("n_b")))
    first = materialize(confirmed(materialize(one.select("a", "b").distinct(), "first_pairs"), docs, shingle=shingle, percent=percent), "first_links")
    groups = connected_components(first)
    apart = (met.where("n > 2").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = apart.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("members")).where("least < most")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    members = (apart.join(mixed.select("key", F.ceil(F.col("members") / crowd).cast("int").alias("parts")), "key").join(signed, "doc_id")
               .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("key", "doc_id", "component", "n_shingles", "sketch", (F.col("part") > F.col("other")).cast("int").alias("own"),
                       F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")))
    rest = members.groupBy("key", "one", "two").applyInArrow(_across_groups(percent), "a long, b long").distinct()
    second = confirmed(materialize(rest.join(one.select("a", "b"), ["a", "b"], "left_anti"), "second_pairs"), docs, shingle=shingle, percent=percent)
    return reduce(DataFrame.unionByName, [first, second])


def near_duplicates(docs: DataFrame, *, shingle: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id`` long, ``text``).

    Texts link if they share at least ``percent`` of the union of their distinct shingles; ``component_id`` is the smallest
    ``doc_id`` reachable over links, the row's own included. Null texts and texts without words have no shingles and link
    with nothing. Rows with one ``doc_id`` count as one document, which links with all that any of its texts links with.
    Rows without ``doc_id`` get the component of their text but link nothing. Other columns are ignored, and repeated rows come back as
    often as they were given.
    """
    signed = materialize(signed_sets(docs, shingle), "signed_sets")
    distinct = materialize(signed.where("doc_id is not null and digest is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "signature", "sketch")).alias("first"), F.max("doc_id").alias("last")).select("digest", "first.*", "last"), "distinct_sets")
    own = signed.where("doc_id is not null and digest is not null").groupBy("doc_id").agg(F.min("digest").alias("x"), F.max("digest").alias("y")).where("x <> y")
    same = (signed.join(own.select("doc_id"), "doc_id").join(distinct.select("digest", F.col("doc_id").alias("b")), "digest")
            .select(F.col("doc_id").alias("a"), "b"))
    groups = connected_components(similar_links(distinct, docs, shingle=shingle, percent=percent).unionByName(same))
    named = distinct.join(groups, distinct["doc_id"] == groups["node"], "left").select("digest", F.coalesce("component", "doc_id").alias("component"))
    return signed.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
