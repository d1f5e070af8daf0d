"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

Two fingerprints within the radius differ in their population count by at most the radius. So fingerprints are tiled by
population count, only tiles with near enough counts meet, and within a task smaller tiles meet only if the counts of
their 16-bit quarters are near enough together. What is left is compared bit by bit. No candidate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.components import Groups, connected_components
from bookpulse.sources.tables import materialize

TILE = 512


def simhash(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included.

    ASCII letters are lower-cased and words are split at ASCII white space. A bit is set if it is set in over half of
    the shingles' XXH64 values. Shorter texts are one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(whole, seed)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(size)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(whole[a:b], seed) for a, b in
                       zip((ends - size)[: 1 - shingle].tolist(), (ends[shingle - 1 :] - 1).tolist(), strict=True)], dtype=">u8")
    bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255):  # 255 ones still fit in a byte
        bits += np.add.reduce(np.unpackbits(hashes[at : at + 255].view(np.uint8)).reshape(-1, 64), axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed long, for every row."""

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(hashed, "long")(F.col(text_col)).alias("fingerprint"))


def near_pairs(left: np.ndarray, right: np.ndarray | None, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unsigned fingerprints that differ in at most ``radius`` bits, tile by tile.

    With no ``right``, pairs within ``left``, each once or twice.
    """
    def tiles(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = np.bitwise_count(np.ascontiguousarray(values).view(np.uint16).reshape(-1, 4)).astype(np.int16)
        order = np.lexsort(parts.T)
        first = np.arange(0, len(values), TILE)
        parts = parts[order]
        return order, np.minimum.reduceat(parts, first), np.maximum.reduceat(parts, first)

    if not len(left) or right is not None and not len(right):
        return
    order_a, low_a, high_a = tiles(left)
    order_b, low_b, high_b = (order_a, low_a, high_a) if right is None else tiles(right)
    sorted_a, sorted_b = left[order_a], (left if right is None else right)[order_b]
    for i in range(len(low_a)):
        apart = np.maximum(0, np.maximum(low_b - high_a[i], low_a[i] - high_b)).sum(axis=1)
        mine = sorted_a[i * TILE : (i + 1) * TILE, None]
        for j in np.flatnonzero(apart <= radius):
            if right is None and j < i:
                continue
            x, y = np.nonzero(np.bitwise_count(mine ^ sorted_b[None, j * TILE : (j + 1) * TILE]) <= radius)
            if len(x):
                yield order_a[i * TILE + x], order_b[j * TILE + y]


def _tile_links(radius: int):
    def link(table: pa.Table) -> pa.Table:
        rep = table["rep"].to_numpy()
        own = table["own"].to_numpy()
        order = np.lexsort((rep, own))
        rep, own = rep[order], own[order]
        values = table["fingerprint"].to_numpy()[order].view(np.uint64)
        cut = int(np.searchsorted(own, 1))
        groups = Groups(len(rep))
        both = cut < len(rep)
        for a, b in near_pairs(values[:cut], values[cut:] if both else None, radius):
            groups.link(a, b + cut if both else b)
        moved = np.flatnonzero(groups.of != np.arange(len(rep)))
        return pa.table({"a": rep[moved], "b": rep[groups.of[moved]]})

    return link


def fingerprint_links(distinct: DataFrame, *, radius: int = 4, tile_rows: int = 1 << 17) -> DataFrame:
    """Links that connect all distinct fingerprints within ``radius`` bits of each other.

    ``distinct`` has ``fingerprint`` and ``rep``, a unique number that stands for it. Fingerprints of one population
    count are dealt to tiles of about ``tile_rows``; a task compares one pair of tiles and returns no more links than
    connect what it found, however many pairs are close.
    """
    counts = {r["bits"]: r["n"] for r in distinct.groupBy(F.bit_count("fingerprint").alias("bits")).agg(F.count("*").alias("n")).collect()}
    tiles = F.array(*[F.lit(-(-counts.get(bits, 0) // tile_rows)) for bits in range(65)])
    partner = F.flatten(F.transform(
        F.sequence(F.greatest(F.lit(0), F.col("bits") - radius), F.least(F.lit(64), F.col("bits") + radius)),
        lambda bits: F.transform(
            F.filter(F.sequence(F.lit(0), tiles[bits]), lambda k: k < tiles[bits]),
            lambda k: F.struct(bits.alias("bits"), k.cast("int").alias("k")))))
    dealt = (distinct.withColumn("bits", F.bit_count("fingerprint").cast("int"))
             .withColumn("tile", F.struct("bits", F.pmod(F.xxhash64("fingerprint"), tiles[F.col("bits")]).cast("int").alias("k")))
             .select("fingerprint", "rep", "tile", F.explode(partner).alias("other")))
    return (dealt.select("fingerprint", "rep", (F.col("tile") > F.col("other")).cast("int").alias("own"),
                         F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"))
            .groupBy("one", "two").applyInArrow(_tile_links(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, *, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id`` long, ``text``).

    Texts link if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the smallest ``doc_id``
    reachable over links, the row's own included. Null texts count as empty, and all texts without words share
    fingerprint 0. Rows without ``doc_id`` get the component of their fingerprint but link nothing. Other columns are
    ignored, and repeated rows come back as often as they were given.
    """
    prints = materialize(fingerprints(docs, shingle=shingle).withColumn("doc_id", F.col("doc_id").cast("long")), "fingerprints")
    distinct = materialize(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "distinct_fingerprints")
    # A doc_id that comes with two fingerprints stands for both.
    groups = connected_components(fingerprint_links(distinct, radius=radius))
    groups = distinct.join(groups, distinct["rep"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
