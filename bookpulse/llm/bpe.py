"""Byte-level BPE by Spark's higher-order functions.

Bytes are written as the characters with the same numbers, so byte pieces are strings and Spark's string functions join
and look them up. A word is an array of such pieces. Each fold step merges the two neighbours whose joined bytes have the
lowest rank, until no pair is in the vocabulary. Ranks and the ids of frequent words are literals in the query.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Iterable
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a text is split before merging, with white space in the Unicode sense.
SPLIT = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Lookup:
    """A literal map from strings to values, found by hash: an array of small maps, as Spark scans a map's keys in turn."""

    def __init__(self, entries: Iterable[tuple[str, object]], kind: str) -> None:
        entries = list(entries)
        self.size = 1 << max(4, len(entries).bit_length() - 1)
        parts: list[dict] = [{} for _ in range(self.size)]
        for key, value in entries:
            parts[zlib.crc32(key.encode()) % self.size][key] = value
        self.maps = F.from_json(F.lit(json.dumps(parts, ensure_ascii=False)), f"array<map<string,{kind}>>")

    def __call__(self, key: Column) -> Column:
        return F.try_element_at(F.get(self.maps, (F.crc32(key) % self.size).cast("int")), key)

    def once(self, use: Callable[[Lookup], Column]) -> Column:
        """``use`` applied to this lookup, with the literal in the query once, however often ``use`` looks things up."""
        def bound(maps: Column) -> Column:
            lookup = copy(self)
            lookup.maps = maps
            return use(lookup)

        return F.get(F.transform(F.array(self.maps), bound), F.lit(0))


def read_ranks(rank_file: str) -> dict[str, int]:
    """Ranks by byte piece from the lines of a rank file: base64 bytes and a number each."""
    pairs = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(piece).decode("latin-1"): int(rank) for piece, rank in pairs}


def as_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a text as characters below 256."""
    return F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")


def fold(word: Column, ranks: Lookup) -> Column:
    """The ids of one word given as byte characters."""
    def merge(state: Column, _: Column) -> Column:
        pieces = state["pieces"]
        ranked = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda left, i: F.struct(
            ranks(F.concat(left, F.get(pieces, i + 1))).alias("rank"), i.alias("at")))
        joined = lambda at: F.concat(F.slice(pieces, F.lit(1), at), F.array(F.concat(F.get(pieces, at), F.get(pieces, at + 1))),
                                     F.slice(pieces, at + 3, F.size(pieces)))
        merged = F.transform(F.array(F.array_min(F.filter(ranked, lambda x: x["rank"].isNotNull()))), lambda best: F.struct(
            F.when(best.isNull(), pieces).otherwise(joined(best["at"])).alias("pieces"), best.isNull().alias("done")))
        return F.when(state["done"], state).otherwise(F.get(merged, F.lit(0)))

    letters = F.split(word, "")
    start = F.struct(letters.alias("pieces"), (F.size(letters) < 2).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(word)), start, merge, lambda state: F.transform(state["pieces"], ranks))


def encode(docs: DataFrame, ranks: dict[str, int], *, frequent_docs: int = 4000, frequent_words: int = 100_000) -> DataFrame:
    """Add ``ids``, the token ids of the whole ``text``, to every row; null and empty texts have none.

    The distinct words of about ``frequent_docs`` documents, chosen by hash, are folded once, and the ids of the
    ``frequent_words`` most used become a literal. All other words are folded where they occur, so the choice changes
    the time only. Other columns pass through; one named ``ids`` is replaced.
    """
    lookup = Lookup(ranks.items(), "int")
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(SPLIT), F.lit(0))
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(max(1, docs.count() // frequent_docs))) == 0)
    used = (some.select(F.explode(words).alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word").limit(frequent_words)
            .repartition(docs.sparkSession.sparkContext.defaultParallelism))
    folded = used.select("word", lookup.once(lambda ranks: fold(as_bytes(F.col("word")), ranks)).alias("ids"))
    known = Lookup([(r["word"], r["ids"]) for r in folded.collect()], "array<int>")
    ids = lookup.once(lambda ranks: F.flatten(F.transform(words, lambda w: F.coalesce(known(w), fold(as_bytes(w), ranks)))))
    return docs.withColumn("ids", ids)


def decode(ids: Column, ranks: dict[str, int]) -> Column:
    """The bytes that token ids stand for: their pieces one after another."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")
