"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text's bytes without gaps. For each token start the token of the other side that covers it is the last
one to start there or before, an as-of match by document. The matches of both directions are all pairs of overlapping
tokens, and where tokens of both sides start together a new group begins.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.words import ranges
from bookpulse.sources.tables import materialize

#: How a text is split before byte pairs are merged.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LINK = "struct<a: int, b: int, times: int>"
BYTES_AT_ONCE = 1 << 21

Tokenizer = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]


def byte_tokenizer(rank_file: str) -> Tokenizer:
    """Byte-level BPE from the lines of a rank file: texts to ids without special tokens, and the bytes of every id.

    A space is put before each text.
    """
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in rank_file.splitlines() if line)}
    encoder = tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return lambda texts: [encoder.encode_ordinary(" " + t) for t in texts], pieces


def piece_tokenizer(model: bytes) -> Tokenizer:
    """A sentence-piece model: texts to ids, and the bytes of every id. The model puts a space before each text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
              else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(processor.get_piece_size())]
    return lambda texts: processor.encode(texts, num_threads=1), pieces


class Side:
    """The tokens of many texts by one tokenizer, one text after another."""

    def __init__(self, tokenizer: Tokenizer, texts: list[str]) -> None:
        encode, pieces = tokenizer
        lists = encode(texts)
        self.counts = np.fromiter(map(len, lists), np.int64, len(lists))
        self.ids = np.concatenate([np.array(x, np.int32) for x in lists]) if lists else np.zeros(0, np.int32)
        self.pieces = pa.array(pieces, pa.large_binary())

    def same_bytes(self, texts: list[str]) -> np.ndarray:
        """Whether each text's tokens joined are a space and the text."""
        joined = self.pieces.take(pa.array(self.ids))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1][np.concatenate([[0], np.cumsum(self.counts)])]
        data = memoryview(joined.buffers()[2] or b"").cast("B")
        return np.array([data[a:b] == b" " + t.encode() for t, a, b in zip(texts, ends.tolist(), ends[1:].tolist(), strict=False)], bool)

    def keep(self, texts: np.ndarray) -> None:
        """Leave the other texts without tokens."""
        self.ids = self.ids[np.repeat(texts, self.counts)]
        self.counts = np.where(texts, self.counts, 0)

    def starts(self) -> pd.DataFrame:
        """Text, first byte over all texts, and number of every token."""
        size = pc.binary_length(self.pieces).to_numpy()[self.ids]
        return pd.DataFrame({"start": np.cumsum(size) - size, "text": np.repeat(np.arange(len(self.counts)), self.counts)})


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each token's start the number of the other side's token there, and whether that one starts there too."""
    found = pd.merge_asof(tokens, others.assign(number=np.arange(len(others)), other=others["start"]), on="start", by="text")
    return found["number"].to_numpy(), (found["other"] == found["start"]).to_numpy()


def _spelled(a: Side, b: Side, new_a: np.ndarray, new_b: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2``, put together from a table of ids with the signs that can follow them."""
    last_a, last_b = np.append(new_a[1:], True), np.append(new_b[1:], True)
    end = np.cumsum(b.counts)[b.counts > 0] - 1
    after_a, after_b = np.where(last_a, 1, 0), np.where(last_b, 2, 0)
    after_b[end] = 3
    most = max(len(a.pieces), len(b.pieces))
    table = pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(most)], pa.large_string())
    in_group_a, in_group_b = np.diff(np.append(np.flatnonzero(new_a), len(new_a))), np.diff(np.append(np.flatnonzero(new_b), len(new_b)))
    group_a, group_b = np.cumsum(new_a) - 1, np.cumsum(new_b) - 1
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    order[np.arange(len(a.ids)) + (np.cumsum(in_group_b) - in_group_b)[group_a]] = a.ids + most * after_a
    order[np.arange(len(b.ids)) + np.cumsum(in_group_a)[group_b]] = b.ids + most * after_b
    parts = table.take(pa.array(order))
    bounds = np.frombuffer(parts.buffers()[1], np.int64)[: len(parts) + 1][np.concatenate([[0], np.cumsum(a.counts + b.counts)])]
    return pa.LargeStringArray.from_buffers(len(a.counts), pa.py_buffer(bounds.copy()), parts.buffers()[2] or pa.py_buffer(b"")).cast(pa.string())


def align(texts: list[str | None], one: Tokenizer, two: Tokenizer) -> dict[str, pa.Array]:
    """Token counts, groups and links of each text. Texts that either side does not give back byte by byte have none."""
    plain = [t or "" for t in texts]
    a, b = Side(one, plain), Side(two, plain)
    sound = np.array([bool(t) for t in texts], bool) & a.same_bytes(plain) & b.same_bytes(plain)
    a.keep(sound)
    b.keep(sound)
    starts_a, starts_b = a.starts(), b.starts()
    over_a, new_a = covering(starts_a, starts_b)
    over_b, new_b = covering(starts_b, starts_a)
    alone = ~new_b  # tokens that start together are found from both sides
    text = np.concatenate([starts_a["text"], starts_b["text"][alone]])
    pair = np.concatenate([a.ids.astype(np.int64), a.ids[over_b[alone]]]) << 32 | np.concatenate([b.ids[over_a], b.ids[alone]])
    n = len(texts)
    order = np.lexsort((pair, text))
    pair, text = pair[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(pair) != 0) | (np.diff(text) != 0)])[: len(pair)])
    links = pa.StructArray.from_arrays([
        pa.array((pair[first] >> 32).astype(np.int32)), pa.array((pair[first] & 0xFFFFFFFF).astype(np.int32)),
        pa.array(np.diff(np.append(first, len(pair))).astype(np.int32))], ["a", "b", "times"])
    bounds = np.searchsorted(text[first], np.arange(n + 1)).astype(np.int32)
    return {"n_a": pa.array(a.counts), "n_b": pa.array(b.counts),
            "n_groups": pa.array(np.bincount(starts_a["text"][new_a], minlength=n)), "n_links": pa.array(np.bincount(text, minlength=n)),
            "groups": _spelled(a, b, new_a, new_b), "links": pa.ListArray.from_arrays(pa.array(bounds), links)}


def aligned_tokens(docs: DataFrame, rank_file: str, model: bytes) -> DataFrame:
    """Align byte-level BPE tokens (a) with sentence-piece tokens (b) of every ``doc_id, text`` row.

    ``rank_file`` and ``model`` are the contents of the tokenizers' files. Returns ``doc_id``; the numbers of tokens, groups
    and links; ``groups``, the ids of both sides in each group as ``a1,a2|b1;a3|b2``; and ``links``, the pairs of ids that
    overlap somewhere and how often. Null and empty texts, and those that a tokenizer alters, have zeros and nothing.
    Repeated rows come back as given; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((rank_file, model))
    loaded: list[Tokenizer] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not loaded:
            loaded.extend([byte_tokenizer(shared.value[0]), piece_tokenizer(shared.value[1])])
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            part = (np.cumsum(size) - size) // BYTES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for i, j in zip(cuts, cuts[1:], strict=False):
                if i < j:
                    yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[i:j]} | align(batch.column(1)[i:j].to_pylist(), *loaded))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<{LINK}>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each pair of ids is linked, and whether that is the most of any pair with the same ``a``."""
    counts = materialize(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("docs")), "pair_counts")
    return counts.join(counts.groupBy("a").agg(F.max("docs").alias("most")), "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, *, frequent: int = 250_000) -> DataFrame:
    """Replace ``links`` by ``n_best``, the links whose pair is the most frequent one of its ``a``, and ``count_sum``, over all links.

    The most frequent pairs, at most ``frequent`` of them, go to every task. The links of other pairs are joined by a
    shuffle; none of those pairs can be in more rows than all pairs are on average in ``1 / frequent`` of all links, so no
    key is hot. ``aligned`` is read twice, so pass a written table.
    """
    pairs = materialize(pair_counts(aligned), "scored_pairs")
    top = pairs.orderBy(F.desc("docs"), "a", "b").limit(frequent).toArrow()
    code = top["a"].to_numpy().astype(np.int64) << 32 | top["b"].to_numpy()
    order = np.argsort(code)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (code[order], top["docs"].to_numpy()[order], top["best"].to_numpy()[order].astype(np.int64)))
    kept = [c for c in aligned.columns if c != "links"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = shared.value
        for batch in batches:
            lists = batch.column(0)
            links = lists.flatten()
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(counts)), counts)
            a, b, times = (links.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            pair = a.astype(np.int64) << 32 | b
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            value = np.zeros((2, len(counts)), np.int64)
            for total, weight in zip(value, (best, docs), strict=True):
                np.add.at(total, row[hit], times[hit] * weight[at[hit]])
            left = np.bincount(row[~hit], minlength=len(counts))
            rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(left)]).astype(np.int32)), links.filter(pa.array(~hit)))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(value[0]), pa.array(value[1]), rest], ["kept", "n_best", "count_sum", "rest"])

    whole = aligned.select("links", F.struct(*kept).alias("kept"))
    kept_type = whole.schema["kept"].dataType.simpleString()
    found = materialize(whole.mapInArrow(look_up, f"kept {kept_type}, n_best long, count_sum long, rest array<{LINK}>")
                        .withColumn("row", F.monotonically_increasing_id()), "looked_up")
    rare = (found.where(F.size("rest") > 0).select("row", F.inline("rest")).join(pairs, ["a", "b"])
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_sum")))
    return found.join(rare, "row", "left").select(
        "kept.*", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
