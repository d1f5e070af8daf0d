"""Packing of tokenised documents into training sequences of bounded length.

Documents are cut only where they are longer than a sequence. Each piece goes to the open sequence that keeps the sum
of squares, over all residual gaps, of the number of open sequences with that gap smallest. That keeps gaps varied, so
later pieces find exact fits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookpulse.llm.words import joined, ranges, split_words
from bookpulse.sources.tables import materialize

SEPARATOR = "\x01"
CACHED_WORDS = 400_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts, with each distinct word tokenised once.

    Only for tokenizers that drop white space and never join characters across it. Words met before are kept up to a
    fixed number; later ones are tokenised again when they come back.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.known: dict[str, np.ndarray] = {}

    def _tokenise(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word: words are joined by a separator word, and the ids cut at its id."""
        odd = [i for i, w in enumerate(words) if SEPARATOR in w]
        if odd or len(self.separator) != 1:
            plain = iter(self._tokenise([w for w in words if SEPARATOR not in w]) if len(self.separator) == 1 else [])
            return [next(plain) if len(self.separator) == 1 and SEPARATOR not in w
                    else np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, dtype=np.int32) for w in words]
        out: list[np.ndarray] = []
        for at in range(0, len(words), 5000):
            text = f" {SEPARATOR} ".join(words[at : at + 5000])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32)
            cuts = np.flatnonzero(ids == self.separator[0])
            begin, end = np.append(0, cuts + 1).tolist(), np.append(cuts, len(ids)).tolist()
            out += [ids[a:b] for a, b in zip(begin, end, strict=True)]
        return out

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of distinct words without white space, and where each word's ids start.

        Lower-casing ASCII letters first changes no id, except in words with combining marks or special tokens.
        """
        if not len(words):
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        as_is = pc.match_substring_regex(words, r"\pM|<\|")
        coded = pc.if_else(as_is, words, pc.ascii_lower(words)).dictionary_encode()
        stems = joined(coded.dictionary).split(" ")
        missing = [w for w in stems if w not in self.known]
        fresh = dict(zip(missing, self._tokenise(missing), strict=True))
        ids = [fresh[w] if w in fresh else self.known[w] for w in stems]
        for w in missing[: max(0, CACHED_WORDS - len(self.known))]:
            self.known[w] = fresh[w].copy()
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = np.cumsum(counts) - counts
        code = coded.indices.to_numpy(zero_copy_only=False)
        flat = np.concatenate(ids)[ranges(starts[code], counts[code])]
        return flat, np.concatenate([[0], np.cumsum(counts[code])])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text in turn; none for null."""
        words, codes, starts = split_words(texts)
        flat, bounds = self.word_ids(words)
        counts = np.diff(bounds)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            own = codes[a:b]
            yield flat[ranges(bounds[own], counts[own])]


_loaded: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker and definition, with the words it has seen."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = WordTokenizer(definition)
    return _loaded[key]


def token_pieces(docs: DataFrame, tokenizer_json: str, *, max_tokens: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``doc_id, text`` rows and cut those longer than ``max_tokens`` into pieces.

    Every document ends with ``end_id``; null and empty texts have that id alone. Returns one row per piece with its
    number, its first token's place in the document, its length and the CRC-32 of its ids as little-endian 32-bit
    numbers; with ``keep_ids``, the ids too. ``tokenizer_json`` is a tokenizer's definition, not a path.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            owner, number, length, crc, kept = [], [], [], [], []
            for row, ids in enumerate(tokenizer.encode(batch.column(1))):
                ids = np.append(ids, np.int32(end_id)).astype("<u4")
                for k in range(0, len(ids), max_tokens):
                    piece = ids[k : k + max_tokens]
                    owner.append(row)
                    number.append(k // max_tokens)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece.tobytes()))
                    if keep_ids:
                        kept.append(piece.astype(np.int32))
            number = np.array(number, dtype=np.int32)
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(number),
                       pa.array(number.astype(np.int64) * max_tokens), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def sum_of_squares_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place lengths in the order given: each one's bin and offset.

    ``open_bins[g]`` counts bins with room ``g``. Of all bins with room enough, and a new one, the choice is that after
    which the sum of the squared counts is smallest; of equal choices, the fullest bin.
    """
    open_bins = np.zeros(capacity + 1, dtype=np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    far = np.iinfo(np.int64).max
    for i, size in enumerate(lengths.tolist()):
        before, after = open_bins[size:], open_bins[: capacity + 1 - size]
        change = np.where(before > 0, 2 * (after - before) + 2, far)
        if before[0]:
            change[0] = 1 - 2 * before[0]
        best = int(change.argmin())
        gap = best + size
        if change[best] <= (2 * after[-1] + 1 if size < capacity else 0):
            number = by_gap[gap].pop()
            open_bins[gap] -= 1
        else:
            number, gap, used = used, capacity, used + 1
        bins[i], offsets[i] = number, capacity - gap
        if gap > size:
            by_gap[gap - size].append(number)
            open_bins[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, *, max_tokens: int = 4096, tokens_per_packer: int = 1 << 24) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Pieces are dealt by hash to as many packers as ``tokens_per_packer`` asks for, and each packs its share from long
    to short. Only lengths move between tasks, never tokens. The share of room lost to dealing is a few sequences of
    thousands for each packer. ``pieces`` is read twice, so pass a written table.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    packers = int(total // tokens_per_packer) + 1
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = sum_of_squares_fit(table["length"].to_numpy(), max_tokens)
        return table.select(columns).append_column("sequence_id", pa.array(bins * packers + key[0].as_py())).append_column("offset", pa.array(offsets))

    dealt = pieces.select(*columns, F.pmod(F.xxhash64(*columns), F.lit(packers)).alias("packer"))
    return dealt.groupBy("packer").applyInArrow(place, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_json: str, *, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise and pack ``doc_id, text`` rows; other columns are ignored.

    Repeated rows are packed as often as they come. An empty table gives an empty result.
    """
    return pack(materialize(token_pieces(docs, tokenizer_json, max_tokens=max_tokens, end_id=end_id), "token_pieces"), max_tokens=max_tokens)
