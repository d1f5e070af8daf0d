"""Token alignment against a plain comparison of byte ranges, over texts made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bookpulse.llm import alignment

TEXTS = ["hello wörld", "", None, "ok\n\n  x ", "a▁b is altered", "👍🏽 naïve <0x41> <|endoftext|> <s>", "The cat sat on the mat. " * 300,
         "\x00 odd\tsigns\r\n", "hello wörld", "x", " ", "ａ①é"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def plain_alignment(texts, folder):
    """Ids and byte ranges of both sides, compared pair by pair."""
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # Byte-level tokens write each byte as a printable character; the others follow from U+0100 on, in order.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def placed(ids, parts):
        at, out = 0, []
        for i, part in zip(ids, parts, strict=True):
            out.append((i, at, at + len(part)))
            at += len(part)
        return out, b"".join(parts)

    rows = []
    for text in texts:
        found = [], []
        if text:
            ids_a = whole.encode(" " + text, add_special_tokens=False).ids
            ids_b = pieces.encode(text)
            a, joined_a = placed(ids_a, [bytes(to_byte[c] for c in whole.id_to_token(i)) for i in ids_a])
            b, joined_b = placed(ids_b, [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                                         for i in ids_b for p in [pieces.id_to_piece(i)]])
            if joined_a == joined_b == b" " + text.encode():
                found = a, b
        a, b = found
        links = [(i, j) for i, s, e in a for j, t, u in b if max(s, t) < min(e, u)]
        ends, groups, low = sorted({e for *_, e in a} & {u for *_, u in b}), [], 0
        for high in ends:
            side = [",".join(str(i) for i, s, e in x if low <= s and e <= high) for x in (a, b)]
            groups.append("|".join(side))
            low = high
        rows.append((len(a), len(b), len(groups), len(links), ";".join(groups), links))
    docs = Counter(pair for *_, links in rows for pair in set(links))
    most = Counter()
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    return [(*row, sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links)) for *row, links in rows]


@pytest.mark.parametrize("frequent", [0, 5, 1000])
def test_alignment_matches_byte_ranges(spark, folder, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "BYTES_AT_ONCE", 40)
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), encoding="utf-8") as ranks, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        files = ranks.read(), model.read()
    texts = [t[:600] if t else t for t in TEXTS]
    docs = spark.createDataFrame([(i % 11, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    aligned = alignment.aligned_tokens(docs, *files)
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    got = sorted((r["doc_id"], *(r[c] for c in columns)) for r in alignment.score_links(aligned, frequent=frequent).collect())
    assert got == sorted((i % 11, *row) for i, row in enumerate(plain_alignment(texts, folder)))
    assert alignment.score_links(alignment.aligned_tokens(docs.where("false"), *files)).count() == 0
