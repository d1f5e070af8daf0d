"""Text jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from bookpulse.operators import text
from bookpulse.plans import jobs

SEG = regex.compile(r"[\p{L}&&\p{Han}]+|[\p{L}--\p{Han}]+", flags=regex.V1)
HAN = regex.compile(r"\p{Han}")
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def py_tokens(s, lower=True):
    out = []
    for seg in SEG.findall(s.lower() if lower else s):
        if HAN.match(seg):
            out.extend([seg] if len(seg) == 1 else [seg[i:i + 2] for i in range(len(seg) - 1)])
        else:
            out.append(seg)
    return out


def load(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def stop_set(tables):
    return {w["word"].strip(WS).lower() for w in load(tables, "stopwords")} - {""}


def docs_of(tables):
    return {r["seq"]: r["content"] for r in load(tables, "comments_tags")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_tokenize_and_stopwords(spark, tables):
    want = {(i, p + 1, t) for i, c in docs_of(tables).items() for p, t in enumerate(py_tokens(c))}
    got = {tuple(r) for r in jobs.tokenize_job(spark, tables).collect()}
    assert got == want
    stop = stop_set(tables)
    got2 = {tuple(r) for r in jobs.remove_stopwords_job(spark, tables).select("id", "pos", "token").collect()}
    assert got2 == {x for x in want if x[2] not in stop}


def content_tokens(tables):
    stop = stop_set(tables)
    return {i: [t for t in py_tokens(c) if t not in stop] for i, c in docs_of(tables).items()}


def test_tfidf(spark, tables):
    toks = {i: t for i, t in content_tokens(tables).items() if t}
    n = len(toks)
    df = Counter(t for ts in toks.values() for t in set(ts))
    want = {}
    for i, ts in toks.items():
        scored = sorted(((c * math.log(n / df[t]), t) for t, c in Counter(ts).items()), key=lambda x: (-x[0], x[1]))
        for r, (s, t) in enumerate(scored[:5], start=1):
            want[(i, r)] = (t, round(s, 9))
    got = {(r.id, r.rank): (r.keyword, round(r.score, 9)) for r in jobs.extract_keywords_tfidf_job(spark, tables).collect()}
    assert got.keys() == want.keys()
    mism = [k for k in want if got[k] != want[k]]
    # Only float ties at the last bit may reorder.
    assert all(abs(got[k][1] - want[k][1]) < 1e-9 for k in mism)


def exact_textrank(ts):
    nodes = sorted(set(ts))
    ix = {t: i for i, t in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b in zip(ts, ts[1:]):
        if a != b:
            w[ix[a], ix[b]] += 1
            w[ix[b], ix[a]] += 1
    strength = w.sum(axis=0)
    m = np.divide(w, strength, out=np.zeros_like(w), where=strength > 0)
    s = np.linalg.solve(np.eye(len(nodes)) - 0.85 * m, np.full(len(nodes), 0.15))
    return dict(zip(nodes, s))


def test_textrank_matches_linear_solve(spark, tables):
    toks = {i: t for i, t in content_tokens(tables).items() if t}
    got = defaultdict(list)
    for r in jobs.extract_keywords_textrank_job(spark, tables).collect():
        got[r.id].append((r.rank, r.keyword, r.score))
    assert set(got) == set(toks)
    checked = 0
    for i, ts in toks.items():
        if len(set(ts)) > 400:
            continue
        exact = exact_textrank(ts)
        for rank, kw, score in got[i]:
            assert abs(score - exact[kw]) <= 1e-6 * abs(exact[kw])
        best = sorted(exact.values(), reverse=True)[: len(got[i])]
        assert all(abs(a - b) <= 1e-6 * b for a, b in zip(sorted((s for _, _, s in got[i]), reverse=True), best))
        checked += 1
    assert checked


def py_summary(content, stop, n=2, d="。"):
    s = content.strip(WS)
    if not s:
        return ""
    if len(s) < 10 or s.count(d) < 2:
        return s
    sents = [x.strip(WS) for x in s.split(d)]
    sents = [x for x in sents if x]
    terms = [set(t for t in py_tokens(x) if t not in stop) for x in sents]
    cent = [sum(len(terms[i] & terms[j]) for j in range(len(sents)) if j != i) for i in range(len(sents))]
    pick = sorted(range(len(sents)), key=lambda i: (-cent[i], i))[:n]
    return "".join(sents[i] + d for i in sorted(pick))


def test_summarize(spark, tables):
    stop = stop_set(tables)
    want = {i: py_summary(c, stop) for i, c in docs_of(tables).items()}
    got = {r.id: r.summary for r in jobs.summarize_job(spark, tables).collect()}
    assert got == want


def test_summarize_hand_cases(spark):
    # Made-up review text for the test.
    rows = [(1, "  短文。 "), (2, "　只有一个句号的长句子在这里。后面"), (3, "猫很可爱。狗也可爱。猫和狗。鱼。"), (4, "\t \n")]
    df = spark.createDataFrame(rows, "id long, content string")
    stop = spark.createDataFrame([("也",)], "word string")
    got = {r.id: r.summary for r in text.summarize(df, stop).collect()}
    assert got == {i: py_summary(c, {"也"}) for i, c in rows}
    assert got[3] == "猫很可爱。狗也可爱。"


def test_summary_of_one_very_long_sentence(spark):
    # Made-up text: every word differs, so that a copy of the sentence per word would not fit into memory.
    long = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}{chr(97 + i // 17576)}" for i in range(60_000))
    df = spark.createDataFrame([(1, f"wbaaa waaaa。{long}。wcaaa。")], "id long, content string")
    stop = spark.createDataFrame([("也",)], "word string")
    assert text.summarize(df, stop).collect()[0].summary == f"wbaaa waaaa。{long}。"


def py_dep_labels(tables, match):
    parsed = load(tables, "parsed_tokens")
    kws = {r["seq"]: r["keywords"] or [] for r in load(tables, "comments_tags")}
    at = {(r["id"], r["pos"]): r for r in parsed}
    out = set()

    def content(tag):
        return tag is not None and tag.startswith(("N", "V", "JJ"))

    for r in parsed:
        for ai, arc in enumerate(r["arcs"] or [], start=1):
            h = arc["head"]
            if h is None or h <= 0 or (r["id"], h) not in at:
                continue
            head = at[(r["id"], h)]
            if not (content(r["pos_tag"]) or content(head["pos_tag"])):
                continue
            if arc["rel"] in text.HEAD_FIRST_RELATIONS:
                ph = head["token"] + r["token"]
            elif arc["rel"] in text.DEP_FIRST_RELATIONS:
                ph = r["token"] + head["token"]
            else:
                continue
            if not 2 <= len(ph) <= 8 or r["id"] not in kws:
                continue
            k = [x for x in kws[r["id"]] if x is not None]
            ok = (ph in k or any(c in k for c in ph)) if match == "char" else (r["token"] in k or head["token"] in k)
            if ok:
                out.add((r["id"], r["pos"], ai, h, arc["rel"], ph))
    return out


@pytest.mark.parametrize("match", ["char", "word"])
def test_dependency_labels(spark, tables, match):
    job = jobs.dependency_labels_job if match == "char" else jobs.dependency_labels_word_job
    assert {tuple(r) for r in job(spark, tables).collect()} == py_dep_labels(tables, match)


def test_dependency_labels_example(spark):
    # Made-up parse for the test: 情节/NN 不/AD 精彩/VA.
    parsed = spark.createDataFrame(
        [(7, 1, "情节", "NN", [(3, "Exp")]), (7, 2, "不", "AD", [(3, "mNeg")]), (7, 3, "精彩", "VA", [(0, "Root")])],
        "id long, pos int, token string, pos_tag string, arcs array<struct<head:int,rel:string>>")
    comments = spark.createDataFrame([(7, ["情节", "精彩"])], "seq long, keywords array<string>")
    got = sorted(r.label for r in text.dependency_labels(parsed, comments, match="word").collect())
    assert got == ["不精彩", "精彩情节"]


def py_nouns(tables):
    at = {(r["id"], r["pos"]): r for r in load(tables, "parsed_tokens")}
    out = set()
    for (i, p), r in at.items():
        n = at.get((i, p + 1))
        if n and (r["pos_tag"] or "").startswith("N") and (n["pos_tag"] or "").startswith("N"):
            lab = r["token"] + n["token"]
            if 2 <= len(lab) <= 8:
                out.add((i, p, lab))
    return out


def test_noun_phrases_and_merge(spark, tables):
    assert {tuple(r) for r in jobs.noun_phrase_labels_job(spark, tables).collect()} == py_nouns(tables)
    kws = {r["seq"]: r["keywords"] or [] for r in load(tables, "comments_tags")}
    dep = sorted(py_dep_labels(tables, "char"))
    nouns = sorted(py_nouns(tables))
    ids = {r["id"] for r in load(tables, "parsed_tokens")}
    want = {}
    for i in ids:
        cands = [k for k in kws.get(i, []) if k is not None]
        cands += [d[5] for d in dep if d[0] == i]
        cands += [n[2] for n in nouns if n[0] == i]
        out = []
        for c in cands:
            if 2 <= len(c) <= 8 and not any(ch in c for ch in "，。：；、") and c not in out:
                out.append(c)
        want[i] = out[:10]
    got = {r.id: list(r.labels) for r in jobs.merge_labels_job(spark, tables).collect()}
    assert got == want


def test_naive_bayes(spark, tables):
    stop = stop_set(tables)
    docs = {}
    for r in load(tables, "comments_tags"):
        if r["sentiment"] in ("正面", "负面"):
            docs[r["seq"]] = ("positive" if r["sentiment"] == "正面" else "negative", r["content"])
    counts = {"positive": Counter(), "negative": Counter()}
    for cls, c in docs.values():
        counts[cls].update(t for t in py_tokens(c) if t not in stop)
    vocab = set(counts["positive"]) | set(counts["negative"])
    n = Counter(cls for cls, _ in docs.values())
    want = {}
    for cls in counts:
        want[(cls, None)] = math.log(n[cls] / len(docs))
        tot = sum(counts[cls].values())
        for t in vocab:
            want[(cls, t)] = math.log((counts[cls][t] + 1) / (tot + len(vocab)))
    model = jobs.train_sentiment_job(spark, tables)
    got = {(r["class"], r.token): r.log_prob for r in model.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)

    out = {r.seq: (r.sentiment, r.score) for r in jobs.classify_sentiment_job(spark, tables).collect()}
    reviews = [r for r in load(tables, "reviews")
               if all(r[c] is not None for c in ("book_id", "book_title", "comment_id", "content"))]
    assert set(out) == {r["seq"] for r in reviews}
    for r in reviews:
        s, score = out[r["seq"]]
        if not r["content"].strip(WS):
            assert (s, score) == ("", None)
            continue
        exp = want[("positive", None)] - want[("negative", None)]
        for t in py_tokens(r["content"]):
            if t not in stop and t in vocab:
                exp += want[("positive", t)] - want[("negative", t)]
        assert abs(score - exp) < 1e-6
        assert s == ("正面" if score > 0 else "负面")
