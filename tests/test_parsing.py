"""Labels with parser phrases: one failing text leaves all others alone, and each task loads its parser once."""

from __future__ import annotations

from bookpulse.operators import parsing
from bookpulse.plans import jobs

FORBIDDEN = "，。：；、"


def test_pair_parser():
    assert parsing.pair_parser()("好书abc, ok") == [
        ("好书", "NN", [(0, "Root")]), ("ab", "NN", [(1, "Desc")]), ("c", "NN", [(2, "Desc")]), (",", "PU", [(3, "Desc")]), ("ok", "NN", [(4, "Desc")])]


def test_one_failing_text_has_an_error_of_its_own(spark):
    def load():
        plain, calls = parsing.pair_parser(), []

        def parse(text):
            calls.append(text)
            if text == "bad":
                raise KeyError("no parse")
            return [(f"{len(calls)}", "NN", None)] if text == "count" else plain(text)

        return parse

    texts = spark.createDataFrame([(1, "fine"), (2, "bad"), (3, None), (4, ""), (5, "count")], "id long, text string").coalesce(1)
    got = {r.id: r for r in parsing.parse_texts(texts, load).collect()}
    assert [t.token for t in got[1].tokens] == ["fi", "ne"] and got[1].error is None
    assert got[2].tokens is None and "no parse" in got[2].error
    assert got[3].tokens is None and got[3].error is None and got[4].tokens == []
    assert got[5].tokens[0].token == "4"  # the same parser saw the texts before


def plain_labels(summary, keywords):
    """Keywords, then phrases of neighbouring tokens that pass the keyword test, then pairs of neighbouring nouns."""
    tokens = parsing.pair_parser()(summary)
    dependent = [b + a for (a, *_), (b, *_) in zip(tokens, tokens[1:])]
    content = [x[1] == "NN" or y[1] == "NN" for x, y in zip(tokens, tokens[1:])]
    phrases = [p for p, ok in zip(dependent, content) if ok and 2 <= len(p) <= 8 and (p in keywords or any(len(k) == 1 and k in p for k in keywords))]
    nouns = [a[0] + b[0] for a, b in zip(tokens, tokens[1:]) if a[1] == b[1] == "NN"]
    allowed = [x for x in [*keywords, *phrases, *nouns] if 2 <= len(x) <= 8 and not any(c in x for c in FORBIDDEN)]
    return list(dict.fromkeys(allowed))[:10]


def test_labels_hold_keywords_then_phrases(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plain = {r.seq: r for r in jobs.annotate_reviews_job(spark, folder).collect()}
    broken_text = next(r.summary for r in plain.values() if len(r.summary) > 8)

    def load():
        parse = parsing.pair_parser()
        return lambda text: parse(text) if text != broken_text else 1 / 0

    got = {r.seq: r for r in jobs.annotate_with_parser_job(spark, folder, load).collect()}
    assert got.keys() == plain.keys()
    for seq, r in got.items():
        assert (r.book_id, r.comment_id, r.sentiment) == (plain[seq].book_id, plain[seq].comment_id, plain[seq].sentiment)
        assert list(r.labels) == (list(plain[seq].labels) if r.summary == broken_text else plain_labels(r.summary, list(r.keywords)))
