"""Review text jobs: tokens, stop words, keywords, summaries, labels and sentiment.

Everything runs as Spark jobs over long token tables keyed by the review's ``seq``
(``id``). Only TextRank's per-document fixed point runs in Python, one document
per ``applyInPandas`` group, which the document length bounds.

Corpus statistics (document frequency, class counts) are aggregated with
map-side partial aggregation; the corpus size and class totals are scalar
subqueries, never driver-side loops.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.functions.text import count_occurrences, is_blank, token_array, ustrip
from bookpulse.operators.comments import NEGATIVE, POSITIVE
from bookpulse.sources.tables import materialize

LABEL_MIN, LABEL_MAX = 2, 8
LABEL_FORBIDDEN = "，。：；、"  # label text may not hold these full-width marks
# Relations whose phrase is head + dependent, and those whose phrase is dependent + head.
HEAD_FIRST_RELATIONS = ["Exp", "Cont", "Datv", "eResu", "ePurp", "eCau"]
DEP_FIRST_RELATIONS = ["Desc", "mNeg", "mDegr", "mMod", "mFreq", "mTime", "mScope", "mPoss"]
CONTENT_POS_PREFIXES = ("N", "V", "JJ")


# Tokens ------------------------------------------------------------------------

def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into the session's shuffle partition count.

    Text work costs far more CPU per byte than the bytes shuffled, so it is spread
    over every task slot instead of letting adaptive execution merge a small
    shuffle into a few partitions. Used on shuffles the job needs anyway (dedupe).
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def documents(comments: DataFrame) -> DataFrame:
    """One (id, content) per distinct seq; rows sharing a seq are copies."""
    return spread(comments.select(F.col("seq").alias("id"), "content"), "id").dropDuplicates(["id"])


def distinct_texts(df: DataFrame, text_col: str = "content") -> DataFrame:
    """Each distinct text once, as (content, id = xxhash64(content)), spread over tasks."""
    texts = df.select(F.col(text_col).alias("content")).withColumn("id", F.xxhash64("content"))
    return spread(texts, "id").dropDuplicates(["id", "content"])


def tokenize(docs: DataFrame, text_col: str = "content", lowercase: bool = True) -> DataFrame:
    """(id, pos, token): letter runs, Han runs cut into overlapping pairs, pos from 1."""
    return docs.select(
        "id", F.posexplode(token_array(F.col(text_col), lowercase)).alias("_p", "token")
    ).select("id", (F.col("_p") + 1).cast("int").alias("pos"), "token")


PARSED_SCHEMA = (
    "id long, pos int, token string, pos_tag string, arcs array<struct<head:int,rel:string>>"
)


def parse_with(docs: DataFrame, annotator, text_col: str = "content") -> DataFrame:
    """Run a caller-supplied parser over (id, text), giving the parsed-token table.

    ``annotator(text) -> [(token, pos_tag, [(head, rel), ...]), ...]`` with heads
    1-based and 0 the root. It runs in ``mapInPandas`` on Arrow batches, one call
    per text; load any model once per task inside the callable (e.g. a cached
    module-level loader).
    """

    def run(batches):
        for pdf in batches:
            ids, pos, toks, tags, arcs = [], [], [], [], []
            for doc_id, text_value in zip(pdf["id"], pdf[text_col]):
                if text_value is None:
                    continue
                for p, (tok, tag, doc_arcs) in enumerate(annotator(text_value), start=1):
                    ids.append(int(doc_id))
                    pos.append(p)
                    toks.append(tok)
                    tags.append(tag)
                    arcs.append([{"head": int(h), "rel": r} for h, r in (doc_arcs or [])])
            if ids:
                yield pd.DataFrame({"id": ids, "pos": pos, "token": toks, "pos_tag": tags, "arcs": arcs})

    return docs.select("id", text_col).mapInPandas(run, PARSED_SCHEMA)


def stop_list(stopwords: DataFrame) -> DataFrame:
    """Stop words trimmed and lower-cased, empty lines dropped, one row each.

    The list is a fixed, small table, so joins against it are broadcast.
    """
    return (
        stopwords.select(F.lower(ustrip(F.col("word"))).alias("word"))
        .where(F.length("word") > 0)
        .distinct()
    )


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame, compare_lower: bool = False) -> DataFrame:
    """Tokens not in the stop list, positions unchanged."""
    stop = F.broadcast(stop_list(stopwords))
    key = F.lower(F.col("token")) if compare_lower else F.col("token")
    return tokens.join(stop, key == F.col("word"), "left_anti")


# Keywords ----------------------------------------------------------------------

def term_frequencies(tokens: DataFrame) -> DataFrame:
    """(id, token, tf): occurrences of each token in each document."""
    return tokens.groupBy("id", "token").agg(F.count(F.lit(1)).alias("tf"))


def idf_table(tf: DataFrame) -> DataFrame:
    """(token, idf = ln(N / df)) over the documents that have a token."""
    n_docs = tf.select(F.count_distinct("id")).scalar()
    return tf.groupBy("token").agg(F.count(F.lit(1)).alias("df")).select(
        "token", F.ln(n_docs / F.col("df")).alias("idf"), F.lit(n_docs).alias("n_docs")
    )


def _top_per_doc(scored: DataFrame, top_n: int) -> DataFrame:
    w = Window.partitionBy("id").orderBy(F.col("score").desc(), "token")
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("id", "rank", F.col("token").alias("keyword"), "score")
    )


def extract_keywords_tfidf(tokens: DataFrame, top_n: int = 5, idf: DataFrame | None = None) -> DataFrame:
    """Per document, the top_n distinct tokens by tf * ln(N / df).

    With ``idf`` given (frozen statistics), unseen tokens count as df = 1.
    """
    tf = term_frequencies(tokens)
    if idf is None:
        # Term frequencies feed the corpus size, the document frequencies and the
        # scores; writing them once keeps tokenisation to a single pass.
        tf = materialize(tf, "term_frequencies")
        idf = idf_table(tf)
        scored = tf.join(idf, "token")
    else:
        n_docs = idf.select(F.max("n_docs")).scalar()
        scored = tf.join(idf.select("token", "idf"), "token", "left").withColumn(
            "idf", F.coalesce("idf", F.ln(F.lit(1.0) * n_docs)))
    return _top_per_doc(scored.withColumn("score", F.col("tf") * F.col("idf")), top_n)


TEXTRANK_SCHEMA = "id long, rank int, keyword string, score double"


def _rank_textrank(pdf: pd.DataFrame, top_n: int, damping: float = 0.85, tol: float = 1e-13,
                   max_iter: int = 10_000) -> pd.DataFrame:
    """TextRank for every document in ``pdf`` (rows sorted by id, pos) in one fixed point.

    Documents form disjoint blocks of one graph, so a single vectorised iteration
    solves them all; each block converges as it would alone.
    """
    ids = pdf["id"].to_numpy()
    node = pdf.groupby(["id", "token"], sort=False).ngroup().to_numpy()
    n = int(node.max()) + 1 if len(node) else 0
    same_doc = ids[:-1] == ids[1:]
    a, b = node[:-1], node[1:]
    keep = same_doc & (a != b)
    src = np.concatenate([a[keep], b[keep]])
    dst = np.concatenate([b[keep], a[keep]])
    strength = np.bincount(src, minlength=n).astype(float)
    s = np.full(n, 1 - damping)
    if len(src):
        share = 1.0 / strength[dst]
        for _ in range(max_iter):
            nxt = (1 - damping) + damping * np.bincount(src, weights=share * s[dst], minlength=n)
            done = np.max(np.abs(nxt - s)) < tol
            s = nxt
            if done:
                break
        else:
            raise RuntimeError(f"TextRank did not converge in {max_iter} steps")
    first = np.unique(node, return_index=True)[1]
    nodes = pd.DataFrame({"id": ids[first], "keyword": pdf["token"].to_numpy()[first], "score": s})
    nodes = nodes.sort_values(["id", "score"], ascending=[True, False], kind="mergesort")
    # Scores within 1e-9 of the previous one tie; ties go by token.
    new_doc = nodes["id"].ne(nodes["id"].shift())
    gap = nodes["score"].shift() - nodes["score"] > 1e-9
    nodes["_cluster"] = (new_doc | gap).cumsum()
    nodes = nodes.sort_values(["id", "_cluster", "keyword"], kind="mergesort")
    nodes["rank"] = nodes.groupby("id").cumcount() + 1
    out = nodes[nodes["rank"] <= top_n]
    return pd.DataFrame({
        "id": out["id"].astype("int64"), "rank": out["rank"].astype("int32"),
        "keyword": out["keyword"], "score": out["score"].astype("float64"),
    })


def _textrank_partition(top_n: int):
    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf["id"].iloc[-1]
            ready, carry = pdf[pdf["id"] != last], pdf[pdf["id"] == last]
            if len(ready):
                yield _rank_textrank(ready, top_n)
        if carry is not None and len(carry):
            yield _rank_textrank(carry, top_n)

    return run


def extract_keywords_textrank(tokens: DataFrame, top_n: int = 5) -> DataFrame:
    """Per document, the top_n tokens by TextRank over adjacent-token co-occurrence.

    Tokens are hash-partitioned by document and sorted by (id, pos); each Arrow
    batch is solved at once, and a document cut by a batch edge is carried over.
    """
    return (
        spread(tokens.select("id", "pos", "token"), "id")
        .sortWithinPartitions("id", "pos")
        .mapInPandas(_textrank_partition(top_n), TEXTRANK_SCHEMA)
    )


# Summaries ----------------------------------------------------------------------

def summarize(docs: DataFrame, stopwords: DataFrame, n: int = 2, delimiter: str = "。",
              text_col: str = "content") -> DataFrame:
    """(id, summary): the n most central sentences, in text order, each closed by the delimiter.

    Centrality of a sentence is the sum over other sentences of shared terms,
    computed as sum over its terms of (sentences holding the term - 1), so no
    sentence pairs are ever formed. After documents are spread by id, every step
    is keyed by id (a window over (id, term), aggregates by (id, sentence)), so the
    job needs no shuffle beyond that one. Only sentence numbers are sorted and grouped; the
    chosen sentences are taken from the document at the end, so work grows with its length.
    """
    s = ustrip(F.col(text_col))
    short = (F.length(s) < 10) | (count_occurrences(s, delimiter) < 2)
    pieces = F.filter(F.transform(F.split(s, re.escape(delimiter), -1), ustrip), lambda x: F.length(x) > 0)
    # A short text is its own single "sentence", so no row carries the whole text.
    base = spread(docs.select("id", short.alias("_short"),
                              F.when(short, F.array(s)).otherwise(pieces).alias("_pieces")), "id")
    sentences = base.where(~F.col("_short")).select("id", F.posexplode("_pieces").alias("sidx", "sentence"))
    terms = sentences.select(
        "id", "sidx", F.explode_outer(F.array_distinct(token_array(F.col("sentence")))).alias("token"))
    stop = F.broadcast(stop_list(stopwords).withColumn("_stop", F.lit(True)))
    terms = terms.join(stop, terms["token"] == stop["word"], "left").drop("word")
    is_term = F.col("token").isNotNull() & F.col("_stop").isNull()
    holders = F.count(F.when(is_term, F.lit(1))).over(Window.partitionBy("id", "token"))
    terms = terms.withColumn("_gain", F.when(is_term, holders - 1).otherwise(0))
    scored = terms.groupBy("id", "sidx").agg(F.sum("_gain").alias("centrality"))
    w = Window.partitionBy("id").orderBy(F.col("centrality").desc(), "sidx")
    ranked = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    chosen = ranked.groupBy("id").agg(F.array_sort(F.collect_list("sidx")).alias("_chosen"))
    text = F.array_join(F.transform(
        F.coalesce("_chosen", F.array().cast("array<int>")),
        lambda i: F.concat(F.get("_pieces", i), F.lit(delimiter))), "")
    return base.join(chosen, "id", "left").select(
        "id", F.when(F.col("_short"), F.get("_pieces", F.lit(0))).otherwise(text).alias("summary"))


# Parser-based labels ---------------------------------------------------------------

def _content_pos(tag: Column) -> Column:
    cond = F.lit(False)
    for p in CONTENT_POS_PREFIXES:
        cond = cond | F.coalesce(tag.startswith(p), F.lit(False))
    return cond


def keyword_lists(comments: DataFrame) -> DataFrame:
    """(id, keywords) from the stored comment with seq = id."""
    return comments.select(F.col("seq").alias("id"), "keywords").dropDuplicates(["id"])


def dependency_phrases(parsed: DataFrame) -> DataFrame:
    """Every candidate phrase from a non-root arc between two parsed tokens."""
    arcs = parsed.select(
        "id", F.col("pos").alias("dep_pos"), F.col("token").alias("dep_token"), F.col("pos_tag").alias("dep_tag"),
        F.posexplode("arcs").alias("_ai", "_arc"),
    ).select(
        "id", "dep_pos", "dep_token", "dep_tag", (F.col("_ai") + 1).cast("int").alias("arc_index"),
        F.col("_arc.head").alias("head_pos"), F.col("_arc.rel").alias("rel"),
    ).where(F.col("head_pos") > 0)
    heads = parsed.select("id", F.col("pos").alias("head_pos"), F.col("token").alias("head_token"),
                          F.col("pos_tag").alias("head_tag"))
    j = arcs.join(heads, ["id", "head_pos"])
    phrase = (
        F.when(F.col("rel").isin(HEAD_FIRST_RELATIONS), F.concat("head_token", "dep_token"))
        .when(F.col("rel").isin(DEP_FIRST_RELATIONS), F.concat("dep_token", "head_token"))
    )
    return (
        j.where(_content_pos(F.col("dep_tag")) | _content_pos(F.col("head_tag")))
        .withColumn("label", phrase)
        .where(F.col("label").isNotNull() & F.length("label").between(LABEL_MIN, LABEL_MAX))
    )


def dependency_labels(parsed: DataFrame, comments: DataFrame, match: str = "char") -> DataFrame:
    """Arc phrases kept by a keyword test.

    ``match="char"``: the phrase, or one of its characters, is a keyword.
    ``match="word"``: the dependent or the head token is a keyword.
    """
    j = dependency_phrases(parsed).join(keyword_lists(comments), "id")
    if match == "char":
        keep = F.exists("keywords", lambda k: (k == F.col("label")) | (
            (F.length(k) == 1) & (F.instr(F.col("label"), k) > 0)))
    elif match == "word":
        keep = F.array_contains("keywords", F.col("dep_token")) | F.array_contains("keywords", F.col("head_token"))
    else:
        raise ValueError(f"match must be 'char' or 'word', not {match!r}")
    return j.where(F.coalesce(keep, F.lit(False))).select(
        "id", "dep_pos", "arc_index", "head_pos", "rel", "label")


def noun_phrase_labels(parsed: DataFrame) -> DataFrame:
    """Adjacent noun pairs (pos p and p + 1) joined into 2-8 character labels."""
    w = Window.partitionBy("id").orderBy("pos")
    nxt = parsed.select(
        "id", "pos", "token", "pos_tag",
        F.lead("pos").over(w).alias("_npos"), F.lead("token").over(w).alias("_ntok"),
        F.lead("pos_tag").over(w).alias("_ntag"),
    )
    def noun(c: Column) -> Column:
        return F.coalesce(c.startswith("N"), F.lit(False))

    label = F.concat("token", "_ntok")
    return (
        nxt.where((F.col("_npos") == F.col("pos") + 1) & noun(F.col("pos_tag")) & noun(F.col("_ntag")))
        .select("id", "pos", label.alias("label"))
        .where(F.length("label").between(LABEL_MIN, LABEL_MAX))
    )


def label_allowed(c: Column) -> Column:
    """True for 2-8 character labels holding none of the forbidden marks."""
    return F.length(c).between(LABEL_MIN, LABEL_MAX) & ~c.rlike("[" + LABEL_FORBIDDEN + "]")


def merge_labels(parsed: DataFrame, comments: DataFrame, k: int = 10, match: str = "char") -> DataFrame:
    """Keywords, then dependency phrases, then noun phrases: first k distinct allowed labels."""
    ids = parsed.select("id").distinct()
    kw = keyword_lists(comments).join(ids, "id", "left_semi").select(
        "id", F.posexplode("keywords").alias("o1", "label")
    ).select("id", F.lit(0).alias("src"), "o1", F.lit(0).alias("o2"), "label")
    dep = dependency_labels(parsed, comments, match).select(
        "id", F.lit(1).alias("src"), F.col("dep_pos").alias("o1"), F.col("arc_index").alias("o2"), "label")
    noun = noun_phrase_labels(parsed).select(
        "id", F.lit(2).alias("src"), F.col("pos").alias("o1"), F.lit(0).alias("o2"), "label")
    cands = kw.unionByName(dep).unionByName(noun).where(F.col("label").isNotNull() & label_allowed(F.col("label")))
    first = Window.partitionBy("id", "label").orderBy("src", "o1", "o2")
    order = Window.partitionBy("id").orderBy("src", "o1", "o2")
    kept = (
        cands.withColumn("_f", F.row_number().over(first)).where(F.col("_f") == 1)
        .withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k)
    )
    lists = kept.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "label"))), lambda x: x["label"]).alias("labels"))
    return ids.join(lists, "id", "left").select(
        "id", F.coalesce("labels", F.array().cast("array<string>")).alias("labels"))


# Sentiment ------------------------------------------------------------------------

def train_sentiment(labelled: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing.

    ``labelled`` holds (id, content, class) with class 'positive' or 'negative'.
    Output rows: (class, token, log_prob); token NULL is the class prior.
    """
    docs = spread(labelled, "id").dropDuplicates(["id"])
    toks = remove_stopwords(tokenize(docs.select("id", "content")), stopwords)
    per_token = materialize(toks.join(docs.select("id", "class"), "id").groupBy("token").agg(
        F.count_if(F.col("class") == "positive").alias("cp"),
        F.count_if(F.col("class") == "negative").alias("cn"),
    ), "sentiment_token_counts")
    totals = per_token.select(F.struct(
        F.count(F.lit(1)).alias("vocab"), F.sum("cp").alias("tot_p"), F.sum("cn").alias("tot_n"))).scalar()
    vocab, tot_p, tot_n = totals["vocab"], totals["tot_p"], totals["tot_n"]
    rows = per_token.select(
        "token",
        F.explode(F.array(
            F.struct(F.lit("positive").alias("class"), F.col("cp").alias("c"), tot_p.alias("total")),
            F.struct(F.lit("negative").alias("class"), F.col("cn").alias("c"), tot_n.alias("total")),
        )).alias("_e"),
    ).select(
        F.col("_e.class").alias("class"), "token",
        F.ln((F.col("_e.c") + 1).cast("double") / (F.col("_e.total") + vocab)).alias("log_prob"),
    )
    class_counts = docs.groupBy("class").agg(F.count(F.lit(1)).alias("nc"))
    n_docs = class_counts.select(F.sum("nc")).scalar()
    priors = class_counts.select(
        "class", F.lit(None).cast("string").alias("token"),
        F.ln(F.col("nc").cast("double") / n_docs).alias("log_prob"))
    return materialize(priors.unionByName(rows), "sentiment_model")


def stored_training_set(comments: DataFrame) -> DataFrame:
    """Stored comments labelled positive or negative; failed annotations left out."""
    return comments.where(F.col("sentiment").isin(POSITIVE, NEGATIVE)).select(
        F.col("seq").alias("id"), "content",
        F.when(F.col("sentiment") == POSITIVE, "positive").otherwise("negative").alias("class"),
    )


def rating_training_set(reviews: DataFrame) -> DataFrame:
    """Staged reviews labelled by rating: 4 and above positive, 2 and below negative."""
    r = F.expr("try_cast(rating AS DOUBLE)")
    return reviews.where(F.col("content").isNotNull() & r.isNotNull() & ((r >= 4) | (r <= 2))).select(
        F.col("seq").alias("id"), "content", F.when(r >= 4, "positive").otherwise("negative").alias("class"))


def model_weights(model: DataFrame) -> tuple[Column, DataFrame]:
    """(prior difference as a scalar, (token, d) with d = positive - negative log_prob)."""
    priors = model.where(F.col("token").isNull())
    prior_diff = priors.select(
        F.sum(F.when(F.col("class") == "positive", F.col("log_prob")).otherwise(-F.col("log_prob")))).scalar()
    diffs = model.where(F.col("token").isNotNull()).groupBy("token").agg(
        F.sum(F.when(F.col("class") == "positive", F.col("log_prob")).otherwise(-F.col("log_prob"))).alias("d"))
    return prior_diff, diffs


def score_frequencies(ids: DataFrame, tf: DataFrame, model: DataFrame) -> DataFrame:
    """(id, score) from (id, token, tf); tokens outside the model are ignored.

    Term frequencies are per (document, token), so a very common token adds one
    row per document to the join with the model, not one per occurrence.
    """
    prior_diff, diffs = model_weights(model)
    sums = tf.join(diffs, "token").groupBy("id").agg(F.sum(F.col("tf") * F.col("d")).alias("s"))
    return ids.select("id").join(sums, "id", "left").select(
        "id", (prior_diff + F.coalesce("s", F.lit(0.0))).alias("score"))


def score_texts(texts: DataFrame, model: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(id, score): positive minus negative log posterior, tokens outside the model ignored."""
    tf = term_frequencies(remove_stopwords(tokenize(texts.select("id", "content")), stopwords))
    return score_frequencies(texts, tf, model)


def classify_sentiment(reviews: DataFrame, model: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(seq, sentiment, score) for valid staged reviews; '' and NULL score for blank text.

    Each distinct content is scored once and joined back, so equal contents get
    equal results and repeated reviews cost nothing extra.
    """
    from bookpulse.operators.uploads import valid_reviews

    valid = valid_reviews(reviews).select("seq", "content", is_blank(F.col("content")).alias("_blank"))
    texts = distinct_texts(valid.where(~F.col("_blank")))
    scores = score_texts(texts, model, stopwords).join(texts, "id").select("content", "score")
    j = valid.join(scores, "content", "left")
    return j.select(
        "seq",
        F.when(F.col("_blank"), F.lit("")).when(F.col("score") > 0, F.lit(POSITIVE))
        .otherwise(F.lit(NEGATIVE)).alias("sentiment"),
        F.when(~F.col("_blank"), F.col("score")).alias("score"),
    )


# Annotation ------------------------------------------------------------------------

def keyword_statistics(corpus: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Frozen (token, idf, n_docs) over a corpus of (id, content), tokens in original case."""
    toks = remove_stopwords(tokenize(corpus.select("id", "content"), lowercase=False), stopwords, compare_lower=True)
    return idf_table(term_frequencies(toks))


def annotate_reviews(reviews: DataFrame, stopwords: DataFrame, idf: DataFrame | None = None,
                     model: DataFrame | None = None, top_n: int = 5, max_labels: int = 10) -> DataFrame:
    """(seq, book_id, comment_id, summary, keywords, labels, sentiment) for valid reviews.

    Keywords are TF-IDF over original-case tokens (so each occurs in the text),
    stop words compared ignoring case. Labels are the keywords that are 2-8
    characters with no forbidden marks, in keyword order. Sentiment is naive Bayes.
    Without ``idf``/``model`` both are derived from the reviews themselves (the
    model from ratings). Each distinct content is annotated once.
    """
    from bookpulse.operators.uploads import valid_reviews

    valid = valid_reviews(reviews)
    texts = distinct_texts(valid.where(~is_blank(F.col("content"))))
    toks = remove_stopwords(tokenize(texts, lowercase=False), stopwords, compare_lower=True)
    tf = term_frequencies(toks)
    if idf is None:
        idf = idf_table(tf)
    if model is None:
        model = train_sentiment(rating_training_set(reviews), stopwords)
    n_docs = idf.select(F.max("n_docs")).scalar()
    weighted = tf.join(idf.select("token", "idf"), "token", "left").withColumn(
        "score", F.col("tf") * F.coalesce("idf", F.ln(F.lit(1.0) * n_docs)))
    kws = _top_per_doc(weighted, top_n).groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "keyword"))), lambda x: x["keyword"])
        .alias("keywords"))
    summaries = summarize(texts, stopwords)
    lower_tf = tf.groupBy("id", F.lower("token").alias("token")).agg(F.sum("tf").alias("tf"))
    scores = score_frequencies(texts, lower_tf, model)
    annotated = (
        texts.join(summaries, "id", "left").join(kws, "id", "left").join(scores, "id", "left")
        .select(
            "content", F.when(F.col("summary") == "", ustrip(F.col("content"))).otherwise(F.col("summary")).alias("summary"),
            F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
            F.when(F.col("score") > 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).alias("sentiment"),
        )
        .withColumn("labels", F.slice(F.filter("keywords", label_allowed), 1, max_labels))
    )
    j = valid.join(annotated, "content", "left")
    blank = F.col("summary").isNull()
    return j.select(
        "seq", "book_id", "comment_id",
        F.when(blank, F.lit("")).otherwise(F.col("summary")).alias("summary"),
        F.when(blank, F.array().cast("array<string>")).otherwise(F.col("keywords")).alias("keywords"),
        F.when(blank, F.array().cast("array<string>")).otherwise(F.col("labels")).alias("labels"),
        F.when(blank, F.lit("")).otherwise(F.col("sentiment")).alias("sentiment"),
    )


def frozen_statistics(comments: DataFrame, stopwords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyword weights and sentiment model from stored comments, for streams and batch alike."""
    corpus = documents(comments).where(~is_blank(F.col("content")))
    return keyword_statistics(corpus, stopwords), train_sentiment(stored_training_set(comments), stopwords)





NOUN_PHRASE_LABELS_SQL = """
SELECT a.id, a.pos, a.token || b.token AS label
FROM parsed_tokens a JOIN parsed_tokens b ON b.id = a.id AND b.pos = a.pos + 1
WHERE starts_with(a.pos_tag, 'N') AND starts_with(b.pos_tag, 'N')
  AND length(a.token || b.token) BETWEEN 2 AND 8
"""

_DEPENDENCY_PHRASES_SQL = """
WITH arcs AS (
  SELECT d.id, d.pos AS dep_pos, d.token AS dep_token, d.pos_tag AS dep_tag, CAST(r.i AS INTEGER) AS arc_index,
         d.arcs[r.i].head AS head_pos, d.arcs[r.i].rel AS rel
  FROM parsed_tokens d, range(1, coalesce(len(d.arcs), 0) + 1) AS r(i)),
phr AS (
  SELECT a.*, h.token AS head_token,
         CASE WHEN rel IN ('Exp','Cont','Datv','eResu','ePurp','eCau') THEN h.token || a.dep_token
              WHEN rel IN ('Desc','mNeg','mDegr','mMod','mFreq','mTime','mScope','mPoss') THEN a.dep_token || h.token
         END AS label
  FROM arcs a JOIN parsed_tokens h ON h.id = a.id AND h.pos = a.head_pos
  WHERE a.head_pos > 0
    AND (coalesce(starts_with(a.dep_tag, 'N') OR starts_with(a.dep_tag, 'V') OR starts_with(a.dep_tag, 'JJ'), false)
      OR coalesce(starts_with(h.pos_tag, 'N') OR starts_with(h.pos_tag, 'V') OR starts_with(h.pos_tag, 'JJ'), false))),
kw AS (SELECT seq AS id, any_value(keywords) AS keywords FROM comments_tags GROUP BY seq)
SELECT p.id, p.dep_pos, p.arc_index, p.head_pos, p.rel, p.label
FROM phr p JOIN kw USING (id)
WHERE p.label IS NOT NULL AND length(p.label) BETWEEN 2 AND 8 AND {test}
"""

DEPENDENCY_LABELS_SQL = _DEPENDENCY_PHRASES_SQL.replace(
    "{test}",
    "(list_contains(kw.keywords, p.label) OR len(list_filter(kw.keywords, "
    "lambda k: length(k) = 1 AND contains(p.label, k))) > 0)")

DEPENDENCY_LABELS_WORD_SQL = _DEPENDENCY_PHRASES_SQL.replace(
    "{test}", "(list_contains(kw.keywords, p.dep_token) OR list_contains(kw.keywords, p.head_token))")
