"""Stored-comment operators: dedupe, filters, pages, previews and sentiment counts.

Per-book row numbering always carries a bounded limit (a page end or a preview
size), so Spark plans a ``WindowGroupLimit`` that keeps at most that many rows per
book on the map side; the hot book never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.sources.tables import COMMENT_COLUMNS

POSITIVE = "正面"
NEGATIVE = "负面"
SENTIMENT_ARGS = {"positive": POSITIVE, "negative": NEGATIVE}


def dedupe_comments(comments: DataFrame) -> DataFrame:
    """One row per (book_id, comment_id, content) group, from its lowest-seq row, with copies."""
    keys = ["book_id", "comment_id", "content"]
    rest = [c for c in COMMENT_COLUMNS if c not in keys]
    # The chosen row holds only non-key columns, so long contents cross the shuffle once.
    return (
        comments.groupBy(*keys)
        .agg(F.min_by(F.struct(*rest), F.col("seq")).alias("_row"), F.count(F.lit(1)).alias("copies"))
        .select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in COMMENT_COLUMNS], "copies")
    )


def sentiment_filter(sentiment: str | None):
    """'positive' / 'negative' select a class; any other value applies no filter."""
    stored = SENTIMENT_ARGS.get(sentiment) if sentiment is not None else None
    return None if stored is None else (F.col("sentiment") == F.lit(stored))


def filter_comments(comments: DataFrame, book_id: str | None = "1029384",
                    sentiment: str | None = "positive") -> DataFrame:
    """A book's comments (every book when ``book_id`` is None), optionally of one sentiment."""
    out = comments
    if book_id is not None:
        out = out.where(F.col("book_id") == F.lit(book_id))
    cond = sentiment_filter(sentiment)
    if cond is not None:
        out = out.where(cond)
    return out.select(*COMMENT_COLUMNS)


def _as_page_args(page, per_page) -> tuple[int, int]:
    try:
        p, pp = int(page), int(per_page)
        if isinstance(page, bool) or isinstance(per_page, bool):
            raise ValueError
        if str(page).strip() != str(p) or str(per_page).strip() != str(pp):
            raise ValueError
        return p, pp
    except (TypeError, ValueError):
        return 1, 20


def page_comments(comments: DataFrame, book_id: str | None = "1029384", sentiment: str | None = "negative",
                  page=3, per_page=20) -> DataFrame:
    """One page of each book's filtered comments, newest first, with the filtered total."""
    page, per_page = _as_page_args(page, per_page)
    rows = filter_comments(comments, book_id, sentiment)
    first, last = (page - 1) * per_page + 1, page * per_page
    w = Window.partitionBy("book_id").orderBy(F.col("seq").desc())
    numbered = rows.withColumn("position", F.row_number().over(w).cast("bigint")).where(
        F.col("position") <= last
    )
    totals = rows.groupBy("book_id").agg(F.count(F.lit(1)).alias("total"))
    return (
        numbered.where(F.col("position") >= first)
        .join(totals, "book_id")
        .select("book_id", "position", "seq", "comment_id", "content",
                F.col("labels").alias("tags"), "sentiment", "total")
    )


def preview_comments(comments: DataFrame, n: int = 5) -> DataFrame:
    """The first n stored comments of every book by seq."""
    w = Window.partitionBy("book_id").orderBy("seq")
    return (
        comments.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("book_id", "position", "seq", "comment_id", "content", "labels", "sentiment")
    )


def sentiment_counts(comments: DataFrame) -> DataFrame:
    """Per book_id: total, positive, negative (partial aggregation before the shuffle)."""
    return comments.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sentiment") == POSITIVE).alias("positive"),
        F.count_if(F.col("sentiment") == NEGATIVE).alias("negative"),
    )


def finish_sentiment_stats(books_ids: DataFrame, counts: DataFrame) -> DataFrame:
    """Join per-book counts to the catalogue ids; zeros and NULL shares for books without comments."""
    joined = books_ids.join(counts, "book_id", "left")
    pos = F.coalesce("positive", F.lit(0)).cast("bigint")
    neg = F.coalesce("negative", F.lit(0)).cast("bigint")
    classified = (pos + neg).cast("double")
    return joined.select(
        "book_id",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        pos.alias("positive"),
        neg.alias("negative"),
        F.try_divide(pos.cast("double"), F.when(classified > 0, classified)).alias("positive_share"),
        F.try_divide(neg.cast("double"), F.when(classified > 0, classified)).alias("negative_share"),
    )


def sentiment_stats(books: DataFrame, comments: DataFrame) -> DataFrame:
    """Per catalogue book: comment total, positive, negative and shares of classified ones."""
    ids = books.select("book_id").distinct()
    return finish_sentiment_stats(ids, sentiment_counts(comments))


DEDUPE_COMMENTS_SQL = """
SELECT book_id, comment_id, content, summary, keywords, labels, sentiment, file_id, seq, copies
FROM (SELECT *, row_number() OVER (PARTITION BY book_id, comment_id, content ORDER BY seq) AS _rn,
             count(*) OVER (PARTITION BY book_id, comment_id, content) AS copies FROM comments_tags)
WHERE _rn = 1
"""

FILTER_COMMENTS_SQL = """
SELECT book_id, comment_id, content, summary, keywords, labels, sentiment, file_id, seq
FROM comments_tags WHERE book_id = '1029384' AND sentiment = '正面'
"""

PAGE_COMMENTS_SQL = """
WITH f AS (SELECT * FROM comments_tags WHERE book_id = '1029384' AND sentiment = '负面'),
     n AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq DESC) AS position,
                  count(*) OVER (PARTITION BY book_id) AS total FROM f)
SELECT book_id, CAST(position AS BIGINT) AS position, seq, comment_id, content, labels AS tags,
       sentiment, CAST(total AS BIGINT) AS total
FROM n WHERE position BETWEEN 41 AND 60
"""

PREVIEW_COMMENTS_SQL = """
SELECT book_id, CAST(position AS INTEGER) AS position, seq, comment_id, content, labels, sentiment
FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq) AS position FROM comments_tags)
WHERE position <= 5
"""

SENTIMENT_STATS_SQL = """
WITH b AS (SELECT DISTINCT book_id FROM books_info),
     c AS (SELECT book_id, count(*) AS total, count(*) FILTER (WHERE sentiment = '正面') AS positive,
                  count(*) FILTER (WHERE sentiment = '负面') AS negative
           FROM comments_tags GROUP BY book_id)
SELECT b.book_id, CAST(coalesce(total, 0) AS BIGINT) AS total,
       CAST(coalesce(positive, 0) AS BIGINT) AS positive, CAST(coalesce(negative, 0) AS BIGINT) AS negative,
       CASE WHEN coalesce(positive, 0) + coalesce(negative, 0) > 0
            THEN CAST(positive AS DOUBLE) / (positive + negative) END AS positive_share,
       CASE WHEN coalesce(positive, 0) + coalesce(negative, 0) > 0
            THEN CAST(negative AS DOUBLE) / (positive + negative) END AS negative_share
FROM b LEFT JOIN c USING (book_id)
"""
