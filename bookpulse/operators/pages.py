"""Composite page data: a book's attributes, counts, cloud and comment preview in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.operators.catalog import catalogue
from bookpulse.operators.clouds import book_tag_cloud
from bookpulse.operators.comments import preview_comments, sentiment_counts
from bookpulse.sources.tables import BOOK_COLUMNS


def book_detail(books: DataFrame, comments: DataFrame, book_id: str | None = None) -> DataFrame:
    """Per catalogue book: attributes, total/positive/negative, top-50 cloud and first five comments.

    Every per-book piece is aggregated first (cloud <= 50 and preview <= 5 rows per
    book), then left-joined to the catalogue, so nested arrays stay small.
    """
    if book_id is not None:
        books = books.where(F.col("book_id") == F.lit(book_id))
        comments = comments.where(F.col("book_id") == F.lit(book_id))
    cat = catalogue(books)
    counts = sentiment_counts(comments)
    tags = book_tag_cloud(comments).groupBy("book_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "name", "value"))).alias("_tags"))
    preview = preview_comments(comments).groupBy("book_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "seq", "comment_id", "content", "labels", "sentiment")))
        .alias("_preview"))
    empty_tags = F.array().cast("array<struct<name:string,value:double>>")
    empty_preview = F.array().cast(
        "array<struct<seq:bigint,comment_id:string,content:string,labels:array<string>,sentiment:string>>")
    j = cat.join(counts, "book_id", "left").join(tags, "book_id", "left").join(preview, "book_id", "left")
    return j.select(
        *BOOK_COLUMNS,
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("positive", F.lit(0)).cast("bigint").alias("positive"),
        F.coalesce("negative", F.lit(0)).cast("bigint").alias("negative"),
        F.coalesce(F.transform("_tags", lambda t: F.struct(t["name"].alias("name"), t["value"].alias("value"))),
                   empty_tags).alias("tags"),
        F.coalesce(F.transform("_preview", lambda p: F.struct(
            p["seq"].alias("seq"), p["comment_id"].alias("comment_id"), p["content"].alias("content"),
            p["labels"].alias("labels"), p["sentiment"].alias("sentiment"))), empty_preview).alias("preview"),
    )


BOOK_DETAIL_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq) AS rn FROM books_info)
           WHERE rn = 1),
     c AS (SELECT book_id, count(*) AS total, count(*) FILTER (WHERE sentiment = '正面') AS positive,
                  count(*) FILTER (WHERE sentiment = '负面') AS negative FROM comments_tags GROUP BY book_id),
     tc AS (SELECT * FROM (SELECT book_id, name, count(*) AS n,
                  row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, name) AS rank
                  FROM (SELECT book_id, unnest(labels) AS name FROM comments_tags)
                  WHERE name IS NOT NULL GROUP BY book_id, name) WHERE rank <= 50),
     t AS (SELECT book_id, list({'name': name, 'value': CAST(n AS DOUBLE)} ORDER BY rank) AS tags
           FROM tc GROUP BY book_id),
     p AS (SELECT book_id, list({'seq': seq, 'comment_id': comment_id, 'content': content, 'labels': labels,
                                 'sentiment': sentiment} ORDER BY position) AS preview
           FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq) AS position FROM comments_tags)
           WHERE position <= 5 GROUP BY book_id)
SELECT b.book_id, b.book_title, b.author, b.cover_url, b.publisher, b.pub_year, b.book_url,
       CAST(coalesce(total, 0) AS BIGINT) AS total, CAST(coalesce(positive, 0) AS BIGINT) AS positive,
       CAST(coalesce(negative, 0) AS BIGINT) AS negative,
       coalesce(t.tags, []) AS tags, coalesce(p.preview, []) AS preview
FROM b LEFT JOIN c USING (book_id) LEFT JOIN t USING (book_id) LEFT JOIN p USING (book_id)
"""
