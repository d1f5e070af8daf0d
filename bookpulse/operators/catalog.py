"""Book catalogue operators: dedupe, build, search, sample, counts and id resolution.

A book's attributes always come from one whole row, its lowest-``seq`` row; rows
that share a ``seq`` are exact copies, so the choice is unique. ``min_by`` over a
struct is a partial aggregate, so a book with millions of rows is combined on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.functions.text import java_literal_pattern
from bookpulse.sources.tables import BOOK_COLUMNS

DISPLAY_COLUMNS = ["book_id", "book_title", "author", "cover_url", "pub_year"]


def earliest_per_key(df: DataFrame, key: str, columns: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``key`` with ``columns`` from its lowest-seq row (optionally a row count)."""
    aggs = [F.min_by(F.struct(*columns), F.col("seq")).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs).select("_row.*", *([count_as] if count_as else []))
    return out


def dedupe_books(books: DataFrame) -> DataFrame:
    """One catalogue row per book_id from its earliest record, with the number of copies."""
    cols = BOOK_COLUMNS + ["file_id", "seq"]
    return earliest_per_key(books, "book_id", cols, count_as="copies")


def book_catalog(reviews: DataFrame) -> DataFrame:
    """One catalogue row per book_id of staged records, from the book's earliest record.

    No required-field filter runs first, so a book with no valid review is kept.
    """
    return earliest_per_key(reviews, "book_id", BOOK_COLUMNS + ["file_id", "seq"])


def catalogue(books: DataFrame) -> DataFrame:
    """books_info reduced to the lowest-seq row per book_id (all book columns)."""
    return earliest_per_key(books, "book_id", BOOK_COLUMNS)


def comment_counts(comments: DataFrame) -> DataFrame:
    """(book_id, comment_count) over stored comments, repeats included."""
    return comments.groupBy("book_id").agg(F.count(F.lit(1)).alias("comment_count"))


def with_comment_count(books: DataFrame, comments: DataFrame) -> DataFrame:
    """Every catalogue book with its number of stored comments, 0 when none."""
    cat = catalogue(books).select("book_id", "book_title", "author")
    return (
        cat.join(comment_counts(comments), "book_id", "left")
        .select("book_id", "book_title", "author",
                F.coalesce("comment_count", F.lit(0)).cast("bigint").alias("comment_count"))
    )


def sample_books(books: DataFrame, n: int = 8, seed: str = "42") -> DataFrame:
    """A repeatable pseudo-random sample: the n books with the smallest md5(seed:book_id).

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject): each
    partition keeps n rows, so no full sort or shuffle of the catalogue happens.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("book_id")))
    picked = (
        catalogue(books)
        .where(F.col("book_id").isNotNull())
        .withColumn("_key", key)
        .orderBy("_key", "book_id")
        .limit(n)
    )
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy().orderBy("_key", "book_id"))
    return picked.select(rank.alias("rank"), *DISPLAY_COLUMNS)


def _validate_pattern(spark: SparkSession, pattern: str) -> None:
    """Fail fast on an invalid pattern, before any table is scanned."""
    spark.range(1).select(F.lit("").rlike(pattern)).collect()


def _matching_books(books: DataFrame, comments: DataFrame, pattern: str | None) -> DataFrame:
    cat = catalogue(books)
    if pattern is None:
        sampled = sample_books(books).select("book_id")
        chosen = cat.join(F.broadcast(sampled), "book_id", "left_semi")
    else:
        hit = F.coalesce(F.col("book_title").rlike(pattern), F.lit(False)) | F.coalesce(
            F.col("author").rlike(pattern), F.lit(False)
        )
        chosen = cat.where(hit)
    return (
        chosen.select(*DISPLAY_COLUMNS)
        .join(comment_counts(comments), "book_id", "left")
        .select(*DISPLAY_COLUMNS, F.coalesce("comment_count", F.lit(0)).cast("bigint").alias("comment_count"))
    )


def search_books(books: DataFrame, comments: DataFrame, keyword: str = "之") -> DataFrame:
    """Books whose title or author matches ``keyword`` as a case-insensitive regex.

    An empty keyword returns the default sample instead. An invalid pattern raises.
    """
    if keyword == "":
        return _matching_books(books, comments, None)
    pattern = "(?iu)" + keyword
    _validate_pattern(books.sparkSession, pattern)
    return _matching_books(books, comments, pattern)


def search_books_literal(books: DataFrame, comments: DataFrame, keyword: str = "[") -> DataFrame:
    """As search_books, but ``keyword`` is plain text matched as a substring, ignoring case."""
    if keyword == "":
        return _matching_books(books, comments, None)
    return _matching_books(books, comments, "(?iu)" + java_literal_pattern(keyword))


def upload_books(uploads: DataFrame, books: DataFrame) -> DataFrame:
    """Catalogue books each upload names, with listed and found book counts."""
    listed = (
        uploads.where(F.col("book_ids").isNotNull())
        .select("file_id", F.explode("book_ids").alias("book_id"))
        .distinct()
    )
    cat = catalogue(books).select("book_id", "book_title", "author", "pub_year")
    counted = listed.groupBy("file_id").agg(F.count("book_id").alias("listed_count"))
    found = listed.join(cat, "book_id", "inner")
    found_counts = found.groupBy("file_id").agg(F.count(F.lit(1)).alias("found_count"))
    return (
        found.join(counted, "file_id").join(found_counts, "file_id")
        .select("file_id", "book_id", "book_title", "author", "pub_year",
                "listed_count", "found_count")
    )


def resolve_book_ids(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Append '9' to incoming ids that clash with a stored book of another title.

    Per file, an id's first title is the title on its lowest-seq row in that file;
    it clashes when the stored title (lowest-seq books_info row) differs, NULL
    equal only to NULL. One pass: ``still_conflicts`` flags renamed ids that also
    exist in the catalogue.
    """
    incoming = reviews.where(F.col("book_id").isNotNull())
    first = incoming.groupBy("file_id", "book_id").agg(
        F.min_by("book_title", "seq").alias("first_title")
    )
    stored = earliest_per_key(books.where(F.col("book_id").isNotNull()), "book_id", ["book_id", "book_title"])
    stored = stored.select("book_id", F.col("book_title").alias("stored_title"), F.lit(True).alias("_stored"))
    resolved = first.join(stored, "book_id", "left").select(
        "file_id", "book_id",
        F.when(F.col("_stored") & ~F.col("stored_title").eqNullSafe(F.col("first_title")),
               F.concat("book_id", F.lit("9"))).otherwise(F.col("book_id")).alias("resolved_book_id"),
    )
    known = stored.select(F.col("book_id").alias("resolved_book_id"), F.lit(True).alias("_known"))
    resolved = resolved.join(known, "resolved_book_id", "left").select(
        "file_id", "book_id", "resolved_book_id",
        ((F.col("resolved_book_id") != F.col("book_id")) & F.coalesce("_known", F.lit(False))).alias("still_conflicts"),
    )
    return incoming.select("seq", "file_id", "book_id").join(resolved, ["file_id", "book_id"]).select(
        "seq", "file_id", "book_id", "resolved_book_id", "still_conflicts"
    )


# Oracle SQL over the same tables (views named as the tables).
_EARLIEST_BOOKS = """
  (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq) AS _rn
                  FROM books_info) WHERE _rn = 1)
"""

DEDUPE_BOOKS_SQL = """
SELECT book_id, book_title, author, cover_url, publisher, pub_year, book_url, file_id, seq, copies
FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq) AS _rn,
             count(*) OVER (PARTITION BY book_id) AS copies FROM books_info)
WHERE _rn = 1
"""

BOOK_CATALOG_SQL = """
SELECT book_id, book_title, author, cover_url, publisher, pub_year, book_url, file_id, seq
FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq) AS _rn FROM reviews)
WHERE _rn = 1
"""

WITH_COMMENT_COUNT_SQL = f"""
SELECT b.book_id, b.book_title, b.author, CAST(coalesce(c.n, 0) AS BIGINT) AS comment_count
FROM {_EARLIEST_BOOKS} b
LEFT JOIN (SELECT book_id, count(*) AS n FROM comments_tags GROUP BY book_id) c USING (book_id)
"""

SAMPLE_BOOKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || book_id), book_id) AS INTEGER) AS rank,
       book_id, book_title, author, cover_url, pub_year
FROM {_EARLIEST_BOOKS} b WHERE book_id IS NOT NULL
ORDER BY md5('42:' || book_id), book_id LIMIT 8
"""

SEARCH_BOOKS_SQL = f"""
SELECT b.book_id, b.book_title, b.author, b.cover_url, b.pub_year,
       CAST(coalesce(c.n, 0) AS BIGINT) AS comment_count
FROM {_EARLIEST_BOOKS} b
LEFT JOIN (SELECT book_id, count(*) AS n FROM comments_tags GROUP BY book_id) c USING (book_id)
WHERE coalesce(regexp_matches(b.book_title, '之', 'i'), false)
   OR coalesce(regexp_matches(b.author, '之', 'i'), false)
"""

SEARCH_BOOKS_LITERAL_SQL = f"""
SELECT b.book_id, b.book_title, b.author, b.cover_url, b.pub_year,
       CAST(coalesce(c.n, 0) AS BIGINT) AS comment_count
FROM {_EARLIEST_BOOKS} b
LEFT JOIN (SELECT book_id, count(*) AS n FROM comments_tags GROUP BY book_id) c USING (book_id)
WHERE coalesce(contains(lower(b.book_title), '['), false)
   OR coalesce(contains(lower(b.author), '['), false)
"""

UPLOAD_BOOKS_SQL = f"""
WITH listed AS (SELECT DISTINCT file_id, unnest(book_ids) AS book_id FROM uploads
                WHERE book_ids IS NOT NULL),
     listed2 AS (SELECT * FROM listed WHERE book_id IS NOT NULL),
     cnt AS (SELECT file_id, count(*) AS listed_count FROM listed2 GROUP BY file_id),
     found AS (SELECT l.file_id, b.book_id, b.book_title, b.author, b.pub_year
               FROM listed2 l JOIN {_EARLIEST_BOOKS} b ON b.book_id = l.book_id)
SELECT f.file_id, f.book_id, f.book_title, f.author, f.pub_year,
       CAST(c.listed_count AS BIGINT) AS listed_count,
       CAST(count(*) OVER (PARTITION BY f.file_id) AS BIGINT) AS found_count
FROM found f JOIN cnt c USING (file_id)
"""

RESOLVE_BOOK_IDS_SQL = f"""
WITH inc AS (SELECT * FROM reviews WHERE book_id IS NOT NULL),
     firsts AS (SELECT file_id, book_id, book_title AS first_title FROM
                (SELECT *, row_number() OVER (PARTITION BY file_id, book_id ORDER BY seq) AS rn FROM inc)
                WHERE rn = 1),
     stored AS (SELECT book_id, book_title AS stored_title FROM {_EARLIEST_BOOKS} s
                WHERE book_id IS NOT NULL),
     res AS (SELECT f.file_id, f.book_id,
                    CASE WHEN s.book_id IS NOT NULL AND s.stored_title IS DISTINCT FROM f.first_title
                         THEN f.book_id || '9' ELSE f.book_id END AS resolved_book_id
             FROM firsts f LEFT JOIN stored s USING (book_id))
SELECT i.seq, i.file_id, i.book_id, r.resolved_book_id,
       (r.resolved_book_id <> r.book_id AND r.resolved_book_id IN (SELECT book_id FROM stored)) AS still_conflicts
FROM inc i JOIN res r USING (file_id, book_id)
"""
