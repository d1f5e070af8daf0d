"""Streaming per-book sentiment counts, tag clouds and upload manifests.

Each job logs exact partial aggregates at the grain its final answer needs ((tag, book),
(file, book), keyword or book), so any batch split and any arrival order give
the batch answer, and top-k cuts happen only when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.operators import clouds
from bookpulse.operators.comments import NEGATIVE, POSITIVE, finish_sentiment_stats
from bookpulse.operators.catalog import earliest_per_key
from bookpulse.operators.uploads import all_required_present
from bookpulse.streaming.common import AggregateLog, Mergeable, run_until_caught_up


def sentiment_counts() -> Mergeable:
    """Per book: total, positive and negative comments."""
    return Mergeable(["book_id"], lambda comments: comments.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sentiment") == POSITIVE).alias("positive"),
        F.count_if(F.col("sentiment") == NEGATIVE).alias("negative"),
    ), {c: F.sum(c) for c in ("total", "positive", "negative")})


def tag_book_uses() -> Mergeable:
    """Per (tag, book): uses n and positive uses p."""
    return Mergeable(["name", "book_id"], lambda comments: clouds.tag_uses(comments).groupBy("name", "book_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("sentiment") == POSITIVE).alias("p")), {c: F.sum(c) for c in ("n", "p")})


def keyword_uses() -> Mergeable:
    """Per keyword: its uses."""
    return Mergeable(["name"], clouds.keyword_counts, {"count": F.sum("count")})


def book_records() -> Mergeable:
    """Per (file, book id): record counts, first title and first seq."""
    return Mergeable(["file_id", "book_id"], lambda reviews: reviews.groupBy("file_id", "book_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(all_required_present()).alias("valid"),
        F.min_by("book_title", "seq").alias("first_title"),
        F.min("seq").alias("first_seq"),
    ), {"total": F.sum("total"), "valid": F.sum("valid"), "first_title": F.min_by("first_title", "first_seq"), "first_seq": F.min("first_seq")})


def keep(rows: DataFrame, aggregate: Mergeable, out: str, checkpoint: str) -> None:
    """Add all waiting rows of a stream to the aggregate's log in ``out``."""
    run_until_caught_up(rows, checkpoint, AggregateLog(rows.sparkSession, out, aggregate).add)


def sentiment_counts_stream(comments: DataFrame, out: str, checkpoint: str) -> None:
    """Keep per-book total, positive and negative counts from a comment stream."""
    keep(comments, sentiment_counts(), out, checkpoint)


def read_sentiment_stats(spark: SparkSession, out: str, books: DataFrame) -> DataFrame:
    """Sentiment stats for every catalogue book from the maintained per-book counts."""
    return finish_sentiment_stats(books.select("book_id").distinct(), AggregateLog(spark, out, sentiment_counts()).read())


def tag_book_stream(comments: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the uses of each tag in each book from a comment stream."""
    keep(comments, tag_book_uses(), out, checkpoint)


def read_global_tag_cloud(spark: SparkSession, out: str, k: int = 200) -> DataFrame:
    """The global top-k cloud from the maintained (tag, book) uses."""
    return clouds.global_cloud_of(AggregateLog(spark, out, tag_book_uses()).read(), k)


def read_book_tag_cloud(spark: SparkSession, out: str, k: int = 50) -> DataFrame:
    """Per-book top-k clouds from the maintained (tag, book) uses."""
    return clouds.book_cloud_of(AggregateLog(spark, out, tag_book_uses()).read(), k)


def keyword_stream(comments: DataFrame, out: str, checkpoint: str) -> None:
    """Keep each keyword's uses from a comment stream."""
    keep(comments, keyword_uses(), out, checkpoint)


def read_keyword_cloud(spark: SparkSession, out: str, k: int = 100) -> DataFrame:
    """The keyword cloud from the maintained uses."""
    return clouds.keyword_cloud_of(AggregateLog(spark, out, keyword_uses()).read(), k)


def manifest_stream(reviews: DataFrame, out: str, checkpoint: str) -> None:
    """Keep record counts and first titles per file and book from a stream of staged reviews."""
    keep(reviews, book_records(), out, checkpoint)


def read_upload_manifest(spark: SparkSession, out: str, books: DataFrame) -> DataFrame:
    """The manifest from (file, book) state, ids resolved against the stored catalogue."""
    state = AggregateLog(spark, out, book_records()).read()
    counts = state.groupBy("file_id").agg(
        F.sum("total").alias("total_records"), F.sum("valid").alias("valid_records"))
    stored = earliest_per_key(books.where(F.col("book_id").isNotNull()), "book_id", ["book_id", "book_title"])
    stored = stored.select("book_id", F.col("book_title").alias("stored_title"), F.lit(True).alias("_stored"))
    ids = state.where(F.col("book_id").isNotNull()).join(stored, "book_id", "left").select(
        "file_id", "first_seq",
        F.when(F.col("_stored") & ~F.col("stored_title").eqNullSafe(F.col("first_title")),
               F.concat("book_id", F.lit("9"))).otherwise(F.col("book_id")).alias("resolved_book_id"),
    ).groupBy("file_id", "resolved_book_id").agg(F.min("first_seq").alias("first_seq"))
    lists = ids.groupBy("file_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("first_seq", "resolved_book_id"))),
        lambda s: s["resolved_book_id"]).alias("book_ids"))
    return counts.join(lists, "file_id", "left").select(
        "file_id", F.col("total_records").cast("bigint").alias("total_records"),
        F.col("valid_records").cast("bigint").alias("valid_records"),
        F.coalesce("book_ids", F.array().cast("array<string>")).alias("book_ids"))
