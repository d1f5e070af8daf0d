"""Batch ingest of staged review records into the catalogue, comments and uploads tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.operators.catalog import book_catalog, resolve_book_ids
from bookpulse.operators.text import annotate_reviews
from bookpulse.operators.uploads import merge_upload_status, upload_manifest, valid_reviews
from bookpulse.sources.standing import StandingTables
from bookpulse.sources.tables import COMMENT_COLUMNS, materialize


def ingest_staged_reviews(reviews: DataFrame, books: DataFrame, uploads: DataFrame, stopwords: DataFrame,
                          idf: DataFrame | None = None, model: DataFrame | None = None,
                          now: datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plans for ``(comment_rows, new_catalogue_rows, merged_uploads)``.

    Comment rows: one per valid record, book id resolved, annotated. Catalogue
    rows: one per resolved id not yet stored, from its lowest-seq record (invalid
    records included, as the catalogue is built without the required-field filter).
    """
    resolved = resolve_book_ids(reviews, books).select("seq", "resolved_book_id")
    annotated = annotate_reviews(reviews, stopwords, idf, model).select(
        "seq", "summary", "keywords", "labels", "sentiment")
    comment_rows = (
        valid_reviews(reviews).select("seq", "comment_id", "content", "file_id")
        .join(resolved, "seq").join(annotated, "seq")
        .withColumn("book_id", F.col("resolved_book_id"))
        .select(*COMMENT_COLUMNS)
    )
    renamed = reviews.join(resolved, "seq").withColumn("book_id", F.col("resolved_book_id")).drop(
        "resolved_book_id")
    known = books.select("book_id").where(F.col("book_id").isNotNull()).distinct()
    new_books = book_catalog(renamed).join(known, "book_id", "left_anti")
    merged = merge_upload_status(uploads, upload_manifest(reviews, books), now)
    return comment_rows, new_books, merged


def load_upload_queue(tables: StandingTables, reviews: DataFrame, stopwords: DataFrame, idf: DataFrame | None = None,
                      model: DataFrame | None = None, now: datetime | None = None) -> None:
    """Load every upload of ``reviews`` into the standing catalogue, comments and uploads, in one commit.

    What an earlier run loaded from the same uploads is replaced, and does not count as stored when ids are resolved. So a
    rerun gives the same tables, also after a stop at any point. Uploads become completed together with their rows.
    """
    loaded = materialize(reviews.select("file_id").distinct(), "loaded_uploads")
    others = materialize(tables.read("books_info").join(loaded, "file_id", "left_anti"), "other_books")
    uploads = tables.read("uploads")
    comments, books, merged = ingest_staged_reviews(reviews, others, uploads, stopwords, idf, model, now)
    tables.commit({"comments_tags": (comments, loaded), "books_info": (books, loaded), "uploads": (merged, uploads.select("file_id"))})


def loaded_rows(tables: StandingTables) -> DataFrame:
    """Each upload's status and counts beside the catalogue and comment rows that stand in its name."""
    counts = [tables.read(name).groupBy("file_id").agg(F.count("*").alias(column))
              for name, column in (("comments_tags", "comment_rows"), ("books_info", "book_rows"))]
    return tables.read("uploads").join(counts[0], "file_id", "left").join(counts[1], "file_id", "left").select(
        "file_id", "status", "total_records", "processed_records",
        F.coalesce("comment_rows", F.lit(0)).alias("comment_rows"), F.coalesce("book_rows", F.lit(0)).alias("book_rows"))
