"""Staged review records and the uploads table: validation, manifests, history, deletes.

Per-file aggregates are partial aggregations keyed by ``file_id``; the ordered
``book_ids`` list is built from one row per (file, book), so its size is the
number of distinct books in one file, never the file's record count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.functions.order import numbered
from bookpulse.functions.scale import now_literal, size_text, utc_text
from bookpulse.operators.catalog import resolve_book_ids
from bookpulse.sources.tables import REQUIRED_REVIEW_COLUMNS

UPLOAD_COLUMNS = [
    "file_id", "filename", "size", "upload_time", "status", "processed_records",
    "total_records", "book_ids", "last_updated", "queue_position", "error_message",
]


def all_required_present(cols: list[str] = REQUIRED_REVIEW_COLUMNS) -> Column:
    """True when every required field is non-NULL; white space counts as present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Staged records whose four required fields are all present."""
    return reviews.where(all_required_present())


def invalid_reviews(reviews: DataFrame) -> DataFrame:
    """Records lacking a required field, with the missing names in schema order."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_REVIEW_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return reviews.where(~all_required_present()).select(
        "seq", "file_id", *REQUIRED_REVIEW_COLUMNS, missing.alias("missing")
    )


def review_validation_report(reviews: DataFrame) -> DataFrame:
    """Per file: records, valid, rejected, and rejections by each missing field."""
    valid = F.count_if(all_required_present())
    out = reviews.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        valid.alias("valid_records"),
        *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in REQUIRED_REVIEW_COLUMNS],
    )
    return out.select(
        "file_id", "total_records", "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("rejected_records"),
        *[f"missing_{c}" for c in REQUIRED_REVIEW_COLUMNS],
    )


def ordered_book_ids(resolved: DataFrame) -> DataFrame:
    """Per file_id: distinct resolved ids ordered by the lowest seq each occurs at."""
    firsts = resolved.where(F.col("resolved_book_id").isNotNull()).groupBy(
        "file_id", "resolved_book_id"
    ).agg(F.min("seq").alias("first_seq"))
    return firsts.groupBy("file_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("first_seq", "resolved_book_id"))),
            lambda s: s["resolved_book_id"],
        ).alias("book_ids")
    )


def upload_manifest(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Per staged file: all records, valid records and ordered resolved book ids."""
    counts = reviews.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(all_required_present()).alias("valid_records"),
    )
    ids = ordered_book_ids(resolve_book_ids(reviews, books))
    return counts.join(ids, "file_id", "left").select(
        "file_id", "total_records", "valid_records",
        F.coalesce("book_ids", F.array().cast("array<string>")).alias("book_ids"),
    )


def _queue_numbers(uploads: DataFrame, queued: Column) -> DataFrame:
    """(file_id, queue_no) numbering queued uploads 2, 3, ... by upload_time then file_id."""
    waiting = numbered(uploads.where(queued).select("file_id", "upload_time"), "place", F.col("upload_time"), F.col("file_id"))
    return waiting.select("file_id", (F.col("place") + 1).alias("queue_no"))


def upload_history(uploads: DataFrame, file_ids: list[str] | None = None) -> DataFrame:
    """Uploads newest first with readable size, UTC time text, defaults and queue numbers."""
    queue = _queue_numbers(uploads, F.col("status") == "queued")
    rows = uploads.join(queue, "file_id", "left")
    if file_ids is not None:
        rows = rows.where(F.col("file_id").isin(list(file_ids)))
    dash = F.lit("-")
    return numbered(rows, "position", F.col("upload_time").desc(), F.col("file_id")).select(
        "position",
        "file_id", "filename",
        size_text(F.col("size")).alias("size_text"),
        F.coalesce("status", F.lit("pending")).alias("status"),
        F.when(F.col("status") == "queued", F.col("queue_no").cast("int"))
        .otherwise(F.col("queue_position")).alias("queue_position"),
        F.coalesce(utc_text(F.col("upload_time")), dash).alias("upload_time"),
        F.coalesce(utc_text(F.col("last_updated")), dash).alias("last_updated"),
        F.coalesce(F.col("processed_records").cast("string"), dash).alias("processed_records"),
        F.coalesce(F.col("total_records").cast("string"), dash).alias("total_records"),
        F.coalesce("error_message", dash).alias("error_message"),
    )


def delete_uploads(uploads: DataFrame, books: DataFrame, comments: DataFrame,
                   file_ids: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete uploads and every catalogue row and comment of the books they list.

    Returns ``(report, surviving_uploads, surviving_books, surviving_comments)``; all
    four are plans over the unchanged inputs, so every survivor is decided before
    anything is written.
    """
    if file_ids is None:
        requested = uploads.where(F.col("status") == "failed").select("file_id")
    else:
        spark = uploads.sparkSession
        requested = spark.createDataFrame([(f,) for f in file_ids], "file_id STRING")
    requested = requested.distinct()
    hit = uploads.select("file_id", "book_ids", F.lit(True).alias("_found"))
    found = requested.join(hit, "file_id", "left")
    listed = found.where(F.col("_found")).select(
        "file_id", F.explode("book_ids").alias("book_id")
    ).distinct()
    book_rows = books.groupBy("book_id").agg(F.count(F.lit(1)).alias("nb"))
    comment_rows = comments.groupBy("book_id").agg(F.count(F.lit(1)).alias("nc"))
    per_file = (
        listed.join(book_rows, "book_id", "left").join(comment_rows, "book_id", "left")
        .groupBy("file_id")
        .agg(F.sum(F.coalesce("nb", F.lit(0))).alias("nb"), F.sum(F.coalesce("nc", F.lit(0))).alias("nc"))
    )
    report = found.join(per_file, "file_id", "left").select(
        "file_id",
        F.coalesce("_found", F.lit(False)).alias("found"),
        F.when(F.col("_found"), F.coalesce(F.array_size("book_ids"), F.lit(0))).otherwise(0).cast("bigint").alias("books_reported"),
        F.coalesce("nb", F.lit(0)).cast("bigint").alias("book_rows_deleted"),
        F.coalesce("nc", F.lit(0)).cast("bigint").alias("comment_rows_deleted"),
    )
    gone_ids = listed.select("book_id").distinct()
    deleted_files = found.where(F.col("_found")).select("file_id")
    return (
        report,
        uploads.join(deleted_files, "file_id", "left_anti"),
        books.join(gone_ids, "book_id", "left_anti"),
        comments.join(gone_ids, "book_id", "left_anti"),
    )


def merge_upload_status(uploads: DataFrame, manifest: DataFrame, now: datetime | None = None) -> DataFrame:
    """Fold a batch ingest's per-file manifest into the uploads table.

    Processed uploads (present in ``manifest``) become completed with their counts
    and book ids; uploads still queued are renumbered 2, 3, ... by upload_time.
    """
    ts = now_literal(now)
    m = manifest.select(
        "file_id", F.col("total_records").alias("_total"), F.col("valid_records").alias("_valid"),
        F.col("book_ids").alias("_ids"), F.lit(True).alias("_done"),
    )
    rows = uploads.join(m, "file_id", "left")
    done = F.coalesce(F.col("_done"), F.lit(False))
    queued = ~done & (F.col("status") == "queued")
    queue = _queue_numbers(rows, queued)
    rows = rows.join(queue, "file_id", "left")
    return rows.select(
        "file_id", "filename", "size", "upload_time",
        F.when(done, F.lit("completed")).otherwise(F.col("status")).alias("status"),
        F.when(done, F.col("_valid")).otherwise(F.col("processed_records")).alias("processed_records"),
        F.when(done, F.col("_total")).otherwise(F.col("total_records")).alias("total_records"),
        F.when(done, F.col("_ids")).otherwise(F.col("book_ids")).alias("book_ids"),
        F.when(done | queued, ts).otherwise(F.col("last_updated")).alias("last_updated"),
        F.when(done, F.lit(None).cast("int")).when(queued, F.col("queue_no").cast("int"))
        .otherwise(F.col("queue_position")).alias("queue_position"),
        F.when(done, F.lit(None).cast("string")).otherwise(F.col("error_message")).alias("error_message"),
    )


def audit_uploads(uploads: DataFrame, comments: DataFrame, books: DataFrame) -> DataFrame:
    """What each upload's record claims beside what is stored in its name, to find lost, partial and repeated writes.

    One row per upload that is recorded or has comments. All counts are 0 where an upload is complete. Comments are counted by
    (upload, book) first, so an upload that holds a large share of them is spread over tasks.
    """
    rows = comments.groupBy("file_id", "book_id", "seq").agg(F.count("*").alias("copies"))
    stored = rows.groupBy("file_id", "book_id").agg(F.count("*").alias("comments"), F.sum(F.col("copies") - 1).alias("repeated"))
    listed = uploads.select("file_id", F.explode(F.array_distinct("book_ids")).alias("book_id")).where("book_id is not null")
    known = books.select("book_id").distinct().withColumn("known", F.lit(True))
    both = stored.withColumn("is_stored", F.lit(True)).join(listed.withColumn("is_listed", F.lit(True)), ["file_id", "book_id"], "full").join(known, "book_id", "left")
    counts = both.groupBy("file_id").agg(
        F.sum("comments").alias("stored_comments"), F.sum("repeated").alias("repeated_rows"),
        F.count_if(F.col("is_listed").isNull()).alias("unlisted_books"),
        F.count_if(F.col("is_stored").isNull()).alias("books_without_comments"),
        F.count_if(F.col("is_listed") & F.col("known").isNull()).alias("books_not_in_catalogue"))
    recorded = uploads.select("file_id", "status", "total_records", "processed_records", F.lit(True).alias("recorded"))
    return recorded.join(counts, "file_id", "full").select(
        "file_id", F.coalesce("recorded", F.lit(False)).alias("recorded"), "status", "total_records", "processed_records",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]])


AUDIT_UPLOADS_SQL = """
WITH ids AS (SELECT file_id FROM uploads UNION SELECT file_id FROM comments_tags),
listed AS (SELECT DISTINCT file_id, unnest(book_ids) AS book_id FROM uploads)
SELECT i.file_id, u.file_id IS NOT NULL AS recorded, u.status, u.total_records, u.processed_records,
       (SELECT count(DISTINCT seq) FROM comments_tags c WHERE c.file_id = i.file_id) AS stored_comments,
       (SELECT count(*) - count(DISTINCT seq) FROM comments_tags c WHERE c.file_id = i.file_id) AS repeated_rows,
       (SELECT count(DISTINCT book_id) FROM comments_tags c WHERE c.file_id = i.file_id
        AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.file_id = i.file_id AND l.book_id = c.book_id)) AS unlisted_books,
       (SELECT count(*) FROM listed l WHERE l.file_id = i.file_id AND l.book_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM comments_tags c WHERE c.file_id = i.file_id AND c.book_id = l.book_id)) AS books_without_comments,
       (SELECT count(*) FROM listed l WHERE l.file_id = i.file_id AND l.book_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM books_info b WHERE b.book_id = l.book_id)) AS books_not_in_catalogue
FROM ids i LEFT JOIN uploads u USING (file_id)
"""

VALID_REVIEWS_SQL = """
SELECT * FROM reviews
WHERE book_id IS NOT NULL AND book_title IS NOT NULL AND comment_id IS NOT NULL AND content IS NOT NULL
"""

INVALID_REVIEWS_SQL = """
SELECT seq, file_id, book_id, book_title, comment_id, content,
       list_filter([CASE WHEN book_id IS NULL THEN 'book_id' END,
                    CASE WHEN book_title IS NULL THEN 'book_title' END,
                    CASE WHEN comment_id IS NULL THEN 'comment_id' END,
                    CASE WHEN content IS NULL THEN 'content' END], lambda x: x IS NOT NULL) AS missing
FROM reviews
WHERE book_id IS NULL OR book_title IS NULL OR comment_id IS NULL OR content IS NULL
"""

REVIEW_VALIDATION_REPORT_SQL = """
SELECT file_id, count(*) AS total_records,
       count(*) FILTER (WHERE book_id IS NOT NULL AND book_title IS NOT NULL
                        AND comment_id IS NOT NULL AND content IS NOT NULL) AS valid_records,
       count(*) - count(*) FILTER (WHERE book_id IS NOT NULL AND book_title IS NOT NULL
                        AND comment_id IS NOT NULL AND content IS NOT NULL) AS rejected_records,
       count(*) FILTER (WHERE book_id IS NULL) AS missing_book_id,
       count(*) FILTER (WHERE book_title IS NULL) AS missing_book_title,
       count(*) FILTER (WHERE comment_id IS NULL) AS missing_comment_id,
       count(*) FILTER (WHERE content IS NULL) AS missing_content
FROM reviews GROUP BY file_id
"""

UPLOAD_HISTORY_SQL = """
WITH q AS (SELECT file_id, row_number() OVER (ORDER BY upload_time, file_id) + 1 AS qn
           FROM uploads WHERE status = 'queued'),
     s AS (SELECT u.*, q.qn,
                  CASE WHEN size < 1024 THEN 0 WHEN size < 1024^2 THEN 1 WHEN size < 1024^3 THEN 2
                       WHEN size < 1024^4 THEN 3 ELSE 4 END AS e
           FROM uploads u LEFT JOIN q USING (file_id))
SELECT CAST(row_number() OVER (ORDER BY upload_time DESC, file_id) AS BIGINT) AS position,
       file_id, filename,
       printf('%.2f', round_even(CAST(size AS DECIMAL(38,10)) / CAST(1024^e AS DECIMAL(38,0)), 2))
         || ' ' || ['B','KB','MB','GB','TB'][e + 1] AS size_text,
       coalesce(status, 'pending') AS status,
       CAST(CASE WHEN status = 'queued' THEN qn ELSE queue_position END AS INTEGER) AS queue_position,
       coalesce(strftime(upload_time, '%Y-%m-%d %H:%M:%S'), '-') AS upload_time,
       coalesce(strftime(last_updated, '%Y-%m-%d %H:%M:%S'), '-') AS last_updated,
       coalesce(CAST(processed_records AS VARCHAR), '-') AS processed_records,
       coalesce(CAST(total_records AS VARCHAR), '-') AS total_records,
       coalesce(error_message, '-') AS error_message
FROM s
"""

DELETE_UPLOADS_SQL = """
WITH req AS (SELECT DISTINCT file_id FROM uploads WHERE status = 'failed'),
     f AS (SELECT r.file_id, u.file_id IS NOT NULL AS found, u.book_ids FROM req r
           LEFT JOIN uploads u USING (file_id)),
     l AS (SELECT DISTINCT file_id, unnest(book_ids) AS book_id FROM f WHERE found),
     c AS (SELECT l.file_id,
                  (SELECT count(*) FROM books_info b WHERE b.book_id = l.book_id) AS nb,
                  (SELECT count(*) FROM comments_tags c WHERE c.book_id = l.book_id) AS nc
           FROM l),
     agg AS (SELECT file_id, sum(nb) AS nb, sum(nc) AS nc FROM c GROUP BY file_id)
SELECT f.file_id, f.found,
       CAST(CASE WHEN f.found THEN coalesce(len(f.book_ids), 0) ELSE 0 END AS BIGINT) AS books_reported,
       CAST(coalesce(agg.nb, 0) AS BIGINT) AS book_rows_deleted,
       CAST(coalesce(agg.nc, 0) AS BIGINT) AS comment_rows_deleted
FROM f LEFT JOIN agg USING (file_id)
"""

UPLOAD_MANIFEST_SQL = """
WITH r AS ({resolve}),
     cnt AS (SELECT file_id, count(*) AS total_records,
                    count(*) FILTER (WHERE book_id IS NOT NULL AND book_title IS NOT NULL
                                     AND comment_id IS NOT NULL AND content IS NOT NULL) AS valid_records
             FROM reviews GROUP BY file_id),
     firsts AS (SELECT file_id, resolved_book_id, min(seq) AS s FROM r GROUP BY ALL),
     ids AS (SELECT file_id, list(resolved_book_id ORDER BY s) AS book_ids FROM firsts GROUP BY file_id)
SELECT cnt.file_id, CAST(total_records AS BIGINT) AS total_records,
       CAST(valid_records AS BIGINT) AS valid_records, coalesce(ids.book_ids, []) AS book_ids
FROM cnt LEFT JOIN ids USING (file_id)
"""

MERGE_UPLOAD_STATUS_SQL = """
WITH m AS ({manifest}),
     j AS (SELECT u.*, m.file_id IS NOT NULL AS done, m.total_records AS mt, m.valid_records AS mv,
                  m.book_ids AS mids FROM uploads u LEFT JOIN m USING (file_id)),
     q AS (SELECT file_id, row_number() OVER (ORDER BY upload_time, file_id) + 1 AS qn
           FROM j WHERE NOT done AND status = 'queued')
SELECT j.file_id, filename, size, upload_time,
       CASE WHEN done THEN 'completed' ELSE status END AS status,
       CASE WHEN done THEN mv ELSE processed_records END AS processed_records,
       CASE WHEN done THEN mt ELSE total_records END AS total_records,
       CASE WHEN done THEN mids ELSE book_ids END AS book_ids,
       CASE WHEN done OR q.qn IS NOT NULL THEN TIMESTAMPTZ '2025-12-31 00:00:00+00' ELSE last_updated END AS last_updated,
       CAST(CASE WHEN done THEN NULL WHEN q.qn IS NOT NULL THEN q.qn ELSE queue_position END AS INTEGER) AS queue_position,
       CASE WHEN done THEN NULL ELSE error_message END AS error_message
FROM j LEFT JOIN q USING (file_id)
"""


def _compose_sql():
    from bookpulse.operators.catalog import RESOLVE_BOOK_IDS_SQL

    global UPLOAD_MANIFEST_SQL, MERGE_UPLOAD_STATUS_SQL
    UPLOAD_MANIFEST_SQL = UPLOAD_MANIFEST_SQL.replace("{resolve}", RESOLVE_BOOK_IDS_SQL)
    MERGE_UPLOAD_STATUS_SQL = MERGE_UPLOAD_STATUS_SQL.replace("{manifest}", UPLOAD_MANIFEST_SQL)


_compose_sql()
