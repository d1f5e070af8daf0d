"""Streams that append records: tag picks, generation results, annotations, file ingest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.operators.catalog import book_catalog
from bookpulse.operators.prompts import generate_batch, outline_generator, tag_baskets
from bookpulse.operators.text import annotate_reviews
from bookpulse.operators.uploads import all_required_present, ordered_book_ids
from bookpulse.sources import landing
from bookpulse.sources.tables import COMMENT_COLUMNS, SCHEMAS, append_table, materialize
from bookpulse.streaming.common import append_writer, run_until_caught_up


def _read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


# Tag baskets -----------------------------------------------------------------------

def tag_picks_stream(picks: DataFrame, out: str, checkpoint: str) -> None:
    """Land every arriving pick once; late picks simply join the log."""
    run_until_caught_up(picks, checkpoint, append_writer(out))


def read_tag_baskets(spark: SparkSession, out: str) -> DataFrame:
    """Baskets over every landed pick in (ts, seq) order, whatever the arrival order."""
    log = spark.read.parquet(out).drop("batch_id")
    return tag_baskets(log)


# Generation -------------------------------------------------------------------------

def generate_requests_stream(requests: DataFrame, templates: DataFrame, results: str, checkpoint: str,
                             generator: Callable[[str], str] = outline_generator) -> None:
    """Generate once per accepted request as requests arrive.

    Each batch first drops requests that already have a committed result row (the
    results folder is read before generating), so a replayed batch calls the
    generator for nothing it already recorded. Rows are appended per batch.
    """
    spark = requests.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        first = F.min_by(F.struct(*batch.columns), "requested_at")
        batch = batch.groupBy("request_id").agg(first.alias("first")).select("first.*")
        existing = _read_if_present(spark, results)
        out = generate_batch(batch, templates, generator, existing=existing)
        out.write.mode("append").parquet(f"{results}/batch_id={batch_id}")

    run_until_caught_up(requests, checkpoint, on_batch)


# Annotation ---------------------------------------------------------------------------

def annotate_stream(reviews: DataFrame, stopwords: DataFrame, idf: DataFrame, model: DataFrame,
                    out: str, checkpoint: str) -> None:
    """Annotate each arriving batch with frozen keyword weights and sentiment model."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        annotated = annotate_reviews(batch, stopwords, idf=idf, model=model)
        annotated.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_until_caught_up(reviews, checkpoint, on_batch)


# Landing file ingest ---------------------------------------------------------------------

MANIFEST_SCHEMA = (
    "file_id string, filename string, status string, total_records bigint, processed_records bigint, "
    "book_ids array<string>, error_message string"
)


def _reject_reason(p) -> str:
    reasons = []
    if not p.filename.endswith(".csv"):
        reasons.append("file name must end in .csv")
    if any("一" <= ch <= "龥" for ch in p.filename):
        reasons.append("file name must not contain Chinese characters")
    if p.bytes > landing.MAX_UPLOAD_BYTES:
        reasons.append("file exceeds 16 MiB")
    if p.missing_columns:
        reasons.append("missing required columns: " + ", ".join(p.missing_columns))
    return "; ".join(reasons) or "file rejected"


def resolve_in_order(records: DataFrame, known: DataFrame) -> DataFrame:
    """``file_id, book_id, resolved_book_id`` as if the files had been ingested one after another by ``seq``.

    An id clashes if it is known by then under another title; it then gets a ``9``. Only ids ending in ``9`` can
    receive renamed books, so ids are resolved by their number of closing nines, all files together: the first record
    that brings an unknown id gives it its title.
    """
    nines = F.length("book_id") - F.length(F.rtrim("book_id", F.lit("9")))
    own = materialize(records.where(F.col("book_id").isNotNull()).groupBy("file_id", "book_id").agg(
        F.min_by("book_title", "seq").alias("title"), F.min("seq").alias("seq")).withColumn("nines", nines), "incoming_books")
    stored = known.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(F.struct(F.min_by("book_title", "seq").alias("title")).alias("stored"))
    levels = own.agg(F.max("nines")).first()[0]
    resolved, renamed = own.where("false").select("file_id", "book_id", "book_id"), own.where("false").select("file_id", "book_id", "title", "seq")
    for level in range(0 if levels is None else levels + 1):
        mine = own.where(F.col("nines") == level)
        first = mine.select("file_id", "book_id", "title", "seq").unionByName(renamed).groupBy("book_id").agg(
            F.min_by(F.struct("title", "file_id"), "seq").alias("first"))
        found = materialize(mine.join(first, "book_id").join(stored, "book_id", "left").withColumn(
            "clash", ~F.col("title").eqNullSafe(F.when(F.col("stored").isNotNull(), F.col("stored.title")).otherwise(F.col("first.title")))
            & (F.col("stored").isNotNull() | (F.col("first.file_id") != F.col("file_id")))).select(
            "file_id", "book_id", "title", "seq", F.when(F.col("clash"), F.concat("book_id", F.lit("9"))).otherwise(F.col("book_id")).alias("new_id")),
            "resolved_books")
        resolved = resolved.union(found.select("file_id", "book_id", "new_id"))
        renamed = found.where("new_id <> book_id").select("file_id", F.col("new_id").alias("book_id"), "title", "seq")
    return resolved.toDF("file_id", "book_id", "resolved_book_id")


def _store_files(files: DataFrame, records: DataFrame, annotated: DataFrame, books: DataFrame, out: str) -> DataFrame:
    """Store the catalogue and comment rows of all files, each in its own partition; return their manifest rows."""
    known = books.select("book_id", "book_title", "seq")
    added = _read_if_present(files.sparkSession, f"{out}/books_info", SCHEMAS["books_info"])
    if added is not None:  # rows of a batch that was cut short do not count
        known = known.unionByName(added.join(files.select("file_id"), "file_id", "left_anti").select("book_id", "book_title", "seq"))
    known = materialize(known, "known_books")
    resolved = materialize(resolve_in_order(records, known), "resolved_ids")
    renamed = records.join(resolved, ["file_id", "book_id"], "left").withColumn("book_id", F.col("resolved_book_id")).drop("resolved_book_id")
    new_books = book_catalog(renamed.where(F.col("book_id").isNotNull())).join(known.select("book_id").distinct(), "book_id", "left_anti")
    comments = renamed.where(all_required_present()).select(
        "book_id", "comment_id", "content", "file_id", "seq").join(annotated, "seq").select(*COMMENT_COLUMNS)
    append_table(new_books, f"{out}/books_info", ["file_id"])
    append_table(comments, f"{out}/comments_tags", ["file_id"])
    ids = ordered_book_ids(renamed.select("file_id", "seq", F.col("book_id").alias("resolved_book_id")))
    counts = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if(all_required_present()).alias("processed_records"))
    return files.select("file_id", "filename").join(counts, "file_id", "left").join(ids, "file_id", "left").select(
        "file_id", "filename", F.lit("completed").alias("status"),
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce("processed_records", F.lit(0)).cast("bigint").alias("processed_records"),
        F.coalesce("book_ids", F.array().cast("array<string>")).alias("book_ids"),
        F.lit(None).cast("string").alias("error_message"))


def _caused_by_content(exc: Exception) -> bool:
    """Whether a file's bytes cannot be read as CSV text; any other fault says nothing about the file."""
    return any(name in str(exc) for name in ("_csv.Error", "UnicodeDecodeError"))


def _unreadable(files: DataFrame, file_ids: list[str]) -> dict[str, str]:
    """The files that fail when parsed alone, with the error of each."""
    errors = {}
    for file_id in file_ids:
        try:
            landing.parse_landing_files(files.where(F.col("file_id") == file_id)).write.format("noop").mode("overwrite").save()
        except Exception as exc:
            if not _caused_by_content(exc):
                raise
            errors[file_id] = f"{type(exc).__name__}: {exc}"
    return errors


def ingest_landing_stream(files: DataFrame, books: DataFrame, stopwords: DataFrame, idf: DataFrame,
                          model: DataFrame, out: str, checkpoint: str) -> None:
    """Ingest arriving files oldest first: data rows, then one manifest row per file.

    All files of a micro-batch are parsed, annotated and given their book ids together, with the result of taking them
    one by one in (upload_time, file_id) order; the number of jobs does not grow with the files. Across batches files
    count in order of arrival, so the stream should take in all waiting files at once. Each file's catalogue and comment
    rows go to its own ``file_id`` partition and the manifest rows last, so a replay skips files with a manifest row and
    replaces the rows of the others. A file whose content cannot be parsed gets a 'failed' manifest row and never
    stops the next; only then are files parsed one at a time, to find it. Any other fault ends the batch, which the next
    start replays.
    """
    spark = files.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        manifest = _read_if_present(spark, f"{out}/manifest", MANIFEST_SCHEMA)
        done = 0 if manifest is None else manifest.count()
        todo = batch if manifest is None else batch.join(manifest.select("file_id"), "file_id", "left_anti")
        profiles = landing.profile_landing_files(todo).collect()
        if not profiles:
            return
        ordinals = materialize(landing.file_ordinals(todo).select("file_id", (F.col("ordinal") + done).alias("ordinal")), "landing_order")
        failed = {p.file_id: _reject_reason(p) for p in profiles if not p.admitted}

        def parse() -> DataFrame:
            return materialize(landing.parse_landing_files(
                todo.where(~F.col("file_id").isin(list(failed))) if failed else todo, ordinals=ordinals), "landing_records")

        try:
            records = parse()
        except Exception as exc:
            if not _caused_by_content(exc):
                raise
            failed |= _unreadable(todo, [p.file_id for p in profiles if p.admitted])
            records = parse()
        annotated = materialize(annotate_reviews(records, stopwords, idf=idf, model=model).select(
            "seq", "summary", "keywords", "labels", "sentiment"), "landing_annotations")
        sound = spark.createDataFrame([(p.file_id, p.filename) for p in profiles if p.file_id not in failed], "file_id string, filename string")
        rows = _store_files(sound, records, annotated, books, out)
        rejected = spark.createDataFrame(
            [(p.file_id, p.filename, "failed", 0, 0, [], failed[p.file_id]) for p in profiles if p.file_id in failed], MANIFEST_SCHEMA)
        append_table(rows.unionByName(rejected), f"{out}/manifest", ["file_id"])

    run_until_caught_up(files, checkpoint, on_batch)


def read_manifest(spark: SparkSession, out: str) -> DataFrame:
    """The landing ingest's manifest: one row per processed file."""
    cols = [c.split(" ")[0] for c in MANIFEST_SCHEMA.split(", ")]
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out}/manifest").select(*cols)
