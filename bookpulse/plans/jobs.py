"""One job per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the stored tables as ``<name>.parquet``. Jobs that the
product runs with a write step (dedupe, delete, quarantine, snapshot refresh)
write to a new folder under the cluster's ``spark.checkpoint.dir`` and return the
written table read back, never writing over a table they read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bookpulse.operators import catalog, clouds, comments
from bookpulse.operators import pages, parsing, prompts, snapshots, text
from bookpulse.operators import uploads as up
from bookpulse.plans import generation
from bookpulse.plans.ingest import ingest_staged_reviews, load_upload_queue, loaded_rows
from bookpulse.session import ensure_shipped
from bookpulse.sources import landing
from bookpulse.sources.standing import StandingTables
from bookpulse.sources.tables import SCHEMAS, append_table, is_folder, new_location, read_table, table_path, write_new
from bookpulse.streaming import aggregates as stream_aggs
from bookpulse.streaming import records as stream_records
from bookpulse.streaming.common import stream_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_shipped(spark)
    return read_table(spark, tables_dir, name)


# Catalogue -----------------------------------------------------------------

def dedupe_books_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue reduced to one row per book id with a copy count, written to a new folder."""
    out = catalog.dedupe_books(_t(spark, tables_dir, "books_info"))
    return write_new(out, new_location(spark, "books_info_deduped"))


def book_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalogue row per staged book id, from the book's earliest record."""
    return catalog.book_catalog(_t(spark, tables_dir, "reviews"))


def search_books_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue books whose title or author matches the default regex, with comment counts."""
    return catalog.search_books(_t(spark, tables_dir, "books_info"), _t(spark, tables_dir, "comments_tags"))


def search_books_literal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue books whose title or author contains the default literal text, ignoring case."""
    return catalog.search_books_literal(_t(spark, tables_dir, "books_info"), _t(spark, tables_dir, "comments_tags"))


def with_comment_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue book with its number of stored comments."""
    return catalog.with_comment_count(_t(spark, tables_dir, "books_info"), _t(spark, tables_dir, "comments_tags"))


def sample_books_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable pseudo-random sample of eight catalogue books."""
    return catalog.sample_books(_t(spark, tables_dir, "books_info"))


def upload_books_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue books each upload names, with listed and found counts."""
    return catalog.upload_books(_t(spark, tables_dir, "uploads"), _t(spark, tables_dir, "books_info"))


def resolve_book_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged records' book ids, renamed where they clash with a stored book of another title."""
    return catalog.resolve_book_ids(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "books_info"))


# Comments --------------------------------------------------------------------

def dedupe_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored comments reduced to one row per (book, comment id, content), written to a new folder."""
    out = comments.dedupe_comments(_t(spark, tables_dir, "comments_tags"))
    return write_new(out, new_location(spark, "comments_tags_deduped"))


def filter_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hot book's positive comments (the default filter)."""
    return comments.filter_comments(_t(spark, tables_dir, "comments_tags"))


def page_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 3 of the hot book's negative comments, newest first, with the filtered total."""
    return comments.page_comments(_t(spark, tables_dir, "comments_tags"))


def preview_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five stored comments of every book."""
    return comments.preview_comments(_t(spark, tables_dir, "comments_tags"))


def sentiment_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue book: comment total, positive, negative and shares."""
    return comments.sentiment_stats(_t(spark, tables_dir, "books_info"), _t(spark, tables_dir, "comments_tags"))


# Clouds ----------------------------------------------------------------------

def global_tag_cloud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-200 label cloud over all comments, scaled to 1-100."""
    return clouds.global_tag_cloud(_t(spark, tables_dir, "comments_tags"))


def global_tag_cloud_simple_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-200 label cloud by uses and positive uses only."""
    return clouds.global_tag_cloud_simple(_t(spark, tables_dir, "comments_tags"))


def global_tag_cloud_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global cloud with estimated distinct-book counts, one shuffle."""
    return clouds.global_tag_cloud_approx(_t(spark, tables_dir, "comments_tags"))


def upload_tag_cloud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per completed upload, the top-100 labels over its books' comments."""
    return clouds.upload_tag_cloud(_t(spark, tables_dir, "comments_tags"), _t(spark, tables_dir, "uploads"))


def book_tag_cloud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book, its 50 most used labels."""
    return clouds.book_tag_cloud(_t(spark, tables_dir, "comments_tags"))


def book_tag_cloud_scaled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book, its 50 most used labels scaled to font sizes 12-60."""
    return clouds.book_tag_cloud_scaled(_t(spark, tables_dir, "comments_tags"))


def keyword_cloud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent keywords, scaled to font sizes 12-60."""
    return clouds.keyword_cloud(_t(spark, tables_dir, "comments_tags"))


def recommended_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used labels among a repeatable sample of five books."""
    return clouds.recommended_tags(_t(spark, tables_dir, "books_info"), _t(spark, tables_dir, "comments_tags"))


# Staged uploads ------------------------------------------------------------------


def valid_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged records with all four required fields present."""
    return up.valid_reviews(_t(spark, tables_dir, "reviews"))


def invalid_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: the rejected records are written to their own table."""
    out = up.invalid_reviews(_t(spark, tables_dir, "reviews"))
    return write_new(out, new_location(spark, "reviews_quarantine"))


def review_validation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged file: records, valid, rejected and rejections by field."""
    return up.review_validation_report(_t(spark, tables_dir, "reviews"))


def upload_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged file: record counts and resolved book ids in first-seen order."""
    return up.upload_manifest(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "books_info"))


def upload_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads newest first, formatted for display, with current queue numbers."""
    return up.upload_history(_t(spark, tables_dir, "uploads"))


def delete_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete failed uploads by book id; survivors go to new locations, then the report."""
    report, ups, books, comms = up.delete_uploads(
        _t(spark, tables_dir, "uploads"), _t(spark, tables_dir, "books_info"),
        _t(spark, tables_dir, "comments_tags"),
    )
    report = write_new(report, new_location(spark, "delete_uploads_report"))
    write_new(ups, new_location(spark, "uploads"))
    write_new(books, new_location(spark, "books_info"))
    write_new(comms, new_location(spark, "comments_tags"))
    return report


def merge_upload_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uploads table after a batch ingest of the staged files, written to a new folder."""
    reviews, books = _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "books_info")
    merged = up.merge_upload_status(_t(spark, tables_dir, "uploads"), up.upload_manifest(reviews, books))
    return write_new(merged, new_location(spark, "uploads_merged"))


# Prompts and generation results ------------------------------------------------------

def tag_baskets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's tag picks grouped into baskets ending after 30 idle minutes."""
    return prompts.tag_baskets(_t(spark, tables_dir, "tag_picks"))


def build_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each writing request's filled prompt, or the reason it is rejected."""
    return prompts.build_prompts(_t(spark, tables_dir, "prompt_requests"), _t(spark, tables_dir, "prompt_templates"))


def generate_batch_job(spark: SparkSession, tables_dir: str,
                       generator: Callable[[str], str] = prompts.outline_generator, location: str | None = None) -> DataFrame:
    """Generate for every accepted request that the results at ``location`` do not hold yet; the new rows are added there.

    The generator is called once per request, also when the job is run again or was stopped.
    """
    tables = standing_tables(spark, tables_dir, location or new_location(spark, "generation_results"), [generation.TABLE], "task_id")
    return generation.generate_into(tables, _t(spark, tables_dir, "prompt_requests"), _t(spark, tables_dir, "prompt_templates"), generator)


def retry_generation_job(spark: SparkSession, tables_dir: str,
                         generator: Callable[[str], str] = prompts.outline_generator, location: str | None = None) -> DataFrame:
    """All writing tasks at ``location`` after those without a proper text were tried again."""
    tables = standing_tables(spark, tables_dir, location or new_location(spark, "generation_results"), [generation.TABLE], "task_id")
    return generation.retry_generation(tables, _t(spark, tables_dir, "prompt_templates"), generator)


def generation_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, update time and content or error of every stored task plus an unknown id."""
    return prompts.generation_status(_t(spark, tables_dir, "generation_results"))


def generation_result_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every writing task in full."""
    return prompts.generation_result_detail(_t(spark, tables_dir, "generation_results"))


def related_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten labels that most often accompany each label."""
    return clouds.related_tags(_t(spark, tables_dir, "comments_tags"))


def tag_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's monthly uses and shares."""
    return clouds.tag_trends(_t(spark, tables_dir, "comments_tags"), _t(spark, tables_dir, "uploads"))


def generation_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 20 newest writing tasks without content."""
    return prompts.generation_history(_t(spark, tables_dir, "generation_results"))


def delete_generation_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete failed tasks (and report an unknown id); survivors go to a new folder."""
    report, survivors = prompts.delete_generation_results(_t(spark, tables_dir, "generation_results"))
    report = write_new(report, new_location(spark, "delete_generation_results_report"))
    write_new(survivors, new_location(spark, "generation_results"))
    return report


# Pages and snapshots -------------------------------------------------------------------

def book_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's page data: attributes, counts, cloud and first comments."""
    return pages.book_detail(_t(spark, tables_dir, "books_info"), _t(spark, tables_dir, "comments_tags"))


def write_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every scope's cloud and store it, partitioned by type."""
    out = snapshots.write_snapshot(_t(spark, tables_dir, "comments_tags"), _t(spark, tables_dir, "uploads"))
    return snapshots.store_snapshots(out, new_location(spark, "cloud_snapshots"))


def fresh_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest unexpired stored cloud of every scope, one row per tag."""
    return snapshots.fresh_snapshots(_t(spark, tables_dir, "cloud_snapshots"))


def stale_snapshot_scopes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloud scopes without a fresh snapshot."""
    return snapshots.stale_snapshot_scopes(
        _t(spark, tables_dir, "cloud_snapshots"), _t(spark, tables_dir, "uploads"), _t(spark, tables_dir, "books_info"))


def refresh_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored snapshot plus a new one per stale scope, written to a new folder."""
    out = snapshots.refresh_snapshots(
        _t(spark, tables_dir, "cloud_snapshots"), _t(spark, tables_dir, "comments_tags"),
        _t(spark, tables_dir, "uploads"), _t(spark, tables_dir, "books_info"))
    written = write_new(out, new_location(spark, "cloud_snapshots_refreshed"), partition_by=["type"])
    return written.select(*snapshots.SNAPSHOT_COLUMNS)


def home_cloud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home page cloud: the fresh global snapshot, else a computed cloud."""
    return snapshots.home_cloud(_t(spark, tables_dir, "cloud_snapshots"), _t(spark, tables_dir, "comments_tags"))


def book_cloud_cached_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's cloud: its fresh snapshot, else computed."""
    return snapshots.book_cloud_cached(
        _t(spark, tables_dir, "cloud_snapshots"), _t(spark, tables_dir, "comments_tags"),
        _t(spark, tables_dir, "books_info"))


def upload_cloud_cached_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each completed upload's cloud: its fresh snapshot, else computed."""
    return snapshots.upload_cloud_cached(
        _t(spark, tables_dir, "cloud_snapshots"), _t(spark, tables_dir, "comments_tags"),
        _t(spark, tables_dir, "uploads"))


# Text --------------------------------------------------------------------------------

def _comment_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokenize(text.documents(_t(spark, tables_dir, "comments_tags")))


def _content_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.remove_stopwords(_comment_tokens(spark, tables_dir), _t(spark, tables_dir, "stopwords"))


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positioned tokens of every stored comment."""
    return _comment_tokens(spark, tables_dir)


def remove_stopwords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment tokens without stop words, positions kept."""
    return _content_tokens(spark, tables_dir)


def extract_keywords_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's five keywords by corpus TF-IDF."""
    return text.extract_keywords_tfidf(_content_tokens(spark, tables_dir))


def extract_keywords_textrank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's five keywords by TextRank."""
    return text.extract_keywords_textrank(_content_tokens(spark, tables_dir))


def summarize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's two most central sentences."""
    docs = text.documents(_t(spark, tables_dir, "comments_tags"))
    return text.summarize(docs, _t(spark, tables_dir, "stopwords"))


def dependency_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parser-arc phrase labels kept by the character keyword test."""
    return text.dependency_labels(_t(spark, tables_dir, "parsed_tokens"), _t(spark, tables_dir, "comments_tags"))


def dependency_labels_word_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parser-arc phrase labels kept when either end is a keyword."""
    return text.dependency_labels(
        _t(spark, tables_dir, "parsed_tokens"), _t(spark, tables_dir, "comments_tags"), match="word")


def noun_phrase_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels from adjacent noun pairs in the parser output."""
    return text.noun_phrase_labels(_t(spark, tables_dir, "parsed_tokens"))


def merge_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten distinct labels per parsed comment, in a fixed order."""
    return text.merge_labels(_t(spark, tables_dir, "parsed_tokens"), _t(spark, tables_dir, "comments_tags"))


def train_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A naive Bayes sentiment model trained on stored, classified comments."""
    comments = _t(spark, tables_dir, "comments_tags")
    return text.train_sentiment(text.stored_training_set(comments), _t(spark, tables_dir, "stopwords"))


def classify_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid staged review classified by the model trained on stored comments."""
    stop = _t(spark, tables_dir, "stopwords")
    model = text.train_sentiment(text.stored_training_set(_t(spark, tables_dir, "comments_tags")), stop)
    return text.classify_sentiment(_t(spark, tables_dir, "reviews"), model, stop)


def annotate_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary, keywords, labels and sentiment for every valid staged review."""
    return text.annotate_reviews(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "stopwords"))


def ingest_staged_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest staged records; comments and new books land partitioned by file_id.

    Dynamic partition overwrite makes a rerun of the same file_id replace its rows.
    The merged uploads table goes to a new location. Returns the comment rows written.
    """
    comments, new_books, merged = ingest_staged_reviews(
        _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "books_info"),
        _t(spark, tables_dir, "uploads"), _t(spark, tables_dir, "stopwords"))
    root = new_location(spark, "ingest")
    append_table(comments, f"{root}/comments_tags", partition_by=["file_id"])
    append_table(new_books, f"{root}/books_info", partition_by=["file_id"])
    write_new(merged, f"{root}/uploads")
    written = spark.read.schema(SCHEMAS["comments_tags"]).parquet(f"{root}/comments_tags")
    return written.select(*comments.columns)


def annotate_with_parser_job(spark: SparkSession, tables_dir: str,
                             load_parser: Callable[[], parsing.Parser] = parsing.pair_parser) -> DataFrame:
    """Staged reviews annotated in full, with the phrases a parser finds in their summaries among the labels."""
    return parsing.annotate_with_parser(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "stopwords"), load_parser)


def standing_tables(spark: SparkSession, tables_dir: str, location: str, names: list[str], key: str = "file_id") -> StandingTables:
    """The standing tables at ``location``; on first use they start as copies of the stored ones."""
    tables = StandingTables(spark, location, {name: SCHEMAS[name] for name in names}, key)
    if not tables.versions():
        tables.commit({name: (_t(spark, tables_dir, name), None) for name in names})
    return tables


def load_upload_queue_job(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """All staged uploads loaded into the standing tables at ``location``, and what then stands in each upload's name."""
    tables = standing_tables(spark, tables_dir, location or new_location(spark, "standing_tables"), ["books_info", "comments_tags", "uploads"])
    load_upload_queue(tables, _t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "stopwords"))
    return loaded_rows(tables)


def audit_uploads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload's claims beside the comments and books actually stored."""
    return up.audit_uploads(_t(spark, tables_dir, "uploads"), _t(spark, tables_dir, "comments_tags"), _t(spark, tables_dir, "books_info"))


# Landing files ---------------------------------------------------------------------------

def profile_landing_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: size, lines, encoding, missing headers and admission."""
    return landing.profile_landing_files(_t(spark, tables_dir, "landing_files"))


def parse_landing_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review records parsed from the landing files."""
    return landing.parse_landing_files(_t(spark, tables_dir, "landing_files"))


# Streams ------------------------------------------------------------------------------------
# Each job streams one stored table (its folder, or its file selected by name) from a fresh checkpoint,
# runs until it has caught up, and returns the maintained result.

def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return stream_table(spark, path, name)
    return stream_table(spark, tables_dir, name, pattern=f"{name}.parquet")


def stream_sentiment_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-book sentiment counts maintained from a comment stream."""
    root = new_location(spark, "stream_sentiment_stats")
    stream_aggs.sentiment_counts_stream(_stream(spark, tables_dir, "comments_tags"), f"{root}/state", f"{root}/cp")
    return stream_aggs.read_sentiment_stats(spark, f"{root}/state", _t(spark, tables_dir, "books_info"))


def stream_global_tag_cloud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global cloud maintained from a comment stream."""
    root = new_location(spark, "stream_global_tag_cloud")
    stream_aggs.tag_book_stream(_stream(spark, tables_dir, "comments_tags"), f"{root}/state", f"{root}/cp")
    return stream_aggs.read_global_tag_cloud(spark, f"{root}/state")


def stream_keyword_cloud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword cloud maintained from a comment stream."""
    root = new_location(spark, "stream_keyword_cloud")
    stream_aggs.keyword_stream(_stream(spark, tables_dir, "comments_tags"), f"{root}/state", f"{root}/cp")
    return stream_aggs.read_keyword_cloud(spark, f"{root}/state")


def stream_book_tag_cloud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-book top-50 clouds maintained from a comment stream."""
    root = new_location(spark, "stream_book_tag_cloud")
    stream_aggs.tag_book_stream(_stream(spark, tables_dir, "comments_tags"), f"{root}/state", f"{root}/cp")
    return stream_aggs.read_book_tag_cloud(spark, f"{root}/state")


def stream_upload_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file manifests maintained from a stream of staged records."""
    root = new_location(spark, "stream_upload_manifest")
    stream_aggs.manifest_stream(_stream(spark, tables_dir, "reviews"), f"{root}/state", f"{root}/cp")
    return stream_aggs.read_upload_manifest(spark, f"{root}/state", _t(spark, tables_dir, "books_info"))


def stream_tag_baskets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag baskets from a stream of picks, late picks included."""
    root = new_location(spark, "stream_tag_baskets")
    stream_records.tag_picks_stream(_stream(spark, tables_dir, "tag_picks"), f"{root}/picks", f"{root}/cp")
    return stream_records.read_tag_baskets(spark, f"{root}/picks")


def stream_generate_requests_job(spark: SparkSession, tables_dir: str,
                                 generator: Callable[[str], str] = prompts.outline_generator) -> DataFrame:
    """Results generated once per accepted request from a stream of requests."""
    root = new_location(spark, "stream_generate_requests")
    stream_records.generate_requests_stream(
        _stream(spark, tables_dir, "prompt_requests"), _t(spark, tables_dir, "prompt_templates"),
        f"{root}/results", f"{root}/cp", generator)
    cols = [c.split(" ")[0] for c in prompts.RESULT_SCHEMA.split(", ")]
    return spark.read.schema(prompts.RESULT_SCHEMA).parquet(f"{root}/results").select(*cols)


def _frozen_statistics(spark: SparkSession, tables_dir: str, root: str):
    """Keyword weights and sentiment model from stored comments, written before a stream starts."""
    idf, model = text.frozen_statistics(_t(spark, tables_dir, "comments_tags"), _t(spark, tables_dir, "stopwords"))
    # The model is already written once by training; the keyword weights are written here.
    return write_new(idf, f"{root}/idf"), model


def annotate_reviews_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews annotated as they arrive, with statistics frozen beforehand."""
    root = new_location(spark, "annotate_reviews_stream")
    idf, model = _frozen_statistics(spark, tables_dir, root)
    stream_records.annotate_stream(
        _stream(spark, tables_dir, "reviews"), _t(spark, tables_dir, "stopwords"), idf, model,
        f"{root}/annotated", f"{root}/cp")
    return spark.read.parquet(f"{root}/annotated").drop("batch_id")


def ingest_landing_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files ingested as a stream, with one manifest row per file."""
    root = new_location(spark, "ingest_landing_stream")
    idf, model = _frozen_statistics(spark, tables_dir, root)
    stream_records.ingest_landing_stream(
        _stream(spark, tables_dir, "landing_files"), _t(spark, tables_dir, "books_info"),
        _t(spark, tables_dir, "stopwords"), idf, model, f"{root}/tables", f"{root}/cp")
    return stream_records.read_manifest(spark, f"{root}/tables")
