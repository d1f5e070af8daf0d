"""Streams split over several files and batches, with a restart, equal the batch jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bookpulse.operators import clouds, comments, text, uploads
from bookpulse.sources.tables import read_table
from bookpulse.streaming import aggregates, records
from bookpulse.streaming.common import AggregateLog, Mergeable, stream_table
from tests.conftest import rows_of


def split_table(src: str, dst: str, parts: int, order_by: str | None = None) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files, to be fed to a stream in two halves."""
    table = pq.read_table(src)
    if order_by:
        table = table.sort_by(order_by)
    os.makedirs(dst, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def staged(tmp_path, src, name, parts=4, order_by=None):
    """Stage the first half of the parts in the stream folder; return a callable adding the rest."""
    all_dir = tmp_path / "all"
    paths = split_table(src, str(all_dir), parts, order_by)
    live = tmp_path / "live"
    live.mkdir()
    half = parts // 2

    def move(lo, hi):
        for p in paths[lo:hi]:
            if not (live / os.path.basename(p)).exists():
                os.link(p, live / os.path.basename(p))

    move(0, half)
    return str(live), lambda: move(half, parts)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_stream_clouds_and_counts(spark, tables, tmp_path):
    live, rest = staged(tmp_path, f"{tables}/comments_tags.parquet", "comments_tags", order_by="book_id")
    state, cp = str(tmp_path / "tb"), str(tmp_path / "cp1")
    sstate, scp = str(tmp_path / "sent"), str(tmp_path / "cp2")
    for _ in range(2):
        aggregates.tag_book_stream(stream_table(spark, live, "comments_tags", max_files_per_trigger=1), state, cp)
        aggregates.sentiment_counts_stream(stream_table(spark, live, "comments_tags", max_files_per_trigger=1), sstate, scp)
        rest()
    ct = read_table(spark, tables, "comments_tags")
    books = read_table(spark, tables, "books_info")
    assert rows_of(aggregates.read_global_tag_cloud(spark, state).collect()) == rows_of(
        clouds.global_tag_cloud(ct).collect())
    assert rows_of(aggregates.read_book_tag_cloud(spark, state).collect()) == rows_of(
        clouds.book_tag_cloud(ct).collect())
    assert rows_of(aggregates.read_sentiment_stats(spark, sstate, books).collect()) == rows_of(
        comments.sentiment_stats(books, ct).collect())


def test_stream_keyword_cloud(spark, tables, tmp_path):
    live, rest = staged(tmp_path, f"{tables}/comments_tags.parquet", "comments_tags", order_by="book_id")
    state, cp = str(tmp_path / "kw"), str(tmp_path / "cp")
    for _ in range(2):
        aggregates.keyword_stream(stream_table(spark, live, "comments_tags", max_files_per_trigger=1), state, cp)
        rest()
    want = clouds.keyword_cloud(read_table(spark, tables, "comments_tags"))
    assert rows_of(aggregates.read_keyword_cloud(spark, state).collect()) == rows_of(want.collect())


def test_stream_upload_manifest(spark, tables, tmp_path):
    live, rest = staged(tmp_path, f"{tables}/reviews.parquet", "reviews", order_by="content")
    state, cp = str(tmp_path / "m"), str(tmp_path / "cp")
    for _ in range(2):
        aggregates.manifest_stream(stream_table(spark, live, "reviews", max_files_per_trigger=1), state, cp)
        rest()
    books = read_table(spark, tables, "books_info")
    want = uploads.upload_manifest(read_table(spark, tables, "reviews"), books)
    assert rows_of(aggregates.read_upload_manifest(spark, state, books).collect()) == rows_of(want.collect())


def test_stream_annotation_matches_batch(spark, tables, tmp_path):
    stop = read_table(spark, tables, "stopwords")
    idf, model = text.frozen_statistics(read_table(spark, tables, "comments_tags"), stop)
    idf, model = idf.cache(), model.cache()
    live, rest = staged(tmp_path, f"{tables}/reviews.parquet", "reviews", parts=3)
    out, cp = str(tmp_path / "ann"), str(tmp_path / "cp")
    for _ in range(2):
        records.annotate_stream(stream_table(spark, live, "reviews", max_files_per_trigger=1), stop, idf, model, out, cp)
        rest()
    got = spark.read.parquet(out).drop("batch_id")
    want = text.annotate_reviews(read_table(spark, tables, "reviews"), stop, idf=idf, model=model)
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())


def test_merged_parts_leave_results_unchanged(spark, tmp_path):
    """Thirty batches, some of them run again, by a new process every few batches."""
    totals = Mergeable(["k"], lambda rows: rows.groupBy("k").agg(F.sum("v").alias("v"), F.min("v").alias("low")), {"v": F.sum("v"), "low": F.min("low")})
    want = {}
    for i in range(30):
        if i % 7 == 0:
            log = AggregateLog(spark, str(tmp_path), totals, fan=3)
        rows = [(f"k{(i * j) % 5}", i + j) for j in range(4)]
        for k, v in rows:
            total, low = want.get(k, (0, v))
            want[k] = (total + v, min(low, v))
        batch = spark.createDataFrame(rows, "k string, v long").coalesce(1)
        log.add(batch, i)
        if i % 4 == 0:
            log.add(batch, i)
        assert len(log.parts()) <= 2 * 4
        if i in (1, 8, 29):
            assert {r.k: (r.v, r.low) for r in log.read().collect()} == want
