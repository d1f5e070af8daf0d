"""Annotation and batch ingest keep the stated rules for every valid record."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from bookpulse.plans import jobs
from bookpulse.sources.tables import read_table

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
REQUIRED = ("book_id", "book_title", "comment_id", "content")


def check_annotation(row, content, stop):
    s = content.strip(WS)
    if not s:
        assert (row.summary, list(row.keywords), list(row.labels), row.sentiment) == ("", [], [], "")
        return
    assert row.sentiment in ("正面", "负面")
    if len(s) < 10 or s.count("。") < 2:
        assert row.summary == s
    else:
        assert row.summary.endswith("。") and row.summary.count("。") <= 2
        for part in row.summary[:-1].split("。"):
            assert part in s
    kws = list(row.keywords)
    assert len(kws) <= 5 and len(set(kws)) == len(kws)
    for k in kws:
        assert k in content and k.lower() not in stop
    labels = list(row.labels)
    assert len(labels) <= 10 and len(set(labels)) == len(labels)
    assert all(2 <= len(x) <= 8 and not any(c in x for c in "，。：；、") for x in labels)
    allowed = [k for k in kws if 2 <= len(k) <= 8 and not any(c in k for c in "，。：；、")]
    assert labels[: len(allowed)] == allowed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_annotate_reviews_rules(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    reviews = pq.read_table(f"{tables}/reviews.parquet").to_pylist()
    stop = {w["word"].strip(WS).lower() for w in pq.read_table(f"{tables}/stopwords.parquet").to_pylist()}
    valid = {r["seq"]: r for r in reviews if all(r[c] is not None for c in REQUIRED)}
    got = jobs.annotate_reviews_job(spark, tables).collect()
    assert sorted(r.seq for r in got) == sorted(valid)
    by_content = {}
    for row in got:
        src = valid[row.seq]
        assert (row.book_id, row.comment_id) == (src["book_id"], src["comment_id"])
        check_annotation(row, src["content"], stop)
        key = src["content"]
        sig = (row.summary, tuple(row.keywords), tuple(row.labels), row.sentiment)
        assert by_content.setdefault(key, sig) == sig


def test_ingest_staged_reviews(spark, sf_dir):
    out = jobs.ingest_staged_reviews_job(spark, sf_dir)
    resolved = {r.seq: r.resolved_book_id for r in jobs.resolve_book_ids_job(spark, sf_dir).collect()}
    reviews = read_table(spark, sf_dir, "reviews").collect()
    valid = {r.seq: r for r in reviews if all(r[c] is not None for c in REQUIRED)}
    rows = out.collect()
    assert sorted(r.seq for r in rows) == sorted(valid)
    for r in rows:
        assert r.book_id == resolved[r.seq]
        assert (r.comment_id, r.content, r.file_id) == (valid[r.seq].comment_id, valid[r.seq].content,
                                                        valid[r.seq].file_id)


def test_ingest_rerun_replaces_rows(spark, sf_dir, tmp_path):
    from bookpulse.plans.ingest import ingest_staged_reviews
    from bookpulse.sources.tables import SCHEMAS, append_table

    reviews = read_table(spark, sf_dir, "reviews")
    comments, new_books, _ = ingest_staged_reviews(
        reviews, read_table(spark, sf_dir, "books_info"), read_table(spark, sf_dir, "uploads"),
        read_table(spark, sf_dir, "stopwords"))
    comments = comments.cache()
    target = str(tmp_path / "comments_tags")
    append_table(comments, target, partition_by=["file_id"])
    append_table(comments, target, partition_by=["file_id"])
    stored = spark.read.schema(SCHEMAS["comments_tags"]).parquet(target)
    assert stored.count() == comments.count()
    assert stored.select("seq").distinct().count() == stored.count()
