"""Properties: partition count does not change results; scaled values stay in range; pages tile the set."""

from __future__ import annotations

import pytest

from bookpulse.operators import comments
from bookpulse.plans import jobs
from bookpulse.sources.tables import read_table
from tests.conftest import rows_of

JOBS = ["global_tag_cloud", "upload_tag_cloud", "book_tag_cloud_scaled", "sentiment_stats", "tag_baskets",
        "summarize", "extract_keywords_tfidf", "merge_labels", "upload_manifest", "page_comments"]


@pytest.mark.parametrize("name", JOBS)
def test_partition_count_does_not_matter(spark, data_root, name):
    tables = f"{data_root}/odd"
    job = getattr(jobs, f"{name}_job")
    base = rows_of(job(spark, tables).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = rows_of(job(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_scaled_values_in_range(spark, sf_dir):
    assert all(1 <= r.value <= 100 for r in jobs.global_tag_cloud_job(spark, sf_dir).collect())
    assert all(12 <= r.value <= 60 for r in jobs.book_tag_cloud_scaled_job(spark, sf_dir).collect())
    assert all(12 <= r.value <= 60 for r in jobs.keyword_cloud_job(spark, sf_dir).collect())


def test_pages_cover_filtered_set_once(spark, data_root):
    ct = read_table(spark, f"{data_root}/odd", "comments_tags")
    total = comments.filter_comments(ct, "1029384", "negative").count()
    seen, page = [], 1
    while True:
        rows = comments.page_comments(ct, "1029384", "negative", page=page, per_page=7).collect()
        if not rows:
            break
        assert all(r.total == total for r in rows)
        seen.extend(r.position for r in rows)
        page += 1
    assert sorted(seen) == list(range(1, total + 1))
