"""Physical plans: Python only where intended, bounded per-key top-k, pruned scans."""

from __future__ import annotations

import re

import pytest
from bookpulse.plans import jobs
from bookpulse.sources.tables import read_table

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDTF"]
PYTHON_ALLOWED = {"extract_keywords_textrank": {"MapInPandas"}, "parse_landing_files": {"PythonUDTF"}}
BAD_JOINS = ["CartesianProduct", "BroadcastNestedLoopJoin"]

PLAIN_JOBS = [
    "book_catalog", "search_books", "with_comment_count", "sample_books", "upload_books", "resolve_book_ids",
    "filter_comments", "page_comments", "preview_comments", "sentiment_stats", "global_tag_cloud",
    "global_tag_cloud_simple", "global_tag_cloud_approx", "upload_tag_cloud", "book_tag_cloud",
    "book_tag_cloud_scaled", "keyword_cloud", "recommended_tags", "valid_reviews", "review_validation_report",
    "upload_manifest", "upload_history", "tag_baskets", "build_prompts", "generation_status",
    "generation_history", "book_detail", "fresh_snapshots", "stale_snapshot_scopes", "tokenize",
    "remove_stopwords", "summarize", "dependency_labels", "noun_phrase_labels", "merge_labels",
    "extract_keywords_textrank", "parse_landing_files", "profile_landing_files",
]


def plan_of(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The UDTF's evaluator node is named BatchEvalPythonUDTF; count it as the UDTF.
    return plan.replace("BatchEvalPythonUDTF", "PythonUDTF")


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_python_only_where_intended(spark, sf_dir, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf_dir))
    present = {n for n in PYTHON_NODES if n in plan}
    assert present <= PYTHON_ALLOWED.get(name, set())
    assert not [b for b in BAD_JOINS if b in plan]


@pytest.mark.parametrize("name", ["page_comments", "preview_comments", "book_tag_cloud",
                                  "generation_history", "upload_tag_cloud"])
def test_per_key_top_k_is_limited_before_the_shuffle(spark, sf_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, sf_dir)
    df.collect()
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["upload_tag_cloud", "book_cloud_cached", "upload_cloud_cached"])
def test_tags_are_counted_before_books_are_gathered(spark, sf_dir, name):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"hashpartitioning\(name#\d+, book_id#\d+", plan)


def test_global_top_k_and_pruned_scan(spark, sf_dir):
    df = jobs.global_tag_cloud_job(spark, sf_dir)
    df.collect()
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<book_id:string,labels:array<string>,sentiment:string>" in plan
    page = jobs.page_comments_job(spark, sf_dir)
    page.collect()
    assert "PushedFilters: [IsNotNull(book_id), IsNotNull(sentiment), EqualTo(book_id,1029384)" in plan_of(page)
