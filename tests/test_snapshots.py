"""Snapshot packing, refresh and cached clouds agree with the clouds they store."""

from __future__ import annotations

from datetime import datetime

import pytest

from bookpulse.operators import clouds
from bookpulse.plans import jobs
from bookpulse.sources.tables import read_table
from tests.conftest import rows_of

NOW = datetime(2025, 12, 31)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_refresh_adds_one_row_per_stale_scope(spark, tables):
    old = read_table(spark, tables, "cloud_snapshots")
    refreshed = jobs.refresh_snapshots_job(spark, tables)
    stale = jobs.stale_snapshot_scopes_job(spark, tables).collect()
    assert refreshed.count() == old.count() + len(stale)
    new_rows = {(r.type, r.scope_key): r for r in refreshed.where(f"created_at = '{NOW}'").collect()
                if r.expired_at > NOW}
    packed = {(r.type, r.scope_key): r for r in jobs.write_snapshot_job(spark, tables).collect()}
    for s in stale:
        row = new_rows[(s.type, s.scope_key)]
        want = packed.get((s.type, s.scope_key))
        assert list(row.tags) == (list(want.tags) if want else [])
        assert row.total_count == (want.total_count if want else 0)
    assert rows_of(refreshed.subtract(refreshed.where(f"created_at = '{NOW}' AND expired_at > '{NOW}'")).collect()) \
        == rows_of(old.subtract(old.where(f"created_at = '{NOW}' AND expired_at > '{NOW}'")).collect())


def test_home_cloud_never_mixes(spark, tables):
    got = jobs.home_cloud_job(spark, tables).collect()
    sources = {r.source for r in got}
    assert len(sources) <= 1
    fresh = jobs.fresh_snapshots_job(spark, tables).where("type = 'global' AND scope_key = 'all'")
    if fresh.count():
        assert sources == {"snapshot"}
        assert rows_of([(r.rank, r.name, r.value) for r in got]) == rows_of(
            fresh.select("rank", "name", "value").collect())
    else:
        cloud = clouds.global_tag_cloud(read_table(spark, tables, "comments_tags"))
        assert rows_of([(r.rank, r.name, r.value) for r in got]) == rows_of(
            cloud.select("rank", "name", "value").collect())


def test_book_cloud_cached_prefers_fresh(spark, tables):
    got = jobs.book_cloud_cached_job(spark, tables)
    fresh = jobs.fresh_snapshots_job(spark, tables).where("type = 'book'")
    books = {r.book_id for r in read_table(spark, tables, "books_info").select("book_id").collect()}
    fresh_rows = {}
    for r in fresh.collect():
        if r.scope_key in books:
            fresh_rows.setdefault(r.scope_key, []).append((r.rank, r.name, r.value))
    computed = {}
    for r in clouds.book_tag_cloud(read_table(spark, tables, "comments_tags")).collect():
        computed.setdefault(r.book_id, []).append((r.rank, r.name, r.value))
    per_book = {}
    for r in got.collect():
        per_book.setdefault(r.book_id, []).append((r.rank, r.name, r.value, r.source))
    for book in books:
        rows = sorted(per_book.get(book, []))
        if book in fresh_rows:
            assert rows == [(*x, "snapshot") for x in sorted(fresh_rows[book])]
        else:
            assert rows == [(*x, "computed") for x in sorted(computed.get(book, []))]


def test_upload_cloud_cached_prefers_fresh(spark, tables):
    got = jobs.upload_cloud_cached_job(spark, tables).collect()
    fresh = {r.scope_key for r in jobs.fresh_snapshots_job(spark, tables).where("type = 'upload'").collect()}
    computed = clouds.upload_tag_cloud(read_table(spark, tables, "comments_tags"),
                                       read_table(spark, tables, "uploads")).collect()
    for r in got:
        assert r.source == ("snapshot" if r.file_id in fresh else "computed")
    want = {(r.file_id, r.rank, r.name, r.value) for r in computed if r.file_id not in fresh}
    assert {(r.file_id, r.rank, r.name, r.value) for r in got if r.source == "computed"} == want
