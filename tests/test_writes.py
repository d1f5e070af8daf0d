"""Write-side rules: delete cascades, surviving tables, and no regeneration of stored results."""

from __future__ import annotations

import pytest

from bookpulse.operators import uploads
from bookpulse.sources.tables import Scratch, append_table, materialize, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_delete_uploads_survivors(spark, tables):
    ups, books, comments = (read_table(spark, tables, t) for t in ("uploads", "books_info", "comments_tags"))
    failed = [r.file_id for r in ups.where("status = 'failed'").collect()]
    report, ups2, books2, comments2 = uploads.delete_uploads(ups, books, comments)
    listed = set()
    for r in ups.where("status = 'failed'").collect():
        listed |= {b for b in (r.book_ids or []) if b is not None}
    assert {r.file_id for r in ups2.collect()} == {r.file_id for r in ups.collect()} - set(failed)
    kept_books = [r for r in books.collect() if r.book_id not in listed]
    assert books2.count() == len(kept_books)
    assert not [r for r in comments2.select("book_id").collect() if r.book_id in listed]
    rep = {r.file_id: r for r in report.collect()}
    assert set(rep) == set(failed) and all(r.found for r in rep.values())
    assert sum(r.comment_rows_deleted for r in rep.values()) >= comments.count() - comments2.count()


def test_an_upload_is_written_to_few_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "concat('f', id % 5) AS file_id")
    append_table(rows, str(tmp_path / "t"), partition_by=["file_id"])
    append_table(rows.where("file_id = 'f1'").limit(10), str(tmp_path / "t"), partition_by=["file_id"])
    assert [len(list((tmp_path / "t" / f"file_id=f{i}").glob("*.parquet"))) for i in range(5)] == [1] * 5
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3210


def test_materialize_keeps_plans_usable_and_restores_the_setting(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    counted = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    assert {tuple(r) for r in materialize(counted).collect()} == {(k, 143 if k < 6 else 142) for k in range(7)}
    assert sum(r["count"] for r in counted.collect()) == 1000  # the same plan can run again
    assert spark.conf.get(setting) == before


def test_scratch_deletes_only_its_own_tables(spark):
    outside = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        inside = scratch.write(outside, "inside")
        assert inside.count() == 3
        location = scratch.locations[0]
        scratch.clear()
        assert scratch.locations == []
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(location)
    assert outside.count() == 3
