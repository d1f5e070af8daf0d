"""Standing tables: reruns replace rows, and a stop at any write leaves the tables as they were."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from bookpulse.plans import jobs
from bookpulse.sources.standing import StandingTables
from tests.conftest import rows_of


def test_rows_are_replaced_by_key(spark, tmp_path):
    def frame(*rows):
        return spark.createDataFrame(list(rows), "file_id string, n int")

    tables = StandingTables(spark, str(tmp_path), {"t": "file_id string, n int", "other": "file_id string, n int"})
    assert tables.read("t").count() == 0
    tables.commit({"t": (frame(("a", 1), ("a", 1), ("b", 2), (None, 3)), None)})
    tables.commit({"t": (frame(("a", 4)), frame(("a", 0), ("c", 0))), "other": (frame(("x", 9)), None)})
    assert rows_of(tables.read("t").collect()) == rows_of([("a", 4), ("b", 2), (None, 3)])
    tables.commit({"t": (frame(("b", 5)).where("false"), frame(("b", 0)))})
    assert rows_of(tables.read("t").collect()) == rows_of([("a", 4), (None, 3)])
    assert tables.read("other").count() == 1


def test_a_stop_at_any_write_changes_nothing(spark, data_root, tmp_path, monkeypatch):
    location, folder = str(tmp_path / "tables"), f"{data_root}/sf0.001"
    names = ["books_info", "comments_tags", "uploads"]
    tables = jobs.standing_tables(spark, folder, location, names)
    before = {n: rows_of(tables.read(n).collect()) for n in names}
    write = DataFrameWriter.parquet
    for stop_at in ("comments_tags/", "books_info/", "uploads_replaced/"):
        def failing(self, path, *args, stop_at=stop_at, **named):
            if path.startswith(location) and stop_at in path:
                raise OSError("the job was stopped")
            return write(self, path, *args, **named)

        with monkeypatch.context() as broken:
            broken.setattr(DataFrameWriter, "parquet", failing)
            with pytest.raises(OSError, match="stopped"):
                jobs.load_upload_queue_job(spark, folder, location)
        assert {n: rows_of(tables.read(n).collect()) for n in names} == before
    first = rows_of(jobs.load_upload_queue_job(spark, folder, location).collect())
    stored = {n: rows_of(tables.read(n).collect()) for n in names}
    assert rows_of(jobs.load_upload_queue_job(spark, folder, location).collect()) == first
    assert {n: rows_of(tables.read(n).collect()) for n in names} == stored
    staged = {r.file_id for r in jobs.valid_reviews_job(spark, folder).select("file_id").collect()}
    for file_id, status, _total, processed, comment_rows, _books in first:
        if file_id in staged:
            assert status == "completed" and comment_rows == processed > 0
