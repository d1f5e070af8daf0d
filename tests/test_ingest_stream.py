"""Landing-file ingest as a stream: order, bad files, id resolution across files, restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bookpulse.operators import text
from bookpulse.sources.tables import SCHEMAS, read_table
from bookpulse.streaming import records
from bookpulse.streaming.common import stream_table

HEADER = "book_id,book_title,author,comment_id,content\n"

# Made-up review files for the test.
FILES = [
    ("f1", "one.csv", datetime(2025, 3, 1, 8), HEADER + "b1,标题一,甲,c1,第一条评论内容很好。\nb1,标题一,甲,c2,\n"),
    ("f2", "two.txt", datetime(2025, 3, 1, 9), HEADER + "b2,标题二,乙,c3,内容\n"),
    ("f3", "three.csv", datetime(2025, 3, 1, 10), HEADER + "b1,另一本书,丙,c4,换了书名的评论\nb3,三,丁,c5,好\n"),
    ("f4", "four.csv", datetime(2025, 3, 1, 11), "book_id,comment_id\nb4,c6\n"),
]


def write_landing(folder, rows):
    os.makedirs(folder, exist_ok=True)
    for fid, name, ts, body in rows:
        table = pa.table({
            "file_id": [fid], "filename": [name],
            "upload_time": pa.array([ts], pa.timestamp("us", tz="UTC")),
            "content": [body.encode("utf-8")],
        })
        path = os.path.join(folder, f"{ts:%H}-{fid}.parquet")
        pq.write_table(table, path)
        os.utime(path, (2e9 - ts.timestamp(),) * 2)  # later uploads look older on storage


def test_ingest_stream(spark, sf_dir, tmp_path):
    stop = read_table(spark, sf_dir, "stopwords")
    idf, model = text.frozen_statistics(read_table(spark, sf_dir, "comments_tags"), stop)
    idf, model = idf.cache(), model.cache()
    books = spark.createDataFrame([("b9", "存量书", None, None, None, None, None, "old", 1)], SCHEMAS["books_info"])
    landing_dir, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")

    write_landing(landing_dir, FILES[:2])
    records.ingest_landing_stream(stream_table(spark, landing_dir, "landing_files"), books, stop, idf, model, out, cp)
    write_landing(landing_dir, FILES[2:])
    records.ingest_landing_stream(stream_table(spark, landing_dir, "landing_files"), books, stop, idf, model, out, cp)
    # A replay from a fresh checkpoint finds every manifest row and adds nothing.
    records.ingest_landing_stream(stream_table(spark, landing_dir, "landing_files"), books, stop, idf, model, out,
                                  str(tmp_path / "cp2"))

    manifest = {r.file_id: r for r in records.read_manifest(spark, out).collect()}
    assert set(manifest) == {"f1", "f2", "f3", "f4"}
    assert (manifest["f1"].status, manifest["f1"].total_records, manifest["f1"].processed_records) == (
        "completed", 2, 1)
    assert manifest["f1"].book_ids == ["b1"]
    assert manifest["f2"].status == "failed" and manifest["f2"].error_message and manifest["f2"].book_ids == []
    assert manifest["f4"].status == "failed" and "content" in manifest["f4"].error_message
    # b1 was added by f1 with another title, so f3's b1 is renamed.
    assert manifest["f3"].book_ids == ["b19", "b3"]

    added = spark.read.schema(SCHEMAS["books_info"]).parquet(f"{out}/books_info").collect()
    assert sorted((r.book_id, r.file_id) for r in added) == [("b1", "f1"), ("b19", "f3"), ("b3", "f3")]
    comments = spark.read.schema(SCHEMAS["comments_tags"]).parquet(f"{out}/comments_tags").collect()
    assert sorted((r.comment_id, r.book_id) for r in comments) == [("c1", "b1"), ("c4", "b19"), ("c5", "b3")]
    seqs = {r.comment_id: r.seq for r in comments}
    assert seqs["c1"] == 0 * 2 ** 32 + 1 and seqs["c4"] == 2 * 2 ** 32 + 1


def test_books_get_the_ids_they_would_file_by_file(spark):
    """Random short files against a plain loop over them."""
    rng = random.Random(3)
    for _ in range(3):
        known = {i: rng.choice("xyz") for i in rng.sample(["1", "19", "2", "299"], 2)}
        rows = [(f"f{n}", n * 100 + k, rng.choice(["1", "19", "199", "2", "29", "9", "99", None]), rng.choice(["x", "y", None]))
                for n in range(8) for k in range(rng.randint(1, 4))]
        want, titles = {}, dict(known)
        for file_id in sorted({r[0] for r in rows}):
            own, new = {}, {}
            for _, _, book, title in (r for r in rows if r[0] == file_id and r[2]):
                if book not in own:
                    own[book] = book + "9" if book in titles and titles[book] != title else book
                new.setdefault(own[book], title)
            want |= {(file_id, book): to for book, to in own.items()}
            titles = new | titles
        records_df = spark.createDataFrame(rows, "file_id string, seq long, book_id string, book_title string")
        stored = spark.createDataFrame([(i, t, 0) for i, t in known.items()], "book_id string, book_title string, seq long")
        got = {(r.file_id, r.book_id): r.resolved_book_id for r in records.resolve_in_order(records_df, stored).collect()}
        assert got == want


def test_a_fault_after_the_first_write_is_replayed(spark, sf_dir, tmp_path, monkeypatch):
    stop = read_table(spark, sf_dir, "stopwords")
    idf, model = text.frozen_statistics(read_table(spark, sf_dir, "comments_tags"), stop)
    books = spark.createDataFrame([], SCHEMAS["books_info"])
    landing_dir, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    write_landing(landing_dir, FILES[:1])

    def ingest():
        records.ingest_landing_stream(stream_table(spark, landing_dir, "landing_files"), books, stop, idf, model, out, cp)

    def fail(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as broken:
        broken.setattr(records, "ordered_book_ids", fail)
        with pytest.raises(Exception, match="storage is away"):
            ingest()
    assert not os.path.exists(f"{out}/manifest")
    ingest()
    assert [(r.file_id, r.status) for r in records.read_manifest(spark, out).collect()] == [("f1", "completed")]
    assert spark.read.parquet(f"{out}/comments_tags").count() == 1
