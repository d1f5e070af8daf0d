"""Landing file profile and parse on made-up files covering the awkward shapes."""

from __future__ import annotations

from datetime import datetime

import pytest

from bookpulse.sources import landing

# Made-up review files for the test.
FILES = [
    ("f1", "a.csv", datetime(2025, 1, 1, 8), "﻿book_id,book_title,comment_id,content,crawl_time\n"
     "007,书,c1,\"好,看\"\"极了\"\"\",x\n"
     "8,B,c2,\"两行\n内容\",\n".encode("utf-8")),
    ("f2", "b.csv", datetime(2025, 1, 1, 9), "content, book_id ,comment_id,book_title,rating\r\n"
     "中文内容,9,c3,标题,5\r\n,10,c4,,\r\n".encode("gb18030")),
    ("f3", "c.CSV", datetime(2025, 1, 1, 7), b"book_id,book_title,comment_id\n1,t,c\n"),
    ("f4", "中.csv", datetime(2025, 1, 1, 7), b"book_id,book_title,comment_id,content\n"),
    ("f5", "d.csv", datetime(2025, 1, 1, 9), b"book_id,book_title,comment_id,Content\n1,t,c,x"),
]


def files_df(spark):
    return spark.createDataFrame(FILES, "file_id string, filename string, upload_time timestamp, content binary")


def test_profile(spark):
    got = {r.file_id: r for r in landing.profile_landing_files(files_df(spark)).collect()}
    assert got["f1"].encoding == "UTF-8" and got["f1"].lines == 3 and got["f1"].admitted
    assert got["f2"].encoding == "GB18030" and got["f2"].lines == 2 and got["f2"].missing_columns == []
    assert got["f2"].admitted
    assert got["f3"].missing_columns == ["content"] and not got["f3"].admitted
    assert got["f4"].missing_columns == [] and not got["f4"].admitted and got["f4"].lines == 0
    assert got["f5"].missing_columns == ["content"] and got["f5"].lines == 1
    assert got["f1"].bytes == len(FILES[0][3])


def test_parse(spark):
    rows = landing.parse_landing_files(files_df(spark)).collect()
    by_seq = {r.seq: r for r in rows}
    # Order by (upload_time, file_id): f3, f4, f1, f2, f5 -> f1 is ordinal 2, f2 ordinal 3.
    s1 = 2 * 2 ** 32
    s2 = 3 * 2 ** 32
    assert sorted(by_seq) == [s1 + 1, s1 + 2, s2 + 1, s2 + 2]
    r = by_seq[s1 + 1]
    assert (r.book_id, r.book_title, r.comment_id, r.content, r.author) == ("007", "书", "c1", '好,看"极了"', None)
    assert by_seq[s1 + 2].content == "两行\n内容"
    g = by_seq[s2 + 1]
    assert (g.book_id, g.book_title, g.content, g.rating, g.file_id) == ("9", "标题", "中文内容", "5", "f2")
    e = by_seq[s2 + 2]
    assert (e.content, e.book_title, e.book_id, e.rating) == (None, None, "10", None)


def py_profile_and_parse(rows):
    """Plain-Python statement of the profile and parse rules over landing rows."""
    import csv
    import io

    required = ["book_id", "book_title", "comment_id", "content"]
    cols = ["book_id", "book_title", "author", "cover_url", "publisher", "pub_year", "book_url",
            "comment_id", "user", "content", "rating"]
    order = sorted(rows, key=lambda r: (r["upload_time"], r["file_id"]))
    profiles, records = {}, set()
    for o, r in enumerate(order):
        data = r["content"]
        try:
            text = data.decode("utf-8")
            enc = "UTF-8"
        except UnicodeDecodeError:
            text, enc = data.decode("gb18030", errors="replace"), "GB18030"
        first = data.split(b"\n", 1)[0]
        try:
            first_text = first.decode("utf-8")
        except UnicodeDecodeError:
            first_text = first.decode("latin-1")
        names = [n.strip() for n in first_text.lstrip("﻿").rstrip("\r").split(",")]
        missing = [c for c in required if c not in names]
        lines = data.count(b"\n") + (1 if data and not data.endswith(b"\n") else 0)
        name = r["filename"]
        admitted = (name.endswith(".csv") and not any("一" <= ch <= "龥" for ch in name)
                    and len(data) <= 16 * 1024 * 1024 and not missing)
        profiles[r["file_id"]] = (len(data), max(lines - 1, 0), enc, missing, admitted)
        reader = csv.reader(io.StringIO(text.lstrip("﻿"), newline=""))
        header = [h.strip() for h in next(reader, [])]
        if not all(c in header for c in required):
            continue
        pos = {}
        for i, h in enumerate(header):
            pos.setdefault(h, i)
        for n, rec in enumerate((x for x in reader if x), start=1):
            vals = tuple((rec[pos[c]] if c in pos and pos[c] < len(rec) else None) or None for c in cols)
            records.add((*vals, r["file_id"], o * 2 ** 32 + n))
    return profiles, records



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_and_parse_match_plain_python(spark, data_root, folder):
    import pyarrow.parquet as pq

    from bookpulse.plans import jobs

    tables = f"{data_root}/{folder}"
    rows = pq.read_table(f"{tables}/landing_files.parquet").to_pylist()
    profiles, records = py_profile_and_parse(rows)
    got = {r.file_id: (r.bytes, r.lines, r.encoding, list(r.missing_columns), r.admitted)
           for r in jobs.profile_landing_files_job(spark, tables).collect()}
    assert got == profiles
    assert {tuple(r) for r in jobs.parse_landing_files_job(spark, tables).collect()} == records


def test_long_fields_and_stray_quotes_parse(spark):
    head = b"book_id\t,book_title,comment_id,content\n"
    # Made-up files: one review of a million characters, and a quote that is never closed.
    files = spark.createDataFrame([
        ("g1", "a.csv", datetime(2025, 1, 1), head + b"1,t,c1," + b"x" * 1_000_000 + b"\n2,t,c2,short\n"),
        ("g2", "b.csv", datetime(2025, 1, 2), head + b'3,t,c3,"never closed\n' + b"4,t,c4,more\n" * 20_000),
    ], "file_id string, filename string, upload_time timestamp, content binary")
    got = {(r["file_id"], r["comment_id"]): len(r["content"]) for r in landing.parse_landing_files(files).collect()}
    assert got == {("g1", "c1"): 1_000_000, ("g1", "c2"): 5, ("g2", "c3"): len("never closed\n" + "4,t,c4,more\n" * 20_000)}
    assert all(r["missing_columns"] == [] for r in landing.profile_landing_files(files).collect())
