"""Review CSV files on storage, schema conformance, word lists and a parser hook."""

from __future__ import annotations

import os

import pytest

from bookpulse.operators import text
from bookpulse.sources import files


def test_read_reviews_csv_round_trip(spark, tmp_path):
    # Made-up review files for the test: different header orders, GB18030, CRLF, quotes.
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_bytes("book_id,book_title,comment_id,content,user\n1,书,c1,\"多\n行\",u\n".encode())
    (folder / "b.csv").write_bytes("content,comment_id,book_title,book_id\r\n好\"\"吗,c2,标题,007\r\n".encode("gb18030"))
    (folder / "c.csv").write_bytes(b"book_id,comment_id\n1,c\n")
    (folder / "notes.txt").write_bytes(b"ignored")
    rows = {r.comment_id: r for r in files.read_reviews_csv(spark, str(folder)).collect()}
    assert set(rows) == {"c1", "c2"}
    assert rows["c1"].content == "多\n行" and rows["c1"].user == "u"
    assert (rows["c2"].book_id, rows["c2"].content, rows["c2"].book_title) == ("007", "好\"\"吗", "标题")
    landing = files.read_landing_dir(spark, str(folder), "*.csv")
    assert landing.count() == 3 and all(len(r.file_id) == 24 for r in landing.collect())


def test_conform_schema(spark):
    df = spark.createDataFrame([("1", "t", "c", "x", "extra")], "book_id string, book_title string, "
                                                                "comment_id string, content string, crawl string")
    out = files.conform_schema(df)
    assert out.columns[:4] == ["book_id", "book_title", "author", "cover_url"] and len(out.columns) == 11
    with pytest.raises(ValueError, match="comment_id"):
        files.conform_schema(df.drop("comment_id"))


def test_load_stopwords(spark, tmp_path):
    path = os.path.join(tmp_path, "stop.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("的\n 了 \n\n的\nThe\n")
    words = sorted(r.word for r in text.stop_list(files.load_stopwords(spark, path)).collect())
    assert words == sorted(["了", "的", "the"])


def fake_parser(sentence: str):
    """Made-up parser for the test: characters as tokens, each headed by the next."""
    chars = [c for c in sentence if not c.isspace()]
    return [(c, "NN", [(i + 2, "Desc")] if i + 1 < len(chars) else [(0, "Root")]) for i, c in enumerate(chars)]


def test_parse_with_feeds_noun_phrases(spark):
    docs = spark.createDataFrame([(1, "猫狗鱼"), (2, None)], "id long, content string")
    parsed = text.parse_with(docs, fake_parser)
    assert parsed.count() == 3
    labels = sorted(r.label for r in text.noun_phrase_labels(parsed).collect())
    assert labels == sorted(["猫狗", "狗鱼"])


def test_profile_files(spark, tmp_path):
    # Made-up files for the test.
    (tmp_path / "ok.csv").write_bytes("book_id,book_title,comment_id,content\n1,t,c,x\n".encode())
    (tmp_path / "bad.csv").write_bytes("book_id,title\n".encode("gb18030"))
    got = {r.filename: r for r in files.profile_files(spark, str(tmp_path)).collect()}
    assert got["ok.csv"].admitted and got["ok.csv"].lines == 1
    assert not got["bad.csv"].admitted and got["bad.csv"].missing_columns == ["book_title", "comment_id", "content"]
