"""Non-default parameters against SQL: every book, unknown sentiments, empty and bad keywords."""

from __future__ import annotations

import pytest

from bookpulse.operators import catalog, comments, uploads
from bookpulse.sources.tables import read_table
from tests.conftest import rows_of
from tests.oracle import run_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_page_every_book_any_sentiment(spark, tables):
    got = comments.page_comments(read_table(spark, tables, "comments_tags"), book_id=None,
                                 sentiment="Positive", page=2, per_page=3)
    sql = """
    SELECT book_id, CAST(position AS BIGINT), seq, comment_id, content, labels AS tags, sentiment,
           CAST(total AS BIGINT)
    FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq DESC) AS position,
                 count(*) OVER (PARTITION BY book_id) AS total FROM comments_tags)
    WHERE position BETWEEN 4 AND 6
    """
    _, want = run_sql(tables, sql)
    # Exact repeats share a seq and are interchangeable, so compare by content of the page.
    assert rows_of([r[:1] + r[2:] for r in got.collect()]) == rows_of([r[:1] + r[2:] for r in want])


def test_page_args_reset_when_not_integers(spark, tables):
    ct = read_table(spark, tables, "comments_tags")
    a = comments.page_comments(ct, sentiment=None, page="x", per_page=5).collect()
    b = comments.page_comments(ct, sentiment=None, page=1, per_page=20).collect()
    assert rows_of(a) == rows_of(b)


@pytest.mark.parametrize("sentiment", [None, "", "neutral", "Positive"])
def test_filter_unknown_sentiment_is_no_filter(spark, tables, sentiment):
    ct = read_table(spark, tables, "comments_tags")
    got = comments.filter_comments(ct, book_id="1029384", sentiment=sentiment).count()
    assert got == ct.where("book_id = '1029384'").count()


def test_empty_keyword_returns_sample(spark, tables):
    books, ct = read_table(spark, tables, "books_info"), read_table(spark, tables, "comments_tags")
    got = {r.book_id for r in catalog.search_books(books, ct, "").collect()}
    assert got == {r.book_id for r in catalog.sample_books(books).collect()}
    got_lit = {r.book_id for r in catalog.search_books_literal(books, ct, "").collect()}
    assert got_lit == got


def test_bad_pattern_raises_and_literal_never_does(spark, tables):
    books, ct = read_table(spark, tables, "books_info"), read_table(spark, tables, "comments_tags")
    with pytest.raises(Exception):
        catalog.search_books(books, ct, "[").collect()
    for kw in ["[", "(", "\\", ".*", "a\\Eb"]:
        got = {r.book_id for r in catalog.search_books_literal(books, ct, kw).collect()}
        sql = f"""
        SELECT DISTINCT book_id FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq) rn
                                      FROM books_info) WHERE rn = 1 AND
          (coalesce(contains(lower(book_title), lower($kw$)), false)
           OR coalesce(contains(lower(author), lower($kw$)), false))
        """.replace("$kw$", "'" + kw.replace("'", "''") + "'")
        _, want = run_sql(tables, sql)
        assert got == {w[0] for w in want}


def test_upload_history_subset(spark, tables):
    ups = read_table(spark, tables, "uploads")
    ids = [r.file_id for r in ups.limit(2).collect()]
    sub = {r.file_id: r for r in uploads.upload_history(ups, ids).collect()}
    full = {r.file_id: r for r in uploads.upload_history(ups).collect()}
    assert set(sub) == set(ids)
    for f in ids:
        assert sub[f].size_text == full[f].size_text and sub[f].queue_position == full[f].queue_position
