"""Archives and vector search against plain versions, over small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np

from bookpulse.llm import topk, warc
from bookpulse.llm.components import connected_components


def test_archives_store_equal_payloads_once(spark):
    page = "<p>same page</p>" * 20
    html = [page, None, "", "short", "short", page, "head\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4, page + "é", page]
    rows = [(9 + i, f"http://example.org/{i}", h, "clash") for i, h in enumerate(html)]
    got = {r["record_id"].rpartition(":")[2]: r for r in warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string")).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        payload, r = (h or "").encode(), got[str(9 + i)]
        again = i in (5, 8)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", got["9"]["record_id"]) if again else ("response", None))
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_repeated_pages_stay_one_record_each(spark):
    pages = [(1, "a" * 200), (7, "a" * 200), (7, "a" * 200), (8, "b" * 200), (8, "b" * 200), (None, None)]
    records = warc.archive_pages(spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string")).collect()
    ends = lambda x: x and x.rpartition(":")[2]
    assert sorted((ends(r["record_id"]), r["record_type"], ends(r["refers_to"]) or "") for r in records) == [
        ("", "response", ""), ("1", "response", ""), ("7", "revisit", "1"), ("7", "revisit", "1"), ("8", "response", ""), ("8", "revisit", "8")]


def test_files_with_a_gzip_member_for_each_record(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{0}>\r\nContent-Length: {1}\r\n\r\nHTTP/1.1 200 OK\r\n\r\n{2}\r\n\r\n"
    bodies = ["first page", "", "third page " * 1000]
    (tmp_path / "three.warc.gz").write_bytes(b"".join(gzip.compress(record.format(i, 19 + len(b), b).encode()) for i, b in enumerate(bodies)))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert {r["record_id"]: bytes(r["payload"]).decode() for r in rows} == {f"urn:{i}": b for i, b in enumerate(bodies)}


def test_top_products_are_exact(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-9, 9, (900, 6))
    points[100:500] = points[100]  # many equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000, [1, 2]), (2001, [3, 4]), (2002, None), (2003, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=7, tree_rows=400, block_rows=20).collect()
    got = {}
    for r in found:
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for i in range(0, 900, 20):
        scores = points @ points[i]
        order = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:7]
        assert sorted(got[i]) == [(k + 1, j, scores[j]) for k, j in enumerate(order)]
    assert got[2000] == [(1, 2001, 11)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (300, 299)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)}, 299: 299, 300: 299}
