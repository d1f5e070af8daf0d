"""The approximate global cloud stays within its stated error of the exact one."""

from __future__ import annotations

import pytest

from bookpulse.operators import clouds
from bookpulse.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_cloud_within_bounds(spark, data_root, folder):
    comments = read_table(spark, f"{data_root}/{folder}", "comments_tags")
    exact_all = {r.name: r for r in clouds.tag_totals(clouds.tag_book_counts(comments)).collect()}
    weights = sorted((0.4 * r.total_count + 0.3 * r.positive_count + 0.3 * r.book_count
                      for r in exact_all.values()), reverse=True)
    w200 = weights[min(199, len(weights) - 1)]
    got = {r.name: r for r in clouds.global_tag_cloud_approx(comments).collect()}
    assert len(got) == min(200, len(exact_all))
    for name, r in got.items():
        e = exact_all[name]
        assert (r.total_count, r.positive_count) == (e.total_count, e.positive_count)
        assert abs(r.book_count - e.book_count) <= 0.05 * e.book_count
        assert 0.4 * e.total_count + 0.3 * e.positive_count + 0.3 * e.book_count >= 0.95 * w200
    for name, e in exact_all.items():
        if 0.4 * e.total_count + 0.3 * e.positive_count + 0.3 * e.book_count >= 1.05 * w200:
            assert name in got
