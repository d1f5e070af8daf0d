"""Streams of tables that are stored as folders of several files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from bookpulse.plans import jobs
from tests.conftest import rows_of

STREAMS = [
    jobs.annotate_reviews_stream_job,
    jobs.stream_book_tag_cloud_job,
    jobs.ingest_landing_stream_job,
    jobs.stream_generate_requests_job,
    jobs.stream_global_tag_cloud_job,
    jobs.stream_sentiment_stats_job,
    jobs.stream_keyword_cloud_job,
    jobs.stream_upload_manifest_job,
    jobs.stream_tag_baskets_job,
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    """The stored tables, each cut into two files in a folder of the table's name."""
    root = tmp_path_factory.mktemp("folders")
    for name in jobs.SCHEMAS:
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        half = table.num_rows // 2
        os.makedirs(root / f"{name}.parquet")
        for i, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, root / f"{name}.parquet" / f"part-{i}.parquet")
    return str(root)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_read_tables_stored_as_folders(spark, data_root, folders, job):
    # A result's ``updated_at`` is the time of the run.
    found, want = (rows_of(job(spark, folder).drop("updated_at").collect()) for folder in (folders, f"{data_root}/sf0.001"))
    assert found and found == want
