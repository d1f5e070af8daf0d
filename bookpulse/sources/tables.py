"""Declared schemas of the stored tables, and the readers and sinks for them.

Every table is read with its declared schema, so ids such as ``007`` stay strings
and a missing optional column reads as NULL instead of changing the schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEW_COLUMNS = [
    "book_id", "book_title", "author", "cover_url", "publisher", "pub_year",
    "book_url", "comment_id", "user", "content", "rating",
]
REQUIRED_REVIEW_COLUMNS = ["book_id", "book_title", "comment_id", "content"]
BOOK_COLUMNS = ["book_id", "book_title", "author", "cover_url", "publisher", "pub_year", "book_url"]
COMMENT_COLUMNS = [
    "book_id", "comment_id", "content", "summary", "keywords", "labels",
    "sentiment", "file_id", "seq",
]

SCHEMAS = {
    "reviews": ", ".join(f"{c} STRING" for c in REVIEW_COLUMNS) + ", file_id STRING, seq BIGINT",
    "books_info": ", ".join(f"{c} STRING" for c in BOOK_COLUMNS) + ", file_id STRING, seq BIGINT",
    "comments_tags": (
        "book_id STRING, comment_id STRING, content STRING, summary STRING, "
        "keywords ARRAY<STRING>, labels ARRAY<STRING>, sentiment STRING, file_id STRING, seq BIGINT"
    ),
    "uploads": (
        "file_id STRING, filename STRING, size BIGINT, upload_time TIMESTAMP, status STRING, "
        "processed_records BIGINT, total_records BIGINT, book_ids ARRAY<STRING>, "
        "last_updated TIMESTAMP, queue_position INT, error_message STRING"
    ),
    "landing_files": "file_id STRING, filename STRING, upload_time TIMESTAMP, content BINARY",
    "parsed_tokens": (
        "id BIGINT, pos INT, token STRING, pos_tag STRING, "
        "arcs ARRAY<STRUCT<head: INT, rel: STRING>>"
    ),
    "generation_results": (
        "task_id STRING, tags ARRAY<STRING>, tag_infos ARRAY<STRUCT<tag: STRING, info: STRING>>, "
        "writing_type STRING, status STRING, created_at TIMESTAMP, updated_at TIMESTAMP, "
        "content STRING, user_id STRING, error STRING"
    ),
    "prompt_requests": (
        "request_id STRING, user_id STRING, requested_at TIMESTAMP, writing_type STRING, "
        "tags ARRAY<STRING>, tag_infos ARRAY<STRUCT<tag: STRING, info: STRING>>"
    ),
    "tag_picks": "user_id STRING, ts TIMESTAMP, seq BIGINT, raw_tag STRING",
    "cloud_snapshots": (
        "type STRING, scope_key STRING, tags ARRAY<STRUCT<name: STRING, value: DOUBLE>>, "
        "total_count BIGINT, created_at TIMESTAMP, expired_at TIMESTAMP"
    ),
    "stopwords": "word STRING",
    "prompt_templates": "template_id STRING, writing_type STRING, variant STRING, template STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of a stored table under a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Full scan of one stored table with its declared schema (Parquet)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever storage it lies."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.exists(location) and storage.getFileStatus(location).isDirectory()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``; jobs that write never fall back to
    a machine-local folder, because executors on other hosts could not see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root, so a job never writes over what it reads."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` with the rows of one table partition together, so that it gets few files.

    Adaptive execution splits a partition that is too large for one task.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside the block, the shuffle files of a query are deleted as soon as it ends, not when its plan is collected.

    For queries that run once, like a write: a chain of them then needs disk for its largest step, not for all of them.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_new(df: DataFrame, location: str, partition_by: list[str] | None = None, **options: str) -> DataFrame:
    """Write ``df`` as Parquet with the writer's ``options`` to a new location and return the table read back.

    Reading back cuts the lineage: later steps scan the written files instead of
    recomputing the plan.
    """
    with short_lived_shuffles(df.sparkSession):
        if partition_by:
            gathered(df, partition_by).write.mode("errorifexists").options(**options).partitionBy(*partition_by).parquet(location)
        else:
            df.write.mode("errorifexists").options(**options).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def append_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Append rows, replacing only the partitions present in ``df``.

    With dynamic partition overwrite a retried write of the same ``file_id``
    replaces its earlier rows instead of duplicating them.
    """
    if partition_by:
        (gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(location))
    else:
        df.write.mode("append").parquet(location)


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    For an intermediate that several branches reuse (a token table, a model):
    without it each branch and scalar subquery would recompute the whole plan.
    The written table survives executor loss and cuts the lineage.
    """
    return write_new(df, new_location(df.sparkSession, name))


class Scratch:
    """Intermediate tables that are deleted when the block ends.

    ``with Scratch(spark) as scratch`` gives ``scratch.write(df, name)``, which works like ``materialize``. Whatever is
    read from such a table must be written elsewhere inside the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.locations: list[str] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.locations.append(new_location(self.spark, name))
        return write_new(df, self.locations[-1], compression="zstd")

    def clear(self) -> None:
        """Delete the tables written so far."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for location in self.locations:
            path = hadoop.Path(location)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.locations = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()
