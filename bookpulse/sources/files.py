"""Review files and word lists on storage: read, conform and profile them.

Raw CSV files are read with the ``binaryFile`` source (one row per file, bytes
and modification time), then parsed by the same per-file parser the landing
stream uses, so encoding detection (UTF-8, else GB18030), quoted line breaks and
header-name mapping behave identically in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.sources.landing import parse_landing_files
from bookpulse.sources.tables import REQUIRED_REVIEW_COLUMNS, REVIEW_COLUMNS


def file_id_for(path) -> F.Column:
    """A 24-hex-digit id derived from the file path, so reruns agree."""
    return F.substring(F.sha2(path, 256), 1, 24)


def read_landing_dir(spark: SparkSession, paths: str | list[str], pattern: str | None = None) -> DataFrame:
    """Files under ``paths`` as landing rows (file_id, filename, upload_time, content)."""
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.load(paths)
    return raw.select(
        file_id_for(F.col("path")).alias("file_id"),
        F.element_at(F.split("path", "/"), -1).alias("filename"),
        F.col("modificationTime").alias("upload_time"),
        "content",
    )


def stream_landing_dir(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """New files under ``folder`` as a stream of landing rows, one file per batch, oldest first."""
    reader = spark.readStream.format("binaryFile").option("maxFilesPerTrigger", 1)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.load(folder)
    return raw.select(
        file_id_for(F.col("path")).alias("file_id"),
        F.element_at(F.split("path", "/"), -1).alias("filename"),
        F.col("modificationTime").alias("upload_time"),
        "content",
    )


def read_reviews_csv(spark: SparkSession, paths: str | list[str], pattern: str | None = "*.csv") -> DataFrame:
    """Review records of the CSV files under ``paths``: 11 string columns, file_id, seq.

    Columns map by header name, so files with different column orders or extra
    columns union correctly; files lacking a required column give no rows.
    """
    return parse_landing_files(read_landing_dir(spark, paths, pattern))


def conform_schema(df: DataFrame) -> DataFrame:
    """Fix a review DataFrame to the 11 string columns, in order.

    Raises naming the missing required columns (exact case); pads absent
    optional columns with NULL; drops extra columns; keeps file_id and seq if present.
    """
    missing = [c for c in REQUIRED_REVIEW_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    cols = [
        (F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c)
        for c in REVIEW_COLUMNS
    ]
    extra = [c for c in ("file_id", "seq") if c in df.columns]
    return df.select(*cols, *extra)


def load_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """A word list, one word or symbol per line, as a ``word`` column."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def profile_files(spark: SparkSession, paths: str | list[str], pattern: str | None = None) -> DataFrame:
    """Profile review files on storage: bytes, lines, encoding, missing headers, admission."""
    from bookpulse.sources.landing import profile_landing_files

    return profile_landing_files(read_landing_dir(spark, paths, pattern))
