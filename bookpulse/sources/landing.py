"""Raw review files that have just arrived: profile and parse them.

A landing file is one row ``(file_id, filename, upload_time, content BINARY)``.
Profiling stays in Spark expressions. Parsing needs a real CSV reader (quoted
line breaks, doubled quotes, UTF-8 or GB18030), so it is a Python UDTF that
takes one file and emits its records; Spark spreads files over tasks, and a file
is bounded by the upload size limit.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from bookpulse.functions.order import numbered
from bookpulse.functions.text import ustrip
from bookpulse.sources.tables import REQUIRED_REVIEW_COLUMNS, REVIEW_COLUMNS

MAX_UPLOAD_BYTES = 16 * 1024 * 1024
SEQ_FILE_SHIFT = 2 ** 32  # seq = file ordinal * 2^32 + record number


def _latin1(content: Column) -> Column:
    """Bytes as a string of the same length, one character per byte."""
    return F.decode(content, "ISO-8859-1")


def is_utf8(content: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def header_names(content: Column) -> Column:
    """The first line's comma-separated names, byte-order mark dropped, each trimmed.

    Required names are ASCII, and GB18030 keeps ASCII bytes as they are, so the
    first line is read as UTF-8 when valid and byte-for-byte otherwise.
    """
    first = F.substring_index(_latin1(content), "\n", 1)
    first_bytes = F.encode(first, "ISO-8859-1")
    text = F.when(is_utf8(first_bytes), F.decode(first_bytes, "UTF-8")).otherwise(first)
    text = F.regexp_replace(text, "^﻿", "")
    text = F.regexp_replace(text, "\r$", "")
    return F.transform(F.split(text, ",", -1), ustrip)


def missing_required(names: Column) -> Column:
    """The required column names absent from a header, in schema order."""
    return F.filter(
        F.array(*[F.lit(c) for c in REQUIRED_REVIEW_COLUMNS]), lambda c: ~F.array_contains(names, c))


def admitted(filename: Column, size: Column, missing: Column) -> Column:
    """Whether a file may be ingested: .csv name without Chinese, size limit, full header."""
    return (
        filename.endswith(".csv")
        & ~filename.rlike("[一-龥]")
        & (size <= MAX_UPLOAD_BYTES)
        & (F.size(missing) == 0)
    )


def profile_landing_files(files: DataFrame) -> DataFrame:
    """Per file: bytes, physical lines minus the header, encoding, missing headers, admission."""
    raw = _latin1(F.col("content"))
    lf = F.size(F.split(raw, "\n", -1)) - 1
    lines = lf + F.when((F.length(raw) > 0) & ~raw.endswith("\n"), 1).otherwise(0)
    out = files.select(
        "file_id", "filename",
        F.length("content").cast("bigint").alias("bytes"),
        F.greatest(lines - 1, F.lit(0)).cast("bigint").alias("lines"),
        F.when(is_utf8(F.col("content")), "UTF-8").otherwise("GB18030").alias("encoding"),
        missing_required(header_names(F.col("content"))).alias("missing_columns"),
    )
    return out.withColumn("admitted", admitted(F.col("filename"), F.col("bytes"), F.col("missing_columns")))


def decode_file(data: bytes) -> str:
    """UTF-8 (a byte-order mark dropped) when valid, else GB18030."""
    try:
        return data.decode("utf-8-sig")
    except UnicodeDecodeError:
        return data.decode("gb18030", errors="replace")


def csv_records(text: str):
    """(header names, records) of a CSV text; blank lines are not records."""
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))  # a review may fill its whole file
    reader = csv.reader(io.StringIO(text, newline=""))
    header = next(reader, None)
    if header is None:
        return [], []
    names = [h.strip() for h in header]
    if names and names[0].startswith("﻿"):
        names[0] = names[0][1:].strip()
    return names, [r for r in reader if r]


RECORD_SCHEMA = ", ".join(f"{c} string" for c in REVIEW_COLUMNS) + ", file_id string, record_no long"


@udtf(returnType=RECORD_SCHEMA)
class ReviewFileRecords:
    """One row per CSV record of a file whose header holds the four required names."""

    def eval(self, row):
        data = bytes(row["content"]) if row["content"] is not None else b""
        names, records = csv_records(decode_file(data))
        if not all(c in names for c in REQUIRED_REVIEW_COLUMNS):
            return
        where = {}
        for i, n in enumerate(names):
            where.setdefault(n, i)
        for number, rec in enumerate(records, start=1):
            values = []
            for c in REVIEW_COLUMNS:
                i = where.get(c)
                v = rec[i] if i is not None and i < len(rec) else None
                values.append(v if v != "" else None)
            yield (*values, row["file_id"], number)


def file_ordinals(files: DataFrame) -> DataFrame:
    """(file_id, ordinal): 0-based position in (upload_time, file_id) order.

    Only file metadata is sorted, never the file bytes.
    """
    placed = numbered(files.select("file_id", "upload_time"), "place", F.col("upload_time"), F.col("file_id"))
    return placed.select("file_id", (F.col("place") - 1).alias("ordinal"))


def parse_landing_files(files: DataFrame, ordinals: DataFrame | None = None) -> DataFrame:
    """Every record of every parsable landing file, 11 string columns, file_id and seq."""
    ordinals = ordinals if ordinals is not None else file_ordinals(files)
    records = ReviewFileRecords(files.select("file_id", "content").asTable())
    return records.join(ordinals, "file_id").select(
        *REVIEW_COLUMNS, "file_id",
        (F.col("ordinal") * F.lit(SEQ_FILE_SHIFT) + F.col("record_no")).cast("bigint").alias("seq"),
    )
