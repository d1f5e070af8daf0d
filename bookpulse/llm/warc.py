"""WARC archives: writing, reading, and storing each payload once.

Archives are written by Spark's text writer: a record's value is its headers and block, and the line separator is the
blank lines that end a WARC record. They are read file by file with the lengths that the headers state, so payloads may
hold anything.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.sources.tables import materialize, new_location

HEADER_COLUMNS = ["record_id", "record_type", "target_uri", "date", "payload_digest", "payload_bytes", "refers_to"]
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
                 "payload_bytes long, refers_to string, payload binary")
END = "\r\n\r\n"


def captures(pages: DataFrame, *, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Response records for ``page_id, url, html`` rows, with the html in UTF-8 as payload; null html is empty.

    Every row gets a record id of its own, which ends in the page id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    return pages.select(
        F.concat(F.lit("urn:record:"), F.monotonically_increasing_id(), F.lit(":page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), F.lit("response").alias("record_type"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("target_uri"), F.lit(date).alias("date"),
        F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.lit(None).cast("string").alias("refers_to"), payload.alias("payload"))


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")


def write_archives(records: DataFrame, location: str, *, records_per_file: int = 2000) -> None:
    """Write records as gzip-compressed WARC files with fresh headers; the payload of a revisit is left out.

    A file holds at most ``records_per_file`` records, which bounds what a reader holds at once.
    """
    revisit = F.col("record_type") == "revisit"
    http = F.when(revisit, F.lit("")).otherwise(F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(END)))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    value = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.col("target_uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _header("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("Content-Type", F.when(~revisit, F.lit("application/http; msgtype=response"))),
        _header("Content-Length", F.octet_length(http) + F.octet_length(body)), F.lit("\r\n"), http, body)
    (records.select(value.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(location))


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one WARC file, whose blocks are cut by their stated lengths."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        head = {k.lower(): v for k, _, v in (x.partition(": ") for x in data[start:end].decode("utf-8", "replace").split("\r\n")[1:])}
        at = end + 4 + int(head["content-length"])
        _, _, payload = data[end + 4 : at].partition(b"\r\n\r\n")
        yield {"record_id": head["warc-record-id"].strip("<>"), "record_type": head.get("warc-type"), "target_uri": head.get("warc-target-uri"),
               "date": head.get("warc-date"), "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha256:") or None,
               "payload_bytes": len(payload), "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None, "payload": payload}


def unzipped(data: memoryview) -> Iterator[bytes]:
    """The gzip members of a file one by one; archives commonly have one for each record."""
    while len(data):
        member = zlib.decompressobj(wbits=31)
        yield member.decompress(data)
        data = memoryview(member.unused_data)


def read_archives(spark: SparkSession, location: str, *, payloads: bool = True) -> DataFrame:
    """All records of the gzip-compressed WARC files in a folder; without ``payloads`` only their headers leave the reader.

    A revisit has 0 ``payload_bytes``, as its payload lies in another record.
    """
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.removesuffix(", payload binary")
    fields = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in HEADER_COLUMNS] + [("payload", pa.binary())] * payloads)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in (row for member in unzipped(memoryview(content.as_buffer())) for row in parse_archive(member)):
                    rows.append(row if payloads else {k: row[k] for k in HEADER_COLUMNS})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, fields)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(location)
    return files.select("content").mapInArrow(parse, schema)


def resolve_revisits(headers: DataFrame, *, min_bytes: int = 100) -> DataFrame:
    """Which record keeps each payload: ``record_id, record_type, refers_to`` for every response header.

    Only headers are shuffled, by payload digest. Of equal payloads of at least ``min_bytes`` the record with the
    smallest id (by the number it ends in, then as text) stays a response and the others revisit it.
    """
    number = F.regexp_extract("record_id", r"-?\d{1,18}$", 0)
    rank = F.struct(F.when(number != "", number.cast("long")).alias("n"), F.col("record_id").alias("id"))
    originals = (headers.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= min_bytes))
                 .groupBy("payload_digest").agg(F.min(rank)["id"].alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    again = F.col("original").isNotNull() & (F.col("original") != F.col("record_id")) & (F.col("payload_bytes") >= min_bytes)
    return headers.join(originals, "payload_digest", "left").select(
        "record_id", F.when(again, "revisit").otherwise(F.col("record_type")).alias("record_type"),
        F.when(again, F.col("original")).otherwise(F.col("refers_to")).alias("refers_to"))


def deduplicate_archives(spark: SparkSession, source: str, target: str, *, min_bytes: int = 100) -> None:
    """Rewrite the archives in ``source`` to ``target`` with each payload stored once.

    Revisits that the source already has stay, and now refer to the record that keeps the payload they share.
    """
    headers = materialize(read_archives(spark, source, payloads=False), "warc_headers")
    moved = resolve_revisits(headers.where("record_type = 'response'"), min_bytes=min_bytes).where("record_type = 'revisit'").select(
        F.col("record_id").alias("kept_by"), F.col("refers_to").alias("original"))
    changed = (headers.select("record_id", F.coalesce("refers_to", "record_id").alias("kept_by"))
               .join(moved, "kept_by").select("record_id", "original"))
    records = read_archives(spark, source).join(changed, "record_id", "left")
    write_archives(records.select(
        "record_id", F.when(F.col("original").isNotNull(), "revisit").otherwise(F.col("record_type")).alias("record_type"), "target_uri",
        "date", "payload_digest", "payload_bytes", F.coalesce("original", "refers_to").alias("refers_to"), "payload"), target)


def resolved_records(spark: SparkSession, location: str) -> DataFrame:
    """The headers of deduplicated archives, with each revisit given the payload size of the response it refers to."""
    headers = materialize(read_archives(spark, location, payloads=False), "warc_headers")
    originals = headers.where("record_type = 'response'").select(
        F.col("record_id").alias("kept_by"), F.col("payload_bytes").alias("original_bytes"))
    return headers.withColumn("kept_by", F.coalesce("refers_to", "record_id")).join(originals, "kept_by", "left").select(
        *[c for c in HEADER_COLUMNS if c != "payload_bytes"], F.coalesce("original_bytes", "payload_bytes").alias("payload_bytes"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages, store equal payloads once, and read the deduplicated archives back.

    Both sets of archives go to new folders under the shared work folder. Null html is an empty payload; repeated page
    ids are archived as separate records; other columns are ignored.
    """
    spark = pages.sparkSession
    captured, stored = new_location(spark, "captured-warc"), new_location(spark, "stored-warc")
    write_archives(captures(pages), captured)
    deduplicate_archives(spark, captured, stored)
    return resolved_records(spark, stored)
