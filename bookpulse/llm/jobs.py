"""One job per operator: ``job(spark, tables_dir) -> DataFrame`` over the whole of its table.

``tables_dir`` holds the tables ``documents``, ``pages``, ``embeddings`` and ``labels`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm import alignment, bpe, licenses, lines, minhash, packing, pii, quality, simhash, topk, toxicity, warc
from bookpulse.session import ensure_shipped
from bookpulse.sources.tables import materialize, table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_shipped(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out of training and marked as such."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, _read(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, model, out_col="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    return pii.personal_data(_read(spark, tables_dir, "documents"), pii.train_field())


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(_read(spark, tables_dir, "documents"), tokenizer_definition())


def archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as a record of deduplicated WARC archives."""
    number = lambda c: F.regexp_extract(c, r"-?\d+$", 0).try_cast("long")
    return warc.archive_pages(_read(spark, tables_dir, "pages")).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, and whether fixed limits and learned rules keep it."""
    stats = materialize(quality.text_statistics(_read(spark, tables_dir, "documents")), "text_statistics")
    rules = quality.learn_rules(stats.join(_read(spark, tables_dir, "labels").select("doc_id", "quality"), "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select("doc_id", *quality.BASE_STATISTICS, failed.alias("base_failed"),
                        (~failed & quality.rejects(rules).isNull()).alias("kept"))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return lines.remove_repeated_lines(_read(spark, tables_dir, "documents").select("doc_id", "text"))


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches by integer inner product for every vector whose id is divisible by 20."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(64) * x.cast("double")))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _read(spark, tables_dir, "embeddings").where(sound).select("vec_id", whole.alias("vector"))
    return topk.top_products(vectors, vectors.where("vec_id % 20 = 0"))


def license_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known licences among all documents and their lines."""
    return licenses.scan(_read(spark, tables_dir, "documents"), licenses.known_digests(spark))


def byte_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as counts and digests."""
    ranks = bpe.read_ranks(tokenizer_definition("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(_read(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def aligned_tokens_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How byte-level and sentence-piece tokens of every document line up, and how common the linked pairs of ids are."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = alignment.aligned_tokens(_read(spark, tables_dir, "documents"), tokenizer_definition("byte_bpe_50k.tiktoken", folder), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned_tokens"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of similar documents, of which the one with the smallest id is kept."""
    return minhash.near_duplicates(_read(spark, tables_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))
