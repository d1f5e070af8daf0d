"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before kept, and what it returns is written as a table before the next one
starts, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookpulse.llm import lines, packing, pii, simhash, toxicity
from bookpulse.llm.jobs import tokenizer_definition
from bookpulse.session import ensure_shipped
from bookpulse.sources.tables import materialize, table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a model trained on the labelled ones scores as toxic."""
    ensure_shipped(spark)
    model = toxicity.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones; every document stays, if only with an empty text."""
    ensure_shipped(spark)
    return _with_length(lines.remove_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    ensure_shipped(spark)
    groups = simhash.near_duplicates(docs, shingle=4, radius=4).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    ensure_shipped(spark)
    return _with_length(pii.mask_texts(docs, pii.train_field()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 4096 tokens."""
    ensure_shipped(spark)
    return packing.pack_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-" + name.lower().replace(" ", "-"))
    return docs
