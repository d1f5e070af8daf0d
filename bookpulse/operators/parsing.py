"""Labels that include the phrases a parser finds in a review's summary."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.operators.text import annotate_reviews, merge_labels
from bookpulse.sources.tables import materialize

#: Token, part of speech, and arcs to heads (1-based, 0 is the root) with their relations.
Token = tuple[str, str, list[tuple[int, str]]]
Parser = Callable[[str], list[Token]]

PARSE_SCHEMA = "id long, tokens array<struct<token: string, pos_tag: string, arcs: array<struct<head: int, rel: string>>>>, error string"


def pair_parser() -> Parser:
    """A stand-in where no trained parser is at hand: letters in pairs as nouns, each describing the token before it."""

    def parse(text: str) -> list[Token]:
        found = []
        for letters, run in groupby(text, str.isalpha):
            run = "".join(run)
            if letters:
                found += [(run[i : i + 2], "NN") for i in range(0, len(run), 2)]
            else:
                found += [(sign, "PU") for sign in run if not sign.isspace()]
        return [(token, tag, [(i, "Desc" if i else "Root")]) for i, (token, tag) in enumerate(found)]

    return parse


def parse_texts(texts: DataFrame, load_parser: Callable[[], Parser], text_col: str = "text") -> DataFrame:
    """One row for each ``id`` and text: its tokens, or the parser's error.

    ``load_parser`` is called once in each task, so a model is loaded once. A text that the parser fails on gets an
    error and no tokens; the others are parsed as usual. Null texts have neither.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parse = load_parser()

        def outcome(text: str | None) -> tuple[list[dict] | None, str | None]:
            if text is None:
                return None, None
            try:
                return [{"token": token, "pos_tag": tag, "arcs": [{"head": int(head), "rel": rel} for head, rel in arcs or []]}
                        for token, tag, arcs in parse(text)], None
            except Exception as error:  # whatever a caller's parser raises concerns this text alone
                return None, f"{type(error).__name__}: {error}"

        for batch in batches:
            found = [outcome(t) for t in batch[text_col]]
            yield pd.DataFrame({"id": batch["id"], "tokens": [f[0] for f in found], "error": [f[1] for f in found]})

    return texts.select("id", text_col).mapInPandas(run, PARSE_SCHEMA)


def annotate_with_parser(reviews: DataFrame, stopwords: DataFrame, load_parser: Callable[[], Parser] = pair_parser,
                         idf: DataFrame | None = None, model: DataFrame | None = None) -> DataFrame:
    """``annotate_reviews`` with labels from keywords, dependency phrases and noun phrases of the summary.

    Every non-empty summary is parsed once. Where the parser fails or finds nothing, labels come from the keywords alone.
    """
    annotated = materialize(annotate_reviews(reviews, stopwords, idf, model), "annotated")
    summaries = annotated.where("summary <> ''").select(F.col("seq").alias("id"), F.col("summary").alias("text"))
    parsed = materialize(parse_texts(summaries, load_parser), "parsed_summaries")
    tokens = parsed.select("id", F.posexplode("tokens").alias("at", "t")).select("id", (F.col("at") + 1).alias("pos"), "t.*")
    labels = merge_labels(tokens, annotated).select(F.col("id").alias("seq"), F.col("labels").alias("merged"))
    return annotated.join(labels, "seq", "left").withColumn("labels", F.coalesce("merged", "labels")).select(*annotated.columns)
