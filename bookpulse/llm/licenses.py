"""Licence scan by digests of canonical texts.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and a few spellings. With those made
alike, equal licences have equal digests, and a join with the digests of known texts finds them. Entire texts are
compared: a whole document, and every line of it as a notice.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same; a word that starts with the first is read as starting with the second.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "non infringement": "noninfringement",
             "organisation": "organization", "merchantibility": "merchantability", "copyright owner": "copyright holder", "favour": "favor"}

#: Short notices of common licences.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "all-rights-reserved": ["All rights reserved."],
}

#: Titles that files of the short licences carry above the copyright line; their stored texts have none.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "BSD License"],
}


def published_forms(name: str, text: str) -> set[str]:
    """The forms in which files carry a licence text.

    Files leave out the title or the advice after the terms, fill in the copyright line (which is no part of the canonical
    text), number lists or not, and write web addresses with ``http`` or ``https``.
    """
    if name in TITLES:
        bodies = {text, re.sub(r"(?m)^\s*\d\.\s", "", text)}
        return {f"{title}\n{rights}\n{body}" for title in ["", *TITLES[name]] for rights in ("", "All rights reserved.") for body in bodies}
    forms = {text, re.sub(r"(?m)^\s*Copyright \[yyyy\].*$", "", text)}
    end = re.search(r"(?m)^\s*END OF TERMS AND CONDITIONS\s*$", text)
    if end:
        forms |= {text[: end.start()], text[: end.end()]}
    forms |= {form.lstrip().partition("\n\n")[2] for form in forms}
    return {re.sub("https?://", scheme, form) for form in forms for scheme in ("http://", "https://")}


def known_texts() -> dict[str, list[str]]:
    """The notices of each licence and the published forms of its whole text."""
    known = {name: list(texts) for name, texts in NOTICES.items()}
    for file in files("bookpulse.llm").joinpath("license_texts").iterdir():
        name = file.name.removesuffix(".txt").removesuffix("-University")
        known.setdefault(name, []).extend(published_forms(name, file.read_text(encoding="utf-8")))
    return known


def canonical(text: Column) -> Column:
    """Lower-case words without punctuation, copyright lines, and variant spellings, single-spaced.

    A copyright line starts with a copyright sign or word and names a year; any text after it on the line goes too.
    """
    lower = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n©]*(?:copyright|©|\(c\))[^\n]*\d{4}[^\n]*$", "")
    words = F.concat(F.lit(" "), F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "))
    for variant, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {variant}"), F.lit(f" {usual}"))
    return F.trim(words)


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text; null for texts without words."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def known_digests(spark: SparkSession, known: dict[str, list[str]] | None = None) -> DataFrame:
    """``text_digest, license_id`` of known licence texts, by default all of ``known_texts``."""
    pairs = [(name, text) for name, texts in (known_texts() if known is None else known).items() for text in texts]
    texts = spark.createDataFrame(pairs, "license_id string, text string")
    rows = texts.groupBy(digest(F.col("text")).alias("text_digest")).agg(F.min("license_id").alias("license_id")).collect()
    return spark.createDataFrame(rows, "text_digest string, license_id string")


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, text_digest, license_id, notices`` for every row of ``docs`` (``doc_id``, ``text``).

    ``license_id`` is the licence that the whole text is, or null. ``notices`` lists the licences that entire lines of the
    text are, sorted and once each. ``known`` has one row per known text and is broadcast. Null and empty texts have no
    digest. Other columns are ignored.
    """
    known = F.broadcast(known)
    whole = docs.select("doc_id", digest(F.col("text")).alias("text_digest")).join(known, "text_digest", "left")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select("doc_id", digest(F.col("line")).alias("text_digest"))
    notices = lines.join(known, "text_digest").groupBy("doc_id").agg(F.sort_array(F.collect_set("license_id")).alias("notices"))
    return whole.join(notices, "doc_id", "left").select(
        "doc_id", "text_digest", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
