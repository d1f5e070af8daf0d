"""String expressions for review text, kept JVM-side (no Python UDFs)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace sees it: Java's Unicode \s plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)\A{_WS}+|{_WS}+\z"

# A run of Han letters, or a run of other letters; digits, punctuation, symbols,
# emoji and white space separate runs and are dropped.
_SEGMENTS = r"[\p{L}&&\p{IsHan}]+|[\p{L}&&[^\p{IsHan}]]+"


def ustrip(c: Column) -> Column:
    """Strip Unicode white space (including U+3000 and tabs) from both ends."""
    return F.regexp_replace(c, F.lit(_STRIP), F.lit(""))


def is_blank(c: Column) -> Column:
    """True when the text is empty after stripping Unicode white space."""
    return F.length(ustrip(c)) == 0


def token_array(text: Column, lowercase: bool = True) -> Column:
    """Tokens of ``text`` in order: letter runs, Han runs cut into overlapping pairs.

    A Han segment of one character gives that character; every other letter
    segment is one token.
    """
    t = F.lower(text) if lowercase else text
    segs = F.regexp_extract_all(t, F.lit(_SEGMENTS), 0)

    def expand(s: Column) -> Column:
        pairs = F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s) - 1, F.lit(1))),
            lambda i: F.substring(s, i, F.lit(2)),
        )
        return F.when(s.rlike(r"^\p{IsHan}"), pairs).otherwise(F.array(s))

    return F.flatten(F.transform(segs, expand))


def count_occurrences(text: Column, needle: str) -> Column:
    """Number of non-overlapping occurrences of a literal ``needle``."""
    return F.size(F.split(text, F.lit(re.escape(needle)), -1)) - 1


def java_literal_pattern(text: str) -> str:
    """Escape ``text`` so a Java regex matches it literally."""
    return "".join(c if c.isalnum() else "\\" + c for c in text)


def contains_any_char(c: Column, chars: str) -> Column:
    """True when the text holds any of the given characters."""
    return c.rlike("[" + "".join("\\" + ch for ch in chars) + "]")
