"""Whole batches of texts as word codes, the form that the numpy stages share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space: distinct words, the word code at each place, and where each text starts.

    Text ``i`` is ``codes[starts[i]:starts[i + 1]]``. A null text has no words.
    """
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = np.where(
        pc.binary_length(trimmed).to_numpy(zero_copy_only=False) == 0, 0,
        pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    coded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), starts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + counts[i] - 1`` of every ``i``, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - counts), counts)


def joined(words: pa.Array) -> str:
    """All words in one string with single spaces between, without making a Python string of each."""
    if not len(words):
        return ""
    whole = pa.LargeListArray.from_arrays(pa.array([0, len(words)], type=pa.int64()), words)
    return pc.binary_join(whole, pa.scalar(" ", type=words.type))[0].as_py()
