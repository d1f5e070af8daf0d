"""Periodic runs of words in texts: where a phrase repeats back to back, and the text with the repeats left out.

A run is a longest stretch of words that are the same ``q`` places apart, with ``q`` its smallest period, at least
``repeats`` periods and ``least`` words long. So every word of a run occurs ``repeats`` times in it. A word that occurs less
often in a stretch of text lies in no run inside the stretch and splits it. The parts are counted and split again until
they are stable, which leaves next to nothing of ordinary prose. What is left is compared with itself at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from bookpulse.llm.words import joined, ranges, split_words

RUN = "start long, length long, period long"
SHORT_LAG = 16
BASE = np.uint64(0x9E3779B97F4A7C15)


def frequent_stretches(codes: np.ndarray, starts: np.ndarray, repeats: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches begin and end in which every word occurs at least ``repeats`` times.

    ``codes`` are the words of many texts and ``starts`` where each text begins, with the end of the last. Only stretches
    that a rare word has split are counted again.
    """
    done: list[tuple[np.ndarray, np.ndarray]] = []
    begin, end = starts[:-1].astype(np.int64), starts[1:].astype(np.int64)
    while True:
        long = end - begin >= least
        begin, end = begin[long], end[long]
        if not len(begin):
            break
        size = end - begin
        at, owner = ranges(begin, size), np.repeat(np.arange(len(size)), size)
        _, kind, count = np.unique(owner * (int(codes.max()) + 1) + codes[at], return_inverse=True, return_counts=True)
        rare = count[kind] < repeats
        split = np.zeros(len(size), bool)
        split[owner[rare]] = True
        done.append((begin[~split], end[~split]))
        mine = split[owner]
        at, owner, rare = at[mine], owner[mine], rare[mine]
        kept, owner = at[~rare], owner[~rare]
        if not len(kept):
            break
        new = np.flatnonzero((np.diff(kept) != 1) | (np.diff(owner) != 0)) + 1
        begin, end = kept[np.append(0, new)], kept[np.append(new, len(kept)) - 1] + 1
    return (np.concatenate([b for b, _ in done]), np.concatenate([e for _, e in done])) if done else (np.zeros(0, np.int64),) * 2


def _true_stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def lag_scan(words: np.ndarray, repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """All runs of one stretch as ``(start, length, period)``, by start and then period.

    Short lags compare all words with those one lag on. A run of a longer lag holds whole blocks of that length that equal
    the next block, so only block sums are compared, and words only around blocks that agree. All lags together take
    time in proportion to ``n log n``. A stretch found at a multiple of its period is known by then, as lags grow.
    """
    n, found = len(words), {}
    newest = np.full(n, -1, np.int64)  # the run found last at each place
    runs: list[tuple[int, int, int]] = []

    def keep(start: int, end: int, lag: int) -> None:
        if end - start >= max(least, repeats * lag) and (start, end) not in found:
            found[start, end] = lag
            newest[start:end] = len(runs)
            runs.append((start, end - start, lag))

    for lag in range(1, min(SHORT_LAG, n // repeats) + 1):
        first, last = _true_stretches(words[:-lag] == words[lag:])
        long = last - first + lag >= max(least, repeats * lag)
        for a, b in zip(first[long].tolist(), last[long].tolist(), strict=True):
            keep(a, b + lag, lag)
    if n // repeats > SHORT_LAG:
        power = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, BASE))])
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed * power[:-1])])
        for lag in range(SHORT_LAG + 1, n // repeats + 1):
            block = np.diff(sums[::lag])
            alike = np.flatnonzero(block[1:] == block[:-1] * power[lag])
            if not len(alike):
                continue
            for group in np.split(alike, np.flatnonzero(np.diff(alike) > 1) + 1):
                # A stretch of `repeats` lags covers at least `repeats - 2` whole blocks that equal the next one.
                if len(group) < repeats - 2:
                    continue
                a, b = int(group[0]) * lag, (int(group[-1]) + 1) * lag
                known = newest[a]
                if known >= 0:
                    start, length, period = runs[known]
                    if lag % period == 0 and start + length >= b + lag:
                        continue
                if not np.array_equal(words[a:b], words[a + lag : b + lag]):
                    # Different blocks had equal sums: compare this part word by word.
                    low, high = max(0, a - lag), min(n, b + 2 * lag)
                    first, last = _true_stretches(words[low : high - lag] == words[low + lag : high])
                else:
                    low = max(0, a - lag)
                    before = words[low:a] != words[low + lag : a + lag]
                    after = words[b : min(b + lag, n - lag)] != words[b + lag : min(b + 2 * lag, n)]
                    first = np.array([a - (int(before[::-1].argmax()) if before.any() else len(before))]) - low
                    last = np.array([b + (int(after.argmax()) if after.any() else len(after))]) - low
                for x, y in zip(first.tolist(), last.tolist(), strict=True):
                    keep(low + x, low + y + lag, lag)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame, *, text_col: str = "text", repeats: int = 4, least: int = 6) -> DataFrame:
    """Add ``runs``, the periodic runs of each text, and ``collapsed``, the text with each run cut to its first period.

    Words are split at ASCII white space and numbered from 0; ``collapsed`` has single spaces between them. A word goes if
    any run holds it beyond that run's first period. Null and empty texts have no runs and an empty ``collapsed``. Every row
    is looked at by itself, so repeated rows and ids come back as given. Other columns pass through; ones named ``runs`` and
    ``collapsed`` are replaced. ``repeats`` must be at least 3.
    """
    if repeats < 3:
        raise ValueError("repeats must be at least 3")
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    others = [c for c in docs.columns if c not in ("runs", "collapsed")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, codes, starts = split_words(batch.column(others.index(text_col)))
            codes = codes.astype(np.int64)
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            begin, end = frequent_stretches(codes, starts, repeats, least)
            order = np.argsort(begin)
            owner = np.searchsorted(starts, begin[order], side="right") - 1
            for text, a, b in zip(owner.tolist(), begin[order].tolist(), end[order].tolist(), strict=True):
                found[text] += [(a + start, length, period) for start, length, period in lag_scan(codes[a:b], repeats, least)]
            table = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
            edge = np.zeros(len(codes) + 1, np.int64)
            np.add.at(edge, table[:, 0] + table[:, 2], 1)
            np.add.at(edge, table[:, 0] + table[:, 1], -1)
            kept = np.cumsum(edge)[:-1] == 0
            bounds = np.concatenate([[0], np.cumsum(kept)])[starts]
            left = codes[kept]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            table[:, 0] -= np.repeat(starts[:-1], counts)
            runs = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], fields=list(kind)))
            collapsed = pa.array([joined(words.take(pa.array(left[a:b]))) for a, b in zip(bounds, bounds[1:], strict=False)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, collapsed], [*others, "runs", "collapsed"])

    schema = StructType([*docs.select(*others).schema, StructField("runs", ArrayType(StructType.fromDDL(RUN))), StructField("collapsed", StringType())])
    return docs.select(*others).mapInArrow(find, schema)


def longest_run(runs: Column) -> Column:
    """The run with the greatest length; of equal ones that with the smallest start, then period."""
    return F.array_max(F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
