"""Removal of lines that repeat across documents, exactly or nearly.

Lines are normalised to lower-case words without punctuation. Equal ones are grouped by digest. Of different ones, two
are near copies if few enough word edits turn one into the other. So few edits leave some runs of three words as they
are, and a line's rarest runs, one more than the edits can break, are sure to hold one that both lines have. Lines meet
where they share such a run, so no near copy is missed. They are then checked by their edit distance in words, and one
occurrence of each connected group is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.components import Groups, connected_components
from bookpulse.llm.words import joined, ranges, split_words
from bookpulse.sources.tables import Scratch, materialize

NODE = "struct<doc_id: long, line: int>"
PARITY = ["parity_0", "parity_1", "parity_2", "parity_3"]
TILE = 256
CELLS = 1 << 18
WORDS = 1 << 21
FAR = 1 << 29


def similar(flat: np.ndarray, size: np.ndarray, x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Whether the edit similarity of lines ``x[i]`` and ``y[i]``, 1 - distance / longer length, is at least ``least``.

    ``flat`` has the words of all lines, ``size`` their numbers. Many pairs are compared in one table of edit distances, of
    which only the cells near enough to the diagonal are filled; pairs too far apart leave it early. Near copies mostly differ
    in few words, so all pairs are first tried with few edits, and those that need more with four times as many each time.
    """
    first, result = np.cumsum(size) - size, np.zeros(len(x), bool)
    room = ((1 - least) * np.maximum(size[x], size[y]) + 1e-9).astype(np.int64)
    order = np.argsort(size[x] + size[y], kind="stable")
    order = order[np.abs(size[x] - size[y])[order] <= room[order]]
    reach = 4
    while len(order):
        edits = np.minimum(room, reach)
        tried = order[np.abs(size[x] - size[y])[order] <= edits[order]]
        at = 0
        while at < len(tried):
            mine = tried[at : at + max(1, CELLS // (2 * int(edits[tried[at]]) + 1))]
            # All lines compared at once take the room of the longest, which comes last.
            mine = mine[: max(1, WORDS // (1 + int(size[x[mine[-1]]] + size[y[mine[-1]]])))]
            at += len(mine)
            result[mine] = _within(flat, first, size, x[mine], y[mine], edits[mine])
        order = order[~result[order] & (room[order] > reach)]
        reach *= 4
    return result


def _within(flat: np.ndarray, first: np.ndarray, size: np.ndarray, x: np.ndarray, y: np.ndarray, room: np.ndarray) -> np.ndarray:
    band, rows, found = int(room.max()), int(size[x].max()), np.zeros(len(x), bool)
    def padded(line: np.ndarray, before: int, length: int, filler: int) -> np.ndarray:
        table = np.full((len(line), length), filler, np.int64)
        table[np.repeat(np.arange(len(line)), size[line]), ranges(np.full(len(line), before), size[line])] = flat[ranges(first[line], size[line])]
        return table

    one, two = padded(x, 0, rows, -1), padded(y, band, max(rows, int(size[y].max())) + 2 * band + 1, -2)
    steps = np.arange(2 * band + 1, dtype=np.int32)
    row = np.tile(np.where(steps < band, FAR, steps - band).astype(np.int32), (len(x), 1))
    pair, last, goal = np.arange(len(x)), size[x], size[y] - size[x] + band
    for i in range(rows + 1):
        if i:
            new = row + (one[:, i - 1, None] != two[:, i - 1 : i + 2 * band])
            np.minimum(new[:, :-1], row[:, 1:] + 1, out=new[:, :-1])
            row = np.minimum.accumulate(new - steps, axis=1) + steps
        done = np.flatnonzero(last == i)
        found[pair[done]] = row[done, goal[done]] <= room[pair[done]]
        if i % 8 == 7:
            alive = (last > i) & (row.min(axis=1) <= room[pair])
            if 4 * alive.sum() < 3 * len(alive):
                one, two, row, pair, last, goal = (t[alive] for t in (one, two, row, pair, last, goal))
                if not len(pair):
                    break
    return found


def line_table(docs: DataFrame, *, min_words: int = 3) -> DataFrame:
    """One row per line of at least ``min_words`` words: place, digest of its normalised words, word hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.split_pattern(pc.fill_null(batch.column(1).cast(pa.large_string()), ""), "\n")
            counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            words, codes, starts = split_words(lists.flatten())
            bare = pc.utf8_lower(pc.replace_substring_regex(words, r"[^\pL\pN]+", ""))
            # Words of punctuation alone are no words of the normalised line.
            real = pc.greater(pc.binary_length(bare), 0).to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
            codes, starts = codes[real], np.concatenate([[0], np.cumsum(real)])[starts]
            digest = xxhash.xxh64_intdigest
            hashes = np.array([digest(w) for w in joined(bare).split(" ")], dtype=np.uint64)
            owner = np.repeat(np.arange(len(counts)), counts)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            used = np.flatnonzero(np.diff(starts) >= min_words)
            size = np.diff(starts)[used]
            own = hashes[codes[np.repeat(np.diff(starts) >= min_words, np.diff(starts))]] if len(codes) else np.zeros(0, np.uint64)
            bounds = np.concatenate([[0], np.cumsum(size)])
            whole, short = own.tobytes(), own.astype(np.uint32).tobytes()
            ends = bounds.tolist()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner[used])), pa.array(number[used].astype(np.int32)),
                pa.array([xxhash.xxh3_128_digest(whole[8 * a : 8 * b]) for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
                pa.array([short[4 * a : 4 * b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
            ], ["doc_id", "line", "digest", "words"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, "doc_id long, line int, digest binary, words binary")


def _runs(flat: np.ndarray, size: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """36-bit hashes of all runs of ``length`` words, and their number in each line; runs may hang over a line's ends."""
    rim, count = length - 1, size + length - 1
    padded = np.zeros(int((count + rim).sum()) if len(size) else 0, np.uint64)
    starts = np.cumsum(count + rim) - (count + rim)
    padded[ranges(starts + rim, size)] = flat
    at, mixed = ranges(starts, count), np.zeros(int(count.sum()), np.uint64)
    for i in range(length):
        mixed = (mixed ^ padded[at + i]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i + 1)
        mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(28), count


def _flat(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes of a column of lines, and the number of words of each line."""
    return np.frombuffer(b"".join(words.to_pylist()), np.uint32), pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) // 4


def _run_length(least: float) -> int:
    """Words in a run: at most three, and so few that the edits allowed cannot break every run of a line."""
    return 3 if least >= 1 else min(3, int(1 / (1 - least) + 1e-9))


def _breakable(size: int, least: float) -> int:
    """The most runs of a line of ``size`` words that a similar line can lack; 0 if only equal lines are similar.

    An edit breaks as many runs as a run has words, but a word put in breaks one less, and a longer line has at least as
    many words put in as it is longer.
    """
    other = np.arange(size, int(size / least) + 2)
    edits = ((1 - least) * other + 1e-9).astype(np.int64)
    return int((_run_length(least) * edits - (other - size))[other - size <= edits].max())


def _common_runs(distinct: DataFrame, least: float, sample: int = 20_000, most: int = 100_000) -> tuple[np.ndarray, np.ndarray]:
    """Runs that occur repeatedly in a sample of lines, sorted, and how often, up to 255.

    They only decide which runs of a line count as rare. Any answer gives the same links; a good one lets fewer lines meet.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = _runs(*_flat(batch.column(0)), _run_length(least))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["run"])

    share = max(1, distinct.count() // sample)
    counts = (distinct.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("words").mapInArrow(runs, "run long")
              .groupBy("run").count().where("count > 1").orderBy(F.desc("count")).limit(most).collect())
    found = np.array(sorted((r["run"], min(r["count"], 255)) for r in counts), dtype=np.uint64).reshape(-1, 2)
    return found[:, 0].copy(), found[:, 1].copy()


def rare_runs(distinct: DataFrame, *, least: float = 0.8) -> DataFrame:
    """``run, id``: the rarest runs of each line, as many as it takes for any two similar lines to share one."""
    shared = distinct.sparkSession.sparkContext.broadcast(_common_runs(distinct, least))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, often = shared.value
        for batch in batches:
            flat, size = _flat(batch.column(1))
            runs, count = _runs(flat, size, _run_length(least))
            if len(common):
                at = np.minimum(np.searchsorted(common, runs), len(common) - 1)
                runs |= np.where(common[at] == runs, often[at], 0).astype(np.uint64) << np.uint64(36)
            lengths, kind = np.unique(size, return_inverse=True)
            broken = np.array([_breakable(n, least) for n in lengths.tolist()], np.int64)[kind]
            owner = np.repeat(np.arange(len(size)), count)
            order = np.lexsort((runs, owner))
            runs = runs[order]
            wanted = np.where(broken > 0, np.minimum(broken + 1, count), 0)
            at = ranges(np.cumsum(count) - count, wanted)
            runs, owner = runs[at], owner[at]
            new = np.append(True, (np.diff(runs) != 0) | (np.diff(owner) != 0))[: len(runs)]
            yield pa.RecordBatch.from_arrays([pa.array(runs[new].view(np.int64)), batch.column(0).take(pa.array(owner[new]))], ["run", "id"])

    return distinct.select("id", "words").mapInArrow(pick, "run long, id long")


def parities(flat: np.ndarray, size: np.ndarray, lane: int = 0) -> np.ndarray:
    """One bit for each of 64 classes of words: whether a line has an odd number of words of the class.

    Each ``lane`` has its own 64 classes, and most words belong to none of them.
    """
    ends, kind = np.cumsum(size), flat >> np.uint32(6)
    bits = np.where((kind >> np.uint32(6)) % np.uint32(len(PARITY)) == lane, np.uint64(1) << kind.astype(np.uint64) % np.uint64(64), np.uint64(0))
    so_far = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(bits)])
    return so_far[ends] ^ so_far[ends - size]


def _room(size_a, size_b, least: float):
    """In how many word counts or parities two similar lines can differ: an edit changes two, a change of length one."""
    return 2 * ((1 - least) * np.maximum(size_a, size_b) + 1e-9).astype(np.int64) - np.abs(size_a - size_b)


def _bags(flat: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many words of each line fall into each of 64 classes, up to 255."""
    cell = np.repeat(np.arange(len(size)) * 64, size) + flat % 64
    return np.minimum(np.bincount(cell, minlength=64 * len(size)), 255).astype(np.uint8).reshape(-1, 64)


def _may_match(bag_a: np.ndarray, bag_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """False where the word counts alone take more edits than allowed."""
    apart = (np.maximum(bag_a, bag_b) - np.minimum(bag_a, bag_b)).sum(axis=-1, dtype=np.int32)
    return apart <= _room(size_a, size_b, least)


def _link_crowd(least: float):
    # Lines that this task has linked already carry one number; their links are in its output and need no second check.
    linked: dict[tuple[int, int], int] = {}
    used = [0]

    def link(table: pa.Table) -> pa.Table:
        column = table["words"].combine_chunks()
        flat, size = _flat(column)
        own, bags, parity = table["own"].to_numpy(), _bags(flat, size), [parities(flat, size, i) for i in range(len(PARITY))]
        groups, both = Groups(len(size)), own.any()
        node = table["node"].combine_chunks()
        keys = list(zip(node.field("doc_id").to_pylist(), node.field("line").to_pylist(), strict=True))
        _, first, kind = np.unique([linked.get(k, -1 - i) for i, k in enumerate(keys)], return_index=True, return_inverse=True)
        groups.link(np.arange(len(size)), first[kind])
        order = np.argsort(size, kind="stable")
        left, right = (order[own[order] == 0], order[own[order] == 1]) if both else (order, order)
        for i in range(0, len(left), TILE):
            mine = left[i : i + TILE]
            for j in range(0 if both else i, len(right), TILE):
                other = right[j : j + TILE]
                if (groups.of[mine] == groups.of[mine[0]]).all() and (groups.of[other] == groups.of[mine[0]]).all():
                    continue
                if size[other[0]] * least > size[mine[-1]] + 1 or size[mine[0]] * least > size[other[-1]] + 1:
                    continue
                unlike = sum(np.bitwise_count(lane[mine][:, None] ^ lane[other]).astype(np.int64) for lane in parity)
                x, y = np.nonzero(unlike <= _room(size[mine][:, None], size[other], least))
                x, y, step = mine[x], other[y], 64
                near = (groups.of[x] != groups.of[y]) & _may_match(bags[x], bags[y], size[x], size[y], least)
                x, y = x[near], y[near]
                while len(x):  # groups grow as pairs are confirmed, and pairs inside a group need no check
                    apart = groups.of[x] != groups.of[y]
                    x, y = x[apart], y[apart]
                    near = similar(flat, size, x[:step], y[:step], least)
                    groups.link(x[:step][near], y[:step][near])
                    x, y, step = x[step:], y[step:], 2 * step
        linked.update(zip(keys, (groups.of + used[0]).tolist(), strict=True))
        used[0] += len(size)
        moved = np.flatnonzero(groups.of != np.arange(len(size)))
        return pa.table({"a": table["node"].take(pa.array(moved)), "b": table["node"].take(pa.array(groups.of[moved]))})

    return link


def _split_meetings(met: DataFrame, least: float, few: int) -> DataFrame:
    """``meeting, id, many``: smaller and fewer meetings for all similar lines that share a run, from their ``run, id, size``.

    Similar lines have similar lengths, so those that share a run are split by length class, each class with the next shorter
    one. A passage that many lines quote has many runs, and much the same lines meet at each. Meetings of more than ``few``
    lines, ``many``, become one if they agree in the least of two hashes of their lines; smaller ones if their lines are equal.
    """
    # Classes are slightly wider than two similar lengths can be apart, so rounding cannot put a class between them.
    met = met.withColumn("class", F.floor(F.log("size") / float(np.log(1.01 / least))))
    place = Window.partitionBy("run", "place")
    number, other = F.xxhash64("id"), F.xxhash64("id", F.lit(1))
    return (met.withColumn("place", F.col("class")).unionByName(met.withColumn("place", F.col("class") + 1))
            .select("id", "place", F.count("*").over(place).alias("n"), F.max("class").over(place).alias("longest"),
                    F.min(number).over(place).alias("low"), F.min(other).over(place).alias("other"), F.bit_xor(number).over(place).alias("all"))
            # Where only the shorter class came, its lines meet in their own place as well.
            .where((F.col("n") > 1) & (F.col("longest") == F.col("place")))
            .select(F.when(F.col("n") > few, F.xxhash64("low", "other")).otherwise(F.xxhash64("low", "all", "n")).alias("meeting"),
                    "id", (F.col("n") > few).alias("many")).distinct())


def line_links(distinct: DataFrame, scratch: Scratch, *, least: float = 0.8, few: int = 64, crowd: int = 4096) -> DataFrame:
    """Links that connect all different lines whose edit similarity is at least ``least``.

    ``distinct`` has one row per different line: ``id``, a number of its own, ``node``, the ``(doc_id, line)`` of its first
    occurrence, ``words``, and their number, ``size``, and their ``PARITY``. Intermediate tables go to ``scratch``.
    Where up to ``few`` lines meet they are checked as pairs, each once. Where more meet, they are split by length first. If
    they are still more, a task checks the crowd and returns only links that connect it; crowds beyond ``crowd`` lines are cut
    into parts, and every two parts meet.
    """
    met = scratch.write(rare_runs(distinct, least=least).withColumn("n", F.count("*").over(Window.partitionBy("run"))).where("n > 1"), "line_runs")
    # Near copies share many runs; the same lines need to meet only once.
    once = scratch.write(met.groupBy("run", "n").agg(F.bit_xor(F.xxhash64("id")).alias("all"), F.min("id").alias("low"), F.max("id").alias("high"))
                       .groupBy("n", "all", "low", "high").agg(F.min("run").alias("run")).select("run", "n"), "line_meetings")
    crowded = met.drop("n").join(once.where(F.col("n") > few).select("run"), "run").join(distinct.select("id", "size"), "id")
    split = scratch.write(_split_meetings(scratch.write(crowded, "crowded_runs"), least, few), "split_meetings")
    # All lanes together are a signature of 64 classes. It rules out most pairs, and only the others need the lanes themselves.
    known = distinct.select("id", "size", reduce(Column.bitwiseXOR, [F.col(c) for c in PARITY]).alias("parity"))
    small = (met.drop("n").join(once.where(F.col("n") <= few).select("run"), "run")
             .unionByName(split.where("not many").select(F.col("meeting").alias("run"), "id")).join(known, "id"))
    one, two = (small.select("run", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "size", "parity")]) for side in ("a", "b"))
    room = 2 * F.floor((1 - least) * F.greatest("size_a", "size_b") + 1e-9) - F.abs(F.col("size_a") - F.col("size_b"))
    rough = scratch.write(
        one.join(two, "run").where(F.col("id_a") < F.col("id_b")).where(F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))) <= room)
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), room.cast("int").alias("room")).distinct(), "rough_pairs")
    for side in ("a", "b"):
        rough = rough.join(distinct.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in PARITY]), side)
    unlike = reduce(Column.__add__, [F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in PARITY])
    pairs = scratch.write(rough.where(unlike <= F.col("room")).select("a", "b"), "line_pairs")

    def check(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in columns:
            (flat_a, size_a), (flat_b, size_b) = _flat(a), _flat(b)
            near = _may_match(_bags(flat_a, size_a), _bags(flat_b, size_b), size_a, size_b, least)
            left = np.flatnonzero(near)
            near[left] = similar(np.concatenate([flat_a, flat_b]), np.concatenate([size_a, size_b]), left, left + len(size_a), least)
            yield pa.array(near)

    members = split.where("many").select("id", F.col("meeting").alias("crowd"))
    # Words are fetched once, and only those of lines that are compared.
    compared = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(members.select("id")).distinct()
    lines = scratch.write(distinct.select("id", "node", "words").join(compared, "id", "left_semi"), "compared_lines")
    for name in ("a", "b"):
        pairs = pairs.join(lines.select(F.col("id").alias(name), F.col("node").alias(f"node_{name}"), F.col("words").alias(f"words_{name}")), name)
    # The comparison takes long for its bytes, so adaptive execution would give too few tasks to it.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(tasks).where(F.arrow_udf(check, "boolean")("words_a", "words_b")).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    large = members.groupBy("crowd").count().where(F.col("count") > crowd).select("crowd", F.ceil(F.col("count") / crowd).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    halves = (members.join(large, "crowd").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "crowd", (F.col("part") > F.col("other")).cast("int").alias("own"),
                      F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    whole = members.join(large, "crowd", "left_anti").select("id", "crowd", *[F.lit(0).alias(c) for c in ("own", "low", "high")])
    crowded = (whole.unionByName(halves).join(lines, "id").drop("id").repartition(tasks, "crowd", "low", "high")
               .groupBy("crowd", "low", "high").applyInArrow(_link_crowd(least), f"a {NODE}, b {NODE}"))
    return pairs.unionByName(crowded)


def summed_up(lines: DataFrame) -> DataFrame:
    """``lines`` with the number, ``size``, of their ``words``, and the parities of all lanes, ``PARITY``."""

    def lanes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in columns:
            flat, size = _flat(words)
            yield pa.StructArray.from_arrays([pa.array(parities(flat, size, i).view(np.int64)) for i in range(len(PARITY))], PARITY)

    found = F.arrow_udf(lanes, ", ".join(f"{c} long" for c in PARITY))("words")
    return lines.withColumn("size", (F.octet_length("words") / 4).cast("int")).withColumn("found", found).select("*", "found.*").drop("found")


def _distinct_lines(docs: DataFrame, scratch: Scratch, *, min_words: int, slices: int = 2) -> tuple[DataFrame, DataFrame]:
    """The places of all lines with their digests, and one row with the words of each different line.

    The words are most of the data. They are shuffled in ``slices``, and kept for different lines only.
    """
    place = F.struct("doc_id", "line")
    with Scratch(docs.sparkSession) as whole:
        lines = whole.write(line_table(docs, min_words=min_words), "lines")
        firsts = lines.groupBy("digest").agg(F.min(F.struct("doc_id", "line", "words")).alias("first"), F.max(place).alias("last")).select(
            "digest", F.struct("first.doc_id", "first.line").alias("node"), "last", "first.words")
        # Row numbers serve as ids, as their equal leading bytes take little room in shuffles.
        number = F.monotonically_increasing_id() * slices
        parts = [scratch.write(summed_up(firsts.where(F.crc32("digest") % slices == i)).withColumn("id", number + i), "distinct_lines")
                 for i in range(slices)]
        return scratch.write(lines.select("doc_id", "line", "digest"), "line_places"), reduce(DataFrame.unionByName, parts)


def remove_repeated_lines(docs: DataFrame, *, min_words: int = 3, least: float = 0.8) -> DataFrame:
    """``docs`` with every line removed that repeats an earlier one, and ``n_removed``, the number of lines removed.

    Of each group of equal and similar lines the occurrence with the smallest ``doc_id`` and line number stays. Lines of
    fewer than ``min_words`` words stay, and so do the texts of rows without ``doc_id``; null texts stay null. Rows with
    the same ``doc_id`` count as one document. Other columns pass through; one named ``n_removed`` is replaced.
    """
    place = F.struct("doc_id", "line")
    with Scratch(docs.sparkSession) as kept_long, Scratch(docs.sparkSession) as scratch:
        lines, distinct = _distinct_lines(docs, kept_long, min_words=min_words)
        links = materialize(line_links(distinct, scratch, least=least), "line_links")
        scratch.clear()
        groups = connected_components(links)
        kept = distinct.join(groups, "node", "left").where("component is not null or node <> last").select(
            "digest", F.coalesce("component", "node").alias("kept"))
        dropped = materialize(lines.join(kept, "digest").where(F.col("kept") != place)
                              .groupBy("doc_id").agg(F.collect_set("line").alias("dropped")), "repeated_lines")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    return docs.drop("n_removed", "dropped").join(dropped, "doc_id", "left").withColumn(
        "text", F.when(F.size(gone) == 0, F.col("text")).otherwise(F.array_join(
            F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains(gone, i)), "\n"))).withColumn(
        "n_removed", F.size(gone).cast("long")).drop("dropped").select(*[c for c in docs.columns if c not in ("n_removed", "dropped")], "n_removed")
