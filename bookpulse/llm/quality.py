"""Quality filtering by a learned decision list.

Text statistics are computed with SQL functions alone. From statistics of labelled documents, sequential covering learns
an ordered list of readable rules such as ``symbols_per_word > 0.4 and words > 120``: a rule grows condition by
condition on one part of the rows, is pruned on the other part, and the rows it covers leave before the next one is
learned. The list becomes one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = [*BASE_STATISTICS, "n_lines", "n_marks", "n_capitals"]
FEATURES = ["words", "word_length", "symbols_per_word", "repeated_lines", "repeated_words", "marks_per_char", "capitals_per_char"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use, for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside three-word windows that occur more than once in the text, the first included.
    Null and empty texts have zeros. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[^\p{L}\s]")).alias("n_marks"), F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    last = F.size("words") - 3
    windows = F.when(last > 0, F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("at")))))
    counted = split.select(
        "doc_id", F.size("words").alias("n_words"), F.char_length(F.array_join("words", "")).alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.size("lines").alias("n_lines"),
        "n_marks", "n_capitals", windows.alias("windows"))
    again = F.filter("windows", lambda w, i: (F.get("windows", i - 1)["h"] == w["h"]) | (F.get("windows", i + 1)["h"] == w["h"]))
    placed = counted.withColumn("again", F.sort_array(F.transform(again, lambda w: w["at"])))
    covered = F.aggregate(
        "again", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(3), at - s["last"])).alias("n")), lambda s: s["n"])
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).select(
        "doc_id", *[F.col(c).cast("long").alias(c) for c in STATISTICS])


def features() -> dict[str, Column]:
    """The numbers that rules compare, from the columns of ``text_statistics``."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return dict(zip(FEATURES, [
        F.col("n_words").cast("double"), per("word_chars", "n_words"), per("n_symbols", "n_words"), per("n_dup_lines", "n_lines"),
        per("n_repeat_words", "n_words"), per("n_marks", "word_chars"), per("n_capitals", "word_chars")], strict=True))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def rejects(rules: list[Rule]) -> Column:
    """The ordered rules as one conditional expression: the number of the first rule that a row meets, else null."""
    out = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules):
        out = out.when(_all(rule), F.lit(number))
    return out


def learn_rules(labelled: DataFrame, *, label_col: str = "quality", max_rules: int = 8, max_conditions: int = 3,
                bins: int = 32, min_precision: float = 0.8, min_rows: int = 5) -> list[Rule]:
    """Learn rules that reject rows labelled 0, from ``text_statistics`` columns with a label of 0 or 1.

    Every step is one aggregation over all labelled rows: for each feature and each of ``bins`` quantile ranges, the
    good and bad rows that the rule so far covers. Only those few counts reach the driver. A rule is kept if, on the
    rows held back for pruning, it covers ``min_rows`` bad ones and at least ``min_precision`` of what it covers is bad.
    With no such rule the list is empty and everything is kept.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        (F.col(label_col) == 0).cast("int").alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"), *STATISTICS)
    found = rows.agg(*[F.percentile_approx(v, [i / bins for i in range(1, bins)], 2000).alias(name) for name, v in features().items()]).first()
    cuts = {name: sorted(set(found[name] or [])) for name in FEATURES}

    def place(name: str, value: Column) -> Column:
        edges = F.array(*[F.lit(float(c)) for c in cuts[name]]).cast("array<double>")
        return F.struct(F.lit(name).alias("feature"), F.size(F.filter(edges, lambda c: value > c)).alias("bin"))

    places = F.array(*[place(name, value) for name, value in features().items()])
    rules: list[Rule] = []
    for _ in range(max_rules):
        left = rows.where(rejects(rules).isNull())
        rule: Rule = ()
        scored = None
        while len(rule) < max_conditions:
            counts = left.where(_all(rule)).where("not held").select("bad", F.explode(places).alias("p")).groupBy("p.feature", "p.bin").agg(
                F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
            best = _best_condition(counts, cuts, min_rows)
            if best is None or scored is not None and best[0] <= scored + 1e-3:
                break
            scored, rule = best[0], (*rule, best[1])
        if not rule:
            break
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        held = left.where("held").agg(*[x for i, r in enumerate(shorter) for x in (
            F.sum(F.when(_all(r), F.col("bad"))).alias(f"bad{i}"), F.count(F.when(_all(r), 1)).alias(f"n{i}"))]).first()
        worth = [((2 * (held[f"bad{i}"] or 0) - held[f"n{i}"]) / max(1, held[f"n{i}"]), -i) for i in range(len(shorter))]
        keep = -max(worth)[1]
        bad, n = held[f"bad{keep}"] or 0, held[f"n{keep}"]
        if bad < min_rows or bad < min_precision * n:
            break
        rules.append(shorter[keep])
    return rules


def _best_condition(counts: list, cuts: dict[str, list[float]], min_rows: int) -> tuple[float, Condition] | None:
    """The condition whose covered rows are purest, weighed towards covering many bad ones."""
    best = None
    for name in FEATURES:
        own = {r["bin"]: (r["bad"], r["n"]) for r in counts if r["feature"] == name}
        all_bad, all_n = (sum(x[i] for x in own.values()) for i in (0, 1))
        bad = n = 0
        for i, cut in enumerate(cuts[name]):
            bad, n = bad + own.get(i, (0, 0))[0], n + own.get(i, (0, 0))[1]
            for above, b, m in ((False, bad, n), (True, all_bad - bad, all_n - n)):
                if b < min_rows or m == all_n:
                    continue
                score = (b + 0.5) / (m + 5) + 0.05 * b / max(1, all_bad)
                if best is None or score > best[0]:
                    best = (score, Condition(name, above, float(cut)))
    return best
