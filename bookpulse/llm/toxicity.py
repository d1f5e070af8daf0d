"""Toxicity scores from subword embeddings.

A passage is the bag of the character n-grams of its words. Every n-gram has an embedding; the mean of a passage's
embeddings goes through a linear softmax over two classes, and both are trained together. Unseen misspellings and
inflections share n-grams, and so vectors, with the words they come from. A long text would drown a few abusive words
in its mean, so texts are scored passage by passage and the most toxic passage decides.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.words import joined, ranges, split_words

GRAM_LENGTHS = (3, 4, 5, 6)


@dataclass
class ToxicityModel:
    """Embeddings of hashed n-grams, class weights, and the scale that turns a text's top passage into a probability."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float
    passage_words: int

    def gram_scores(self) -> np.ndarray:
        """What each n-gram adds to the toxic class over the other: the softmax is linear in the mean embedding."""
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])


class WordGrams:
    """Hashed n-grams of distinct words, lower-cased and with their ends marked.

    ``ids[k, p]`` is the bucket of the k-th length's n-gram that starts at character ``p`` of all words joined;
    places where it would run past its word hold the bucket ``buckets``, which has no weight.
    """

    def __init__(self, words: pa.Array, buckets: int) -> None:
        points = np.frombuffer((" " + joined(words).lower() + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        marks = np.flatnonzero(points == 32)
        self.begin = marks[:-1]
        length = np.diff(marks)
        self.counts = sum(np.maximum(0, length + 2 - n) for n in GRAM_LENGTHS)
        left = np.repeat(marks[1:], length) - np.arange(len(points) - 1)
        self.ids = np.full((len(GRAM_LENGTHS), len(points) - 1), buckets, dtype=np.int32)
        h = np.full(len(points) - 1, 2166136261, dtype=np.uint32)
        for n in range(1, max(GRAM_LENGTHS) + 1):
            h = h[: len(points) - n]
            h = (h ^ points[n - 1 : n - 1 + len(h)]) * np.uint32(16777619)
            if n in GRAM_LENGTHS:
                mixed = (h ^ (h >> np.uint32(15))) * np.uint32(2246822519)
                bucket = ((mixed >> np.uint32(8)) % np.uint32(buckets)).astype(np.int32)
                self.ids[GRAM_LENGTHS.index(n), : len(h)] = np.where(left[: len(h)] >= n - 1, bucket, buckets)

    def sums(self, gram_scores: np.ndarray) -> np.ndarray:
        """Each word's sum of its n-grams' scores."""
        if not len(self.begin):
            return np.zeros(0)
        scores = np.append(gram_scores, 0).astype(np.float32)
        return np.add.reduceat(sum(scores[row] for row in self.ids), self.begin, dtype=np.float64)

    def spread(self, per_word: np.ndarray, buckets: int) -> np.ndarray:
        """Each bucket's sum of ``per_word`` over the words that hold its n-grams."""
        if not len(self.begin):
            return np.zeros(buckets)
        at = np.repeat(per_word, np.diff(np.append(self.begin, self.ids.shape[1])))
        return sum(np.bincount(row, weights=at, minlength=buckets + 1) for row in self.ids)[:buckets]


def passages(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into passages of ``size`` words, each starting half a passage after the last: bounds, and texts' owners."""
    step = max(1, size // 2)
    counts = np.diff(starts)
    pieces = np.maximum(1, -(-np.maximum(counts - size, 0) // step) + 1)
    owner = np.repeat(np.arange(len(counts)), pieces)
    begin = starts[:-1][owner] + step * ranges(np.zeros(len(pieces), np.int64), pieces)
    return np.stack([begin, np.minimum(begin + size, starts[1:][owner])], axis=1), owner


def passage_logits(per_word: np.ndarray, counts: np.ndarray, codes: np.ndarray, spans: np.ndarray, bias: float) -> np.ndarray:
    """The mean n-gram score of each passage plus the bias; a passage without words has the bias alone."""
    score, count = (np.concatenate([[0.0], np.cumsum(x[codes])]) for x in (per_word, counts))
    return (score[spans[:, 1]] - score[spans[:, 0]]) / np.maximum(1, count[spans[:, 1]] - count[spans[:, 0]]) + bias


def text_logits(texts: pa.Array, gram_scores: np.ndarray, bias: float, size: int) -> np.ndarray:
    """The logit of each text's most toxic passage."""
    words, codes, starts = split_words(texts)
    if len(starts) < 2:
        return np.zeros(0)
    grams = WordGrams(words, len(gram_scores))
    spans, owner = passages(starts, size)
    logits = passage_logits(grams.sums(gram_scores), grams.counts, codes, spans, bias)
    return np.maximum.reduceat(logits, np.searchsorted(owner, np.arange(len(starts) - 1)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(texts: list[str], toxic: np.ndarray, *, buckets: int = 1 << 17, width: int = 8, passage_words: int = 16,
        rounds: int = 4, steps: int = 25, rate: float = 15.0, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together by gradient descent over all passages.

    A toxic text has toxic and plain passages. In the first round all its passages count as toxic, later only those
    that the model so far calls toxic, and always the highest one. An n-gram's step shrinks with the root of its
    frequency plus a constant, so that n-grams of a few chance words stay near zero.
    """
    model = ToxicityModel(np.random.default_rng(seed).normal(0, 0.05, (buckets, width)), np.zeros((width, 2)), 0.0, 1.0, 0.0, passage_words)
    model.weights[:, 1] = np.where(np.arange(width) % 2, -0.5, 0.5)
    words, codes, starts = split_words(pa.array(texts, type=pa.string()))
    if not len(codes):
        return _calibrate(model, texts, np.asarray(toxic, dtype=np.float64))
    grams = WordGrams(words, buckets)
    spans, owner = passages(starts, passage_words)
    labels = np.asarray(toxic, dtype=np.float64)[owner]
    first = np.searchsorted(owner, np.arange(len(texts)))
    sizes = np.concatenate([[0], np.cumsum(grams.counts[codes])])
    sizes = np.maximum(1, sizes[spans[:, 1]] - sizes[spans[:, 0]])
    damp = 1 / (np.sqrt(grams.spread(np.bincount(codes, minlength=len(words)), buckets)) + 5)
    used = spans[:, 1] > spans[:, 0]
    for turn in range(rounds):
        share = np.clip(labels[used].mean() if used.any() else 0.5, 1e-3, 1 - 1e-3)
        balance = used * np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
        for _ in range(steps):
            direction = model.weights[:, 1] - model.weights[:, 0]
            logits = passage_logits(grams.sums(model.embeddings @ direction), grams.counts, codes, spans, model.bias)
            error = (_sigmoid(logits) - labels) * balance
            change = np.bincount(spans[:, 0], weights=error / sizes, minlength=len(codes) + 1)
            change -= np.bincount(spans[:, 1], weights=error / sizes, minlength=len(codes) + 1)
            pull = grams.spread(np.bincount(codes, weights=np.cumsum(change)[:-1], minlength=len(words)), buckets)
            weight_pull = (pull @ model.embeddings) / balance.sum()
            model.embeddings -= rate * (pull * damp)[:, None] * direction
            model.weights += 0.1 * np.stack([weight_pull, -weight_pull], axis=1)
            model.bias -= 0.5 * error.sum() / balance.sum()
        if turn < rounds - 1:
            top = np.maximum.reduceat(logits, first)
            used = (spans[:, 1] > spans[:, 0]) & ((labels == 0) | (logits > 0) | (logits >= top[owner]))
    return _calibrate(model, texts, np.asarray(toxic, dtype=np.float64))


def _calibrate(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit slope and offset of a logistic curve from top-passage logits to labels by Newton steps."""
    if not len(texts) or toxic.min() == toxic.max():
        model.slope, model.offset = 0.0, 6.0 if len(texts) and toxic.min() > 0 else -6.0
        return model
    x = text_logits(pa.array(texts, type=pa.string()), model.gram_scores(), model.bias, model.passage_words)
    middle, spread = x.mean(), x.std() + 1e-9
    x = np.stack([(x - middle) / spread, np.ones(len(x))], axis=1)
    beta = np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ beta)
        slope = x.T @ (p - toxic) + 1e-2 * beta * [1, 0]
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-6])
        beta -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    model.slope = float(beta[0] / spread)
    model.offset = float(beta[1] - beta[0] * middle / spread)
    return model


def train(docs: DataFrame, labels: DataFrame, *, max_per_class: int = 2000) -> ToxicityModel:
    """Train on at most ``max_per_class`` labelled documents of each class, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``; rows without a label of 0 or 1 are passed over. Only the texts of the
    chosen documents are read into training. With no rows, or rows of one class only, scores are constant.
    """
    picks = [labels.where(F.col("toxic") == y).select("doc_id", F.lit(y).alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
             for y in (0, 1)]
    chosen = F.broadcast(picks[0].unionByName(picks[1]))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["y"], r["text"]))
    return fit([r["text"] for r in rows], np.array([r["y"] for r in rows], dtype=np.float64))


def score(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """Add ``out_col``, the probability from 0 to 1 that a text is toxic, to every row.

    Null and empty texts get the score of a text without words. Other columns pass through; one already named
    ``out_col`` is replaced.
    """
    kept = pickle.dumps((model.gram_scores().astype(np.float32), model.bias, model.slope, model.offset, model.passage_words))
    shared = docs.sparkSession.sparkContext.broadcast(kept)

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grams, bias, slope, offset, size = pickle.loads(shared.value)
        for texts in batches:
            logit = text_logits(texts, grams, bias, size)
            yield pa.array(_sigmoid(slope * logit + offset), type=pa.float64())

    return docs.withColumn(out_col, F.arrow_udf(scored, "double")(F.col(text_col)))
