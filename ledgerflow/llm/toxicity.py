"""Toxicity scores from character n-grams, weighted by naive Bayes log-count ratios.

Every n-gram has a log ratio: how much more often toxic documents hold it than others do.  The
n-grams whose ratio is best supported become features with that ratio as their value, and a
logistic regression weighs them.  Scoring a text needs one pass over its characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labels import held_out, learnable

ORDERS, FEATURES, SAMPLE_ROWS = (3, 4, 5), 1024, 8000
HASH_BITS, FILTER_BITS = 22, 20


def grams(text: str | None) -> np.ndarray:
    """Hashes of all n-grams of a text in small letters, framed by spaces; repeats stay."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    out, code = [], chars * np.uint32(0x9E3779B1)
    for n in range(2, max(ORDERS) + 1):
        code = (code[:-1] ^ (code[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + chars[n - 1 :] if len(code) > 1 else code[:0]
        if n in ORDERS:
            out.append(((code ^ (code >> np.uint32(13))) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - HASH_BITS))
    return np.concatenate(out)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by accelerated gradient descent."""
    x1 = np.c_[x, np.ones(len(x), x.dtype)]
    probe = np.ones(x1.shape[1], x.dtype)
    for _ in range(20):  # the largest curvature sets the step
        probe = x1.T @ (x1 @ probe)
        probe /= np.linalg.norm(probe)
    rate = 1 / (np.linalg.norm(x1 @ probe) ** 2 / (4 * len(x)) + ridge)
    w = ahead = np.zeros(x1.shape[1], x.dtype)
    for t in range(steps):
        slope = x1.T @ (1 / (1 + np.exp(-np.clip(x1 @ ahead, -30, 30))) - y) / len(x) + ridge * ahead
        new = ahead - rate * slope
        ahead, w = new + t / (t + 3) * (new - w), new
    return w[:-1], float(w[-1])


@dataclass
class NgramModel:
    """Weights of the chosen n-grams (sorted hashes) and a filter that passes few others."""

    chosen: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self.likely = np.zeros(1 << FILTER_BITS, bool)
        self.likely[self.chosen >> np.uint32(HASH_BITS - FILTER_BITS)] = True

    def present(self, text: str | None) -> np.ndarray:
        """Which features the text has."""
        found = grams(text)
        found = np.unique(found[self.likely[found >> np.uint32(HASH_BITS - FILTER_BITS)]])
        at = np.minimum(np.searchsorted(self.chosen, found), max(0, len(self.chosen) - 1))
        return at[self.chosen[at] == found] if len(self.chosen) else at

    def score(self, text: str | None) -> float:
        z = self.intercept + float(self.weights[self.present(text)].sum())
        return 1 / (1 + float(np.exp(-np.clip(z, -30, 30))))


def fit(sample: DataFrame, features: int = FEATURES) -> NgramModel:
    """Learn from a stored table of text and label (1 is toxic).  With one class only, every score
    is that class's share.  Texts stay on the executors: the driver gets the chosen n-grams and
    which of them each text has."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    rows, n_toxic = sum(sizes.values()), sizes.get(1, 0)
    if n_toxic in (0, rows):
        share = (n_toxic + 0.5) / (rows + 1)
        return NgramModel(np.empty(0, np.uint32), np.empty(0, np.float32), float(np.log(share / (1 - share))))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        for b in batches:
            for text, label in zip(b.column("text"), b.column("label").to_pylist()):
                counts[label, np.unique(grams(text.as_py()))] += 1
        found = np.flatnonzero(counts.any(0)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *counts[:, found])], ["gram", "others", "toxic"])

    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2) / ((F.col("others") + 1) / (rows - n_toxic + 2)))
    support = F.sqrt(F.least(F.col("toxic") + F.col("others"), F.lit(rows / 4)))
    best = sample.mapInArrow(count, "gram int, others int, toxic int").groupBy("gram").agg(
        F.sum("others").alias("others"), F.sum("toxic").alias("toxic")).select("gram", ratio.alias("ratio"), (
            F.abs(ratio) * support).alias("worth")).orderBy(F.desc("worth"), "gram").limit(features).collect()
    best.sort(key=lambda r: r.gram)
    model = NgramModel(np.array([r.gram for r in best], np.uint32), np.array([r.ratio for r in best], np.float32), 0.0)
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def present(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = [shared.value.present(t.as_py()).astype(np.int32).tobytes() for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array(own, pa.binary())], ["label", "present"])

    learnt = sample.mapInArrow(present, "label int, present binary").collect()
    x = np.zeros((len(learnt), len(best)), np.float32)
    for row, r in zip(x, learnt):
        row[np.frombuffer(r.present, np.int32)] = 1
    weights, intercept = fit_logistic(x * model.weights, np.array([r.label for r in learnt], np.float32))
    return NgramModel(model.chosen, model.weights * weights, intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` (doc_id, text) with held_out, score (0 to 1, higher is more toxic) and predicted
    (1 from 0.5 on).

    Learns from at most ``sample_rows`` labelled documents (doc_id, toxic), picked by a hash of
    the id; held_out rows are never among them.  An id that repeats is learnt from once, by the
    first of its texts in sorted order.  Only the text counts for a score.  Null and
    empty texts get the score of a text without features; rows with a null doc_id are scored
    and count as not held out; repeated rows give one row each; null labels are not learnt
    from, and without labels every score is 0.5.
    """
    picked = learnable(labels, "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id", "label").agg(
        F.min("text").alias("text")).select("label", "text").checkpoint()
    shared = docs.sparkSession.sparkContext.broadcast(fit(sample))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array([shared.value.score(t.as_py()) for t in b.column("text")], pa.float64())],
                ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
