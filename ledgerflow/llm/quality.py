"""Text quality by regularised quadratic discriminant analysis.

A document becomes a few transformed statistics.  Good and bad documents each get a normal
distribution over them, with its own covariance shrunk towards the common variances.  The score
compares the two log densities; their Mahalanobis terms use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import word_hashes
from .labels import held_out, learnable

THRESHOLD = 0.3
STATISTICS = ("log_bytes", "word_length", "symbols", "exclamations", "bars", "capitals", "stops", "digits", "lines",
              "repeats")
GROUPS = (b"#$%&*@^~<>{}[]\\_=+", b"!", b"|", bytes(range(65, 91)), b".,;:?", bytes(range(48, 58)), b"\n",
          bytes(range(97, 123)))


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row per text.  Shares go through a square root and sizes through a logarithm; a text
    without words has zeros for its shares."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    counts = np.array([np.bincount(np.frombuffer(d, np.uint8), minlength=256) for d in data]).reshape(len(data), 256)
    mark, bang, bar, capital, stop, digit, line, small = (counts[:, list(g)].sum(1) for g in GROUPS)
    hashes, edges = word_hashes(data)
    words = np.diff(edges)
    same = np.r_[0, np.cumsum(hashes[1:] == hashes[:-1])] if len(hashes) else np.zeros(1, int)
    last = max(0, len(hashes) - 1)
    repeats = same[np.clip(edges[1:] - 1, 0, last)] - same[np.clip(edges[:-1], 0, last)]
    per_word = lambda x: np.sqrt(x / np.maximum(1, words))
    size = counts.sum(1)
    return np.column_stack([
        np.log1p(size), np.log1p(size / np.maximum(1, words)), per_word(mark), per_word(bang), per_word(bar),
        np.sqrt(capital / np.maximum(1, capital + small)), per_word(stop), per_word(digit), per_word(line),
        per_word(np.where(words > 0, repeats, 0))])


@dataclass
class Discriminant:
    """Per class (bad, good): mean, inverse Cholesky factor of the covariance, constant term."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of the good class."""
        logs = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(n: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.05) -> Discriminant:
    """From each class's count, sums and sums of products.  A class without rows borrows the
    other's shape, so that scores are the smoothed share of good rows."""
    size = sums.shape[1]
    known = np.maximum(n, 1)[:, None]
    means = np.where(n[:, None] > 0, sums / known, sums.sum(0) / max(1, n.sum()))
    covariances = products / known[:, :, None] - means[:, :, None] * means[:, None, :]
    covariances[n == 0] = 0
    common = np.diag((covariances * n[:, None, None]).sum(0) / max(1, n.sum())).clip(1e-4)
    factors, constants = np.empty((2, size, size)), np.empty(2)
    for k in (0, 1):
        weight = max(shrinkage, 1.0 if n[k if n.min() else n.argmin()] <= size else 0.0)
        lower = np.linalg.cholesky((1 - weight) * covariances[k] + weight * np.diag(common) + 1e-6 * np.eye(size))
        factors[k] = np.linalg.inv(lower)
        constants[k] = np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(lower)).sum()
    return Discriminant(means, factors, constants)


def _measured(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts = b.column("doc_id"), b.column("text")
            for at in range(0, len(ids), 512):
                x = statistics(texts[at : at + 512].to_pylist())
                yield pa.RecordBatch.from_arrays([ids[at : at + 512], *map(pa.array, x.T)], ["doc_id", *STATISTICS])

    columns = ", ".join(f"{c} double" for c in STATISTICS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, f"doc_id long, {columns}")


def learn(measured: DataFrame, labels: DataFrame, shrinkage: float = 0.05) -> Discriminant:
    """Fit to all labelled documents (doc_id, quality) but the held-out ones, by sums over the cluster."""
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    rows = measured.join(learnable(labels, "quality"), "doc_id").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(c) for c in STATISTICS]).alias("sums"),
        F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("products")).collect()  # two rows
    size = len(STATISTICS)
    n, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    upper = np.triu_indices(size)
    for r in rows:
        n[r.label], sums[r.label] = r.n, r.sums
        products[r.label][upper] = r.products
        products[r.label].T[upper] = r.products
    return fit(n, sums, products, shrinkage)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` (doc_id, text) with held_out, score (0 to 1, higher is better) and predicted (1
    from ``threshold`` on).

    Only the text counts for a score.  Null texts count as empty, and empty texts are scored
    like any other; rows with a null doc_id are scored and count as not held out; repeated rows
    give one row each; null labels are not learnt from, and without labels every score is 0.5.
    """
    # Kept in the shared folder: read for learning and again for scoring, small beside the texts.
    measured = _measured(docs).checkpoint()
    model = learn(measured, labels)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.column_stack([b.column(c).to_numpy() for c in STATISTICS])
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose quality score reaches ``threshold``."""
    model = learn(_measured(docs), labels)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                yield part.filter(pa.array(model.score(statistics(part.column("text").to_pylist())) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
