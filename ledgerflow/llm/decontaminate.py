"""Benchmark passages in documents, found by greedy string tiling.

A document and a benchmark item are compared when they share a run of a few words.  The longest
common run of words not yet marked becomes a tile and is marked in both, again and again until
no run is long enough.  The share of the item under tiles tells a leak, also where its parts
stand in another order.  Runs are compared by Karp-Rabin hashes from running sums.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import BASE, mix, powers, word_hashes

SEED_WORDS, COVERAGE, SLICE_CHARS = 5, 0.75, 50_000_000


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    up, down = powers(len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[: len(words) - size + 1])


def tile(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> int:
    """How many words of ``item`` the tiles cover.  Both are arrays of word hashes."""
    item, text, covered, longest = item.copy(), text.copy(), 0, min(len(item), len(text))
    fresh = np.uint64(1)
    while longest >= least:
        low, high, best = least, longest, None
        while low <= high:  # if a run of some length is shared, so is every shorter one
            size = (low + high) // 2
            _, a, b = np.intersect1d(run_hashes(item, size), run_hashes(text, size), return_indices=True)
            if len(a):
                first = a.argmin()
                best, low = (size, a[first], b[first]), size + 1
            else:
                high = size - 1
        if best is None:
            break
        longest, at, there = best
        covered += longest
        for words, start in ((item, at), (text, there)):  # marked words match nothing any more
            words[start : start + longest] = mix(BASE * np.arange(fresh, fresh + np.uint64(longest), dtype=np.uint64))
            fresh += np.uint64(longest)
    return covered


class Benchmark:
    """Items by their runs of ``SEED_WORDS`` words."""

    def __init__(self, rows: list[tuple[int, str]]):
        hashes, edges = word_hashes([(text or "").encode("utf-8", "replace") for _, text in rows])
        self.items = [(key, hashes[a:b]) for (key, _), a, b in zip(rows, edges, edges[1:]) if b - a >= SEED_WORDS]
        seeds = [run_hashes(words, SEED_WORDS) for _, words in self.items]
        self.own, self.sizes = seeds, np.array([len(words) for _, words in self.items], int)
        owners = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        spots = np.concatenate([np.empty(0, int), *(np.arange(len(s)) for s in seeds)])
        every = np.concatenate([np.empty(0, np.uint64), *seeds])
        order = np.argsort(every, kind="stable")
        self.seeds, self.owners, self.spots = every[order], owners[order], spots[order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.seeds >> np.uint64(44)] = True

    def possible(self, runs: np.ndarray, coverage: float) -> np.ndarray:
        """Items of which the distinct ``runs`` cover at least that share.  All items are counted
        together, so a phrase that many of them share costs little."""
        low, high = (np.searchsorted(self.seeds, runs, side) for side in ("left", "right"))
        n = high - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        if not len(at):
            return at
        at = at[np.lexsort((self.spots[at], self.owners[at]))]
        owners, spots = self.owners[at], self.spots[at]
        first = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
        new = np.r_[np.minimum(np.diff(spots), SEED_WORDS), SEED_WORDS]  # words up to the item's next run
        new[first[1:] - 1] = SEED_WORDS
        return owners[first][np.add.reduceat(new, first) >= coverage * self.sizes[owners[first]]]

    def leaks(self, words: np.ndarray, coverage: float) -> Iterator[tuple[int, float]]:
        """(item, share of it that the document holds) from ``coverage`` on."""
        runs = run_hashes(words, SEED_WORDS)
        at = np.flatnonzero(self.likely[runs >> np.uint64(44)])
        for k in self.possible(np.unique(runs[at]), coverage):
            key, item = self.items[k]
            shared = np.zeros(len(words) + 1, bool)  # only words in shared runs can lie under a tile
            shared[np.unique(at[np.isin(runs[at], self.own[k])][:, None] + np.arange(SEED_WORDS))] = True
            ends = np.flatnonzero(shared[:-1] & ~shared[1:]) + 1
            if shared.sum() >= coverage * len(item):
                parts = np.where(shared[:-1], words, np.uint64(0))
                shared[ends] = True  # one blank word parts the runs
                share = tile(item, parts[shared[:-1]]) / len(item)
                if share >= coverage:
                    yield key, share


def _slices(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's rows, broadcast in parts of about ``SLICE_CHARS`` characters."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + size // SLICE_CHARS
    for k in range(n):
        own = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).select("item_id", "text")
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in own.collect()])


def _leaks(items: Benchmark, texts: pa.Array, coverage: float) -> Iterator[list[tuple[int, float]]]:
    """For each text, the items it holds."""
    for at in range(0, len(texts), 256):
        hashes, edges = word_hashes([(t or "").encode("utf-8", "replace") for t in texts[at : at + 256].to_pylist()])
        yield from (list(items.leaks(hashes[x:y], coverage)) for x, y in zip(edges, edges[1:]))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage) of each document of ``docs`` (doc_id, text) that holds at least
    that share of the words of an item of ``benchmark`` (item_id, text), in runs of five or more.

    Words are parted by white space, with A-Z as small letters.  Items of fewer than five words,
    null and empty texts match nothing.  Null ids are kept; repeated rows report once each; an
    empty table on either side gives no rows; other columns play no part.  A large benchmark is
    searched in slices, one pass over the documents each.
    """
    def search(rows: Broadcast):
        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Benchmark(rows.value)
            for b in batches:
                out = [(key, *leak) for key, leaks in zip(b.column("doc_id").to_pylist(), _leaks(items, b.column("text"), coverage))
                       for leak in leaks]
                columns = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "item_id", "coverage"])

        return docs.select("doc_id", "text").mapInArrow(found, "doc_id long, item_id long, coverage double")

    return functools.reduce(DataFrame.unionByName, map(search, _slices(benchmark)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    def clean(rows: Broadcast):
        def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Benchmark(rows.value)
            for b in batches:
                yield b.filter(pa.array([not x for x in _leaks(items, b.column("text"), coverage)], pa.bool_()))

        return kept

    for rows in _slices(benchmark):
        docs = docs.mapInArrow(clean(rows), docs.schema)
    return docs
