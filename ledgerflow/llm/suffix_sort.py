"""Suffix arrays by induced sorting, as passes over whole buckets with numpy."""

from __future__ import annotations

import numpy as np

from .hashing import running, stretches


def _small(s: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one that starts right after them."""
    ends = np.flatnonzero(np.r_[s[1:] != s[:-1], True])  # of runs of one symbol
    rising = np.r_[s[ends[:-1]] < s[ends[:-1] + 1], True]
    return np.repeat(rising, np.diff(np.r_[-1, ends]))


def _grouped(s: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``places`` by symbol, in unchanged order within each; their symbols; each one's rank
    among those of its symbol."""
    symbols = s[places]
    order = np.argsort(symbols, kind="stable")
    symbols = symbols[order]
    first = np.r_[True, symbols[1:] != symbols[:-1]] if len(symbols) else np.empty(0, bool)
    starts = np.flatnonzero(first)
    return places[order], symbols, np.arange(len(symbols)) - np.repeat(starts, np.diff(np.r_[starts, len(symbols)]))


def _induce(s: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given that of the leftmost smaller ones (``seeds``).  A suffix
    follows from its successor: larger ones from the left, smaller ones from the right.  Each
    step handles all suffixes of a bucket whose successors are in place."""
    counts = np.bincount(s, minlength=256)
    end = np.cumsum(counts)
    start = end - counts
    head, tail = start.copy(), end.copy()
    out = np.zeros(len(s), np.int32)
    seeds, symbols, _ = _grouped(s, seeds)
    parts = np.searchsorted(symbols, np.arange(257))
    present = np.flatnonzero(counts)

    def from_left(known: np.ndarray) -> None:
        places = known[known > 0] - 1
        places, symbols, rank = _grouped(s, places[~small[places]])
        out[head[symbols] + rank] = places
        np.add(head, np.bincount(symbols, minlength=256), out=head)

    def from_right(known: np.ndarray) -> None:
        places = known[known > 0] - 1
        places, symbols, rank = _grouped(s, places[small[places]])
        out[tail[symbols] - 1 - rank] = places
        np.subtract(tail, np.bincount(symbols, minlength=256), out=tail)

    for c in present:
        done = start[c]
        while done < head[c]:
            done, known = head[c], out[done : head[c]]
            from_left(known)
        from_left(seeds[parts[c] : parts[c + 1]])
    out[0] = len(s) - 1  # the end mark
    for c in present[::-1]:
        done = end[c]
        while tail[c] < done:
            done, known = tail[c], out[tail[c] : done][::-1]
            from_right(known)
        from_right(out[start[c] : head[c]][::-1])
    return out


def _ranks(names: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of ``names``, by their first ``depth`` names at least: pairs of
    names get names, and those are sorted in the same way."""
    step = 1
    while step < depth and names.max() + 1 < len(names):
        pairs = names.astype(np.int64) << 32
        pairs[:-step] |= names[step:] + 1
        order = np.argsort(pairs)
        pairs = pairs[order]
        names = np.empty_like(names)
        names[order] = np.cumsum(np.r_[0, pairs[1:] != pairs[:-1]])
        step *= 2
    return names


def suffix_array(s: np.ndarray, depth: int, prefix: np.ndarray | None = None) -> np.ndarray:
    """Starts of the suffixes of ``s`` in order.  ``s`` holds bytes and ends with its only 0.
    Suffixes that agree in their first ``depth`` bytes may stand in any order."""
    small = _small(s)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + 1
    if len(seeds) < 2:
        return _induce(s, small, seeds)
    sorted_parts = _induce(s, small, seeds)
    is_seed = np.zeros(len(s), bool)
    is_seed[seeds] = True
    parts = sorted_parts[is_seed[sorted_parts]]
    till = np.zeros(len(s), np.int32)  # a part ends where the next one begins
    till[seeds] = np.minimum(np.r_[seeds[1:], len(s) - 1] + 1, len(s))
    hashes = stretches(running(s) if prefix is None else prefix, parts, till[parts])
    names = np.zeros(len(s), np.int64)
    names[parts] = np.cumsum(np.r_[0, hashes[1:] != hashes[:-1]])
    return _induce(s, small, seeds[np.argsort(_ranks(names[seeds], depth), kind="stable")])
