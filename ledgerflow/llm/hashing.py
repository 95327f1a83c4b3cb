"""Vectorised hashing of words, shingles and byte windows with numpy.

Texts are laid end to end in one byte buffer.  A running sum of byte codes times powers of an
odd number gives the hash of any stretch in constant time (arithmetic wraps at 64 bits), so
hashing costs a few array passes whatever the number of words or windows.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Space, and tab to carriage return: the bytes that part words.
SPACES = (0x20, *range(0x09, 0x0E))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * BASE)


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of BASE and of its inverse modulo 2**64."""
    up, down = np.full(n + 1, BASE, np.uint64), np.full(n + 1, np.uint64(pow(int(BASE), -1, 1 << 64)), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, int(n).bit_length()))


def running(data: np.ndarray) -> np.ndarray:
    """Prefix hashes of a byte array: entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_codes()[data] * powers(len(data))[0][: len(data)], out=out[1:])
    return out


def stretches(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end); equal bytes give equal hashes anywhere."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and for each text where its words begin
    (one more entry closes the last).  ASCII capitals count as small letters."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    gap = np.ones(len(data) + 1, bool)
    gap[1:] = (data == SPACES[0]) | ((data >= SPACES[1]) & (data <= SPACES[-1]))
    change = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = change[::2], change[1::2]
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return stretches(running(data), start, end), np.searchsorted(start, edges)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words.  Fewer words give one shingle
    of them all; no words give none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    out = np.full(n, np.uint64(min(len(words), size)))
    for k in range(min(size, len(words))):
        out = out * BASE + words[k : k + n]
    out = np.sort(mix(out))
    return out[np.r_[True, out[1:] != out[:-1]]]
