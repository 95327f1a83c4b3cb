"""Packing token sequences into fixed windows by minimum bin slack.

Documents are tokenized and cut into pieces of at most one window.  Each window takes the
longest piece at hand and then the set of other pieces that fills the rest best.  That set is
found by subset-sum over the *counts* of piece lengths: bit ``s`` of a Python integer says that
sum ``s`` can be reached, one shift per group of equal lengths adds it, and walking the bits
back gives how many pieces of each length to take.

Every partition packs its own rows from a bounded pool, so there is no shuffle, no task needs
more memory for more data, and a lost task is simply run again with the same result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .tokens import END_ID, vocabulary, word_ids

WINDOW = 4096
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is the largest not over
    ``capacity``.  ``counts`` says how many there are of each length."""
    reach, steps, mask = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left > 0:  # groups of 1, 2, 4, ... equal pieces stand for any count
            take = min(group, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left -= take
            group *= 2
            if reach >> capacity:
                break
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:  # the sum needs this group
            taken[length] += take
            total -= length * take
    return taken


class Packer:
    """Packs pieces (key, start, ids, document's tokens) as they come, from a pool of bounded size."""

    def __init__(self, window: int = WINDOW, pool: int = 2048):
        self.window, self.pool = window, pool
        self.waiting: dict[int, deque] = defaultdict(deque)
        self.held = 0

    def add(self, key, ids: bytes) -> Iterator[list[tuple]]:
        total = len(ids) // 4
        for start in range(0, total, self.window):
            piece = (key, start, ids[4 * start : 4 * (start + self.window)], total)
            if total - start >= self.window:
                yield [piece]
            else:
                self.waiting[total - start].append(piece)
                self.held += 1
        if self.held >= self.pool:
            yield from self._drain(self.pool // 4)

    def _drain(self, keep: int) -> Iterator[list[tuple]]:
        while self.held > keep:
            longest = max(self.waiting)
            window = [self._take(longest)]
            if longest < self.window:
                for length, n in fill({k: len(v) for k, v in self.waiting.items()}, self.window - longest).items():
                    window += [self._take(length) for _ in range(n)]
            yield window

    def _take(self, length: int) -> tuple:
        piece = self.waiting[length].popleft()
        if not self.waiting[length]:
            del self.waiting[length]
        self.held -= 1
        return piece

    def finish(self) -> Iterator[list[tuple]]:
        """The rest.  What doesn't fill a window is cut into sequences of a power of two, which
        need no padding; there are few, as only the last windows of a partition have slack."""
        loose = []
        for window in self._drain(0):
            if sum(len(p[2]) for p in window) == 4 * self.window:
                yield window
            else:
                loose += window
        left = sum(len(p[2]) for p in loose) // 4
        while left:
            room = min(self.window, 1 << (left.bit_length() - 1))
            left -= room
            out = []
            while room:
                key, start, ids, total = loose.pop()
                n = min(room, len(ids) // 4)
                out.append((key, start, ids[: 4 * n], total))
                if n < len(ids) // 4:
                    loose.append((key, start + n, ids[4 * n :], total))
                room -= n
            yield out


def pack_documents(docs: DataFrame, vocab: str | None = None, window: int = WINDOW) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in sequences of at most ``window`` tokens.

    One row per piece: which ids of which document (``start``, ``length``, CRC-32 of the ids as
    little-endian unsigned 32-bit numbers, the document's token count) lie where (sequence,
    offset).  A document's ids end with id 2.  Null and empty texts have that id alone; rows
    with a null doc_id are packed and keep it; repeated rows are packed once each; an empty
    table gives no rows; other columns play no part.
    """
    path = vocab or vocabulary()
    end = END_ID.to_bytes(4, "little")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer, sequence = word_ids(path), Packer(window), TaskContext.get().partitionId() << 36
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

        def rows(windows: Iterable[list[tuple]]) -> Iterator[tuple]:
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for key, start, ids, total in pieces:
                    n = len(ids) // 4
                    yield key, start, n, zlib.crc32(ids), total, sequence, offset
                    offset += n
                sequence += 1

        def batch(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

        for b in batches:
            found: list[tuple] = []
            for key, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                found += rows(packer.add(key, words.encode(text.as_py()) + end))
            yield from batch(found)
        yield from batch(list(rows(packer.finish())))

    return docs.select("doc_id", "text").mapInArrow(place, PLACED)
