"""Training-ready token matrices: best-fit-decreasing packing with a segment tree.

Pieces are placed longest first, each into the fullest row that still has room.  A segment
tree over the free room of the open rows finds that row in logarithmic time.  Documents longer
than a row are split without loss; their parts say where they start.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .tokens import END_ID, vocabulary, word_ids

ROWS = ("row_id long, n_tokens int, input_ids binary, cu_seqlens array<int>, position_resets array<int>, "
        "doc_ids array<long>, doc_starts array<long>")


class RoomTree:
    """Rows by their free room.  Each node counts the rows below it."""

    def __init__(self, width: int):
        self.size = 1 << width.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node //= 2

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The row with the least room of at least ``length``, and its room."""
        node = length + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], width: int) -> list[list[int]]:
    """Rows of indices into ``lengths``; every row's sum is at most ``width``."""
    tree, rows = RoomTree(width), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            rows.append([])
            found = len(rows) - 1, width
        row, room = found
        rows[row].append(i)
        if room > lengths[i]:
            tree.put(row, room - lengths[i])
    return rows


def token_matrices(docs: DataFrame, vocab: str | None = None, width: int = 4096, pad_id: int = 0,
                   block_tokens: int = 4_000_000) -> DataFrame:
    """All tokens of ``docs`` (doc_id, text) as rows of a matrix ``width`` ids wide.

    ``input_ids`` holds ``width`` little-endian unsigned 32-bit ids, ``pad_id`` after the first
    ``n_tokens``.  ``cu_seqlens`` are the cumulative lengths of the row's segments from 0, and
    positions start again from 0 at each of ``position_resets``.  Segment ``k`` holds the ids of
    document ``doc_ids[k]`` from its ``doc_starts[k]``-th on.  Every document ends with id 2;
    null and empty texts have that id alone; null doc_ids stay null; repeated rows are written
    once each; an empty table gives no rows.  Tasks pack ``block_tokens`` tokens at a time.
    """
    path, end = vocab or vocabulary(), END_ID.to_bytes(4, "little")

    def matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row_id = word_ids(path), TaskContext.get().partitionId() << 36
        pieces: list[tuple] = []
        held = 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal row_id
            packed = best_fit([len(p[2]) // 4 for p in pieces], width)
            for at in range(0, len(packed), 512):
                out = []
                for row in packed[at : at + 512]:
                    own = [pieces[i] for i in row]
                    edges = np.cumsum([0, *(len(p[2]) // 4 for p in own)]).tolist()
                    ids = b"".join(p[2] for p in own) + pad_id.to_bytes(4, "little") * (width - edges[-1])
                    out.append((row_id, edges[-1], ids, edges, edges[:-1], [p[0] for p in own], [p[1] for p in own]))
                    row_id += 1
                kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()),
                         pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                    ["row_id", "n_tokens", "input_ids", "cu_seqlens", "position_resets", "doc_ids", "doc_starts"])

        for b in batches:
            for key, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                ids = words.encode(text.as_py()) + end
                pieces += [(key, s // 4, ids[s : s + 4 * width]) for s in range(0, len(ids), 4 * width)]
                held += len(ids) // 4
                if held >= block_tokens:
                    yield from block()
                    pieces, held = [], 0
        if pieces:
            yield from block()

    return docs.select("doc_id", "text").mapInArrow(matrices, ROWS)
