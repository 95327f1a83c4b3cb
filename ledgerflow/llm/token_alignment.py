"""Alignment of two tokenizers' tokens over the same bytes.

Tokens of both kinds are laid over each text.  Two tokens are linked where their bytes overlap,
and a text is cut wherever tokens of both end together.  All documents of a batch are merged in
lockstep: one NumPy vector of places in the first tokenizer's tokens and one in the second's move
on together, each step giving one link for every document and a cut for some, and documents that
are done leave the vectors.  Long documents start from several places at once, so that a batch
takes a bounded number of steps.

How often two ids are linked, counted in documents over the whole corpus, then tells the usual
partner of an id from chance overlaps.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..storage import run_dir
from .tokens import vocabulary

LANE, BATCH_CHARS, BROADCAST_PAIRS = 1024, 4_000_000, 2_000_000
#: A single space between other characters; no token of either kind reaches across one.
GAP = re.compile(r"(?<=\S) (?=\S)")


def _letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, the others from U+0100 on in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(other)}


class Pair(dict):
    """Ids of both tokenizers for a space and what follows it, as bytes of little-endian 32-bit
    numbers; None where either tokenizer doesn't give back the bytes it was given."""

    def __init__(self, first: str, second: str, limit: int = 500_000):
        super().__init__()
        self.limit = limit
        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        byte = _letters()
        names = [self.first.id_to_token(k) for k in range(self.first.get_vocab_size())]
        self.bytes_a = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode()
                        for k, p in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.sizes = [np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b)]
        # Each id with the mark that follows it inside a group, and with the one that ends the group.
        self.names = [np.array([f"{k}{mark}" for mark in marks for k in range(len(table))], object)
                      for table, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))]

    def __missing__(self, part: str) -> tuple[bytes, bytes] | None:
        a, b = self.first.encode(" " + part, add_special_tokens=False).ids, self.second.encode(part)
        whole = (" " + part).encode()
        same = b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
        ids = (np.array(a, "<i4").tobytes(), np.array(b, "<i4").tobytes()) if same else None
        if len(self) < self.limit and len(part) < 64:
            self[part] = ids
        return ids

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the whole text, none if it can't be aligned."""
        parts = list(map(self.__getitem__, GAP.split(text))) if text else [None]
        if None in parts:
            return np.empty(0, "<i4"), np.empty(0, "<i4")
        return tuple(np.frombuffer(b"".join(x), "<i4") for x in zip(*parts))


@functools.lru_cache(maxsize=1)
def token_pair(first: str, second: str) -> Pair:
    """One table per worker process."""
    return Pair(first, second)


def merge(ends_a: np.ndarray, ends_b: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of documents laid end to end: for each link the two tokens' numbers, and
    whether both end there.  ``ends_a`` and ``ends_b`` hold the byte at which each token ends,
    ``edges`` the number of each document's first token of the first kind, and their total."""
    lanes = [np.arange(x, y, LANE) for x, y in zip(edges, edges[1:])]
    a = np.concatenate([np.empty(0, np.int64), *lanes])
    stop = np.minimum(a + LANE, np.repeat(edges[1:], [len(x) for x in lanes]))
    b = np.searchsorted(ends_b, np.r_[0, ends_a][a], "right")
    found = []
    while len(a):
        left, right = ends_a[a], ends_b[b]
        found.append((a, b, left == right))
        a, b = a + (left <= right), b + (right <= left)
        if (done := a == stop).any():
            a, b, stop = a[~done], b[~done], stop[~done]
    return tuple(map(np.concatenate, zip(*found))) if found else (a, b, np.empty(0, bool))


def _aligned(pair: Pair, texts: list[str | None], keep_groups: bool) -> list:
    """Columns for the texts: counts, digest of the groups, linked pairs of ids and how often."""
    ids = [pair.encode(t) for t in texts]
    tokens = [np.concatenate([np.empty(0, "<i4"), *side]).astype(np.int64) for side in zip(*ids)]
    edges = [np.cumsum([0, *map(len, side)]) for side in zip(*ids)]
    ends = [np.cumsum(size[own]) for size, own in zip(pair.sizes, tokens)]
    a, b, cut = merge(*ends, edges[0])
    doc = np.searchsorted(edges[0], a, "right") - 1

    last_a, last_b = np.sort(a[cut]), np.sort(b[cut])  # last tokens of each group
    closes = [np.zeros(len(own), bool) for own in tokens]
    closes[0][last_a] = closes[1][last_b] = True
    group_a, group_b = (np.cumsum(c) - c for c in closes)
    written = np.empty(len(tokens[0]) + len(tokens[1]), object)
    written[np.arange(len(tokens[0])) + np.r_[0, last_b + 1][group_a]] = pair.names[0][tokens[0] + len(pair.bytes_a) * closes[0]]
    written[np.arange(len(tokens[1])) + last_a[group_b] + 1] = pair.names[1][tokens[1] + len(pair.bytes_b) * closes[1]]
    total = edges[0] + edges[1]
    groups = ["".join(written[x:y].tolist())[:-1] for x, y in zip(total, total[1:])]
    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]

    # An id pair as one number: both vocabularies have fewer than 2**16 ids.
    codes, times = np.unique(doc << 32 | tokens[0][a] << 16 | tokens[1][b], return_counts=True)
    rows = np.searchsorted(codes >> 32, np.arange(len(texts) + 1)).astype(np.int32)
    count = lambda of: pa.array(np.bincount(of, minlength=len(texts)), pa.int64())
    return [pa.array(np.diff(edges[0]), pa.int64()), pa.array(np.diff(edges[1]), pa.int64()), count(doc[cut]), count(doc),
            pa.array(digests), pa.array(groups if keep_groups else [None] * len(texts), pa.string()),
            pa.ListArray.from_arrays(rows, pa.array(codes & 0xFFFFFFFF, pa.int64())),
            pa.ListArray.from_arrays(rows, pa.array(times, pa.int32()))]


COLUMNS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string", "groups": "string",
           "pairs": "array<long>", "times": "array<int>"}


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None, keep_groups: bool = False) -> DataFrame:
    """How the tokens of two vocabularies lie over each text of ``docs`` (doc_id, text).

    ``first`` is a byte-level vocabulary file of the ``tokenizers`` library and ``second`` a
    ``sentencepiece`` model; both read the text after one space.  Returns doc_id; n_a and n_b, the
    tokens; n_groups, the parts into which common token ends cut the text; n_links, the
    overlapping pairs; n_best, the links whose ids are linked in as many documents as any link of
    that first id; count_sum, the sum over links of the documents that link these ids; and
    groups_sha256 of the groups written as ``a1,a2|b1;a3|b2,b3``, which ``groups`` holds if
    ``keep_groups`` is set.

    Texts that are null or empty, or that either vocabulary can't give back byte by byte, have no
    tokens: zeros and an empty digest.  Null ids are kept, repeated rows count as documents of
    their own, an empty table gives no rows, and other columns play no part.
    """
    first, second = first or vocabulary("byte_bpe_50k.json"), second or vocabulary("piece_bpe_32k.model")

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(first, second)
        for b in batches:
            texts, start, size = b.column("text").to_pylist(), 0, 0
            for k, text in enumerate(texts):
                size += len(text or "")
                if size >= BATCH_CHARS or k + 1 == len(texts):
                    yield pa.RecordBatch.from_arrays(
                        [b.column("doc_id")[start : k + 1], *_aligned(pair, texts[start : k + 1], keep_groups)], ["doc_id", *COLUMNS])
                    start, size = k + 1, 0

    schema = ", ".join(f"{c} {t}" for c, t in COLUMNS.items())
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "token-alignment")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, f"doc_id long, {schema}").withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(f"{path}/documents")
    stored = spark.read.parquet(f"{path}/documents")

    counts = stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts.write.parquet(f"{path}/pairs")
    counts = spark.read.parquet(f"{path}/pairs").withColumn("id", F.shiftright("pair", 16))
    # One row for each id of the first vocabulary, so at most 2**16.
    most = F.broadcast(counts.groupBy("id").agg(F.max("documents").alias("most")))
    usual = counts.join(most, "id").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    if counts.count() <= BROADCAST_PAIRS:
        usual = F.broadcast(usual)
    links = stored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").cast("long").alias("times"))
    sums = links.join(usual, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return stored.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256",
        *(["groups"] if keep_groups else []))
