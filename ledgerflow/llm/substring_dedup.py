"""Removal of repeated byte strings with suffix arrays.

A string of ``length`` bytes is looked for where it can be found at all.  Each such string is
filed under the least hash of the shorter strings in it, so equal strings are filed together
wherever they stand.  Files with one entry in all the texts are done.  The others are dealt over
the cluster, and each shard's text is sorted by induced sorting; neighbours in the suffix array
with a common prefix of ``length`` bytes are copies, of which the first stays.

A file's entry is a stretch of text, so the strings of a passage travel together, and equal
stretches that one task meets travel once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import running, stretches
from .suffix_sort import suffix_array

SHARD_BYTES, CHUNK_KEYS, HELD_BYTES = 4_000_000, 500_000, 32_000_000
PLACE = np.uint64((1 << 31) - 1)


def files(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts filed under one key: keys, first start, end.  Needs length >= 4."""
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    part = max(1, length // 3)
    at = np.arange(len(data) - part + 1)
    hashes, width, wanted = stretches(running(data), at, at + part), 1, length - part + 1
    # The place in the low bits makes the first of equal short strings the least.
    least = (hashes & ~PLACE) | at.astype(np.uint64)
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return hashes[(least[first] & PLACE).astype(np.int64)], first, np.r_[first[1:], len(least)]


def firsts(stretch: list[bytes], document: np.ndarray, start: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """(index, from, to): string starts within the stretches that have no earlier copy among
    them.  ``document`` orders the stretches' documents, ``start`` is their place in them."""
    sizes = np.array([len(x) for x in stretch])
    # UTF-8 has no bytes over 0xF4, which leaves 0 for the end and 1 for the gaps.
    s = np.frombuffer(b"\xff".join(stretch) + b"\xff\xfe", np.uint8) + np.uint8(2)
    begin = np.cumsum(np.r_[0, sizes[:-1] + 1])
    usable = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), usable)
    offset = np.arange(usable.sum()) - np.repeat(np.cumsum(usable) - usable, usable)
    place = np.full(len(s), -1, np.int64)
    place[begin[owner] + offset] = (document[owner] << 32) + start[owner] + offset
    prefix = running(s)
    order = suffix_array(s, length, prefix)
    order = order[place[order] >= 0]
    strings = stretches(prefix, order, order + length)
    starts = np.flatnonzero(np.r_[True, strings[1:] != strings[:-1]])  # the common prefix is shorter
    least = np.minimum.reduceat(place[order], starts)
    stays = np.zeros(len(s) + 1, bool)
    stays[order] = place[order] == np.repeat(least, np.diff(np.r_[starts, len(order)]))
    edges = np.flatnonzero(np.diff(np.r_[False, stays]))
    at = np.searchsorted(begin, edges[::2], "right") - 1
    yield from zip(at.tolist(), (edges[::2] - begin[at]).tolist(), (edges[1::2] - begin[at]).tolist())


def _repeated(docs: DataFrame, length: int) -> DataFrame:
    """(row, keys): the keys in each text under which more than one stretch is filed."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray]] = []

        def dealt() -> pa.RecordBatch:
            keys = np.concatenate([np.empty(0, np.uint64), *(k for _, k in held)])
            rows = np.repeat(np.array([r for r, _ in held], np.int64), [len(k) for _, k in held])
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((rows, bucket))
            which, first = np.unique(bucket[order], return_index=True)
            cut = list(zip(first, [*first[1:], len(keys)]))
            return pa.RecordBatch.from_arrays(
                [pa.array(which, pa.int32()), pa.array([keys[order[a:b]].tobytes() for a, b in cut], pa.binary()),
                 pa.array([rows[order[a:b]].tobytes() for a, b in cut], pa.binary())], ["bucket", "keys", "rows"])

        for b in batches:
            for row, text in zip(b.column("row").to_pylist(), b.column("text")):
                held.append((row, files(np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8), length)[0]))
                if len(held) % 256 == 0 and sum(len(k) for _, k in held) >= CHUNK_KEYS:
                    yield dealt()
                    held.clear()
        yield dealt()

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, keys, rows = None, [], []

        def found() -> pa.RecordBatch:
            k = np.frombuffer(b"".join(keys), np.uint64)
            r = np.frombuffer(b"".join(rows), np.int64)
            order = np.argsort(k)
            k, r = k[order], r[order]
            same = k[1:] == k[:-1]
            more = np.r_[same, False] | np.r_[False, same] if len(k) else np.empty(0, bool)
            return pa.RecordBatch.from_arrays([pa.array(r[more]), pa.array(k[more].view(np.int64))], ["row", "key"])

        for b in batches:
            for own, k, r in zip(*(c.to_pylist() for c in b.columns)):
                if own != bucket:
                    yield found()
                    bucket, keys, rows = own, [], []
                keys.append(k)
                rows.append(r)
        yield found()

    dealt = docs.select("row", "text").mapInArrow(deal, "bucket int, keys binary, rows binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        shared, "row long, key long").groupBy("row").agg(F.collect_set("key").alias("keys"))


def settle(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(row, first, end): string starts that have no earlier copy, from stretches in order of their
    keys.  Equal stretches that came from several tasks count once, at their first place.  A file that
    is left with one entry is done, as no string stands twice in one stretch; the others are sorted."""
    held: dict[tuple[int, bytes], tuple] = {}
    size, last = 0, None

    def out() -> pa.RecordBatch:
        entries = Counter(key for key, _ in held)
        rows = [(row, start, start + len(x) - length + 1) for (key, x), (_, row, start) in held.items() if entries[key] == 1]
        several = [(x, place) for (key, x), place in held.items() if entries[key] > 1]
        if several:
            names = {x: i for i, x in enumerate(sorted({_order(place[:2]) for _, place in several}))}
            document = np.array([names[_order(place[:2])] for _, place in several], np.int64)
            start = np.array([place[2] for _, place in several], np.int64)
            rows += [(several[i][1][1], several[i][1][2] + a, several[i][1][2] + b)
                     for i, a, b in firsts([x for x, _ in several], document, start, length)]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "first", "end"])

    for b in batches:
        for key, doc, row, start, stretch in zip(*(c.to_pylist() for c in b.columns)):
            if size >= SHARD_BYTES and key != last:
                yield out()
                held.clear()
                size = 0
            if _keep_first(held, (key, stretch), (doc, row, start)):
                size += len(stretch)
            last = key
    yield out()


def remove_repeated_strings(docs: DataFrame, length: int = 100, keep_text: bool = False) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the bytes of repeated strings of ``length`` bytes.

    A byte goes if it lies in a string of ``length`` UTF-8 bytes that also starts earlier: in a
    document of smaller doc_id (null ids come last), or further ahead in the same one.  Strings
    are compared as given, overlapping or not, and never across documents.  Returns doc_id,
    n_bytes, n_removed, n_spans (maximal runs of removed bytes) and kept_sha256, the SHA-256 of
    what is left; with ``keep_text`` also what is left as ``kept`` (binary, as a cut may part a
    character).  Null texts count as empty; rows that repeat doc_id and text count as one
    document and are treated alike; an empty table gives no rows; other columns play no part.
    """
    d = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                    F.xxhash64("doc_id", "text").alias("row"))
    repeated = _repeated(d, length).checkpoint()

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[tuple[int, bytes], tuple] = {}
        held = 0

        def out() -> pa.RecordBatch:
            places = list(zip(*met.values())) or [[], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in met], pa.int64()), *(pa.array(c, pa.int64()) for c in places[:2]),
                 pa.array(places[2], pa.int64()), pa.array([x for _, x in met], pa.binary())],
                ["key", "doc_id", "row", "start", "stretch"])

        for b in batches:
            for row, doc, text, wanted in zip(b.column("row").to_pylist(), b.column("doc_id").to_pylist(),
                                              b.column("text"), b.column("keys")):
                data = text.as_py().encode("utf-8", "replace")
                keys, first, end = files(np.frombuffer(data, np.uint8), length)
                own = np.isin(keys.view(np.int64), wanted.values.to_numpy())
                for key, x, y in zip(keys[own].view(np.int64).tolist(), first[own].tolist(), end[own].tolist()):
                    if _keep_first(met, (key, data[x : y + length - 1]), (doc, row, x)):
                        held += y - x + length
                if held >= HELD_BYTES:
                    yield out()
                    met.clear()
                    held = 0
        yield out()

    gathered = d.join(repeated, "row").select("row", "doc_id", "text", "keys").mapInArrow(
        gather, "key long, doc_id long, row long, start long, stretch binary")
    stays = gathered.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: settle(batches, length), "row long, first long, end long").groupBy("row").agg(
        F.collect_list("first").alias("first"), F.collect_list("end").alias("end"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, text, keys, first, end in zip(b.column("doc_id").to_pylist(), *(b.column(c) for c in ("text", "keys", "first", "end"))):
                data = np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8)
                gone = np.zeros(len(data) + 1, np.int64)
                if keys.is_valid:
                    own, x, y = files(data, length)
                    own = np.isin(own.view(np.int64), keys.values.to_numpy())
                    copies = _covered(x[own], y[own], len(data))
                    if first.is_valid:
                        copies &= ~_covered(first.values.to_numpy(), end.values.to_numpy(), len(data))
                    at = np.flatnonzero(copies)
                    gone = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + length, minlength=len(data) + 1)
                gone = np.cumsum(gone)[:-1] > 0
                left = data[~gone].tobytes()
                rows.append((doc, len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(data) else 0,
                             hashlib.sha256(left).hexdigest(), left if keep_text else None))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    result = d.join(repeated, "row", "left").join(stays, "row", "left").select("doc_id", "text", "keys", "first", "end").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result if keep_text else result.drop("kept")


def _order(place: tuple) -> tuple:
    """Documents by id, null ids last, then by place."""
    return (place[0] is None, place[0] or 0, *place[1:])


def _keep_first(met: dict[tuple[int, bytes], tuple], name: tuple[int, bytes], place: tuple) -> bool:
    """Note the first place of a stretch; whether the stretch is new."""
    other = met.get(name)
    if other is None or _order(place) < _order(other):
        met[name] = place
    return other is None


def _covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    change = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change)[:size] > 0
