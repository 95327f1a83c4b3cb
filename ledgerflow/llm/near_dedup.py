"""Groups of near-duplicate documents by MinHash with tensored banding.

Two small collections of band keys are worked out for each document.  Every pair of a key from
one collection and a key from the other is the key of a hash table, so 12 + 12 keys serve 144
tables.  Documents that meet in a table are candidates, and links are confirmed on the full sets
of shingles.

Documents with equal sets are one candidate, whatever their number.  Candidates that meet are
clustered, and each cluster is compared in two steps: all members with the few members that meet
the most others, then the members this leaves apart with all others.  Sets travel in blocks of
bounded size; no list of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .cluster import release
from .hashing import BASE, mix, shingles, word_hashes

SIDE, BAND, HUBS, BLOCK = 12, 3, 8, 512
_SEEDS = mix(np.arange(1, 2 * SIDE * BAND + 1, dtype=np.uint64)) | np.uint64(1)
SIGNED = "doc_id long, text_key long, n_shingles long, set_key binary, a array<long>, b array<long>"


def band_keys(own: np.ndarray) -> np.ndarray:
    """The 2 * SIDE band keys of a set of shingle hashes."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max)
    for at in range(0, len(own), 2048):
        np.minimum(least, (own[at : at + 2048, None] * _SEEDS).min(0), out=least)
    keys = np.arange(1, 2 * SIDE + 1, dtype=np.uint64)
    for part in least.reshape(-1, BAND).T:
        keys = mix(keys * BASE + part)
    return keys


def set_key(own: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([mix(own).sum(dtype=np.uint64), mix(own ^ BASE).sum(dtype=np.uint64)]).tobytes()


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for at in range(0, len(texts), 256):
        hashes, edges = word_hashes([(t or "").encode("utf-8", "replace") for t in texts[at : at + 256].to_pylist()])
        yield from (shingles(hashes[x:y], words) for x, y in zip(edges, edges[1:]))


def _signed(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, names, keys = [], [], [np.empty(0, np.uint64)]
            for own in _sets(b.column("text"), words):
                sizes.append(len(own))
                names.append(set_key(own))
                keys.append(band_keys(own))
            both = np.concatenate(keys).view(np.int64).reshape(-1, 2, SIDE)
            edges = pa.array(np.arange(0, SIDE * len(sizes) + 1, SIDE, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_key"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 *(pa.ListArray.from_arrays(edges, np.ascontiguousarray(both[:, k]).ravel()) for k in (0, 1))],
                ["doc_id", "text_key", "n_shingles", "set_key", "a", "b"])

    return _keyed(docs).mapInArrow(sign, SIGNED)


def _keyed(docs: DataFrame) -> DataFrame:
    """An id may come with several texts, so a document is named by both."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def _clusters(classes: DataFrame) -> DataFrame:
    """(doc, cluster, size, met): documents that meet in some table, directly or through others;
    ``met`` counts the meetings."""
    left = classes
    for side in ("a", "b"):  # only keys that two documents share can make a table's key
        keys = left.select("doc", F.explode(side).alias("key"))
        shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
        left = left.drop(side).join(keys.join(shared, "key").groupBy("doc").agg(F.collect_list("key").alias(side)), "doc")
    tables = left.select("doc", F.explode("a").alias("x"), "b").select("doc", "x", F.explode("b").alias("y")).select(
        "doc", F.xxhash64("x", "y").alias("key"))
    meetings = tables.groupBy("key").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    met = tables.join(meetings, "key").groupBy("doc").agg(F.collect_set("hub").alias("hubs"), F.sum("n").alias("met")).checkpoint()
    # A document's hubs belong together: tying each to the least of them needs far fewer links
    # than tying the document to all, as the documents of a large group have the same hubs.
    least = F.array_min("hubs").alias("least")
    ties = met.select("doc", least).unionByName(met.select(F.explode("hubs").alias("doc"), least).distinct())
    groups = connected_components(met.select("doc"), ties, "doc", "least")
    return groups.select("doc", F.col("group_id").alias("cluster"), F.col("group_size").alias("size")).join(
        met.select("doc", "met"), "doc")


def _dealt(parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc"), parts).cast("int")


def _blocks() -> Column:
    """Over how many blocks a cluster of ``size`` documents is spread."""
    return F.ceil(F.col("size") / BLOCK).cast("int")


def _block() -> Column:
    return _dealt(_blocks())


def _by_block(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """``members`` with the row of ``clusters`` (cluster, size, ...) for their cluster.  The row goes
    to every block of the cluster, so that no task gets a whole cluster."""
    spread = clusters.withColumn("block", F.explode(F.sequence(F.lit(0), _blocks() - 1))).drop("size")
    return members.withColumn("block", _block()).join(spread, ["cluster", "block"]).drop("block")


def _links(asked: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(doc, other): links that join the same documents as all pairs of an asked document and a
    member of its cluster that are similar enough.  One pair is enough for all members with the
    same label; pairs with the own label are left out.  Both tables have cluster, size, doc, label,
    shingles and asks, the number of parts over which a cluster's asked documents are dealt."""
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    columns = ["cluster", "block", "part", "asking", "doc", "label", "shingles"]
    cells = members.withColumns({"block": _block(), "part": everywhere(F.col("asks")), "asking": F.lit(False)}).select(
        columns).unionByName(asked.withColumn("part", _dealt(F.col("asks"))).withColumn("block", everywhere(_blocks())).withColumn(
            "asking", F.lit(True)).select(columns))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []
        for b in batches:
            found: list[tuple[int, int]] = []
            for *key, asking, doc, label, own in zip(*(c.to_pylist() for c in b.columns)):
                if key != cell:
                    found += joined(similar(held, percent))
                    cell, held = key, []
                held.append((asking, doc, label, np.frombuffer(own, np.uint64)))
            yield _pairs(found)
        yield _pairs(joined(similar(held, percent)))

    return cells.repartition("cluster", "block", "part").sortWithinPartitions("cluster", "block", "part").mapInArrow(
        compare, "doc long, other long")


def joined(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Each document of ``pairs`` with the least one that they lead to from it."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    for pair in pairs:
        low, high = sorted(map(top, pair))
        above[high] = low
    return [(x, top(x)) for x in list(above)]


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["doc", "other"])


def similar(cell: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Links of one cell of rows (asking, doc, label, sorted shingles)."""
    members = [x for x in cell if not x[0]]
    if len(members) == len(cell) or not members:
        return
    docs, labels = np.array([x[1] for x in members]), np.array([x[2] for x in members])
    sizes = np.array([len(x[3]) for x in members])
    values, owners = np.concatenate([x[3] for x in members]), np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    for _, doc, label, own in (x for x in cell if x[0]):
        low = np.searchsorted(values, own)
        n = np.searchsorted(values, own, "right") - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(owners[at], minlength=len(members))
        near = np.flatnonzero((100 * common >= percent * (len(own) + sizes - common)) & (labels != label))
        for k in near[np.unique(labels[near], return_index=True)[1]]:
            yield doc, int(docs[k])


def near_duplicates(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Words are parted by space and tab to carriage return, with A-Z as small letters.  Documents
    are linked if they share at least ``percent`` of their distinct runs of ``words`` words (the
    whole text if it has fewer).  component_id is the smallest doc_id that links lead to, and
    the document of that id is kept.  Different texts with the same doc_id are documents of
    their own, of which a component keeps one.  Null and blank texts have no shingles and no
    links, and are kept; rows with a null doc_id have no component and are kept; repeated rows
    get the same answer; an empty table gives no rows; other columns play no part.
    """
    return _grouped(docs, percent, words).drop("text_key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``near_duplicates`` does not keep; rows that repeat
    id and text count once."""
    copies = _grouped(docs).filter(~F.col("kept")).select("doc_id", "text_key").distinct()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    return keyed.join(copies, ["doc_id", "text_key"], "left_anti").dropDuplicates(["doc_id", "text_key"]).select("row.*")


def _grouped(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """The answers of ``near_duplicates`` with the text_key of each row."""
    signed = _signed(docs, words).checkpoint()
    # Numbers in the order of the ids: the least number of a component has its least id.
    classes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("a").alias("a"), F.first("b").alias("b")).orderBy(
        "first", "set_key").withColumn("doc", F.monotonically_increasing_id()).checkpoint()
    clusters = _clusters(classes.select("doc", "a", "b")).join(classes.select("doc", "first.*", "set_key"), "doc")

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = list(_sets(b.column("text"), words))
            same = pa.array([set_key(s) == k for s, k in zip(sets, b.column("set_key").to_pylist())], pa.bool_())
            rows = pa.RecordBatch.from_arrays(
                [b.column("doc"), b.column("cluster"), b.column("size"), b.column("met"),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["doc", "cluster", "size", "met", "shingles"])
            yield rows.filter(same)

    texts = _keyed(docs).join(clusters, ["doc_id", "text_key"])
    release(docs.sparkSession)  # of the rounds that found the clusters
    members = texts.mapInArrow(
        collect, "doc long, cluster long, size long, met long, shingles binary").withColumns(
        {"label": F.col("doc"), "asks": F.lit(1)}).checkpoint()  # few hubs ask, so they make one part
    busiest = Window.partitionBy("cluster").orderBy(F.desc("met"), "doc")
    hubs = members.select("cluster", "doc", "met").withColumn("nth", F.row_number().over(busiest)).filter(F.col("nth") <= HUBS)
    links = _links(members.join(hubs.select("doc"), "doc"), members, percent).checkpoint()
    groups = _joined(links)
    release(docs.sparkSession)

    # Members outside their cluster's largest group may still be linked to others than the hubs.
    large = members.filter(F.col("size") > HUBS).select("cluster", "size", "doc").join(groups, "doc", "left").select(
        "cluster", "size", "doc", F.coalesce("component", "doc").alias("label"))
    counts = large.groupBy("cluster", "label").agg(F.count("*").alias("n"), F.max("size").alias("size"))
    largest = counts.groupBy("cluster").agg(F.max("size").alias("size"), F.max(F.struct("n", "label")).alias("top"))
    apart = _by_block(large, largest).filter(F.col("label") != F.col("top.label")).select("cluster", "size", "doc").checkpoint()
    if not apart.isEmpty():
        parts = apart.groupBy("cluster").agg(F.max("size").alias("size"), F.ceil(F.count("*") / BLOCK).cast("int").alias("asks"))
        rest = _by_block(members.drop("label", "asks").join(large.select("doc", "label"), "doc"), parts)
        links = links.unionByName(_links(rest.join(apart.select("doc"), "doc"), rest, percent)).checkpoint()
        groups = _joined(links)
        release(docs.sparkSession)

    named = classes.select("set_key", "doc").join(groups, "doc", "left").select(
        "set_key", F.coalesce("component", "doc").alias("component")).join(
        classes.select(F.col("doc").alias("component"), F.col("first").alias("stays")), "component")
    has_place = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return signed.select("doc_id", "text_key", "n_shingles", F.when(has_place, F.col("set_key")).alias("set_key")).join(
        named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("stays.doc_id", "doc_id").alias("component_id"),
        (F.col("stays").isNull() | (F.struct("doc_id", "text_key") == F.col("stays"))).alias("kept"))


def _joined(links: DataFrame) -> DataFrame:
    """(doc, component) of all linked documents."""
    return connected_components(links.select("doc"), links, "doc", "other").select("doc", F.col("group_id").alias("component"))
