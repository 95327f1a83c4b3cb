"""Exact nearest vectors by inner product, with pivot tables to rule candidates out.

Vectors become integers, ``floor(256 * x)``.  One more coordinate puts all candidates on a
sphere, where a larger inner product means a smaller distance.  Each candidate's distances to
many pivots are worked out once; the triangle inequality then gives, for every query, the
largest lower bound on its distance.  Candidates are scored in the order of that bound until no
bound can beat the k-th best score, so the answer is exact.

Candidates lie in blocks dealt over the cluster.  Queries travel to every block in groups of
bounded size, and each block returns its own best k, which are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK, GROUP, PIVOTS = 8192, 2048, 32


def to_integers(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): components floor(256 * x).  Leaves out null vectors, null ids and vectors
    with null or non-finite components."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    whole = ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(whole)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * 256)).alias("v")))


def best_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                  pivots: int = PIVOTS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's best k of the block: (query id, vec_ids, scores), ties to the smaller id."""
    real = rows.astype(np.float64)
    norms = (real**2).sum(1)
    top = norms.max()
    lifted = np.c_[real, np.sqrt(top - norms)]
    marks = lifted[np.linspace(0, len(ids) - 1, min(pivots, len(ids))).astype(int)]
    table = np.sqrt(np.maximum(0, 2 * top - 2 * lifted @ marks.T)).T.copy()  # pivot by candidate
    sizes = (queries.astype(np.float64) ** 2).sum(1)
    away = np.sqrt(np.maximum(0, sizes[:, None] + top - 2 * queries @ marks[:, :-1].T))
    for name, query, size, far in zip(query_ids, queries, sizes, away):
        bound = np.zeros(len(ids))
        for distance, own in zip(far, table):
            np.maximum(bound, np.abs(own - distance), out=bound)
        most = (size + top - bound**2) / 2 + 1e-6 * (size + top + 1)  # no score can be higher
        by_bound = np.argsort(-most)
        found, scores, at, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, 256
        while at < len(ids) and (len(found) < k or most[by_bound[at]] >= scores[-1]):
            new = by_bound[at : at + step]
            new = new[ids[new] != name]
            found, scores = np.r_[found, new], np.r_[scores, rows[new] @ query]
            keep = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[keep], scores[keep]
            at, step = at + step, 2 * step
        yield name, ids[found], scores


def top_k(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``: its ``k`` best others of the table.

    ``vectors`` has vec_id and embedding (array of numbers).  Returns query_id, rank (from 1),
    vec_id and score, the integer inner product; ties go to the smaller vec_id, and queries with
    fewer candidates get fewer rows.  Vectors of different lengths are never compared.  Null
    ids, null vectors and vectors with null, NaN or infinite components take no part.  A vec_id
    that is repeated is asked once, and never matches itself; its repeats are candidates each.
    """
    rows = to_integers(vectors).withColumn("size", F.size("v"))
    asked = rows.filter(F.col("vec_id") % every == 0).dropDuplicates(["vec_id", "size"])
    blocks = max(1, -(-rows.count() // BLOCK))
    groups = max(1, -(-asked.count() // GROUP))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("size", deal(blocks, 1).alias("block"), everywhere(groups).alias("group"), "vec_id", "v")
    asks = asked.select("size", everywhere(blocks).alias("block"), deal(groups, 2).alias("group"), "vec_id", "v")

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty or not len(candidates["v"].iloc[0]):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in best_in_block(
            candidates["vec_id"].to_numpy(), np.stack(candidates["v"]), queries["vec_id"].to_numpy(),
            np.stack(queries["v"]), k)]
        return pd.concat(found)

    cell = ["size", "block", "group"]
    best = held.groupBy(cell).cogroup(asks.groupBy(cell)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
