"""The state of change capture: a batch writes the keys it touches and no others."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.streaming.keyed_state import KeyedState

SCHEMA = "k long, v long"


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def apply(spark, state, rows, batch):
    """Keep every distinct value that a key has had."""
    changes = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    earlier = state.earlier(changes, batch)
    state.replace((changes if earlier is None else changes.unionByName(earlier)).distinct().coalesce(1), batch)


def test_equals_a_plain_dictionary_over_many_batches(spark, tmp_path):
    rng = random.Random(5)
    state, want = KeyedState(spark, str(tmp_path), "k", buckets=3, ring=3), set()
    for batch in range(8):  # more than two rounds of the ring
        rows = [(rng.randrange(6), rng.randrange(50)) for _ in range(rng.randrange(1, 4))]
        want |= set(rows)
        for _ in range(1 + batch % 2):  # every other batch is applied again, as after a failure
            apply(spark, state, rows, batch)
        got = [tuple(r) for r in state.read().collect()]
        assert sorted(got) == sorted(want), batch


def test_a_batch_of_one_key_leaves_all_other_files_alone(spark, tmp_path):
    state = KeyedState(spark, str(tmp_path), "k", buckets=4, ring=2)
    state.start_from(spark.range(100).select(F.col("id").alias("k"), F.lit(0).cast("long").alias("v")))
    before = files(tmp_path / "base")
    apply(spark, state, [(7, 1)], 0)
    after = files(tmp_path / "base")
    assert before and before == after
    written = spark.read.parquet(f"{tmp_path}/recent/slot=0")
    assert sorted((r.k, r.v) for r in written.collect()) == [(7, 0), (7, 1)]
    apply(spark, state, [(7, 2)], 1)  # the ring is full: its rows go to the base
    changed = {p for p in before if files(tmp_path / "base").get(p) != before[p]}
    assert {os.path.basename(os.path.dirname(p)) for p in changed} == {
        f"bucket={r.bucket}" for r in written.select("bucket").distinct().collect()}
    assert state.read().count() == 102


def test_odd_states(spark, tmp_path):
    state = KeyedState(spark, str(tmp_path), "k")
    with pytest.raises(ValueError, match="no state"):
        state.read()
    apply(spark, state, [], 0)  # a batch without changes
    assert state.read().count() == 0
    state.start_from(spark.createDataFrame([], SCHEMA))
    assert state.read().count() == 0
    apply(spark, state, [(1, 2)], 0)
    assert [tuple(r) for r in state.read().collect()] == [(1, 2)]
    with pytest.raises(ValueError, match="batches of its own"):
        state.start_from(spark.createDataFrame([], SCHEMA))
