"""Sums over the time before each row against a comparison of all rows with each other."""

import datetime as dt
import random

from ledgerflow.operators.trailing import busy_keys, trailing_sums

START = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    # Many rows share an instant or lie exactly one window apart.
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(0, 14400, 900)]), rng.choice([None, 1, 5]))
            for i in range(120)]
    facts = [(i, k, None if s is None else START + dt.timedelta(seconds=s), v) for i, k, s, v in rows]
    df = spark.createDataFrame(facts, "id long, k long, at timestamp, v long").repartition(5)
    got = {r.id: r for r in trailing_sums(df, "k", "at", "v", {"h": 3600, "q": 900}).collect()}
    keyed = [(i, k, s, v or 0) for i, k, s, v in rows if k is not None and s is not None]
    assert sorted(got) == [i for i, *_ in keyed]
    for i, k, s, _ in keyed:
        for name, length in (("h", 3600), ("q", 900)):
            past = [v for _, k2, s2, v in keyed if k2 == k and s - length <= s2 < s]
            assert (got[i][f"count_{name}"], got[i][f"sum_{name}"]) == (len(past), sum(past))
        earlier = [s2 for _, k2, s2, _ in keyed if k2 == k and s2 < s]
        assert (got[i].previous is None) == (not earlier)
        if earlier:
            assert got[i].previous.timestamp() == (START + dt.timedelta(seconds=max(earlier))).timestamp()


def test_only_busy_keys_are_cut_into_slices(spark):
    # Key 1 has a row every 10 minutes, the others have one row each.
    rows = [(1, START + dt.timedelta(minutes=10 * i), i) for i in range(40)] + [(k, START, 1) for k in range(2, 30)]
    df = spark.createDataFrame(rows, "k long, at timestamp, v long").repartition(5)
    assert [r["_busy"] for r in busy_keys(df, "k", 20).collect()] == [1]
    cut, whole = [sorted(trailing_sums(df, "k", "at", "v", {"h": 3600}, busy_rows=n).collect()) for n in (20, 1000)]
    assert cut == whole
    assert [r.count_h for r in cut if r.k == 1] == [min(i, 6) for i in range(40)]
    assert [r.sum_h for r in cut if r.k == 1] == [sum(range(max(i - 6, 0), i)) for i in range(40)]
