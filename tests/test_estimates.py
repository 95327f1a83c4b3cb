"""Approximate reports stay within their stated error bounds of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow import queries as Q
from ledgerflow.functions.timeutil import utc_date
from ledgerflow.pipeline import BankingJob


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values, v, q):
    """v is a value of the group whose rank interval [share below, share at or below]
    comes within 0.01 of q (plus one row's share, the best a small group allows)."""
    n = len(values)
    lt = sum(1 for x in values if x < v) / n
    le = sum(1 for x in values if x <= v) / n
    tol = 0.01 + 1.0 / n
    return v in values and lt - tol <= q <= le + tol


def test_daily_active_customers_within_5_percent(spark, folder):
    job = BankingJob(spark, folder)
    exact = {r.d: r.n for r in job.transaction_enriched.filter(F.col("transaction_date").isNotNull())
             .groupBy(utc_date("transaction_date").alias("d")).agg(F.count_distinct("customer_id").alias("n"))
             .collect()}
    got = {r.activity_date: r.estimated_customers for r in Q.approx_daily_active_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_amount_quantiles(spark, folder):
    txn = BankingJob(spark, folder).transaction_silver
    groups = {}
    for r in txn.select("transaction_type", "amount").collect():
        groups.setdefault(r.transaction_type, []).append(r.amount)
    for r in Q.amount_quantiles_by_type(spark, folder).collect():
        vals = groups[r.transaction_type]
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.transaction_type, q, v)


def test_top_merchants(spark, folder):
    txn = BankingJob(spark, folder).transaction_silver.filter(F.col("merchant").isNotNull())
    exact = {r.m: r.n for r in txn.groupBy(F.upper("merchant").alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    got = Q.approx_top_merchants(spark, folder).collect()
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r.estimated_count - exact[r.merchant]) <= 0.001 * n
        assert exact[r.merchant] >= kth - 0.002 * n


def test_delay_percentiles(spark, folder):
    job = BankingJob(spark, folder)
    delays = {}
    for name, df in (("customer_feed", job.customer_feed), ("account_feed", job.account_feed),
                     ("transaction_feed", job.transaction_feed)):
        for r in df.select(utc_date("op_ts").alias("d"),
                           ((F.unix_micros("source_ts") - F.unix_micros("op_ts")) / 1e6).alias("x")).collect():
            delays.setdefault((name, r.d), []).append(r.x)
    got = Q.cdc_delay_percentiles(spark, folder).collect()
    assert {(r.feed, r.op_date) for r in got} == set(delays)
    for r in got:
        vals = delays[(r.feed, r.op_date)]
        assert r.rows == len(vals) and r.max_delay == max(vals)
        assert _rank_ok(vals, r.p50_delay, 0.5) and _rank_ok(vals, r.p99_delay, 0.99)
