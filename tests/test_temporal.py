"""The point-in-time join, month-end snapshots and change reports: laws that hold whatever the data,
on made-up rows and on the shared tables."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow import queries as Q
from ledgerflow.operators.temporal import as_of_join
from ledgerflow.pipeline import BankingJob
from ledgerflow.plans import  silver, snapshots
from ledgerflow.plans.bronze import clean_accounts, clean_customers
from tests.support import assert_same_rows, rows_of_spark

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_as_of_join_equals_a_search_of_all_versions(spark):
    rng = random.Random(1)
    at = lambda: T0 + dt.timedelta(minutes=30 * rng.randint(0, 400))
    versions = []
    for key in [None, *range(6)]:
        edges = sorted({at() for _ in range(rng.randint(2, 12))})
        for a, b in zip(edges, [*edges[1:], None]):
            if rng.random() < 0.8:  # gaps are deletes
                versions.append((key, a, b, f"v{len(versions)}"))
    times = [v[1] for v in versions] + [v[2] for v in versions if v[2]]
    facts = [(k, rng.choice([None, *range(8)]), rng.choice([None, at(), rng.choice(times)])) for k in range(500)]
    facts += 300 * [(1000, 3, T0 + dt.timedelta(hours=50))]  # a busy key and instant, repeated rows
    got = as_of_join(spark.createDataFrame(facts, "id long, k long, t timestamp"),
                     spark.createDataFrame(versions, "k long, valid_from timestamp, valid_to timestamp, name string"), "k", "t")
    found = lambda k, t: next((n for key, a, b, n in versions if None not in (k, t) and key == k and a <= t and (b is None or t < b)), None)
    assert got.columns == ["id", "k", "t", "name"]
    key = lambda r: (r[0], r[1] or -1, str(r[3]))
    assert sorted([(r.id, r.k, None, r.name) for r in got.collect()], key=key) == sorted(
        [(i, k, None, found(k, t)) for i, k, t in facts], key=key)


def test_as_of_join_of_empty_tables(spark):
    facts = spark.createDataFrame([(1, 1, T0)], "id long, k long, t timestamp")
    versions = spark.createDataFrame([], "k long, valid_from timestamp, valid_to timestamp, name string")
    assert [r.name for r in as_of_join(facts, versions, "k", "t").collect()] == [None]
    assert as_of_join(facts.limit(0), versions, "k", "t").count() == 0
    with pytest.raises(ValueError, match="name"):
        as_of_join(facts.withColumn("name", F.lit("x")), versions, "k", "t")


def test_later_changes_never_alter_a_transaction(spark, folder):
    job, cut = BankingJob(spark, folder), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    before = lambda feed: feed.filter(F.col("op_ts") <= F.lit(cut))
    facts = job.transaction_silver.filter(F.col("transaction_date") <= F.lit(cut))
    known = silver.transaction_point_in_time(
        facts, silver.account_history(clean_accounts(before(job.account_feed))), silver.customer_history(clean_customers(before(job.customer_feed))))
    later = silver.transaction_point_in_time(facts, job.account_history, job.customer_history)
    assert_same_rows(rows_of_spark(known), rows_of_spark(later))


def test_snapshots_append_and_keep_what_was_known(spark, folder, tmp_path):
    target, job = str(tmp_path / "snapshots"), BankingJob(spark, folder)
    early = BankingJob(spark, folder)
    for feed in ("customer_feed", "account_feed"):
        early.__dict__[feed] = getattr(job, feed).filter(F.col("source_ts") < F.lit(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)))
    first = rows_of_spark(snapshots.append_month_ends(spark, early, target))
    whole = snapshots.append_month_ends(spark, job, target)
    assert_same_rows(first, rows_of_spark(whole.filter("month_end < date'2024-07-01'")))
    assert_same_rows(rows_of_spark(whole), rows_of_spark(Q.customer_summary_snapshots(spark, folder)))
    assert snapshots.append_month_ends(spark, job, target).count() == whole.count()
    end = whole.agg(F.max("last_updated")).first()[0].replace(tzinfo=dt.timezone.utc)
    last = whole.filter(F.col("last_updated") == F.lit(end)).drop("month_end")
    assert_same_rows(rows_of_spark(last), rows_of_spark(BankingJob(spark, folder, end).customer_summary))
