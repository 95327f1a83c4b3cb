"""Incremental runs, cut into any micro-batches and restarted, equal the batch results."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.pipeline import BankingJob
from ledgerflow.plans import refresh
from ledgerflow.streaming import jobs as S
from tests.support import assert_same_rows, rows_of_spark

FEEDS = ["customer_feed", "account_feed", "transaction_feed"]


@pytest.fixture(scope="module")
def split_feeds(spark, data_root, tmp_path_factory):
    """The sf0.01 feeds cut into four files each by arrival time (source_ts)."""
    src = str(tmp_path_factory.mktemp("feeds"))
    for name in FEEDS:
        df = spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
        quart = df.withColumn("_q", F.ntile(4).over(Window.orderBy("source_ts", "op_ts")))
        for i in range(1, 5):
            quart.filter(F.col("_q") == i).drop("_q").write.parquet(f"{src}/{name}/part{i}")
    return src


@pytest.fixture(scope="module")
def batch(spark, data_root):
    return BankingJob(spark, os.path.join(data_root, "sf0.01"))


def test_silver_streams_equal_batch_after_restarts(spark, split_feeds, batch, tmp_path):
    root = str(tmp_path)
    for _ in range(2):  # the second run finds no new input and must change nothing
        S.run_customer_history(spark, f"{split_feeds}/customer_feed/part*", f"{root}/c", max_files_per_trigger=1)
        S.run_account_current(spark, f"{split_feeds}/account_feed/part*", f"{root}/a", max_files_per_trigger=1)
        S.run_transaction_silver(spark, f"{split_feeds}/transaction_feed/part*", f"{root}/t", max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(S.read_history(spark, S.StreamLayout(f"{root}/c"))), rows_of_spark(batch.customer_history))
    assert_same_rows(rows_of_spark(S.read_accounts(spark, S.StreamLayout(f"{root}/a"))), rows_of_spark(batch.account_current))
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{root}/t/table").drop("batch_id")),
                     rows_of_spark(batch.transaction_silver))
    metrics = S.read_metrics(spark, S.StreamLayout(f"{root}/c"), S.StreamLayout(f"{root}/a"),
                             S.StreamLayout(f"{root}/t"))
    assert_same_rows(rows_of_spark(metrics), rows_of_spark(batch.bronze_rule_counts))


def test_reversed_arrival_gives_same_history(spark, split_feeds, batch, tmp_path):
    """Files land in reverse order, one per triggered run of the same stream."""
    root, watched = str(tmp_path / "out"), str(tmp_path / "landing")
    for part in (4, 3, 2, 1):
        spark.read.parquet(f"{split_feeds}/customer_feed/part{part}").write.parquet(f"{watched}/part{part}")
        S.run_customer_history(spark, f"{watched}/part*", root)
    assert_same_rows(rows_of_spark(S.read_history(spark, S.StreamLayout(root))), rows_of_spark(batch.customer_history))


def test_retried_batch_adds_no_duplicates(spark, split_feeds, batch, tmp_path):
    from ledgerflow.plans import bronze, silver
    lay = S.StreamLayout(str(tmp_path / "t"))
    apply = S.transaction_silver_batch(spark, lay, batch.as_of)
    part = spark.read.parquet(f"{split_feeds}/transaction_feed/part1")
    apply(part, 0)
    apply(part, 0)  # the same micro-batch again, as after a failure
    want = silver.transaction_silver(bronze.clean_transactions(part), batch.as_of)
    assert_same_rows(rows_of_spark(spark.read.parquet(lay.table).drop("batch_id")), rows_of_spark(want))


def test_failed_batch_reaches_neither_log_nor_table(spark, tmp_path):
    from ledgerflow import schemas
    from tests.fixture_rows import CLOCK
    lay = S.StreamLayout(str(tmp_path / "c"))
    apply = S.customer_history_batch(spark, lay, CLOCK, 4)

    def customer(key, born):  # made up for the test
        at = CLOCK - dt.timedelta(days=1)
        return spark.createDataFrame([(key, "Y", "Z", "y@x.com", None, None, born, None, None, "I", at, at, None)],
                                     schemas.CUSTOMER_FEED)

    apply(customer(1, dt.date(1980, 1, 1)), 0)
    with pytest.raises(Exception, match="adult_customers"):
        apply(customer(2, dt.date(2015, 1, 1)), 1)
    for stored in (S.read_log(spark, lay), S.read_versions(spark, lay)):
        assert [r.customer_id for r in stored.collect()] == [1]


def test_incremental_refresh_equals_batch_refresh(spark, split_feeds, tmp_path, data_root):
    """Two runs with different clocks publish the tables of one batch run at the last clock."""
    inc, bat, landed = str(tmp_path / "inc"), str(tmp_path / "bat"), str(tmp_path / "landed")
    sources = {n: f"{landed}/{n}/part*" for n in FEEDS}
    for parts, as_of in (((1, 2), dt.datetime(2025, 7, 1)), ((3, 4), dt.datetime(2026, 1, 1))):
        for name in FEEDS:
            for k in parts:
                shutil.copytree(f"{split_feeds}/{name}/part{k}", f"{landed}/{name}/part{k}")
        counts = refresh.incremental_refresh(spark, sources, inc, as_of.replace(tzinfo=dt.timezone.utc))
    want = refresh.batch_refresh(spark, os.path.join(data_root, "sf0.01"), bat)
    assert_same_rows(rows_of_spark(counts), rows_of_spark(want))
    for name in refresh.PUBLISHED:
        assert_same_rows(rows_of_spark(refresh.read_published(spark, inc, name)),
                         rows_of_spark(refresh.read_published(spark, bat, name)))


def test_bucket_count_is_kept(spark, tmp_path):
    lay = S.StreamLayout(str(tmp_path))
    assert S.stored_buckets(spark, lay, 4) == 4
    assert S.stored_buckets(spark, lay, None) == 4
    with pytest.raises(ValueError, match="4 key buckets"):
        S.stored_buckets(spark, lay, 8)


def test_alerts_once_per_transaction(spark, split_feeds, batch, tmp_path):
    root = str(tmp_path)
    for _ in range(2):
        S.run_large_transaction_alerts(spark, f"{split_feeds}/transaction_feed/part*", root, 10000.0,
                                       max_files_per_trigger=1)
    alerts = spark.read.parquet(f"{root}/table").drop("batch_id")
    assert alerts.count() == alerts.select("transaction_id").distinct().count()
    qualifying = batch.transaction_clean.filter(
        (F.col("op_type") == "I") & F.col("transaction_id").isNotNull() & (F.abs("amount") >= 10000))
    first = qualifying.groupBy("transaction_id").agg(F.min("source_ts").alias("source_ts"))
    assert sorted(rows_of_spark(alerts.select("transaction_id", "source_ts"))) == sorted(rows_of_spark(first))


def test_hourly_windows_count_late_rows(spark, split_feeds, batch, tmp_path):
    root = str(tmp_path)
    for part in ("part4", "part1", "part3", "part2"):  # late rows arrive after later ones
        S.run_hourly_windows(spark, f"{split_feeds}/transaction_feed/{part}", f"{root}/{part}")
    # one job over all parts in order, for the combined result
    S.run_hourly_windows(spark, f"{split_feeds}/transaction_feed/part*", f"{root}/all", max_files_per_trigger=1)
    got = spark.read.parquet(f"{root}/all/table")
    txn = batch.transaction_silver.filter(F.col("transaction_date").isNotNull())
    want = txn.groupBy(F.date_trunc("hour", "transaction_date").alias("window_start")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(25,2)").alias("total_amount"))
    assert_same_rows(rows_of_spark(got.select("window_start", "txn_count", "total_amount")), rows_of_spark(want))
