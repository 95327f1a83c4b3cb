"""Stored tables: compaction keeps rows and bounds files, month partitions prune, append
flows accumulate, refreshes keep protected tables."""

import glob
import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerflow import storage
from ledgerflow.pipeline import BankingJob
from ledgerflow.plans import refresh
from tests.support import assert_same_rows, rows_of_spark


def test_compaction_keeps_rows_and_bounds_files(spark, data_root, tmp_path):
    txn = BankingJob(spark, os.path.join(data_root, "sf0.01")).transaction_silver
    src = str(tmp_path / "small")
    txn.repartition(40).write.parquet(src)  # many small files, as after many runs
    out = storage.compact(spark, src, str(tmp_path / "big"), max_rows_per_file=1000)
    assert_same_rows(rows_of_spark(out), rows_of_spark(txn))
    assert out.schema == spark.read.parquet(src).schema
    rows = txn.count()
    files = storage.files_per_partition(str(tmp_path / "big"))
    assert sum(files.values()) <= math.ceil(rows / 1000) + 1
    for f in os.listdir(tmp_path / "big"):
        if f.endswith(".parquet"):
            assert spark.read.parquet(str(tmp_path / "big" / f)).count() <= 1000


def test_compaction_per_partition(spark, data_root, tmp_path):
    txn = BankingJob(spark, os.path.join(data_root, "sf0.01")).transaction_silver
    src = str(tmp_path / "parts")
    txn.repartition(30).write.partitionBy("year", "month").parquet(src)
    out = storage.compact(spark, src, str(tmp_path / "parts2"), 200, partition_by=["year", "month"])
    assert_same_rows(rows_of_spark(out.select(*txn.columns)), rows_of_spark(txn))
    counts = {(r.year, r.month): r["count"] for r in txn.groupBy("year", "month").count().collect()}
    files = storage.files_per_partition(str(tmp_path / "parts2"))
    for (y, m), n in counts.items():
        key = f"year={y if y is not None else '__HIVE_DEFAULT_PARTITION__'}/month=" \
              f"{m if m is not None else '__HIVE_DEFAULT_PARTITION__'}"
        assert files[key] <= math.ceil(n / 200) + 1


def test_month_partitions_prune(spark, data_root, tmp_path):
    txn = BankingJob(spark, os.path.join(data_root, "sf0.01")).transaction_silver
    path = str(tmp_path / "bymonth")
    storage.write_partitioned_by_month(txn, path)
    back = spark.read.parquet(path)
    assert_same_rows(rows_of_spark(back.select(*txn.columns)), rows_of_spark(txn))
    plan = back.filter((F.col("year") == 2025) & (F.col("month") == 3))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    # a later write adds to one partition and leaves the others alone
    before = storage.files_per_partition(path)
    storage.write_partitioned_by_month(txn.filter((F.col("year") == 2025) & (F.col("month") == 3)), path, "append")
    after = storage.files_per_partition(path)
    changed = {k for k in after if after[k] != before.get(k)}
    assert changed == {"year=2025/month=3"}


def test_append_flow_doubles_on_second_run(spark, data_root, tmp_path):
    live = BankingJob(spark, os.path.join(data_root, "sf0.001")).active_customers
    target = str(tmp_path / "append")
    storage.append_to(live, target)
    assert_same_rows(rows_of_spark(spark.read.parquet(target)), rows_of_spark(live))
    storage.append_to(live, target)
    assert spark.read.parquet(target).count() == 2 * live.count()


def test_full_refresh_keeps_protected_table(spark, data_root, tmp_path):
    out = str(tmp_path / "tables")
    small, big = os.path.join(data_root, "sf0.001"), os.path.join(data_root, "sf0.01")
    refresh.batch_refresh(spark, small, out, register=True)
    kept = rows_of_spark(spark.read.parquet(f"{out}/active_customers"))
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, big, out).collect()}
    assert "active_customers" not in counts and len(counts) == 9
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{out}/active_customers")), kept)
    fresh = {r.table_name: r.row_count for r in refresh.batch_refresh(spark, big, str(tmp_path / "b")).collect()}
    assert counts == {k: v for k, v in fresh.items() if k != "active_customers"}
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES customer_summary").collect()}
    assert props.get("quality") == "gold"


def test_failed_rule_publishes_nothing(spark, tmp_path):
    import datetime as dt

    import pytest

    from ledgerflow import schemas
    from tests.fixture_rows import CLOCK, write_feeds
    feeds = str(tmp_path / "feeds")
    write_feeds(spark, feeds)
    # a made-up customer born too late for the age rule
    young = [(99, "Y", "Z", "y@x.com", None, None, dt.date(2010, 1, 1), None, None, "I",
              CLOCK - dt.timedelta(days=1), CLOCK - dt.timedelta(days=1), None)]
    spark.createDataFrame(young, schemas.CUSTOMER_FEED).write.mode("append").parquet(f"{feeds}/customer_feed.parquet")
    out = str(tmp_path / "out")
    with pytest.raises(Exception, match="adult_customers"):
        refresh.batch_refresh(spark, feeds, out, as_of=CLOCK)
    assert not os.path.exists(out) or not any(n for n in os.listdir(out) if not n.startswith("_"))


def test_batch_refresh_tables_equal_their_queries(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "published")
    refresh.batch_refresh(spark, folder, out)
    job = BankingJob(spark, folder)
    for name in refresh.PUBLISHED:
        assert_same_rows(rows_of_spark(refresh.read_published(spark, out, name)), rows_of_spark(getattr(job, name)))
    assert os.path.isdir(f"{out}/transaction_silver/year=2025")


def test_tables_are_stored_compactly(spark, scratch):
    df = spark.range(10).selectExpr("id", "2024 AS year", "1 AS month")
    storage.write_table(df, f"{scratch}/plain")
    storage.write_partitioned_by_month(df, f"{scratch}/months")
    files = glob.glob(f"{scratch}/**/*.parquet", recursive=True)
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
