"""Rules that must hold whatever columns a job reads; whole-table overwrites; landed objects."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import audit, bronze, silver
from ledgerflow.storage import register_table, write_table
from tests.fixture_rows import ts

CLOCK = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    """Made-up customer changes: (id, email, birth date, op, op_ts)."""
    return spark.createDataFrame(
        [(i, "A", "B", email, None, None, born, None, None, op, at, at, None) for i, email, born, op, at in rows],
        schemas.CUSTOMER_FEED)


def test_missing_timestamp_fails_even_without_email(spark):
    bad = feed(spark, [(1, "no address", dt.date(1980, 1, 1), "I", None)])
    with pytest.raises(Exception, match="valid_timestamp"):
        bronze.clean_customers(bad).count()


def test_minor_fails_reports_that_skip_the_birth_date(spark):
    rows = feed(spark, [(1, "a@x.com", dt.date(2020, 1, 1), "I", ts("2024-01-01"))])
    history = silver.customer_history(bronze.clean_customers(rows), CLOCK)
    with pytest.raises(Exception, match="adult_customers"):
        history.count()
    with pytest.raises(Exception, match="adult_customers"):
        silver.active_customers(history).select("email").collect()


def test_missing_birth_date_is_no_deletion(spark):
    rows = feed(spark, [(1, "a@x.com", dt.date(1980, 1, 1), "I", ts("2024-01-01")), (1, "a@x.com", None, "U", ts("2024-01-02")),
                        (1, "a@x.com", dt.date(1980, 1, 1), "U", ts("2024-01-03")), (2, "a@x.com", None, "I", ts("2024-01-01"))])
    versions = silver.customer_versions(bronze.clean_customers(rows))
    assert audit.customer_history_gaps(versions).count() == 0
    assert audit.stale_customer_contacts(versions).count() == 0


def test_overwrite_replaces_partitions_that_are_gone(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for n in (3, 1):
            write_table(spark.range(n).withColumn("part", F.col("id")), f"{scratch}/t", partition_by=["part"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_foreign_tables_are_never_dropped(spark, scratch):
    write_table(spark.range(1), f"{scratch}/t")
    spark.sql(f"CREATE TABLE foreign_table USING parquet LOCATION '{scratch}/t'")
    with pytest.raises(ValueError):
        register_table(spark, "foreign_table", f"{scratch}/t")
    register_table(spark, "own_table", f"{scratch}/t")
    register_table(spark, "own_table", f"{scratch}/t")
    assert spark.table("own_table").count() == 1
