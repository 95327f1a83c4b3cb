"""Tables published by name: a batch run followed by an incremental one equals one batch run."""

import os

import pytest

from ledgerflow import queries as Q
from ledgerflow.plans import reference_sql as R
from ledgerflow.plans import refresh
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_named_tables_equal_a_batch_run(spark, folder, tmp_path):
    spark.sql("CREATE SCHEMA IF NOT EXISTS tested")
    spark.sql(f"CREATE TABLE tested.mine USING parquet LOCATION '{tmp_path}/mine' AS SELECT 1 AS x")
    report = Q.catalog_refresh(spark, folder, schema="tested")
    assert all(r.comment for r in report.collect())
    assert_same_rows(rows_of_spark(report.drop("comment")), rows_of_duck(duck(folder), R.CATALOG_TABLES))
    assert [r.x for r in spark.table("tested.mine").collect()] == [1]
    refresh.batch_refresh(spark, folder, str(tmp_path))
    for name in refresh.PUBLISHED:
        whole = refresh.read_published(spark, str(tmp_path), name)
        assert_same_rows(rows_of_spark(spark.table(f"tested.{name}").select(whole.columns)), rows_of_spark(whole))


def test_a_table_of_others_is_not_replaced(spark, folder, tmp_path):
    spark.sql("CREATE SCHEMA IF NOT EXISTS theirs")
    spark.sql(f"CREATE TABLE theirs.customer_clean USING parquet LOCATION '{tmp_path}/theirs' AS SELECT 1 AS x")
    with pytest.raises(ValueError, match="customer_clean"):
        refresh.batch_refresh(spark, folder, str(tmp_path), register="theirs")
    assert [r.x for r in spark.table("theirs.customer_clean").collect()] == [1]
