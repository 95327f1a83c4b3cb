"""Silver tables against their declared schemas, on rows made up for the test."""

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import audit


def test_missing_columns_and_nulls_are_reported(spark):
    full = {t: spark.createDataFrame([], schemas.silver_struct(t)) for t in schemas.SILVER_DECLARED}
    accounts = spark.range(3).select(
        F.col("id").alias("account_id"), F.when(F.col("id") > 0, F.col("id")).alias("customer_id"),
        F.lit(None).cast("date").alias("closed_date"))
    found = {(r.table, r.column_name): r for r in audit.conform_silver_schema(spark, full | {"account": accounts}).collect()}
    assert set(found) == {(t, c) for t, declared in schemas.SILVER_DECLARED.items() for c, _ in declared}
    absent = {c for (t, c), r in found.items() if t == "account" and not r.present}
    assert absent == {"account_type", "account_number", "balance", "status", "opened_date", "cdc_timestamp"}
    assert all(r.present and r.null_count == 0 and not r.breach for (t, _), r in found.items() if t != "account")
    owner, closed = found["account", "customer_id"], found["account", "closed_date"]
    assert (owner.null_count, owner.breach) == (1, True)
    assert (closed.null_count, closed.breach) == (3, False)  # may be NULL


def test_values_that_do_not_convert_become_null(spark):
    rows = spark.createDataFrame([("7", "12.50"), ("x", "12,50")], "account_id string, balance string")
    out = audit.conform(rows, schemas.silver_struct("account"))
    assert out.columns == [c for c, _ in schemas.SILVER_DECLARED["account"]]
    assert [(r.account_id, r.balance and str(r.balance), r.status) for r in out.collect()] == [(7, "12.50", None), (None, None, None)]
