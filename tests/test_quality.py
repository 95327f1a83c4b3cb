"""Rule actions: warn counts, drop removes, fail aborts before anything is published.

All rows here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.quality import ExpectationFailed, enforce
from ledgerflow.plans import bronze, silver
from tests.fixture_rows import CLOCK, customer_rows, ts


def _customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_FEED)


def _one(cid, dob, op_ts="2024-03-01"):
    return (cid, "A", "B", "a@x.com", "(555) 01-23", None, dob, None, None, "I", ts(op_ts), ts(op_ts), None)


def test_phone_digits_become_spaces(spark):
    row = bronze.clean_customers(_customers(spark, [_one(1, dt.date(1980, 1, 1))])).first()
    assert row.phone == " 555  01 23"


def test_trim_keeps_tabs(spark):
    rows = [(1, " A\t ", "B", " X@Y.COM ", None, None, dt.date(1980, 1, 1), None, None, "I", ts("2024-03-01"),
             ts("2024-03-01"), None)]
    row = bronze.clean_customers(_customers(spark, rows)).first()
    assert row.first_name == "A\t" and row.email == "x@y.com"


def test_null_op_ts_fails_the_run(spark):
    rows = [_one(1, dt.date(1980, 1, 1), None)]
    counts = bronze.rule_counts(_customers(spark, rows), spark.createDataFrame([], schemas.ACCOUNT_FEED),
                                spark.createDataFrame([], schemas.TRANSACTION_FEED)).collect()
    with pytest.raises(ExpectationFailed, match="valid_timestamp"):
        enforce(counts)
    with pytest.raises(Exception, match="valid_timestamp"):
        bronze.clean_customers(_customers(spark, rows)).collect()


@pytest.mark.parametrize("dob,fails", [(dt.date(2006, 3, 15), False), (dt.date(2006, 3, 16), True)])
def test_adult_boundary_is_6570_days(spark, dob, fails):
    clean = bronze.clean_customers(_customers(spark, [_one(1, dob)]))
    counts = {r.rule: r.violations for r in silver.history_rule_counts(clean, CLOCK).collect()}
    assert counts["adult_customers"] == (1 if fails else 0)
    hist = silver.customer_history(clean, CLOCK)
    if fails:
        with pytest.raises(Exception, match="adult_customers"):
            hist.collect()
    else:
        assert hist.count() == 1


def test_key_only_delete_is_dropped_and_customer_stays_live(spark):
    rows = [_one(1, dt.date(1980, 1, 1)),
            (1, None, None, None, None, None, None, None, None, "D", ts("2024-03-02"), ts("2024-03-02"), None)]
    hist = silver.customer_history(bronze.clean_customers(_customers(spark, rows)), CLOCK)
    assert [r.is_active for r in hist.collect()] == [True]


def test_same_key_and_sequence_has_one_winner_whatever_the_partitioning(spark):
    base = customer_rows()
    a = (1, "X", "First", "x@x.com", None, None, dt.date(1980, 1, 1), None, None, "U", ts("2024-03-07"),
         ts("2024-03-08"), None)
    b = (1, "X", "Second", "x@x.com", None, None, dt.date(1980, 1, 1), None, None, "U", ts("2024-03-07"),
         ts("2024-03-09"), None)
    winners = set()
    for n in (1, 3, 7):
        df = _customers(spark, base + [a, b]).repartition(n)
        hist = silver.customer_history(bronze.clean_customers(df), CLOCK)
        winners.add(hist.filter((F.col("customer_id") == 1) & F.col("is_active")).first().last_name)
    assert winners == {"Second"}


def test_delete_beats_update_at_same_instant(spark):
    rows = [_one(1, dt.date(1980, 1, 1)),
            (1, "A", "B", "a@x.com", None, None, dt.date(1980, 1, 1), None, None, "U", ts("2024-03-02"),
             ts("2024-03-02"), None),
            (1, "A", "B", "a@x.com", None, None, dt.date(1980, 1, 1), None, None, "D", ts("2024-03-02"),
             ts("2024-03-02"), None)]
    hist = silver.customer_history(bronze.clean_customers(_customers(spark, rows)), CLOCK)
    assert hist.filter("is_active").count() == 0
