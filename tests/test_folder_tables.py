"""Streams read tables that are stored as folders of files, as large tables are."""

import pytest

from ledgerflow import queries as Q
from ledgerflow.plans.refresh import PUBLISHED
from ledgerflow.streaming.ingest import LANDING_SCHEMA
from tests.fixture_rows import ts, write_feeds

# Landed lines made up for the test.
LINES = [("accounts", '{"account_id": 10, "op_type": "I"}'), ("customers", '{"customer_id": 1, "op_type": "I"}'),
         ("transactions", '{"transaction_id": 100, "op_type": "I"}')]

# query, column, its values in order
RESULTS = [
    ("account_current_stream", "account_id", [10, 11, 12, 13, 14, 15]),
    ("account_raw_ingest", "account_id", [10]),
    ("banking_incremental_refresh", "table_name", sorted(PUBLISHED)),
    ("customer_history_stream", "customer_id", [1, 1, 1, 2, 4, 6, 7, 7]),
    ("catalog_refresh", "table_name", sorted(PUBLISHED)),
    ("daily_summary_stream", "transaction_count", [1, 1, 1, 2]),
    ("customer_raw_ingest", "customer_id", [1]),
    ("expectation_metrics_stream", "checked_rows", [9] * 4 + [11] * 3 + [14] * 3),
    ("large_transaction_alerts_stream", "transaction_id", [100, 106]),
    ("hourly_transaction_windows", "txn_count", [1] * 7),
    ("transaction_raw_ingest", "transaction_id", [100]),
    ("transaction_silver_stream", "transaction_id", [100, 101, 102, 104, 105, 106, 107]),
]
OPTIONS = {"large_transaction_alerts_stream": {"threshold": 75}}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    write_feeds(spark, out)
    rows = [(i, feed, f"{feed}.json", ts("2024-03-01"), 1, line) for i, (feed, line) in enumerate(LINES)]
    spark.createDataFrame(rows, LANDING_SCHEMA).repartition(3).write.parquet(f"{out}/landing_lines.parquet")
    return out


@pytest.mark.parametrize("query, column, values", RESULTS, ids=[r[0] for r in RESULTS])
def test_reads_every_file(spark, folder, query, column, values):
    result = getattr(Q, query)(spark, folder, **OPTIONS.get(query, {}))
    assert sorted(r[column] for r in result.select(column).collect()) == values
