"""Landed-line ingest and change streams across restarts, new files, new fields and
failing rules.  Landed lines and change rows here are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.streaming import ingest
from ledgerflow.streaming import jobs as S
from tests.fixture_rows import CLOCK, customer_rows

LINES = "line_id long, feed string, file_name string, file_time timestamp, line_no int, line string"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _land(spark, folder, name, lines, first_id):
    rows = [(first_id + i, "accounts", name, T0, i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{folder}/{name}")


def test_restart_reads_no_line_twice_and_new_fields_surface(spark, tmp_path):
    landed, root = str(tmp_path / "landed"), str(tmp_path / "raw")
    _land(spark, landed, "f1", ['{"account_id": 1, "balance": 10.5, "op_type": "I"}', ""], 1)
    ingest.run_ingest(spark, f"{landed}/*", "accounts", root)
    ingest.run_ingest(spark, f"{landed}/*", "accounts", root)  # nothing new landed
    lay = S.StreamLayout(root)
    assert ingest.read_raw(spark, lay).count() == 1
    _land(spark, landed, "f2", ['{"account_id": 2, "balance": "7", "op_type": "U", "branch": "N1"}'], 10)
    ingest.run_ingest(spark, f"{landed}/*", "accounts", root)
    raw = ingest.read_raw(spark, lay)
    assert sorted(r.account_id for r in raw.collect()) == [1, 2]
    evolved = {r.account_id: r for r in ingest.read_evolved(spark, lay).collect()}
    assert evolved[1].branch is None and evolved[2].branch == "N1"
    stored = spark.read.parquet(f"{root}/schema").first()
    assert "branch" in [f["name"] for f in json.loads(stored.schema_json)["fields"]]


def test_failing_rule_in_a_stream_publishes_nothing_from_that_batch(spark, tmp_path):
    src, root = str(tmp_path / "feed"), str(tmp_path / "hist")
    spark.createDataFrame(customer_rows(), schemas.CUSTOMER_FEED).write.parquet(f"{src}/part1")
    S.run_customer_history(spark, f"{src}/part*", root, CLOCK)
    before = sorted(map(tuple, S.read_versions(spark, S.StreamLayout(root)).collect()))
    young = [(50, "Y", "Z", "y@x.com", None, None, dt.date(2015, 1, 1), None, None, "I",
              CLOCK - dt.timedelta(days=1), CLOCK - dt.timedelta(days=1), None)]
    spark.createDataFrame(young, schemas.CUSTOMER_FEED).write.parquet(f"{src}/part2")
    with pytest.raises(Exception, match="adult_customers"):
        S.run_customer_history(spark, f"{src}/part*", root, CLOCK)
    after = sorted(map(tuple, S.read_versions(spark, S.StreamLayout(root)).collect()))
    assert after == before
    assert S.read_versions(spark, S.StreamLayout(root)).filter(F.col("customer_id") == 50).count() == 0


def test_file_ingest_reads_each_landed_file_once(spark, tmp_path):
    landed, root = tmp_path / "landing", str(tmp_path / "raw")
    landed.mkdir()
    (landed / "batch-1.json").write_text(
        '{"transaction_id": 1, "amount": 12.5, "transaction_date": "2024-01-01T10:00:00Z", "op_type": "I"}\n'
        '{"transaction_id": 2, "amount": "12,50", "currency": "EUR"}\n'
        "#checksum 0\n\n")
    ingest.run_file_ingest(spark, str(landed), "transactions", root)
    ingest.run_file_ingest(spark, str(landed), "transactions", root)  # restart, nothing new
    lay = S.StreamLayout(root)
    rows = {r.transaction_id: r for r in ingest.read_raw(spark, lay).collect()}
    assert sorted(rows, key=lambda k: (k is None, k)) == [1, 2, None]
    assert str(rows[1].amount) == "12.50" and rows[1]._file_name.endswith("batch-1.json")
    assert json.loads(rows[2]._rescued_data) == {"amount": "12,50", "currency": "EUR"}
    assert json.loads(rows[None]._rescued_data) == {"_raw": "#checksum 0"}
    (landed / "batch-2.json").write_text('{"transaction_id": 3, "amount": 1, "op_type": "I"}\n')
    ingest.run_file_ingest(spark, str(landed), "transactions", root)
    assert ingest.read_raw(spark, lay).count() == 4
