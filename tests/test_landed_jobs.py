"""Landed files through a growing schema and through the whole job, against a plain-Python reading.
Landed lines written here are made up for the test."""

import datetime as dt
import json
import os

import duckdb
import pandas as pd
import pytest
from ledgerflow import schemas
from ledgerflow.plans import refresh
from ledgerflow.streaming import evolving
from tests.support import  rows_of_duck

LINES = "feed string, file_name string, line string"


def _lines(spark, name, *lines):
    return spark.createDataFrame([("accounts", name, line) for line in lines], LINES)


def test_fields_become_columns_one_run_later(spark, tmp_path):
    root = str(tmp_path)
    run = lambda *a, **k: evolving.load(spark, _lines(spark, *a), "accounts", root, **k)
    assert evolving.read(spark, "accounts", root).count() == 0
    run("f1", '{"account_id": 1, "branch": "N1"}', " ")
    assert "branch" not in evolving.read(spark, "accounts", root).columns
    run("f2", '{"account_id": 2, "branch": [1.0, 2], "note": "x", "Balance": 3, "line": "own"}', "no json")
    run("f2", '{"account_id": 2, "branch": "again"}')  # a file is read once, whatever comes under its name
    run("f3", '{"account_id": 3, "branch": null, "note": 1.50, "line": 7}')
    run("blank", "")
    got = {r.account_id: r for r in evolving.read(spark, "accounts", root).collect()}
    assert sorted(got, key=str) == [1, 2, 3, None]
    text = lambda k, *names: tuple(got[k][n] for n in names)
    assert text(1, "branch", "note", "line", "_rescued_data", "_file_name") == (None, None, None, '{"branch":"N1"}', "f1")
    assert text(2, "branch", "note", "line") == ("[1.0, 2]", None, None)
    assert json.loads(got[2]._rescued_data) == {"note": "x", "Balance": "3", "line": "own"}
    assert text(3, "branch", "note", "line", "_rescued_data") == (None, "1.50", "7", None)


def test_an_unfinished_run_leaves_nothing_behind(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(Exception):
        evolving.load(spark, _lines(spark, "f1", '{"account_id": 1}').selectExpr(
            "feed", "file_name", "if(file_name = 'f1', raise_error('lost'), line) AS line"), "accounts", root)
    assert evolving.read(spark, "accounts", root).count() == 0
    evolving.load(spark, _lines(spark, "f1", '{"account_id": 1}'), "accounts", root)
    assert evolving.read(spark, "accounts", root).count() == 1


def test_new_columns_are_bounded(spark, tmp_path):
    root, many = str(tmp_path), {f"field {k}": k for k in range(50)}
    evolving.load(spark, _lines(spark, "f1", json.dumps({"usual": 1}), json.dumps({"usual": 2} | many)), "accounts", root, max_new_fields=3)
    evolving.load(spark, _lines(spark, "f2", json.dumps({"usual": 3} | many)), "accounts", root)
    table = evolving.read(spark, "accounts", root)
    row = table.filter("_file_name = 'f2'").first()
    assert row.usual == "3" and len(table.columns) == len(schemas.FEEDS["accounts"][0]) + 2 + 3
    assert len(json.loads(row._rescued_data)) == 48


def test_a_fail_rule_leaves_raw_tables_only(spark, tmp_path):
    young = '{"customer_id": 1, "email": "a@x.org", "date_of_birth": "2020-01-01", "op_type": "I", "op_ts": "1704067200"}'
    lines = spark.createDataFrame([("customers", "f1", young)], LINES)
    with pytest.raises(Exception, match="adult_customers"):
        refresh.landed_refresh(spark, lines, str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["raw"]
    row = spark.read.parquet(str(tmp_path / "raw" / "customer_feed")).first()
    assert row._file_name == "f1" and row.op_ts == dt.datetime(2024, 1, 1)


def test_reference_rows_of_duck_are_comparable():
    assert rows_of_duck(duckdb.connect(), "SELECT 1") == [(("num", 1),)]
