"""Landed-line parsing agrees with a plain-Python reading of the same rules."""

import json
import os

import pytest

from ledgerflow.plans import landing_audit
from ledgerflow.sources.feeds import read_table
from tests.support import _norm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark, data_root):
    return read_table(spark, os.path.join(data_root, request.param), "landing_lines")


def _spark_rows(df, cols):
    out = []
    for r in df.collect():
        d = r.asDict()
        resc = json.loads(d["_rescued_data"]) if d["_rescued_data"] else None
        out.append((d["line_id"], tuple(_norm(d[c]) for c in cols), json.dumps(resc, sort_keys=True)))
    return sorted(out)


def test_inferred_types(spark):
    # Made-up landed lines for the test.
    lines = ['{"a": 1, "b": 5.0, "c": 1, "d": true, "e": "2024-01-01", "f": "2024-01-01T00:00:00Z", "g": "x", "h": [1], "i": null}',
             '{"a": 123456789012345678901, "b": 2, "c": 1.5, "d": false, "e": "2024-02-01", "f": "2024-01-01 00:00:00", "g": 1, "j": 1e2}']
    df = spark.createDataFrame([(k, "accounts", "f", None, k, x) for k, x in enumerate(lines)],
                               "line_id long, feed string, file_name string, file_time timestamp, line_no int, line string")
    got = {r.field: (r.inferred_type, r.lines_with_field) for r in landing_audit.feed_schema_inference(df).collect()}
    assert got == {"a": ("BIGINT", 2), "b": ("DOUBLE", 2), "c": ("DOUBLE", 2), "d": ("BOOLEAN", 2), "e": ("DATE", 2),
                   "f": ("TIMESTAMP", 2), "g": ("STRING", 2), "h": ("STRING", 1), "i": ("STRING", 1), "j": ("DOUBLE", 1)}
