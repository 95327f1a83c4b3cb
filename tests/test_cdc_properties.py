"""Laws of change capture on small generated change logs (made up for the test): versions
of a key never overlap, open versions equal the current state, and replaying or
reshuffling the log changes nothing."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import silver
from tests.support import assert_same_rows, rows_of_spark

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)

change = st.tuples(
    st.integers(1, 4),                      # key
    st.sampled_from(["I", "U", "D"]),       # op
    st.integers(0, 72),                     # op_ts, hours after BASE (spans several days)
    st.integers(0, 3),                      # capture delay in hours
    st.sampled_from(["a", "b", "c"]),       # payload
)


def _accounts(spark, changes, parts=1):
    rows = [(k, 7, p.upper(), f"AC{k}", None, "ACTIVE", None, None, op, BASE + dt.timedelta(hours=h),
             BASE + dt.timedelta(hours=h + d), None) for k, op, h, d, p in changes]
    df = spark.createDataFrame(rows, schemas.ACCOUNT_FEED)
    return df.repartition(parts) if parts > 1 else df


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(change, min_size=1, max_size=25), st.integers(1, 5))
def test_history_laws(spark, changes, parts):
    log = _accounts(spark, changes)
    hist = silver.account_history(log)
    rows = hist.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.account_id, []).append((r.valid_from, r.valid_to))
    for spans in by_key.values():
        spans.sort()
        for (f1, t1), (f2, _t2) in zip(spans, spans[1:]):
            assert t1 is not None and t1 <= f2
    current = silver.account_current(log).drop("cdc_timestamp", "op_ts", "source_ts", "_rescued_data")
    open_versions = hist.filter(F.col("is_active")).drop("valid_from", "valid_to", "is_active")
    assert_same_rows(rows_of_spark(open_versions), rows_of_spark(current))
    replayed = _accounts(spark, changes + changes[: len(changes) // 2], parts)
    assert_same_rows(rows_of_spark(silver.account_history(replayed)), rows_of_spark(hist))
