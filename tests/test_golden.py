"""The hand-made feeds give the hand-derived history, accounts and reports."""

from decimal import Decimal

import pytest

from ledgerflow.plans import bronze, silver
from tests.fixture_rows import CLOCK


def test_stale_contacts_and_gaps(spark):
    import datetime as dt

    from ledgerflow import schemas
    from ledgerflow.plans import audit
    from tests.fixture_rows import customer_rows, ts
    # a made-up live customer reusing the deleted customer 2's email
    extra = [(8, "Ivy", "Ng", "bo@x.com", None, None, dt.date(1970, 1, 1), None, None, "I", ts("2024-03-07"),
              ts("2024-03-07"), None)]
    feed = spark.createDataFrame(customer_rows() + extra, schemas.CUSTOMER_FEED)
    hist = silver.customer_history(bronze.clean_customers(feed), CLOCK)
    assert [tuple(r) for r in audit.stale_customer_contacts(hist).collect()] == [(8, "bo@x.com", 1)]
    gaps = [(r.customer_id, str(r.closed_at.date()), str(r.reopened_at.date()), r.gap_seconds)
            for r in audit.customer_history_gaps(hist).collect()]
    assert gaps == [(7, "2024-03-02", "2024-03-06", 4 * 86400)]
