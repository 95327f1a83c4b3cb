"""Small hand-made change feeds with known results (made up for the tests).

Each row has a ``batch`` number: the micro-batch in which it arrives.  The final tables
must not depend on how rows are cut into batches.
"""

import datetime as dt
from decimal import Decimal

from ledgerflow import schemas

UTC = dt.timezone.utc
CLOCK = dt.datetime(2024, 3, 10, 12, 0, tzinfo=UTC)


def ts(s):
    if s is None:
        return None
    d = dt.datetime.fromisoformat(s)
    return d.replace(tzinfo=UTC)


def day(s):
    return dt.date.fromisoformat(s) if s else None


# batch, customer_id, first_name, last_name, email, date_of_birth, op_type, op_ts
CUSTOMERS = [
    (1, 1, " Ann ", "Lee", " ANN@X.COM ", "1980-01-01", "I", "2024-03-01"),
    (1, 1, "Ann", "Ray", "ann@x.com", "1980-01-01", "U", "2024-03-05"),
    (2, 1, "Ann", "Kim", "ann@x.com", "1980-01-01", "U", "2024-03-03"),
    (2, 1, "Ann", "Ray", "ann@x.com", "1980-01-01", "U", "2024-03-05"),
    (1, 2, "Bo", "Ng", "bo@x.com", "1975-05-05", "I", "2024-03-01"),
    (2, 2, "Bo", "Ng", "bo@x.com", "1975-05-05", "D", "2024-03-04"),
    (1, 3, "Cy", "Oz", "no-at-sign", "1990-01-01", "I", "2024-03-01"),
    (1, 4, "Di", "Wu", "di@x.com", "1990-01-01", "I", "2024-03-01"),
    (1, 5, "Ed", "Po", "ed@x.com", "2030-01-01", "I", "2024-03-01"),
    (1, 6, "Fay", "Yu", "fay@x.com", "1960-01-01", "I", "2024-03-01"),
    (1, 6, "Fay", "Zed", "fay@x.com", "1960-01-01", "u", "2024-03-02"),
    (1, 7, "Gus", "Li", "gus@x.com", "1970-01-01", "I", "2024-03-01"),
    (1, 7, "Gus", "Li", "gus@x.com", "1970-01-01", "D", "2024-03-02"),
    (2, 7, "Gus", "Li", "gus@x.com", "1970-01-01", "I", "2024-03-06"),
    (1, None, "Hal", "Ko", "hal@x.com", "1970-01-01", "I", "2024-03-01"),
]

# batch, account_id, customer_id, account_type, balance, status, opened_date, op_type, op_ts
ACCOUNTS = [
    (1, 10, 1, " checking ", "60000.00", " active ", "2020-01-01", "I", "2024-03-01"),
    (1, 11, 1, "SAVINGS", "30000.00", "ACTIVE", "2021-06-01", "I", "2024-03-01"),
    (1, 11, 1, "SAVINGS", "40000.00", "ACTIVE", "2021-06-01", "U", "2024-03-04"),
    (2, 11, 1, "SAVINGS", "35000.00", "ACTIVE", "2021-06-01", "U", "2024-03-02"),
    (1, 12, 2, "CHECKING", "500.00", "ACTIVE", "2019-01-01", "I", "2024-03-01"),
    (1, 13, 6, "SAVINGS", "50000.00", "ACTIVE", "2018-01-01", "I", "2024-03-01"),
    (2, 13, 6, "SAVINGS", "-5.00", "ACTIVE", "2018-01-01", "U", "2024-03-05"),
    (1, 14, 6, "CHECKING", "900.00", "CLOSED", "2022-01-01", "I", "2024-03-01"),
    (1, 15, 7, "CHECKING", "10000.00", "ACTIVE", "2023-01-01", "I", "2024-03-01"),
    (1, 16, 7, "SAVINGS", "70000.00", "ACTIVE", "2023-02-01", "D", "2024-03-05"),
    (2, 16, 7, "SAVINGS", "70000.00", "ACTIVE", "2023-02-01", "I", "2024-03-01"),
]

# batch, transaction_id, account_id, transaction_type, amount, transaction_date, op_type, op_ts
TRANSACTIONS = [
    (1, 100, 10, " deposit ", "100.00", "2024-03-08 09:00:00", "I", "2024-03-08"),
    (1, 101, 10, "DEPOSIT", "50.01", "2024-03-08 17:00:00", "I", "2024-03-08"),
    (1, 102, 11, "WITHDRAWAL", "-20.00", "2024-03-09 10:00:00", "I", "2024-03-09"),
    (2, 100, 10, "DEPOSIT", "999.00", "2024-03-08 09:00:00", "U", "2024-03-09"),
    (2, 101, 10, "DEPOSIT", "50.01", "2024-03-08 17:00:00", "D", "2024-03-09"),
    (1, 103, 10, "DEPOSIT", "0.00", "2024-03-09 11:00:00", "I", "2024-03-09"),
    (1, 104, 12, "DEPOSIT", "10.00", "2024-03-02 11:00:00", "I", "2024-03-02"),
    (1, 105, 14, "fee", "5.00", "2024-03-09 12:00:00", "I", "2024-03-09"),
    (2, 106, 15, "TRANSFER", "75.00", "2024-03-10 08:00:00", "I", "2024-03-10"),
    (2, 107, 99, "DEPOSIT", "1.00", "2024-03-09 08:00:00", "I", "2024-03-09"),
]

SOURCE_TS = "2024-03-10 00:00:00"


def customer_rows(batches=None):
    out = []
    for b, cid, fn, ln, em, dob, op, ots in CUSTOMERS:
        if batches and b not in batches:
            continue
        out.append((cid, fn, ln, em, "(555) 01-23", "1 Main St", day(dob), ts("2020-01-01"), ts("2020-01-01"),
                    op, ts(ots), ts(SOURCE_TS), None))
    return out


def account_rows(batches=None):
    out = []
    for b, aid, cid, at, bal, st, od, op, ots in ACCOUNTS:
        if batches and b not in batches:
            continue
        out.append((aid, cid, at, f"AC{aid}", Decimal(bal), st, day(od), None, op, ts(ots), ts(SOURCE_TS), None))
    return out


def transaction_rows(batches=None):
    out = []
    for b, tid, aid, tt, amt, tdate, op, ots in TRANSACTIONS:
        if batches and b not in batches:
            continue
        out.append((tid, aid, tt, Decimal(amt), ts(tdate), "desc", "shop", "POSTED", op, ts(ots), ts(SOURCE_TS),
                    None))
    return out


def frames(spark, batches=None):
    return (spark.createDataFrame(customer_rows(batches), schemas.CUSTOMER_FEED),
            spark.createDataFrame(account_rows(batches), schemas.ACCOUNT_FEED),
            spark.createDataFrame(transaction_rows(batches), schemas.TRANSACTION_FEED))


def write_feeds(spark, folder, batches=None):
    """Write the three feeds as Parquet tables named like the shared feed tables."""
    c, a, t = frames(spark, batches)
    c.write.parquet(f"{folder}/customer_feed.parquet")
    a.write.parquet(f"{folder}/account_feed.parquet")
    t.write.parquet(f"{folder}/transaction_feed.parquet")
