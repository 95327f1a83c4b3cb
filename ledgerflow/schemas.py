"""Declared schemas of the change feeds and of the silver tables.

Keys are BIGINT, money is DECIMAL(15,2) and every instant is a UTC timestamp.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

# Envelope carried by every change event.
ENVELOPE_FIELDS = [
    T.StructField("op_type", T.StringType()),
    T.StructField("op_ts", T.TimestampType()),
    T.StructField("source_ts", T.TimestampType()),
]

CUSTOMER_PAYLOAD = [
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("updated_date", T.TimestampType()),
]

ACCOUNT_PAYLOAD = [
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("opened_date", T.DateType()),
    T.StructField("closed_date", T.DateType()),
]

TRANSACTION_PAYLOAD = [
    T.StructField("transaction_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("description", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("status", T.StringType()),
]

RESCUED = T.StructField("_rescued_data", T.StringType())


def _feed(payload: list[T.StructField]) -> T.StructType:
    return T.StructType(payload + ENVELOPE_FIELDS + [RESCUED])


CUSTOMER_FEED = _feed(CUSTOMER_PAYLOAD)
ACCOUNT_FEED = _feed(ACCOUNT_PAYLOAD)
TRANSACTION_FEED = _feed(TRANSACTION_PAYLOAD)

# Feed name -> (change schema, key column).
FEEDS = {
    "customers": (CUSTOMER_FEED, "customer_id"),
    "accounts": (ACCOUNT_FEED, "account_id"),
    "transactions": (TRANSACTION_FEED, "transaction_id"),
}

FEED_TABLES = {
    "customers": "customer_feed",
    "accounts": "account_feed",
    "transactions": "transaction_feed",
}

# Raw ingest adds the landed file and the load time.
LINEAGE_FIELDS = [
    T.StructField("_file_name", T.StringType()),
    T.StructField("_load_timestamp", T.TimestampType()),
]


def raw_schema(feed: str) -> T.StructType:
    """Schema of the raw history table of one landed feed."""
    return T.StructType(list(FEEDS[feed][0].fields) + LINEAGE_FIELDS)


def declared_fields(feed: str) -> list[str]:
    """Fields a landed change line of ``feed`` may carry (payload plus envelope)."""
    return [f.name for f in FEEDS[feed][0].fields if f.name != "_rescued_data"]


# Declared silver schemas: (column, nullable).  Only the listed columns may be NULL.
SILVER_DECLARED = {
    "customer": [
        ("customer_id", False), ("first_name", False), ("last_name", False),
        ("email", False), ("phone", True), ("address", True), ("date_of_birth", True),
        ("created_date", False), ("updated_date", False), ("is_active", False),
        ("cdc_timestamp", False),
    ],
    "account": [
        ("account_id", False), ("customer_id", False), ("account_type", False),
        ("account_number", False), ("balance", False), ("status", False),
        ("opened_date", False), ("closed_date", True), ("cdc_timestamp", False),
    ],
    "transaction": [
        ("transaction_id", False), ("account_id", False), ("transaction_type", False),
        ("amount", False), ("transaction_date", False), ("description", True),
        ("merchant", True), ("status", False), ("cdc_timestamp", False),
    ],
}


def silver_struct(table: str) -> T.StructType:
    """The declared silver schema of ``table`` as a StructType (types from the feeds)."""
    types = {f.name: f.dataType for f in CUSTOMER_FEED.fields + ACCOUNT_FEED.fields + TRANSACTION_FEED.fields}
    types.update({"is_active": T.BooleanType(), "cdc_timestamp": T.TimestampType()})
    return T.StructType([T.StructField(c, types[c], nullable) for c, nullable in SILVER_DECLARED[table]])
