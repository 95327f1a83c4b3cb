"""Bronze: filter, normalise and validate the three change feeds.

Each cleaner is DataFrame -> DataFrame and works unchanged on a streaming DataFrame.
Rules run on the normalised row; counting them is :func:`rule_counts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import digits_only, trim_spaces
from ledgerflow.operators.quality import DROP, FAIL, WARN, Expectation, drop_violations, keep_valid, violation_counts

# The bronze rules, by dataset: (name, SQL predicate, action).
CUSTOMER_RULES = [
    Expectation("valid_customer_id", "customer_id IS NOT NULL", WARN),
    Expectation("valid_email", "email IS NOT NULL AND email LIKE '%@%'", DROP),
    Expectation("valid_timestamp", "op_ts IS NOT NULL", FAIL),
]
ACCOUNT_RULES = [
    Expectation("valid_account_id", "account_id IS NOT NULL", WARN),
    Expectation("valid_customer_reference", "customer_id IS NOT NULL", WARN),
    Expectation("valid_balance", "balance >= 0", DROP),
]
TRANSACTION_RULES = [
    Expectation("valid_transaction_id", "transaction_id IS NOT NULL", WARN),
    Expectation("valid_account_reference", "account_id IS NOT NULL", WARN),
    Expectation("valid_amount", "amount IS NOT NULL AND amount != 0", DROP),
    Expectation("valid_transaction_type", "transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER')", WARN),
]

CUSTOMER_OPS = ["I", "U", "D"]
ACCOUNT_OPS = ["I", "U", "D"]
TRANSACTION_OPS = ["I", "U"]

CUSTOMER_CLEAN_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "address", "date_of_birth",
    "created_date", "updated_date", "op_type", "op_ts", "source_ts",
]


def normalise_customers(feed: DataFrame) -> DataFrame:
    """Op filter and normalisation of customer events, before any rule."""
    return (
        feed.filter(F.col("op_type").isin(*CUSTOMER_OPS))
        .withColumns({
            "first_name": trim_spaces("first_name"),
            "last_name": trim_spaces("last_name"),
            "email": F.lower(trim_spaces("email")),
            "phone": digits_only("phone"),
        })
        .select(*CUSTOMER_CLEAN_COLUMNS)
    )


def normalise_accounts(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("op_type").isin(*ACCOUNT_OPS)).withColumns({
        "account_number": trim_spaces("account_number"),
        "account_type": F.upper(trim_spaces("account_type")),
        "status": F.upper(trim_spaces("status")),
    })


def normalise_transactions(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("op_type").isin(*TRANSACTION_OPS)).withColumns({
        "transaction_type": F.upper(trim_spaces("transaction_type")),
        "description": trim_spaces("description"),
        "merchant": trim_spaces("merchant"),
        "status": F.upper(trim_spaces("status")),
    })


def clean_customers(feed: DataFrame) -> DataFrame:
    """Customer events that pass the op filter and the drop rule; a NULL op_ts aborts."""
    return keep_valid(normalise_customers(feed), sorted(CUSTOMER_RULES, key=lambda r: r.action != FAIL))


def clean_accounts(feed: DataFrame) -> DataFrame:
    return drop_violations(normalise_accounts(feed), ACCOUNT_RULES)


def clean_transactions(feed: DataFrame) -> DataFrame:
    return drop_violations(normalise_transactions(feed), TRANSACTION_RULES)


def rule_counts(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows checked and violations of the ten bronze rules, each rule independently."""
    return (
        violation_counts(normalise_customers(customers), CUSTOMER_RULES, "customer_clean")
        .unionByName(violation_counts(normalise_accounts(accounts), ACCOUNT_RULES, "account_clean"))
        .unionByName(violation_counts(normalise_transactions(transactions), TRANSACTION_RULES, "transaction_clean"))
    )
