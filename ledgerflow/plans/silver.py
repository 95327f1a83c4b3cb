"""Silver: customer history (SCD2), account current state (SCD1), inserted transactions,
and the enrichment joins the reports share.

All functions take cleaned DataFrames plus the run clock ``as_of`` and return lazy plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import DEFAULT_AS_OF, as_instant, instant_lit, utc_date
from ledgerflow.operators import cdc
from ledgerflow.operators.quality import DROP, FAIL, Expectation, drop_violations, keep_valid, violation_counts
from ledgerflow.operators.temporal import as_of_join

ADULT_DAYS = 365 * 18  # the age rule counts 6,570 days, ignoring leap days


def birth_rules(day: str) -> list[Expectation]:
    """Birth-date rules on the run day that the SQL expression ``day`` gives."""
    return [
        Expectation("valid_dob", f"date_of_birth <= {day}", DROP),
        Expectation("adult_customers", f"date_of_birth <= date_sub({day}, {ADULT_DAYS})", FAIL),
    ]


def history_rules(as_of: dt.datetime) -> list[Expectation]:
    """Birth-date rules applied to customer history versions."""
    return birth_rules(f"DATE'{as_instant(as_of).date().isoformat()}'")


HISTORY_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "address", "date_of_birth",
    "created_date", "updated_date", "op_ts", "source_ts", "valid_from", "valid_to", "is_active",
    "cdc_timestamp",
]
ACTIVE_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "date_of_birth", "created_date",
]
ACCOUNT_CURRENT_COLUMNS = [
    "account_id", "customer_id", "account_type", "account_number", "balance", "status",
    "opened_date", "closed_date", "op_ts", "source_ts", "_rescued_data", "cdc_timestamp",
]
ACCOUNT_HISTORY_COLUMNS = [
    "account_id", "customer_id", "account_type", "account_number", "balance", "status",
    "opened_date", "closed_date", "valid_from", "valid_to", "is_active",
]
TRANSACTION_SILVER_COLUMNS = [
    "transaction_id", "account_id", "transaction_type", "amount", "transaction_date",
    "description", "merchant", "status", "op_ts", "source_ts", "_rescued_data", "year",
    "month", "day", "cdc_timestamp",
]
ENRICHED_COLUMNS = [
    "transaction_id", "account_id", "customer_id", "first_name", "last_name",
    "transaction_type", "amount", "transaction_date", "account_type",
]


def customer_versions(clean_customers: DataFrame) -> DataFrame:
    """All SCD2 versions of cleaned customers, before the birth-date rules."""
    keyed = clean_customers.filter(F.col("customer_id").isNotNull() & F.col("op_ts").isNotNull())
    return cdc.history(keyed, ["customer_id"], "op_ts", ["source_ts"])


def customer_events(clean_customers: DataFrame) -> DataFrame:
    """Every change that counts, deletes included, with the interval up to the next one.  Folding
    these again together with further changes gives what folding all changes at once gives."""
    keyed = clean_customers.filter(F.col("customer_id").isNotNull() & F.col("op_ts").isNotNull())
    return cdc.history(keyed, ["customer_id"], "op_ts", ["source_ts"], is_delete=F.lit(False))


def versions_among(events: DataFrame) -> DataFrame:
    """The versions among :func:`customer_events`: a delete opens none."""
    return events.filter(F.col("op_type") != "D")


def history_from_versions(versions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer history from SCD2 versions: valid_dob drops, adult_customers guards."""
    kept = keep_valid(versions, history_rules(as_of))
    return kept.withColumn("cdc_timestamp", instant_lit(as_of)).select(*HISTORY_COLUMNS)


def guard_ages(versions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All versions, those without a valid birth date included; reading the birth date of one
    that breaks adult_customers aborts the job.  Deletes are no versions and pass."""
    dob, adult = history_rules(as_of)
    return keep_valid(versions, [Expectation(
        adult.name, f"op_type = 'D' OR NOT coalesce({dob.predicate}, false) OR {adult.predicate}", FAIL)])


def version_rule_counts(versions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """valid_dob checked on every version; adult_customers on versions surviving it."""
    dob, adult = history_rules(as_of)
    return violation_counts(versions, [dob], "customer_history").unionByName(
        violation_counts(drop_violations(versions, [dob]), [adult], "customer_history"))


def customer_history_unchecked(clean_customers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer history after dropping valid_dob violators, without the adult check."""
    kept = drop_violations(customer_versions(clean_customers), history_rules(as_of))
    return kept.withColumn("cdc_timestamp", instant_lit(as_of)).select(*HISTORY_COLUMNS)


def customer_history(clean_customers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer history; a version that breaks adult_customers aborts any job that reads it,
    so nothing built on it is published."""
    return history_from_versions(customer_versions(clean_customers), as_of)


def history_rule_counts(clean_customers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """valid_dob checked on every version; adult_customers on versions surviving it."""
    return version_rule_counts(customer_versions(clean_customers), as_of)


def active_customers(history: DataFrame) -> DataFrame:
    """The live version of every customer."""
    return history.filter(F.col("is_active")).select(*ACTIVE_CUSTOMER_COLUMNS)


def customer_current(clean_customers: DataFrame) -> DataFrame:
    """SCD1 counterpart of the history: the winning change per customer unless a delete."""
    keyed = clean_customers.filter(F.col("customer_id").isNotNull() & F.col("op_ts").isNotNull())
    won = cdc.latest_per_key(keyed, ["customer_id"], "op_ts", ["source_ts"])
    return won.filter(F.col("op_type") != "D").select(
        "customer_id", "first_name", "last_name", "email", "phone", "address", "date_of_birth",
        "created_date", "updated_date", "op_ts", "source_ts")


def last_account_changes(clean_accounts: DataFrame) -> DataFrame:
    """The last change of every account, deletes included."""
    keyed = clean_accounts.filter(F.col("account_id").isNotNull() & F.col("op_ts").isNotNull())
    return cdc.latest_per_key(keyed, ["account_id"], "op_ts", ["source_ts"])


def account_current(clean_accounts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """SCD1 current state of accounts; a last change that is a delete leaves no row."""
    return live_accounts(last_account_changes(clean_accounts), as_of)


def live_accounts(last_changes: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accounts whose last change is not a delete."""
    return (last_changes.filter(F.col("op_type") != "D")
            .withColumn("cdc_timestamp", instant_lit(as_of))
            .select(*ACCOUNT_CURRENT_COLUMNS))


def account_history(clean_accounts: DataFrame) -> DataFrame:
    """SCD2 version history of accounts."""
    keyed = clean_accounts.filter(F.col("account_id").isNotNull() & F.col("op_ts").isNotNull())
    return cdc.history(keyed, ["account_id"], "op_ts", ["source_ts"]).select(*ACCOUNT_HISTORY_COLUMNS)


def account_balance_as_of(clean_accounts: DataFrame, at: dt.datetime) -> DataFrame:
    """Accounts as they stood at ``at``: SCD1 over the changes with op_ts <= at."""
    upto = clean_accounts.filter(F.col("op_ts") <= instant_lit(at))
    cur = account_current(upto)
    return cur.select("account_id", "customer_id", "account_type", "status", "balance", "op_ts")


def transaction_silver(clean_transactions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Inserted transactions, append-only, with the UTC calendar parts of their time."""
    d = utc_date("transaction_date")
    return (clean_transactions.filter(F.col("op_type") == "I")
            .withColumns({
                "year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d),
                "cdc_timestamp": instant_lit(as_of),
            })
            .select(*TRANSACTION_SILVER_COLUMNS))


def account_owners(accounts: DataFrame, active: DataFrame) -> DataFrame:
    """Current accounts whose owner is live, with the owner's names: one row per account.

    Joining the two dimensions first means the large transaction side is joined once.
    """
    return accounts.select("account_id", "customer_id", "account_type").join(
        active.select("customer_id", "first_name", "last_name"), "customer_id", "inner")


def transaction_enriched(transactions: DataFrame, accounts: DataFrame, active: DataFrame) -> DataFrame:
    """Inserted transactions with their current account type and live owner.

    AQE turns the join into a broadcast at run time when the owner side proves small and
    splits skewed account partitions (a clearing account) otherwise.
    """
    owners = account_owners(accounts, active)
    return transactions.join(owners, "account_id", "inner").select(*ENRICHED_COLUMNS)


def transaction_point_in_time(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every inserted transaction with its account and owner as they were when it happened, from
    the histories of both.  Later changes and deletes never alter a row."""
    account = accounts.select("account_id", "valid_from", "valid_to", "account_type", F.col("status").alias("account_status"), "customer_id")
    owner = customers.select("customer_id", "valid_from", "valid_to", "first_name", "last_name")
    facts = transactions.select("transaction_id", "account_id", "transaction_type", "amount", "transaction_date")
    return as_of_join(as_of_join(facts, account, "account_id", "transaction_date"), owner, "customer_id", "transaction_date")
