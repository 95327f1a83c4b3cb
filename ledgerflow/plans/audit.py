"""History, reconstruction and audit reports: point-in-time views, month-end balances,
status transitions, orphans, replays, late arrivals, lost deletes, overdrafts, rule
metrics, schema conformance and sequence conflicts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.timeutil import instant_lit, utc_date
from ledgerflow.operators import cdc
from ledgerflow.plans import bronze
from ledgerflow.plans.reports import account_monthly_flows

FEED_KEYS = {"customer_feed": "customer_id", "account_feed": "account_id", "transaction_feed": "transaction_id"}


def customer_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Every customer's version covering instant ``at``."""
    return cdc.as_of(history, instant_lit(at)).select(
        "customer_id", "first_name", "last_name", "email", "phone", "address", "date_of_birth", "valid_from")


def month_end_versions(account_history: DataFrame, first_month: str = "2024-01",
                       last_month: str = "2025-12") -> DataFrame:
    """Account versions in force at the end of each month of the span, with account_type.

    A version counts for month M when valid_from < e <= valid_to, e being the first instant
    of the next month (UTC).  Each version generates exactly the month ends it covers with
    ``sequence`` + ``explode``: no join, no calendar table.
    """
    span_first_e = F.add_months(F.to_date(F.lit(f"{first_month}-01")), 1)
    span_last_e = F.add_months(F.to_date(F.lit(f"{last_month}-01")), 1)
    first_e = F.greatest(F.add_months(F.trunc(utc_date("valid_from"), "month"), 1), span_first_e)
    last_e = F.least(F.coalesce(F.trunc(utc_date("valid_to"), "month"), span_last_e), span_last_e)
    months = F.when(first_e <= last_e, F.sequence(first_e, last_e, F.expr("INTERVAL 1 MONTH")))
    return (account_history
            .select("account_id", "account_type", "balance", "status", F.explode(months).alias("e"))
            .select("account_id", F.date_sub("e", 1).alias("month_end"), "account_type", "balance", "status"))


def account_month_end_balance(account_history: DataFrame, first_month: str = "2024-01",
                              last_month: str = "2025-12") -> DataFrame:
    return month_end_versions(account_history, first_month, last_month).select(
        "account_id", "month_end", "balance", "status")


def month_end_balance_by_type(account_history: DataFrame, first_month: str = "2024-01",
                              last_month: str = "2025-12") -> DataFrame:
    """Accounts and balances per month end and account type, overall and ACTIVE only."""
    active = F.col("status") == "ACTIVE"
    return (month_end_versions(account_history, first_month, last_month)
            .groupBy("month_end", "account_type")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("balance").cast("decimal(25,2)").alias("total_balance"),
                 F.count_if(active).alias("active_accounts"),
                 F.sum(F.when(active, F.col("balance"))).cast("decimal(25,2)").alias("active_balance")))


def account_status_transitions(account_history: DataFrame) -> DataFrame:
    """Status changes between consecutive versions (later valid_from = earlier valid_to).

    Consecutive pairs come from an equi-join on (account_id, boundary instant), which is
    one-to-one, rather than a window over each account's whole history.
    """
    earlier = account_history.filter(F.col("valid_to").isNotNull()).select(
        "account_id", F.col("valid_to").alias("t"), F.col("status").alias("from_status"))
    later = account_history.select("account_id", F.col("valid_from").alias("t"), F.col("status").alias("to_status"))
    pairs = earlier.join(later, ["account_id", "t"], "inner").filter(
        ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("account_id").alias("accounts"))


def orphan_report(accounts: DataFrame, active: DataFrame, transactions: DataFrame) -> DataFrame:
    """Current accounts without a live owner, and transactions without a current account."""
    lost_accounts = accounts.join(active.select("customer_id"), "customer_id", "left_anti").select(
        F.lit("account_without_customer").alias("kind"), F.col("account_id").alias("entity_id"),
        F.col("customer_id").alias("ref_id"))
    pairs = transactions.filter(F.col("transaction_id").isNotNull()).select("transaction_id", "account_id").distinct()
    lost_txns = pairs.join(accounts.select("account_id"), "account_id", "left_anti").select(
        F.lit("transaction_without_account").alias("kind"), F.col("transaction_id").alias("entity_id"),
        F.col("account_id").alias("ref_id"))
    return lost_accounts.unionByName(lost_txns)


def duplicate_events(feed: DataFrame, name: str) -> DataFrame:
    """Exact replays in one feed: total, distinct and repeated rows, keys with repeats."""
    key = FEED_KEYS[name]
    groups = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.when(F.col("_n") > 1, F.col(key))).alias("keys_with_repeats"),
    ).select(F.lit(name).alias("feed"), F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
             "distinct_rows", (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("long")
             .alias("repeated_rows"), "keys_with_repeats")


def duplicate_event_report(feeds: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in feeds.items():
        one = duplicate_events(df, name)
        out = one if out is None else out.unionByName(one)
    return out


def late_arrivals(feed: DataFrame, name: str) -> DataFrame:
    """Rows that arrived before a later-sequenced change of the same key, and max delay."""
    key = FEED_KEYS[name]
    rows = feed.select(F.col(key).alias("k"), "op_ts", "source_ts")
    flagged = cdc.min_over_later(rows, ["k"], "op_ts", "source_ts", "_later_min")
    late = F.col("k").isNotNull() & (F.col("_later_min") < F.col("source_ts"))
    micros = F.unix_micros("source_ts") - F.unix_micros("op_ts")
    seconds = (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.count_distinct(F.when(late, F.col("k"))).alias("late_keys"),
        F.max(seconds).cast("long").alias("max_delay_seconds"),
    ).select(F.lit(name).alias("feed"), "rows", "late_rows", "late_keys", "max_delay_seconds")


def late_arrival_report(feeds: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in feeds.items():
        one = late_arrivals(df, name)
        out = one if out is None else out.unionByName(one)
    return out


def lost_delete_report(customer_feed: DataFrame, account_feed: DataFrame, active: DataFrame,
                       accounts: DataFrame) -> DataFrame:
    """Deletes the drop rules removed, and whether their entity is still live."""
    email_ok = bronze.CUSTOMER_RULES[1].passed()
    balance_ok = bronze.ACCOUNT_RULES[2].passed()
    lost_c = (bronze.normalise_customers(customer_feed)
              .filter((F.col("op_type") == "D") & F.col("customer_id").isNotNull() & ~email_ok)
              .select(F.col("customer_id").alias("key_id"), "op_ts").distinct())
    lost_c = lost_c.join(active.select(F.col("customer_id").alias("key_id"), F.lit(True).alias("live")),
                         "key_id", "left").select(F.lit("customers").alias("feed"), "key_id", "op_ts",
                                                  F.coalesce("live", F.lit(False)).alias("still_live"))
    lost_a = (bronze.normalise_accounts(account_feed)
              .filter((F.col("op_type") == "D") & F.col("account_id").isNotNull() & ~balance_ok)
              .select(F.col("account_id").alias("key_id"), "op_ts").distinct())
    lost_a = lost_a.join(accounts.select(F.col("account_id").alias("key_id"), F.lit(True).alias("live")),
                         "key_id", "left").select(F.lit("accounts").alias("feed"), "key_id", "op_ts",
                                                  F.coalesce("live", F.lit(False)).alias("still_live"))
    return lost_c.unionByName(lost_a)


def overdraft_attempts(account_feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Negative-balance changes rejected by valid_balance, per account, with the balance kept."""
    rejected = account_feed.filter(F.col("account_id").isNotNull() & F.col("op_type").isin(*bronze.ACCOUNT_OPS)
                                   & (F.col("balance") < 0))
    per = rejected.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("balance").alias("lowest_balance"),
        F.max("op_ts").alias("last_attempt_ts"))
    return per.join(accounts.select("account_id", F.col("balance").alias("current_balance")), "account_id", "left")


def conform_silver_schema(spark: SparkSession, outputs: dict[str, DataFrame]) -> DataFrame:
    """Declared silver columns vs the produced tables: presence, NULLs and breaches."""
    parts = []
    for table, declared in schemas.SILVER_DECLARED.items():
        df = outputs[table]
        present = [c for c, _ in declared if c in df.columns]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]) if present else None
        rows = ", ".join(
            f"'{c}', {str(nullable).lower()}, {str(c in present).lower()}, "
            + (f"CAST(`{c}` AS BIGINT)" if c in present else "CAST(0 AS BIGINT)")
            for c, nullable in declared)
        base = counts if counts is not None else spark.range(1)
        parts.append(base.selectExpr(
            f"'{table}' AS table",
            f"stack({len(declared)}, {rows}) AS (column_name, nullable, present, null_count)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("breach", ~F.col("nullable") & (F.col("null_count") > 0))


def sequence_conflicts(clean: DataFrame, key: str, feed: str) -> DataFrame:
    """(key, op_ts) groups holding more than one distinct change, and their winner."""
    keyed = clean.filter(F.col(key).isNotNull() & F.col("op_ts").isNotNull()).distinct()
    order = F.struct(F.col("source_ts"), cdc.op_rank(F.col("op_type")).alias("r"), F.col("op_type"))
    grouped = keyed.groupBy(key, "op_ts").agg(F.count(F.lit(1)).alias("versions"), F.max(order).alias("w"))
    return grouped.filter(F.col("versions") > 1).select(
        F.lit(feed).alias("feed"), F.col(key).alias("key_id"), "op_ts", "versions",
        F.col("w.source_ts").alias("winner_source_ts"), F.col("w.op_type").alias("winner_op_type"))


def cdc_sequence_conflicts(customer_clean: DataFrame, account_clean: DataFrame) -> DataFrame:
    return sequence_conflicts(customer_clean, "customer_id", "customers").unionByName(
        sequence_conflicts(account_clean, "account_id", "accounts"))


def events_change_history(events: DataFrame) -> DataFrame:
    """Full history of a generic event stream: signup inserts, error deletes, others update."""
    ev = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "op_type", F.when(F.col("event_type") == "signup", "I").when(F.col("event_type") == "error", "D")
        .otherwise("U"))
    hist = cdc.history(ev.select("user_id", "ts", "event_id", "event_type", "value", "props", "op_type"),
                       ["user_id"], "ts", ["event_id"])
    return hist.select("user_id", "valid_from", "valid_to", "is_active", "event_id", "event_type", "value", "props")


def conform(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto a declared schema: matching columns are converted with
    ``try_cast`` (NULL when a value does not convert), missing ones are NULL."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def balance_flow_reconciliation(account_history: DataFrame, transactions: DataFrame,
                                first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Per account and month: the change of the recorded month-end balance against the net
    transaction flow of the month, and their difference.

    The opening balance is the previous month end's (NULL when the account did not exist
    then, counted as 0).  Months are matched with equi-joins on (account_id, month).
    """
    if not (first_month and last_month):  # the span of the data
        seen = account_history.select(F.explode(F.array("valid_from", "valid_to")).alias("t")).unionByName(
            transactions.select(F.col("transaction_date").alias("t"))).agg(
            F.date_format(F.min(utc_date("t")), "yyyy-MM"), F.date_format(F.max(utc_date("t")), "yyyy-MM")).first()
        first_month, last_month = first_month or seen[0] or "1970-01", last_month or seen[1] or "1970-01"
    ends = month_end_versions(account_history, first_month, last_month).select(
        "account_id", F.trunc("month_end", "month").alias("month"), F.col("balance").alias("closing_balance"))
    previous = ends.select("account_id", F.add_months("month", 1).alias("month"),
                           F.col("closing_balance").alias("opening_balance"))
    flows = account_monthly_flows(transactions).select("account_id", "month", F.col("net").alias("net_flow"))
    joined = ends.join(previous, ["account_id", "month"], "left").join(flows, ["account_id", "month"], "left")
    change = (F.col("closing_balance") - F.coalesce(F.col("opening_balance"), F.lit(0))).cast("decimal(25,2)")
    net = F.coalesce(F.col("net_flow"), F.lit(0)).cast("decimal(25,2)")
    return joined.select("account_id", "month", "opening_balance", "closing_balance",
                         change.alias("balance_change"), net.alias("net_flow"),
                         (change - net).cast("decimal(25,2)").alias("difference"))


def customer_history_gaps(history: DataFrame) -> DataFrame:
    """Customers deleted and later re-inserted: when the version closed, when the next one
    opened and the gap in seconds.

    The next version's start comes from :func:`cdc.min_over_later`, which orders versions
    inside (key, UTC day) partitions, so a customer with very many versions is not one task.
    """
    versions = history.select("customer_id", "valid_from", "valid_to")
    nxt = cdc.min_over_later(versions, ["customer_id"], "valid_from", "valid_from", "reopened_at")
    gaps = nxt.filter(F.col("valid_to").isNotNull() & (F.col("reopened_at") > F.col("valid_to")))
    seconds = ((F.unix_micros("reopened_at") - F.unix_micros("valid_to")) / F.lit(1_000_000)).cast("long")
    return gaps.select("customer_id", F.col("valid_to").alias("closed_at"), "reopened_at",
                       seconds.alias("gap_seconds"))


def stale_customer_contacts(history: DataFrame) -> DataFrame:
    """Live customers whose email is the last email of one or more deleted customers.

    Deleted customers' last emails are counted per email first, then joined to live
    customers by email, so a widely shared address yields one count, never pairs.
    """
    versions = history.select("customer_id", "email", "valid_from", "is_active")
    per_customer = versions.groupBy("customer_id").agg(
        F.max(F.col("is_active").cast("int")).alias("live"),
        F.max_by("email", "valid_from").alias("last_email"))
    deleted = (per_customer.filter((F.col("live") == 0) & F.col("last_email").isNotNull())
               .groupBy(F.col("last_email").alias("email")).agg(F.count(F.lit(1)).alias("deleted_customers")))
    live = versions.filter(F.col("is_active") & F.col("email").isNotNull()).select("customer_id", "email")
    return live.join(deleted, "email", "inner").select("customer_id", "email", "deleted_customers")
