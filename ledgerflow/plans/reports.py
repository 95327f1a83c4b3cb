"""Analytic reports over the silver tables: flows, activity, merchants, tiers, rankings,
dormancy, outliers and approximate measures.

Each report pre-aggregates the transaction side per account before joining dimensions,
keeps ``limit`` only where a top-k is the report, and uses Spark's own sketches
(HyperLogLog++ and Greenwald-Khanna quantiles) where an estimate is asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import DEFAULT_AS_OF, as_instant, instant_lit, month_start, utc_date
from ledgerflow.plans.gold import TIERS, transaction_partials
from ledgerflow.plans.silver import account_owners

MONEY_SUM = "decimal(25,2)"


def account_monthly_flows(transactions: DataFrame) -> DataFrame:
    """Per account and UTC month: count, money in, money out (<= 0) and net flow."""
    amt = F.col("amount")
    rows = transactions.filter(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
    agg = rows.groupBy("account_id", month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast(MONEY_SUM).alias("inflow"),
        F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0)).cast(MONEY_SUM).alias("outflow"),
    )
    return agg.withColumn("net", (F.col("inflow") + F.col("outflow")).cast(MONEY_SUM))


def customer_monthly_activity(transactions: DataFrame, accounts: DataFrame, active: DataFrame) -> DataFrame:
    """Per live customer and UTC month: transactions, accounts used, amount, kinds of type."""
    partial = (transactions.filter(F.col("transaction_date").isNotNull())
               .groupBy("account_id", month_start("transaction_date").alias("month"), "transaction_type")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    owners = account_owners(accounts, active).select("account_id", "customer_id")
    return (partial.join(owners, "account_id", "inner")
            .groupBy("customer_id", "month")
            .agg(F.sum("n").alias("transactions"),
                 F.count_distinct("account_id").alias("accounts_used"),
                 F.sum("s").cast(MONEY_SUM).alias("total_amount"),
                 F.count_distinct("transaction_type").alias("transaction_types")))


def merchant_key(c: str = "merchant"):
    """Merchant names match after full Unicode upper-casing."""
    return F.upper(F.col(c))


def merchant_summary(transactions: DataFrame) -> DataFrame:
    """Per case-insensitive merchant: count, total, distinct accounts, first and last seen."""
    return (transactions.filter(F.col("merchant").isNotNull())
            .groupBy(merchant_key().alias("merchant"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                 F.count_distinct("account_id").alias("distinct_accounts"),
                 F.min("transaction_date").alias("first_seen"),
                 F.max("transaction_date").alias("last_seen")))


def tier_distribution(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """Customers, balances and accounts per tier; all four tiers always present."""
    per_tier = summary.groupBy("customer_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_balance").cast(MONEY_SUM).alias("total_balance"),
        F.sum("total_accounts").alias("accounts"))
    tiers = spark.createDataFrame([(t,) for t in TIERS], "customer_tier string")
    return tiers.join(per_tier, "customer_tier", "left").select(
        "customer_tier",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        "total_balance",
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"))


def top_customers_by_balance(summary: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` live customers with the largest active balance; ties by customer_id.

    ``orderBy().limit()`` plans as a take-ordered: each partition keeps its own top n, so
    only n rows per partition reach the final merge.
    """
    top = (summary.filter(F.col("total_balance").isNotNull())
           .orderBy(F.col("total_balance").desc(), F.col("customer_id").asc())
           .limit(n))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_balance").desc(), F.col("customer_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "customer_id", "first_name", "last_name",
                         "total_balance", "customer_tier")


def dormant_accounts(accounts: DataFrame, transactions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     days: int = 90) -> DataFrame:
    """Active accounts without a transaction at or after ``as_of - days`` (exact times)."""
    cutoff = instant_lit(as_instant(as_of) - dt.timedelta(days=days))
    last = transactions.groupBy("account_id").agg(F.max("transaction_date").alias("last_transaction_date"))
    active = accounts.filter(F.col("status") == "ACTIVE").select("account_id", "customer_id", "balance")
    joined = active.join(last, "account_id", "left")
    return joined.filter(F.col("last_transaction_date").isNull() | (F.col("last_transaction_date") < cutoff))


def shared_email_customers(active: DataFrame) -> DataFrame:
    """Emails held by two or more live customers, with the sorted customer ids."""
    return (active.filter(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .filter(F.col("customer_count") >= 2))


def daily_summary_rollup(transactions: DataFrame, accounts: DataFrame, active: DataFrame) -> DataFrame:
    """Daily measures at four levels with ROLLUP; grouping_id keeps real NULLs apart."""
    partial = transaction_partials(transactions).withColumnRenamed("n_id", "n")
    owners = account_owners(accounts, active).select("account_id", "account_type")
    rolled = (partial.join(owners, "account_id", "inner")
              .rollup("transaction_date", "account_type", "transaction_type")
              .agg(F.grouping_id().alias("gid"), F.sum("n").alias("transaction_count"),
                   F.sum("s").cast(MONEY_SUM).alias("total_amount"),
                   F.min("lo").alias("min_amount"), F.max("hi").alias("max_amount")))
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "transaction_date", "account_type",
                         "transaction_type", "transaction_count", "total_amount", "min_amount", "max_amount")


def closed_account_activity(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transactions dated (UTC) after the closing date of their closed account."""
    closed = accounts.filter((F.col("status") == "CLOSED") & F.col("closed_date").isNotNull()).select(
        "account_id", "closed_date")
    return (transactions.join(closed, "account_id", "inner")
            .filter(utc_date("transaction_date") > F.col("closed_date"))
            .select("transaction_id", "account_id", "transaction_date", "amount", "transaction_type",
                    "closed_date"))


def amount_outliers(transactions: DataFrame, min_rows: int = 20, sigmas: float = 4.0) -> DataFrame:
    """Transactions more than ``sigmas`` population standard deviations from their
    account's mean, for accounts with at least ``min_rows`` amounts."""
    rows = transactions.filter(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
    x = F.col("amount").cast("double")
    stats = (rows.groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("account_mean"),
                  F.stddev_pop(x).alias("account_stddev"))
             .filter((F.col("n") >= min_rows) & (F.col("account_stddev") > 0))
             .drop("n"))
    joined = rows.select("transaction_id", "account_id", "amount").join(stats, "account_id", "inner")
    dev = F.col("amount").cast("double") - F.col("account_mean")
    return (joined.filter(F.abs(dev) > sigmas * F.col("account_stddev"))
            .select("transaction_id", "account_id", "amount", "account_mean", "account_stddev",
                    (dev / F.col("account_stddev")).alias("z")))


def large_transactions(enriched: DataFrame, threshold: float = 10000.0) -> DataFrame:
    """Enriched transactions with |amount| >= threshold (the filter runs before the join)."""
    return enriched.filter(F.abs(F.col("amount")) >= F.lit(threshold)).select(
        "transaction_id", "account_id", "customer_id", "first_name", "last_name", "transaction_type",
        "amount", "transaction_date")


def approx_daily_active_customers(transactions: DataFrame, accounts: DataFrame, active: DataFrame,
                                  rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct live customers transacting per UTC day."""
    days = (transactions.filter(F.col("transaction_date").isNotNull())
            .select("account_id", utc_date("transaction_date").alias("activity_date")).distinct())
    owners = account_owners(accounts, active).select("account_id", "customer_id")
    return (days.join(owners, "account_id", "inner")
            .groupBy("activity_date")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimated_customers")))


def amount_quantiles_by_type(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate p50, p90, p99 of amount per transaction type."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = transactions.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("transaction_type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_top_merchants(transactions: DataFrame, k: int = 20) -> DataFrame:
    """The k merchants with the most transactions.

    Counts come from a partial-then-final hash aggregation, which is exact and as cheap as
    a sketch here because the number of merchants is what is shuffled, not the rows.
    """
    counts = (transactions.filter(F.col("merchant").isNotNull())
              .groupBy(merchant_key().alias("merchant")).agg(F.count(F.lit(1)).alias("n")))
    return (counts.orderBy(F.col("n").desc(), F.col("merchant").asc()).limit(k)
            .select("merchant", F.col("n").cast("double").alias("estimated_count")))


def capture_delays(customer_feed: DataFrame, account_feed: DataFrame, transaction_feed: DataFrame) -> DataFrame:
    """feed, op_ts, source_ts of every change of the three feeds."""
    def one(df, name):
        return df.select(F.lit(name).alias("feed"), "op_ts", "source_ts")
    return (one(customer_feed, "customer_feed").unionByName(one(account_feed, "account_feed"))
            .unionByName(one(transaction_feed, "transaction_feed")))


def cdc_delay_percentiles(customer_feed: DataFrame, account_feed: DataFrame, transaction_feed: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Per feed and UTC day of op_ts: rows, max, and approximate p50 and p99 capture delay."""
    delays = capture_delays(customer_feed, account_feed, transaction_feed).withColumn(
        "delay", (F.unix_micros("source_ts") - F.unix_micros("op_ts")).cast("double") / 1e6)
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    agg = delays.groupBy("feed", utc_date("op_ts").alias("op_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("delay").alias("max_delay"), q.alias("q"))
    return agg.select("feed", "op_date", "rows", "max_delay", F.col("q")[0].alias("p50_delay"),
                      F.col("q")[1].alias("p99_delay"))
