"""What an account did before each transaction, and what past days add up to after corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import utc_date
from ledgerflow.operators import cdc
from ledgerflow.operators.trailing import trailing_sums
from ledgerflow.plans.reports import merchant_key

SPANS = {"1h": 3600, "24h": 24 * 3600, "30d": 30 * 24 * 3600}


def transaction_fraud_features(transactions: DataFrame) -> DataFrame:
    """Every inserted transaction with its account's activity up to that moment: how many and how
    much in the last hour, day and 30 days, the time since the one before, and whether the merchant
    is new to the account.  Transactions dated later never alter a row.
    """
    rows = transactions.filter(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "transaction_id", "account_id", "transaction_date", "amount", F.abs("amount").alias("size"), merchant_key().alias("shop"))
    past = trailing_sums(rows, "account_id", "transaction_date", "size", SPANS)
    # With the time as a key too, a busy account's rows at one merchant are spread over all tasks.
    first = rows.filter(F.col("shop").isNotNull()).groupBy("account_id", "shop").agg(F.min("transaction_date").alias("transaction_date"))
    past = past.join(first.withColumn("first", F.lit(True)), ["account_id", "shop", "transaction_date"], "left")
    since = (F.unix_micros("transaction_date") - F.unix_micros("previous")) / F.lit(1e6)
    return past.select(
        "transaction_id", "account_id", "transaction_date", "amount", "count_1h", "count_24h", "count_30d",
        F.col("sum_24h").cast("decimal(25,2)").alias("amount_24h"), F.col("sum_30d").cast("decimal(25,2)").alias("amount_30d"),
        since.alias("seconds_since_previous"), F.coalesce("first", F.lit(False)).alias("new_merchant"))


def corrected_transactions(feed: DataFrame, clean_transactions: DataFrame) -> DataFrame:
    """The last state of every transaction that is not deleted, by all its valid changes.

    Cleaning takes no deletes, so they come from the feed.  A rejected update leaves the state before
    it, and repeated rows change nothing.
    """
    # Among changes of one instant the greatest amount, date and status win, in this order.
    columns = ["transaction_id", "op_type", "op_ts", "source_ts", "amount", "transaction_date", "status", "account_id", "transaction_type"]
    deletes = feed.filter(F.col("op_type") == "D")
    changes = clean_transactions.select(columns).unionByName(deletes.select(columns)).filter(F.col("transaction_id").isNotNull())
    last = cdc.latest_per_key(changes, ["transaction_id"], "op_ts", ["source_ts"])
    return last.filter(F.col("op_type") != "D").drop("op_type")


def transaction_restatement(reported: DataFrame, corrected: DataFrame) -> DataFrame:
    """Count and amount by UTC day and status: as the append-only table ``reported`` has them, and
    after corrections."""
    def daily(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(utc_date("transaction_date").alias("transaction_date"), "status", "amount", F.lit(side).alias("side"))

    both = daily(reported.filter(F.col("transaction_id").isNotNull()), "reported").unionByName(daily(corrected, "corrected"))
    sums = []
    for side in ("reported", "corrected"):
        here = F.col("side") == side
        sums += [F.count(F.when(here, 1)).alias(f"{side}_count"),
                 F.coalesce(F.sum(F.when(here, F.col("amount"))), F.lit(0)).cast("decimal(25,2)").alias(f"{side}_amount")]
    return both.groupBy("transaction_date", "status").agg(*sums)
