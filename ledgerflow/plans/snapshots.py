"""Customer summaries of every month end, each as it could be known then.

A change has two times: when it happened and when it arrived.  What a month-end run knows of a key
is the last change to happen among those that had arrived.  That is a running maximum over the
months of arrival, so one scan and one small window per key give the state at every month end, and
no month needs a run of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import utc_date
from ledgerflow.operators import cdc
from ledgerflow.operators.quality import keep_valid
from ledgerflow.pipeline import BankingJob
from ledgerflow.plans import gold, silver
from ledgerflow.storage import append_to

SNAPSHOT_COLUMNS = ["month_end", *gold.SUMMARY_COLUMNS]


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def states_by_month(changes: DataFrame, key: str, first: int, last: int) -> DataFrame:
    """Every key's state at the end of each month from ``first`` to ``last`` in which it is live,
    as far as changes had arrived: the columns of ``changes`` and ``month``, a month's number."""
    keyed = changes.filter(F.col(key).isNotNull() & F.col("op_ts").isNotNull())
    arrived = F.greatest(month_number(utc_date("source_ts")), F.lit(first))
    won = cdc.latest_packed(keyed.withColumn("month", arrived).filter(F.col("month") <= last), [key, "month"], "op_ts", ["source_ts"])
    months = Window.partitionBy(key).orderBy("month")
    known = won.select(key, "month", F.max("_w").over(months).alias("_w"),
                       (F.coalesce(F.lead("month").over(months), F.lit(last + 1)) - 1).alias("_until"))
    live = known.filter(F.col("_w._p.op_type") != "D")
    return live.select(key, F.explode(F.sequence("month", "_until")).alias("month"), "_w._p.*")


def month_end_summaries(clean_customers: DataFrame, clean_accounts: DataFrame, first: int, last: int) -> DataFrame:
    """The customer summary of each month end from month number ``first`` to ``last``."""
    clock = month_start(F.col("month") + 1)
    customers = states_by_month(clean_customers, "customer_id", first, last)
    # The birth-date rules look at the state that each run finds, on the day of that run.
    active = keep_valid(customers.withColumn("_run_day", clock), silver.birth_rules("_run_day"))
    accounts = states_by_month(clean_accounts, "account_id", first, last)
    summary = gold.summarise_customers(active, accounts, ["month"])
    return summary.withColumns({"month_end": F.date_sub(clock, 1), "last_updated": F.timestamp_seconds(F.unix_date(clock) * 86400)}
                               ).select(*SNAPSHOT_COLUMNS)


def append_month_ends(spark: SparkSession, job: BankingJob, target: str) -> DataFrame:
    """Append the summary of every month end that ``target`` lacks, up to the last month in which
    changes arrived.  Rows of earlier runs stay as they are, also when late changes would alter them."""
    spans = [feed.agg(F.min("source_ts").alias("a"), F.max("source_ts").alias("b"))
             for feed in (job.customer_feed, job.account_feed)]
    span = spans[0].unionByName(spans[1]).agg(
        month_number(utc_date(F.min("a"))).alias("first"), month_number(utc_date(F.max("b"))).alias("last")).first()
    try:
        done: dt.date | None = spark.read.parquet(target).agg(F.max("month_end")).first()[0]
    except AnalysisException:  # no run has stored any
        done = None
    if span["first"] is not None:
        first = span["first"] if done is None else done.year * 12 + done.month
        if first <= span["last"]:
            append_to(month_end_summaries(job.customer_clean, job.account_clean, first, span["last"]), target)
    return spark.read.parquet(target)
