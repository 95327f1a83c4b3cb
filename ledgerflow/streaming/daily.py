"""The daily transaction summary between incremental runs, corrected month by month.

A late change of an account or its owner can move or remove transactions of any past day, and least
and greatest amounts can't be corrected by subtraction.  So the groups are stored by month, without
the run clock, and a run computes anew only months with new transactions or with transactions of an
account whose type or live owner has changed since the run before.  Other months' files stay.

Each run keeps what it knew of the accounts in one of two folders in turn, and names the months it is
about to write.  A run that fails is thus made good by the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import gold
from ledgerflow.plans.silver import account_owners

UNDATED = 0  # the month of transactions without a date
NO_BATCH = -2  # below every batch number


def month_number(day: str = "transaction_date") -> Column:
    """A calendar month as a number such as 202501."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(UNDATED))


def _runs(spark: SparkSession, root: str) -> dict[str, dict]:
    """The latest run that was started and the latest that ended, as far as there are any."""
    found = {}
    for step in ("started", "ended"):
        try:
            found[step] = spark.read.parquet(f"{root}/{step}").orderBy(F.col("run").desc()).first().asDict()
        except AnalysisException:
            pass
    return found


def _note(spark: SparkSession, root: str, step: str, run: int, upto: int, months: list[int]) -> None:
    row = spark.createDataFrame([(run, upto, months)], "run long, upto long, months array<int>")
    row.coalesce(1).write.mode("overwrite").parquet(f"{root}/{step}/slot={run % 2}")


def refresh_groups(spark: SparkSession, partials: DataFrame, accounts: DataFrame, active: DataFrame, root: str) -> list[int]:
    """Bring the stored groups under ``root`` up to date and return the months that were written.

    ``partials`` are those of :func:`ledgerflow.plans.gold.transaction_partials` with their ``month``
    and the number ``batch_id`` of the batch they came with.  Only month numbers reach the driver.
    """
    runs = _runs(spark, root)
    last = runs.get("ended")
    run = last["run"] + 1 if last else 0
    account_owners(accounts, active).select("account_id", "account_type").write.mode("overwrite").parquet(
        f"{root}/owners/slot={run % 2}")
    owners = spark.read.parquet(f"{root}/owners/slot={run % 2}")
    upto = partials.agg(F.coalesce(F.max("batch_id"), F.lit(NO_BATCH))).first()[0]

    touched = partials
    if last:
        before = spark.read.parquet(f"{root}/owners/slot={1 - run % 2}")
        changed = (owners.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
                   .groupBy("account_id", "account_type").agg(F.sum("n").alias("n")).filter("n != 0").select("account_id").distinct())
        touched = partials.filter(F.col("batch_id") > last["upto"]).select("month").unionByName(
            partials.join(changed, "account_id", "left_semi").select("month"))
    months = {r["month"] for r in touched.select("month").distinct().collect()}
    if "started" in runs and runs["started"]["run"] == run:  # it failed, and may have written these
        months |= set(runs["started"]["months"])
    if not last:
        months.add(UNDATED)  # so that something is stored even without transactions
    months = sorted(months)
    _note(spark, root, "started", run, upto, months)
    if months:
        owned = partials.filter(F.col("month").isin(months)).join(owners, "account_id")
        # A month that has lost all groups still needs a row to replace the old ones.
        marks = spark.createDataFrame([(m, False) for m in months], "month int, live boolean")
        groups = gold.daily_groups(owned, ["month"]).withColumn("live", F.lit(True)).unionByName(marks, allowMissingColumns=True)
        (groups.hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{root}/groups"))
    _note(spark, root, "ended", run, upto, months)
    return months


def read_groups(spark: SparkSession, root: str) -> DataFrame:
    """The stored groups."""
    return spark.read.parquet(f"{root}/groups").filter("live").drop("live", "month")
