"""The banking job wired end to end over a folder of change feeds.

``BankingJob`` names every dataset of the job as a lazy DataFrame built from the three
feeds and one run clock.  Nothing is computed until a caller acts on a dataset, and
Catalyst sees each report as one plan from the Parquet scans up.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import DEFAULT_AS_OF, as_instant, instant_lit
from ledgerflow.plans import bronze, gold, silver
from ledgerflow.sources.feeds import read_feed


class BankingJob:
    """All datasets of the job over the feeds in ``data_dir`` at run clock ``as_of``."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None,
                 staged: bool = False, before: dt.datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_instant(as_of, DEFAULT_AS_OF)
        self.staged = staged
        self.before = before  # only changes captured before this instant, if given

    def _stage(self, df: DataFrame) -> DataFrame:
        """With ``staged``, compute a shuffled silver table once and cut its lineage with a
        reliable checkpoint in the shared checkpoint folder, so reports that read it from
        several branches do not redo the change capture (and a lost executor recomputes
        from the checkpoint, not from the feeds)."""
        if not self.staged:
            return df
        from ledgerflow.storage import shared_dir
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    # feeds
    def _feed(self, name: str) -> DataFrame:
        feed = read_feed(self.spark, self.data_dir, name)
        return feed if self.before is None else feed.filter(F.col("source_ts") < instant_lit(self.before))

    @cached_property
    def customer_feed(self) -> DataFrame:
        return self._feed("customer_feed")

    @cached_property
    def account_feed(self) -> DataFrame:
        return self._feed("account_feed")

    @cached_property
    def transaction_feed(self) -> DataFrame:
        return self._feed("transaction_feed")

    # bronze
    @cached_property
    def customer_clean(self) -> DataFrame:
        return bronze.clean_customers(self.customer_feed)

    @cached_property
    def account_clean(self) -> DataFrame:
        return bronze.clean_accounts(self.account_feed)

    @cached_property
    def transaction_clean(self) -> DataFrame:
        return bronze.clean_transactions(self.transaction_feed)

    # silver
    @cached_property
    def customer_history(self) -> DataFrame:
        return self._stage(silver.customer_history(self.customer_clean, self.as_of))

    @cached_property
    def customer_history_unchecked(self) -> DataFrame:
        return silver.customer_history_unchecked(self.customer_clean, self.as_of)

    @cached_property
    def active_customers(self) -> DataFrame:
        return silver.active_customers(self.customer_history)

    @cached_property
    def account_current(self) -> DataFrame:
        return self._stage(silver.account_current(self.account_clean, self.as_of))

    @cached_property
    def account_history(self) -> DataFrame:
        return silver.account_history(self.account_clean)

    @cached_property
    def transaction_silver(self) -> DataFrame:
        return silver.transaction_silver(self.transaction_clean, self.as_of)

    @cached_property
    def transaction_enriched(self) -> DataFrame:
        return silver.transaction_enriched(self.transaction_silver, self.account_current, self.active_customers)

    # gold
    @cached_property
    def customer_summary(self) -> DataFrame:
        return gold.customer_summary(self.active_customers, self.account_current, self.as_of)

    @cached_property
    def daily_transaction_summary(self) -> DataFrame:
        return gold.daily_transaction_summary(
            self.transaction_silver, self.account_current, self.active_customers, self.as_of)

    @cached_property
    def customer_behavior(self) -> DataFrame:
        return gold.customer_behavior(
            self.customer_summary, self.transaction_silver, self.account_current, self.active_customers,
            self.as_of)

    # quality
    @cached_property
    def bronze_rule_counts(self) -> DataFrame:
        return bronze.rule_counts(self.customer_feed, self.account_feed, self.transaction_feed)

    @cached_property
    def rule_counts(self) -> DataFrame:
        """All twelve rules: bronze rules on their feeds, birth-date rules on history."""
        clean = bronze.drop_violations(bronze.normalise_customers(self.customer_feed), bronze.CUSTOMER_RULES)
        return self.bronze_rule_counts.unionByName(silver.history_rule_counts(clean, self.as_of))
