"""Incremental jobs over change streams.

Every job is triggered (``availableNow``): it processes what has arrived, stops, and
resumes from its checkpoint next time.  Writes inside ``foreachBatch`` go to a folder
named by the micro-batch id with overwrite, so a retried batch replaces its own output
and never adds duplicates.

Change capture on a stream (``lead`` is not allowed on streaming DataFrames) keeps a state
for each key (:mod:`ledgerflow.streaming.keyed_state`): every change of a customer that
counts, or the last change of an account.  A batch recomputes the keys it touches from
their state and its own changes, with the batch operators.  Deletes stay in the state, so a
late insert cannot revive a deleted key, and a late change lands in the right version.
Repeated changes count once, so the state does not grow with replays.

The log holds the cleaned changes of each batch, which together are the clean table.  No
later batch reads it.

Stored rows do not depend on the run clock: the customer state holds versions before the
birth-date rules, and :func:`read_history`, :func:`read_accounts` and
:func:`read_transactions` apply the rules and the clock of the run that reads them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import DEFAULT_AS_OF, instant_lit
from pyspark.errors import AnalysisException

from ledgerflow.operators.quality import enforce, violation_counts
from ledgerflow.plans import bronze, gold, silver
from ledgerflow.sources.feeds import stream_feed
from ledgerflow.streaming.daily import month_number
from ledgerflow.streaming.keyed_state import KeyedState

BUCKETS = 16  # key buckets of a new target


@dataclass
class StreamLayout:
    """Folders of one incremental target: its change log, table, metrics and checkpoint."""
    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def partials(self) -> str:
        return f"{self.root}/partials"

    @property
    def settings(self) -> str:
        return f"{self.root}/settings"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def stored_buckets(spark: SparkSession, layout: StreamLayout, buckets: int | None) -> int:
    """The number of key buckets that the target was made with; a new target takes ``buckets``.
    Rows stay in the bucket they were written to, so another number is refused."""
    try:
        held = spark.read.parquet(layout.settings).first()["buckets"]
    except AnalysisException:  # a new target
        held = buckets or BUCKETS
        spark.createDataFrame([(held,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(layout.settings)
    if buckets not in (None, held):
        raise ValueError(f"{layout.root} has {held} key buckets, not {buckets}")
    return held


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _write_partials(inserted: DataFrame, layout: StreamLayout, batch_id: int) -> None:
    """Store a batch's partial aggregates in order of months, so that a report which restates single
    months skips the rest."""
    partials = gold.transaction_partials(inserted).withColumn("month", month_number())
    _write_batch(partials.hint("rebalance", "month").sortWithinPartitions("month"), layout.partials, batch_id)


def _record_metrics(batch: DataFrame, normalise, rules, dataset: str, layout: StreamLayout, batch_id: int) -> None:
    """Count the batch's rule violations, stop on a fail rule, else store the counts."""
    counts = violation_counts(normalise(batch), rules, dataset)
    rows = counts.collect()
    enforce(rows)
    _write_batch(batch.sparkSession.createDataFrame(rows, counts.schema).coalesce(1), layout.metrics, batch_id)


def customer_state(spark: SparkSession, layout: StreamLayout, buckets: int = BUCKETS) -> KeyedState:
    return KeyedState(spark, layout.table, "customer_id", buckets)


def account_state(spark: SparkSession, layout: StreamLayout, buckets: int = BUCKETS) -> KeyedState:
    return KeyedState(spark, layout.table, "account_id", buckets)


def read_versions(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """All customer versions, before the birth-date rules."""
    return silver.versions_among(customer_state(spark, layout).read())


def read_history(spark: SparkSession, layout: StreamLayout, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer history at run clock ``as_of``."""
    return silver.history_from_versions(read_versions(spark, layout), as_of)


def read_accounts(spark: SparkSession, layout: StreamLayout, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current accounts at run clock ``as_of``."""
    return silver.live_accounts(account_state(spark, layout).read(), as_of)


def read_transactions(spark: SparkSession, layout: StreamLayout, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Inserted transactions at run clock ``as_of``."""
    return spark.read.parquet(layout.table).drop("batch_id").withColumn("cdc_timestamp", instant_lit(as_of))


def read_log(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return spark.read.parquet(layout.log).drop("batch_id")


def _capture(state: KeyedState, clean: DataFrame, fold, batch_id: int) -> None:
    """Bring the keys of a batch up to date: ``fold`` their stored changes and the new ones."""
    earlier = state.earlier(clean.filter(F.col(state.key).isNotNull()), batch_id)
    state.replace(fold(clean if earlier is None else clean.unionByName(earlier.select(clean.columns))), batch_id)


def customer_history_batch(spark: SparkSession, layout: StreamLayout, as_of: dt.datetime, buckets: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _record_metrics(batch, bronze.normalise_customers, bronze.CUSTOMER_RULES, "customer_clean", layout, batch_id)
        clean = bronze.clean_customers(batch)
        # The adult_customers guard aborts this write, so a failing batch reaches neither the
        # table nor the log, and the stream stops before committing the batch.
        _capture(customer_state(spark, layout, buckets), clean,
                 lambda changes: silver.guard_ages(silver.customer_events(changes), as_of), batch_id)
        _write_batch(clean, layout.log, batch_id)
        batch.unpersist()
    return apply


def account_current_batch(spark: SparkSession, layout: StreamLayout, buckets: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _record_metrics(batch, bronze.normalise_accounts, bronze.ACCOUNT_RULES, "account_clean", layout, batch_id)
        clean = bronze.clean_accounts(batch)
        _capture(account_state(spark, layout, buckets), clean, silver.last_account_changes, batch_id)
        _write_batch(clean, layout.log, batch_id)
        batch.unpersist()
    return apply


def transaction_silver_batch(spark: SparkSession, layout: StreamLayout, as_of: dt.datetime):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _record_metrics(batch, bronze.normalise_transactions, bronze.TRANSACTION_RULES, "transaction_clean",
                        layout, batch_id)
        clean = bronze.clean_transactions(batch)
        _write_batch(clean, layout.log, batch_id)
        inserted = silver.transaction_silver(clean, as_of)
        _write_batch(inserted, layout.table, batch_id)
        _write_partials(inserted, layout, batch_id)
        batch.unpersist()
    return apply


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _captured_from(feed: DataFrame, since: dt.datetime | None) -> DataFrame:
    return feed if since is None else feed.filter(F.col("source_ts") >= instant_lit(since))


ADOPTED = -1  # the batch number of changes taken over from a batch refresh


def adopt_customers(spark: SparkSession, clean: DataFrame, layout: StreamLayout, buckets: int | None = None) -> None:
    """Start the customer history from cleaned changes that a batch refresh has worked through."""
    customer_state(spark, layout, stored_buckets(spark, layout, buckets)).start_from(silver.customer_events(clean))
    _write_batch(clean, layout.log, ADOPTED)


def adopt_accounts(spark: SparkSession, clean: DataFrame, layout: StreamLayout, buckets: int | None = None) -> None:
    """The same for current accounts."""
    account_state(spark, layout, stored_buckets(spark, layout, buckets)).start_from(silver.last_account_changes(clean))
    _write_batch(clean, layout.log, ADOPTED)


def adopt_transactions(clean: DataFrame, as_of: dt.datetime, layout: StreamLayout) -> None:
    """The same for the append-only transaction table and its partial aggregates."""
    inserted = silver.transaction_silver(clean, as_of)
    _write_batch(clean, layout.log, ADOPTED)
    _write_batch(inserted, layout.table, ADOPTED)
    _write_partials(inserted, layout, ADOPTED)


def run_customer_history(spark: SparkSession, source: str, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         buckets: int | None = None, max_files_per_trigger: int | None = None,
                         since: dt.datetime | None = None) -> StreamLayout:
    """Fold newly arrived customer changes into the stored history (one triggered run)."""
    layout = StreamLayout(root)
    _run(_captured_from(stream_feed(spark, source, "customer_feed", max_files_per_trigger), since),
         customer_history_batch(spark, layout, as_of, stored_buckets(spark, layout, buckets)), layout.checkpoint)
    return layout


def run_account_current(spark: SparkSession, source: str, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        buckets: int | None = None, max_files_per_trigger: int | None = None,
                        since: dt.datetime | None = None) -> StreamLayout:
    """Apply newly arrived account changes to the stored current state (one triggered run).  What is
    stored does not depend on the run clock, which the job takes as the other jobs do."""
    layout = StreamLayout(root)
    _run(_captured_from(stream_feed(spark, source, "account_feed", max_files_per_trigger), since),
         account_current_batch(spark, layout, stored_buckets(spark, layout, buckets)), layout.checkpoint)
    return layout


def run_transaction_silver(spark: SparkSession, source: str, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           max_files_per_trigger: int | None = None, since: dt.datetime | None = None) -> StreamLayout:
    """Append newly arrived, cleaned transaction inserts exactly once (one triggered run)."""
    layout = StreamLayout(root)
    _run(_captured_from(stream_feed(spark, source, "transaction_feed", max_files_per_trigger), since),
         transaction_silver_batch(spark, layout, as_of), layout.checkpoint)
    return layout


def read_metrics(spark: SparkSession, *layouts: StreamLayout) -> DataFrame:
    """Rule metrics recorded per micro-batch, summed over batches (each batch id once)."""
    out = None
    for lay in layouts:
        m = spark.read.parquet(lay.metrics)
        out = m if out is None else out.unionByName(m)
    return out.groupBy("dataset", "rule", "action").agg(
        F.sum("checked_rows").alias("checked_rows"), F.sum("violations").alias("violations"))


def large_transaction_alerts_batch(spark: SparkSession, layout: StreamLayout, threshold: float):
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = bronze.clean_transactions(batch).filter(
            (F.col("op_type") == "I") & F.col("transaction_id").isNotNull()
            & (F.abs(F.col("amount")) >= F.lit(threshold)))
        first = F.min(F.struct("source_ts", "account_id", "amount", "transaction_type", "transaction_date"))
        fresh = rows.groupBy("transaction_id").agg(first.alias("f")).select(
            "transaction_id", "f.account_id", "f.amount", "f.transaction_type", "f.transaction_date", "f.source_ts")
        try:
            earlier = spark.read.parquet(layout.table).filter(F.col("batch_id") != batch_id).select("transaction_id")
            fresh = fresh.join(earlier, "transaction_id", "left_anti")
        except AnalysisException:
            pass  # no alert stored yet
        _write_batch(fresh, layout.table, batch_id)
    return apply


def run_large_transaction_alerts(spark: SparkSession, source: str, root: str, threshold: float = 10000.0,
                                 max_files_per_trigger: int | None = None) -> StreamLayout:
    """Raise one alert per large inserted transaction, once across retries and restarts."""
    layout = StreamLayout(root)
    _run(stream_feed(spark, source, "transaction_feed", max_files_per_trigger),
         large_transaction_alerts_batch(spark, layout, threshold), layout.checkpoint)
    return layout


def run_hourly_windows(spark: SparkSession, source: str, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       max_files_per_trigger: int | None = None) -> StreamLayout:
    """Count and total inserted transactions per UTC hour with a stateful streaming
    aggregation.  No watermark: every late row still updates its window.  The result has
    one row per hour of the data's span, so each batch rewrites it whole."""
    layout = StreamLayout(root)
    txns = silver.transaction_silver(bronze.clean_transactions(
        stream_feed(spark, source, "transaction_feed", max_files_per_trigger)), as_of)
    windows = (txns.filter(F.col("transaction_date").isNotNull())
               .groupBy(F.window("transaction_date", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "txn_count", F.col("total_amount").cast("decimal(25,2)").alias("total_amount")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(layout.table)

    q = (windows.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", layout.checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return layout
