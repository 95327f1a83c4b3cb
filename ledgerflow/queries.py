"""Ready-made jobs: each takes a SparkSession and the folder of input tables and returns
the result as a DataFrame.  Run clocks and parameters have defaults and can be passed.

These are the entry points a scheduler or notebook calls; the logic lives in
``ledgerflow.plans``, ``ledgerflow.operators`` and ``ledgerflow.streaming``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import DEFAULT_AT, DEFAULT_SINCE, as_instant, instant_lit, utc_date
from ledgerflow.pipeline import BankingJob
from ledgerflow.operators.graph import connected_components, shared_links
from ledgerflow.plans import activity, audit, landing_audit, models, refresh, reports, silver, snapshots
from ledgerflow.sources.feeds import read_table, stream_path
from ledgerflow.storage import append_to, compact, run_dir, shared_dir, write_partitioned_by_month, write_table
from ledgerflow.streaming import evolving, ingest
from ledgerflow.streaming import jobs as streams

#: When the files of the faulty export landed, by default: the second quarter of 2024.
FAULTY_FROM, FAULTY_TO = [dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (4, 7)]


# bronze, silver and gold datasets
def customer_clean(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customer changes after the op filter, normalisation and the email drop rule; a NULL op_ts aborts."""
    return BankingJob(spark, data_dir, as_of).customer_clean


def account_clean(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Account changes after the op filter, normalisation and the balance drop rule."""
    return BankingJob(spark, data_dir, as_of).account_clean


def transaction_clean(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Transaction inserts and updates after normalisation and the amount drop rule."""
    return BankingJob(spark, data_dir, as_of).transaction_clean


def customer_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Full customer history, one version per change interval, after the birth-date rules."""
    return BankingJob(spark, data_dir, as_of).customer_history


def active_customers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The live version of every customer."""
    return BankingJob(spark, data_dir, as_of).active_customers


def customer_current_scd1(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One current row per customer by latest change (no birth-date rules)."""
    return silver.customer_current(BankingJob(spark, data_dir, as_of).customer_clean)


def account_current(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One current row per live account by latest change."""
    return BankingJob(spark, data_dir, as_of).account_current


def account_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every account's version history with validity intervals, stored as a table."""
    target = run_dir(spark, "account-history")
    write_table(BankingJob(spark, data_dir, as_of).account_history, target)
    return spark.read.parquet(target)


def transaction_silver(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Inserted transactions with UTC year, month and day."""
    return BankingJob(spark, data_dir, as_of).transaction_silver


def transaction_enriched(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Inserted transactions with their current account type and live owner."""
    return BankingJob(spark, data_dir, as_of).transaction_enriched


def transaction_point_in_time(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every inserted transaction with its account and owner as they were when it happened."""
    job = BankingJob(spark, data_dir, as_of)
    return silver.transaction_point_in_time(job.transaction_silver, job.account_history, job.customer_history)


def customer_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per live customer: active accounts, balance, account types and tier."""
    return BankingJob(spark, data_dir, as_of).customer_summary


def daily_transaction_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Count, total, mean, min and max amount per day, account type and transaction type."""
    return BankingJob(spark, data_dir, as_of).daily_transaction_summary


def customer_behavior(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The customer summary plus transaction statistics and a frequency band."""
    return BankingJob(spark, data_dir, as_of).customer_behavior


# analytic reports
def account_monthly_flows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per account and month: transactions, money in, money out and net flow."""
    return reports.account_monthly_flows(BankingJob(spark, data_dir, as_of).transaction_silver)


def customer_monthly_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per live customer and month: transactions, accounts used, amount and kinds of type."""
    job = BankingJob(spark, data_dir, as_of)
    return reports.customer_monthly_activity(job.transaction_silver, job.account_current, job.active_customers)


def merchant_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per merchant (case-insensitive): count, total, accounts, first and last seen."""
    return reports.merchant_summary(BankingJob(spark, data_dir, as_of).transaction_silver)


def tier_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customers, balances and accounts in each of the four balance tiers."""
    return reports.tier_distribution(spark, BankingJob(spark, data_dir, as_of).customer_summary)


def top_customers_by_balance(spark: SparkSession, data_dir: str, as_of=None, n: int = 100) -> DataFrame:
    """The hundred live customers with the largest active balance."""
    return reports.top_customers_by_balance(BankingJob(spark, data_dir, as_of).customer_summary, n)


def dormant_accounts(spark: SparkSession, data_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Active accounts without a transaction in the last ``days`` days before the clock."""
    job = BankingJob(spark, data_dir, as_of)
    return reports.dormant_accounts(job.account_current, job.transaction_silver, job.as_of, days)


def shared_email_customers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Emails held by more than one live customer."""
    return reports.shared_email_customers(BankingJob(spark, data_dir, as_of).active_customers)


def daily_summary_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily measures at four grouping levels down to the grand total."""
    job = BankingJob(spark, data_dir, as_of)
    return reports.daily_summary_rollup(job.transaction_silver, job.account_current, job.active_customers)


def closed_account_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Transactions dated after their account was closed."""
    job = BankingJob(spark, data_dir, as_of)
    return reports.closed_account_activity(job.account_current, job.transaction_silver)


def amount_outliers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Transactions far (over four standard deviations) from their account's mean amount."""
    return reports.amount_outliers(BankingJob(spark, data_dir, as_of).transaction_silver)


def large_transactions(spark: SparkSession, data_dir: str, as_of=None, threshold: float = 10000.0) -> DataFrame:
    """Large transactions of live customers with owner details, for review."""
    return reports.large_transactions(BankingJob(spark, data_dir, as_of).transaction_enriched, threshold)


def approx_daily_active_customers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Estimated distinct live customers transacting per day."""
    job = BankingJob(spark, data_dir, as_of)
    return reports.approx_daily_active_customers(job.transaction_silver, job.account_current, job.active_customers)


def amount_quantiles_by_type(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per transaction type."""
    return reports.amount_quantiles_by_type(BankingJob(spark, data_dir, as_of).transaction_silver)


def approx_top_merchants(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The twenty merchants with the most transactions."""
    return reports.approx_top_merchants(BankingJob(spark, data_dir, as_of).transaction_silver)


def cdc_delay_percentiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Capture delay percentiles per feed and day of change."""
    job = BankingJob(spark, data_dir, as_of)
    return reports.cdc_delay_percentiles(job.customer_feed, job.account_feed, job.transaction_feed)


# history and audit reports
def customer_as_of(spark: SparkSession, data_dir: str, as_of=None, at: dt.datetime | None = None) -> DataFrame:
    """Customers as they stood at instant ``at``."""
    return audit.customer_as_of(BankingJob(spark, data_dir, as_of).customer_history, as_instant(at, DEFAULT_AT))


def account_balance_as_of(spark: SparkSession, data_dir: str, as_of=None, at: dt.datetime | None = None) -> DataFrame:
    """Account balances and statuses as they stood at instant ``at``."""
    return silver.account_balance_as_of(BankingJob(spark, data_dir, as_of).account_clean, as_instant(at, DEFAULT_AT))


def account_month_end_balance(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each account's balance and status at every month end of the span."""
    return audit.account_month_end_balance(BankingJob(spark, data_dir, as_of).account_history)


def month_end_balance_by_type(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Balances of live accounts by type at every month end."""
    return audit.month_end_balance_by_type(BankingJob(spark, data_dir, as_of).account_history)


def account_status_transitions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How often accounts move from one status to another."""
    return audit.account_status_transitions(BankingJob(spark, data_dir, as_of).account_history)


def orphan_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Current accounts without a live owner and transactions without a current account."""
    job = BankingJob(spark, data_dir, as_of)
    return audit.orphan_report(job.account_current, job.active_customers, job.transaction_silver)


def _feeds(job: BankingJob) -> dict[str, DataFrame]:
    return {"customer_feed": job.customer_feed, "account_feed": job.account_feed,
            "transaction_feed": job.transaction_feed}


def duplicate_event_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Exact replays per raw change feed."""
    return audit.duplicate_event_report(_feeds(BankingJob(spark, data_dir, as_of)))


def late_arrival_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Out-of-sequence arrivals and the longest capture delay per feed."""
    return audit.late_arrival_report(_feeds(BankingJob(spark, data_dir, as_of)))


def lost_delete_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Deletes removed by cleaning rules, and whether their entity is still live."""
    job = BankingJob(spark, data_dir, as_of)
    return audit.lost_delete_report(job.customer_feed, job.account_feed, job.active_customers, job.account_current)


def overdraft_attempts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rejected negative-balance changes per account against the balance kept."""
    job = BankingJob(spark, data_dir, as_of)
    return audit.overdraft_attempts(job.account_feed, job.account_current)


def expectation_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows checked and violations of all twelve data-quality rules."""
    return BankingJob(spark, data_dir, as_of).rule_counts


def conform_silver_schema(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Silver tables checked against their declared schemas."""
    job = BankingJob(spark, data_dir, as_of)
    return audit.conform_silver_schema(spark, {
        "customer": job.customer_history, "account": job.account_current, "transaction": job.transaction_silver})


def _quarantined_feeds(job: BankingJob) -> dict[str, DataFrame]:
    return {"customers": job.customer_feed, "accounts": job.account_feed, "transactions": job.transaction_feed}


def transaction_fraud_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every transaction with its account's activity up to that moment."""
    return activity.transaction_fraud_features(BankingJob(spark, data_dir, as_of).transaction_silver)


def transaction_restatement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily totals as reported and after updates and deletes; the corrected transactions are stored
    in a table of their own."""
    job, target = BankingJob(spark, data_dir, as_of), run_dir(spark, "transaction-current")
    write_table(activity.corrected_transactions(job.transaction_feed, job.transaction_clean), target)
    return activity.transaction_restatement(job.transaction_silver, spark.read.parquet(target))


def cdc_sequence_conflicts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Keys with conflicting changes at the same instant, and the winner."""
    job = BankingJob(spark, data_dir, as_of)
    return audit.cdc_sequence_conflicts(job.customer_clean, job.account_clean)


def events_change_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Full-history change capture of the generic event stream."""
    return audit.events_change_history(read_table(spark, data_dir, "events"))


# landed files


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def _raw_ingest(spark: SparkSession, data_dir: str, feed: str, as_of) -> DataFrame:
    root = run_dir(spark, f"{feed}-raw")
    lay = ingest.run_ingest(spark, stream_path(data_dir, "landing_lines"), feed, root, as_instant(as_of))
    return ingest.read_raw(spark, lay)


def customer_raw_ingest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Incremental ingest of landed customer lines into the raw history table."""
    return _raw_ingest(spark, data_dir, "customers", as_of)


def account_raw_ingest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Incremental ingest of landed account lines into the raw history table."""
    return _raw_ingest(spark, data_dir, "accounts", as_of)


def transaction_raw_ingest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Incremental ingest of landed transaction lines into the raw history table."""
    return _raw_ingest(spark, data_dir, "transactions", as_of)


def transaction_evolving_ingest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Landed transaction files of each month in a run of its own; fields that one run meets are
    columns from the next run on."""
    root = run_dir(spark, "evolving-transactions")
    month = snapshots.month_number(utc_date("file_time"))
    lines = _landing(spark, data_dir).filter(F.col("feed") == "transactions").withColumn("month", month)
    for r in lines.select("month").distinct().orderBy("month").collect():  # one small row for each month
        evolving.load(spark, lines.filter(F.col("month") == r["month"]).drop("month"), "transactions", root, as_instant(as_of))
    table = evolving.with_fields(evolving.read(spark, "transactions", root), ["currency", "channel"])
    return table.select("transaction_id", "op_ts", "currency", "channel", "_rescued_data", "_file_name")


def landed_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The customer behaviour report of a whole run from landed files, without names and email."""
    out = run_dir(spark, "landed-refresh")
    refresh.landed_refresh(spark, _landing(spark, data_dir), out, as_of)
    return refresh.read_published(spark, out, "customer_behavior").drop("first_name", "last_name", "email")


def feed_schema_inference(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Inferred column type of every landed field per feed, stored for later runs."""
    inferred = landing_audit.feed_schema_inference(_landing(spark, data_dir))
    path = run_dir(spark, "inferred-schema")
    write_table(inferred, path)
    return spark.read.parquet(path)


def feed_schema_evolution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """When each landed field first appears; the widened schemas are stored."""
    evolution = landing_audit.feed_schema_evolution(_landing(spark, data_dir))
    path = run_dir(spark, "schema-evolution")
    write_table(evolution, f"{path}/fields")
    stored = spark.read.parquet(f"{path}/fields")
    for feed in landing_audit.FEED_NAMES:
        extra = [r["field"] for r in stored.filter((F.col("feed") == feed) & ~F.col("is_declared"))
                 .select("field").collect()]
        ingest.store_schema(spark, feed, f"{path}/schema/{feed}", extra)
    return stored


def rescued_fields(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Landed fields and lines per feed that end in rescued data, by reason."""
    return landing_audit.rescued_fields(_landing(spark, data_dir))


def file_load_audit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per landed file: line counts by kind and the earlier identical delivery."""
    return landing_audit.file_load_audit(_landing(spark, data_dir))


# stored tables and flows
def customer_summary_append(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Append this run's live customers to their own history target."""
    target = run_dir(spark, "customer-summary-append")
    append_to(BankingJob(spark, data_dir, as_of).active_customers, target)
    return spark.read.parquet(target)


def transaction_summary_append(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Append enriched transactions, time cut to a date, to their own target."""
    target = run_dir(spark, "transaction-summary-append")
    enriched = BankingJob(spark, data_dir, as_of).transaction_enriched
    append_to(enriched.withColumn("transaction_date", utc_date("transaction_date")), target)
    return spark.read.parquet(target)


def customer_summary_snapshots(spark: SparkSession, data_dir: str, as_of=None, target: str | None = None) -> DataFrame:
    """The customer summary of every month end, appended to ``target`` (by default a new table)."""
    return snapshots.append_month_ends(spark, BankingJob(spark, data_dir, as_of), target or run_dir(spark, "month-end-summaries"))


def compact_transactions(spark: SparkSession, data_dir: str, as_of=None,
                         max_rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the stored transaction table into well-sized files."""
    root = run_dir(spark, "compact-transactions")
    write_table(BankingJob(spark, data_dir, as_of).transaction_silver, f"{root}/stored")
    return compact(spark, f"{root}/stored", f"{root}/compacted", max_rows_per_file)


def transaction_partitioned_write(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Store transactions partitioned by year and month."""
    path = run_dir(spark, "transactions-by-month")
    txn = BankingJob(spark, data_dir, as_of).transaction_silver
    write_partitioned_by_month(txn, path)
    return spark.read.parquet(path).select(*txn.columns)


def banking_cdc_flow(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Build the three silver tables in one call; returns their row counts."""
    return refresh.cdc_flow(spark, data_dir, run_dir(spark, "cdc-flow"), as_of)


def banking_batch_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Run the whole job once and publish the ten tables; returns row counts."""
    return refresh.batch_refresh(spark, data_dir, run_dir(spark, "batch-refresh"), as_of, register=True)


def catalog_refresh(spark: SparkSession, data_dir: str, as_of=None, schema: str = "prod", cut: dt.datetime | None = None) -> DataFrame:
    """Publish the ten tables by name in ``schema`` with a batch run over the changes captured before
    ``cut``, bring them up to date with an incremental run, and report them as the catalog has them."""
    out, cut = run_dir(spark, "catalog-refresh"), as_instant(cut, DEFAULT_SINCE)
    refresh.batch_refresh(spark, data_dir, out, cut, schema, before=cut)
    refresh.hand_over(spark, out, cut)
    refresh.incremental_refresh(spark, _feed_streams(data_dir), out, as_of, register=schema, since=cut)
    return refresh.catalog_report(spark, schema)


def banking_full_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rebuild every table except the protected ones; returns row counts."""
    out = run_dir(spark, "full-refresh")
    refresh.batch_refresh(spark, data_dir, out, as_of)
    return refresh.full_refresh(spark, data_dir, out, as_of)


def _feed_streams(data_dir: str) -> dict[str, str]:
    return {n: stream_path(data_dir, n) for n in ("customer_feed", "account_feed", "transaction_feed")}


def banking_incremental_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One triggered incremental run of the whole job; returns row counts."""
    return refresh.incremental_refresh(spark, _feed_streams(data_dir), run_dir(spark, "incremental"), as_of)


# streams
def customer_history_stream(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Keep the customer history current from the customer change stream."""
    lay = streams.run_customer_history(spark, stream_path(data_dir, "customer_feed"),
                                       run_dir(spark, "customer-history-stream"), as_instant(as_of))
    return streams.read_history(spark, lay, as_instant(as_of))


def account_current_stream(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Keep account current state up to date from the account change stream."""
    lay = streams.run_account_current(spark, stream_path(data_dir, "account_feed"),
                                      run_dir(spark, "account-current-stream"), as_instant(as_of))
    return streams.read_accounts(spark, lay, as_instant(as_of))


def transaction_silver_stream(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Append cleaned transaction inserts from the stream exactly once."""
    lay = streams.run_transaction_silver(spark, stream_path(data_dir, "transaction_feed"),
                                         run_dir(spark, "transaction-silver-stream"), as_instant(as_of))
    return spark.read.parquet(lay.table).drop("batch_id")


def daily_summary_stream(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The daily summary kept current while the three streams arrive."""
    out = run_dir(spark, "daily-summary-stream")
    refresh.incremental_refresh(spark, _feed_streams(data_dir), out, as_of).collect()
    return refresh.read_published(spark, out, "daily_transaction_summary")


def expectation_metrics_stream(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Bronze rule metrics recorded per micro-batch, summed over batches."""
    root = run_dir(spark, "expectation-metrics-stream")
    src = _feed_streams(data_dir)
    runs = [(streams.run_customer_history, src["customer_feed"], f"{root}/customer"),
            (streams.run_account_current, src["account_feed"], f"{root}/account"),
            (streams.run_transaction_silver, src["transaction_feed"], f"{root}/transaction")]
    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        lays = [f.result() for f in [pool.submit(run, spark, path, out, as_instant(as_of)) for run, path, out in runs]]
    return streams.read_metrics(spark, *lays)


def large_transaction_alerts_stream(spark: SparkSession, data_dir: str, as_of=None,
                                    threshold: float = 10000.0) -> DataFrame:
    """One alert per large inserted transaction from the stream."""
    lay = streams.run_large_transaction_alerts(spark, stream_path(data_dir, "transaction_feed"),
                                               run_dir(spark, "large-transaction-alerts"), threshold)
    return spark.read.parquet(lay.table).drop("batch_id")


def hourly_transaction_windows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Count and total of inserted transactions per hourly window, late rows included."""
    lay = streams.run_hourly_windows(spark, stream_path(data_dir, "transaction_feed"),
                                     run_dir(spark, "hourly-windows"), as_instant(as_of))
    return spark.read.parquet(lay.table)


# graph and models
def shared_contact_groups(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Groups of customers linked directly or transitively by shared emails."""
    shared_dir(spark)
    hist = BankingJob(spark, data_dir, as_of).customer_history
    emails = shared_links(hist.select("customer_id", "email"), "customer_id", "email")
    return connected_components(hist.select("customer_id"), emails, "customer_id", "email")


def customer_segments(spark: SparkSession, data_dir: str, as_of=None, k: int = 4) -> DataFrame:
    """Behaviour segments of live customers from k-means."""
    job = BankingJob(spark, data_dir, as_of)
    assigned, _model = models.customer_segments(job.customer_behavior, k=k, as_of=job.as_of)
    return assigned.drop("scaled")


def transaction_type_classifier(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Predicted types for transactions whose type is missing or not allowed."""
    train, _test, unknown = models.split_labelled(BankingJob(spark, data_dir, as_of).transaction_clean)
    model, labels = models.train_type_classifier(train)
    return models.predict_types(model, labels, unknown)


def balance_flow_reconciliation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Month-end balance changes against net transaction flows, per account and month."""
    job = BankingJob(spark, data_dir, as_of)
    return audit.balance_flow_reconciliation(job.account_history, job.transaction_silver)


def customer_history_gaps(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customers deleted and later re-inserted, with the length of each gap."""
    return audit.customer_history_gaps(silver.customer_versions(BankingJob(spark, data_dir, as_of).customer_clean))


def stale_customer_contacts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Live customers whose email was last used by customers that are now deleted."""
    return audit.stale_customer_contacts(silver.customer_versions(BankingJob(spark, data_dir, as_of).customer_clean))
