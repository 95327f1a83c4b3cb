"""Whole-job runs: one batch refresh, a full refresh that keeps protected tables, the
multi-target change flow, and the triggered incremental refresh.

Batch layout: every published table is a Parquet folder ``<out_dir>/<table>``, written in
dependency order, each stage reading the stored output of the stage before (so lineage is
cut at every table and a lost executor only recomputes from the last stored table).
Before the first write all twelve rules are counted in one pass and a fail rule aborts
the run, so a failed run publishes nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import DEFAULT_AS_OF, as_instant
from ledgerflow.operators.quality import enforce
from ledgerflow.pipeline import BankingJob
from ledgerflow.plans import gold, silver
from ledgerflow.sources import landing
from ledgerflow.storage import Scratch, register_table, write_table
from ledgerflow.streaming import daily
from ledgerflow.streaming import jobs as streams

PUBLISHED = [
    "customer_clean", "account_clean", "transaction_clean", "customer_history", "active_customers",
    "account_current", "transaction_silver", "customer_summary", "daily_transaction_summary",
    "customer_behavior",
]
PROTECTED = {"active_customers"}  # kept as they are by a full refresh

QUALITY = {
    "customer_clean": "bronze_clean", "account_clean": "bronze_clean", "transaction_clean": "bronze_clean",
    "customer_history": "silver", "active_customers": "silver", "account_current": "silver",
    "transaction_silver": "silver", "customer_summary": "gold", "daily_transaction_summary": "gold",
    "customer_behavior": "gold",
}
COMMENTS = {
    "customer_clean": "Customer changes with an email address, in one spelling",
    "account_clean": "Account changes without negative balances, in one spelling",
    "transaction_clean": "Transaction changes with an amount, in one spelling",
    "customer_history": "Every version of every customer and when it held",
    "active_customers": "Customers as they are now",
    "account_current": "Accounts as they are now",
    "transaction_silver": "Every inserted transaction, by date",
    **gold.TABLE_COMMENTS,
}


def table_counts(spark: SparkSession, paths: dict[str, str | DataFrame]) -> DataFrame:
    """table_name, row_count for stored tables (Parquet row counts come from metadata)."""
    out = None
    for name, src in paths.items():
        df = spark.read.parquet(src) if isinstance(src, str) else src
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def _path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


PARTITIONS = {"transaction_silver": ["year", "month"]}  # date filters read only matching months


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A published table in its declared column order (partition columns included)."""
    df = spark.read.parquet(_path(out_dir, name))
    return df.select(*silver.TRANSACTION_SILVER_COLUMNS) if name in PARTITIONS else df


def catalog_schema(spark: SparkSession, register: bool | str) -> str:
    """The catalog schema to publish in, made if it is missing; '' to leave the catalog alone."""
    if register is True:
        return spark.catalog.currentDatabase()
    if register:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {register}")
    return register or ""


def publish_table(spark: SparkSession, df: DataFrame, out_dir: str, name: str, schema: str, grouped: bool = False) -> DataFrame:
    """Write one of the ten tables and, with ``schema``, record it in the catalog.  ``grouped`` says
    that ``df`` is read from files that are split by the table's partitions already."""
    path = _path(out_dir, name)
    parts = PARTITIONS.get(name)
    if parts and not grouped:
        df = df.hint("rebalance", *parts)
    write_table(df, path, partition_by=parts)
    if schema:
        register_table(spark, f"{schema}.{name}", path, COMMENTS[name], QUALITY[name])
    return read_published(spark, out_dir, name)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def batch_refresh(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime | None = None,
                  register: bool | str = False, skip: set[str] | None = None, before: dt.datetime | None = None) -> DataFrame:
    """Clean, build silver and publish the three gold reports once; returns row counts.

    ``skip`` names tables to leave as stored (a protected table during a full refresh);
    their stored contents are still read by the stages that need them.  With ``register``, tables
    are also recorded in the catalog with comment and quality layer: in the schema it names, or in
    the current one.  With ``before``, only changes captured before that instant count.
    """
    skip, schema = skip or set(), catalog_schema(spark, register)
    as_of = as_instant(as_of, DEFAULT_AS_OF)
    job = BankingJob(spark, data_dir, as_of, before=before)
    # Change capture runs once: its versions are kept (unpublished) in the shared folder for
    # the time of the run, the birth-date rules are counted on them together with the bronze
    # rules, and only then is anything written.
    with Scratch(spark, "batch-refresh-versions") as scratch:
        versions = scratch.store("versions", silver.customer_versions(job.customer_clean))
        return _publish_all(job, versions, out_dir, skip, schema)


def _publish_all(job: BankingJob, versions: DataFrame, out_dir: str, skip: set[str], schema: str) -> DataFrame:
    spark, as_of = job.spark, job.as_of
    metrics = job.bronze_rule_counts.unionByName(silver.version_rule_counts(versions, as_of))
    rows = metrics.collect()
    enforce(rows)
    write_table(spark.createDataFrame(rows, metrics.schema).coalesce(1), _path(out_dir, "_expectations"))

    def publish(name: str, df: DataFrame) -> DataFrame:
        if name in skip and table_exists(spark, _path(out_dir, name)):
            return read_published(spark, out_dir, name)
        return publish_table(spark, df, out_dir, name, schema)

    def level(tables: dict[str, object]) -> dict[str, DataFrame]:
        """Write one dependency level; its tables are independent, so their Spark jobs are
        submitted together and share the executors."""
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {n: pool.submit(lambda n=n, make=make: publish(n, make())) for n, make in tables.items()}
            return {n: f.result() for n, f in futures.items()}

    first = level({
        "customer_clean": lambda: job.customer_clean,
        "account_clean": lambda: job.account_clean,
        "transaction_clean": lambda: job.transaction_clean,
        "customer_history": lambda: silver.history_from_versions(versions, as_of),
    })
    hist = first["customer_history"]
    live = silver.active_customers(hist)
    second = level({
        "active_customers": lambda: live,
        "account_current": lambda: silver.account_current(first["account_clean"], as_of),
        "transaction_silver": lambda: silver.transaction_silver(first["transaction_clean"], as_of),
    })
    acc, txn = second["account_current"], second["transaction_silver"]
    third = level({
        "customer_summary": lambda: gold.customer_summary(live, acc, as_of),
        "daily_transaction_summary": lambda: gold.daily_transaction_summary(txn, acc, live, as_of),
    })
    level({"customer_behavior": lambda: gold.customer_behavior(third["customer_summary"], txn, acc, live, as_of)})
    return table_counts(spark, {n: _path(out_dir, n) for n in PUBLISHED if n not in skip})


RAW_FEEDS = {"customers": "customer_feed", "accounts": "account_feed", "transactions": "transaction_feed"}
WITHDRAWN = "_withdrawn_files"  # names of landed files that the tables must do without


def not_withdrawn(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The landed lines without files that were withdrawn from the tables in ``out_dir``."""
    path = _path(out_dir, WITHDRAWN)
    return lines.join(spark.read.parquet(path), "file_name", "left_anti") if table_exists(spark, path) else lines


def landed_refresh(spark: SparkSession, lines: DataFrame, out_dir: str, as_of: dt.datetime | None = None,
                   register: bool | str = False) -> DataFrame:
    """The whole job from landed JSON lines (feed, file_name, line): store the three raw tables with
    rescued data and file lineage under ``out_dir/raw``, then refresh all ten tables from them.
    Files withdrawn from these tables before are left out.

    Timestamps may be ISO texts or strings of epoch seconds.  A fail rule stops the run after the
    raw tables: no clean, silver or gold table is published.  Returns the row counts of the ten.
    """
    as_of, lines = as_instant(as_of, DEFAULT_AS_OF), not_withdrawn(spark, lines, out_dir)
    raw = _path(out_dir, "raw")
    with ThreadPoolExecutor(max_workers=len(RAW_FEEDS)) as pool:
        rows = {table: landing.raw_rows(lines, feed, as_of, epoch=True) for feed, table in RAW_FEEDS.items()}
        for f in [pool.submit(write_table, df, f"{raw}/{table}") for table, df in rows.items()]:
            f.result()
    return batch_refresh(spark, raw, out_dir, as_of, register)


def generation(spark: SparkSession, out_dir: str) -> int:
    try:
        return spark.read.parquet(_path(out_dir, "_generation")).agg(F.max("generation")).first()[0] or 0
    except AnalysisException:
        return 0


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime | None = None,
                 register: bool | str = False) -> DataFrame:
    """Rebuild every unprotected table from the whole feeds; protected tables keep their
    stored rows.  Stream checkpoints start over: the refresh opens a new checkpoint
    generation, so the next incremental run re-reads the feeds from the start."""
    counts = batch_refresh(spark, data_dir, out_dir, as_of, register, skip=PROTECTED)
    gen = generation(spark, out_dir) + 1
    write_table(spark.createDataFrame([(gen,)], "generation int"), _path(out_dir, "_generation"))
    return counts


def cdc_flow(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One call that cleans the three feeds and writes the three silver targets, one
    writer per target: customers as history, accounts as current state, transactions as
    inserts.  Returns target, row_count."""
    job = BankingJob(spark, data_dir, as_of)
    targets = {
        "customer_history": job.customer_history,
        "account_current": job.account_current,
        "transaction_silver": job.transaction_silver,
    }
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:  # one writer per target
        for f in [pool.submit(write_table, df, _path(out_dir, name)) for name, df in targets.items()]:
            f.result()
    return table_counts(spark, {n: _path(out_dir, n) for n in targets}).withColumnRenamed("table_name", "target")


def hand_over(spark: SparkSession, out_dir: str, as_of: dt.datetime | None = None, buckets: int | None = None) -> None:
    """Let incremental runs go on from a batch refresh: the streams start from the state that
    its clean tables give, so that the next run reads only what the batch left out."""
    as_of, lay = as_instant(as_of, DEFAULT_AS_OF), stream_layouts(spark, out_dir)
    clean = {n: read_published(spark, out_dir, f"{n}_clean") for n in lay}
    streams.adopt_customers(spark, clean["customer"], lay["customer"], buckets)
    streams.adopt_accounts(spark, clean["account"], lay["account"], buckets)
    streams.adopt_transactions(clean["transaction"], as_of, lay["transaction"])


def catalog_report(spark: SparkSession, schema: str) -> DataFrame:
    """The ten tables as the catalog knows them: table_name, quality, comment and row_count."""
    out = None
    for name in PUBLISHED:
        table = f"{schema}.{name}"
        quality = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get("quality")
        one = spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(quality).alias("quality"),
            F.lit(spark.catalog.getTable(table).description).alias("comment"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def incremental_refresh(spark: SparkSession, sources: dict[str, str], out_dir: str,
                        as_of: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                        register: bool | str = False, buckets: int | None = None, since: dt.datetime | None = None) -> DataFrame:
    """One triggered incremental run of the whole job.

    ``sources`` maps customer_feed, account_feed and transaction_feed to stream paths.
    Each feed stream has its own checkpoint and keeps its state under ``out_dir/streams``;
    ``buckets`` sets the number of key buckets when that state is new.  All ten tables are
    then published where a batch refresh has them, with this run's clock in every row.  A
    customer who breaks the age rule at this clock stops the run before it publishes.
    After a batch refresh and :func:`hand_over`, ``since`` is the instant from which changes were
    left to the streams.  Returns the row counts of the ten tables.
    """
    as_of, schema = as_instant(as_of, DEFAULT_AS_OF), catalog_schema(spark, register)
    lay = stream_layouts(spark, out_dir)
    files = {"max_files_per_trigger": max_files_per_trigger, "since": since}
    # The three feed streams are independent queries with their own checkpoints; run
    # them side by side and wait for all (a failure in any one is raised here).
    runs = [
        (streams.run_customer_history, sources["customer_feed"], lay["customer"].root, files | {"buckets": buckets}),
        (streams.run_account_current, sources["account_feed"], lay["account"].root, files | {"buckets": buckets}),
        (streams.run_transaction_silver, sources["transaction_feed"], lay["transaction"].root, files),
    ]
    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        for f in [pool.submit(run, spark, src, root, as_of, **options) for run, src, root, options in runs]:
            f.result()
    versions = streams.read_versions(spark, lay["customer"])
    enforce(silver.version_rule_counts(versions, as_of).collect())

    def level(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {n: pool.submit(publish_table, spark, df, out_dir, n, schema) for n, df in tables.items()}
            return {n: f.result() for n, f in futures.items()}

    silver_tables = level({
        "customer_clean": streams.read_log(spark, lay["customer"]),
        "account_clean": streams.read_log(spark, lay["account"]),
        "transaction_clean": streams.read_log(spark, lay["transaction"]),
        "customer_history": silver.history_from_versions(versions, as_of),
        "account_current": streams.read_accounts(spark, lay["account"], as_of),
        "transaction_silver": streams.read_transactions(spark, lay["transaction"], as_of),
    })
    live, acc = silver.active_customers(silver_tables["customer_history"]), silver_tables["account_current"]
    # Gold reads the per-batch partial aggregates, not every stored transaction.
    stored = spark.read.parquet(lay["transaction"].partials)
    days = f"{lay['transaction'].root}/daily"
    daily.refresh_groups(spark, stored, acc, live, days)
    partials = gold.merge_partials(stored)
    summary = level({
        "active_customers": live,
        "customer_summary": gold.customer_summary(live, acc, as_of),
        "daily_transaction_summary": gold.daily_from_groups(daily.read_groups(spark, days), as_of),
    })["customer_summary"]
    level({"customer_behavior": gold.behavior_from_stats(summary, gold.stats_from_partials(partials, acc, live), as_of)})
    return table_counts(spark, {n: _path(out_dir, n) for n in PUBLISHED})


def stream_layouts(spark: SparkSession, out_dir: str) -> dict[str, streams.StreamLayout]:
    gen = generation(spark, out_dir)
    base = f"{out_dir.rstrip('/')}/streams/generation={gen}"
    return {k: streams.StreamLayout(f"{base}/{k}") for k in ("customer", "account", "transaction")}
