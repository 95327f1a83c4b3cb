"""Table storage on Parquet: run folders, publishing with comment and quality layer,
append flows, compaction and partitioned writes.

Folders for a run are taken under the shared checkpoint directory the cluster names in
``spark.checkpoint.dir``; a private temporary folder is created only when that setting
is unset (local runs and tests).
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


REGISTERED = "ledgerflow.registered"  # marks catalog entries that may be replaced
COMPRESSION = "zstd"  # tables are written once and read often, so smaller files pay off


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a new temporary folder if unset."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="ledgerflow-"))
        base = sc.getCheckpointDir()
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"


def register_table(spark: SparkSession, name: str, path: str, comment: str = "", quality: str = "",
                   properties: dict[str, str] | None = None) -> None:
    """Register a stored Parquet table in the session catalog with its comment and layer.

    The table is external: dropping the entry never removes its files.
    """
    props = dict(properties or {}) | {REGISTERED: "true"}
    if quality:
        props["quality"] = quality
    prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    if spark.catalog.tableExists(name):
        known = {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if REGISTERED not in known:
            raise ValueError(f"table {name} exists and was not registered by this library")
        spark.sql(f"DROP TABLE {name}")
    ddl = f"CREATE TABLE {name} USING parquet LOCATION '{path}'"
    if comment:
        ddl += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if prop_sql:
        ddl += f" TBLPROPERTIES ({prop_sql})"
    spark.sql(ddl)
    if spark.catalog.listColumns(name) and any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name}")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                max_records_per_file: int | None = None) -> None:
    """Write ``df`` as Parquet; a failed job commits no files."""
    # An overwrite replaces the whole table, partitions that df lacks included.
    w = df.write.mode(mode).option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


class Scratch:
    """Tables that a run needs only for itself, in the shared folder.  Clearing replaces their
    rows by none, so that no copy of personal details outlives the run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.names = spark, run_dir(spark, name), []

    def store(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        self.names.append(name)
        write_table(df, f"{self.root}/{name}", partition_by=partition_by)
        return self.spark.read.parquet(f"{self.root}/{name}")

    def clear(self) -> None:
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(self._empty, [f"{self.root}/{name}" for name in self.names]))

    def _empty(self, path: str) -> None:
        try:
            schema = self.spark.read.parquet(path).schema
        except AnalysisException:  # its write failed and left nothing
            return
        write_table(self.spark.createDataFrame([], schema).limit(0), path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        self.clear()


def append_to(df: DataFrame, path: str) -> None:
    """Append flow: add ``df``'s rows to the target, never replacing earlier runs."""
    write_table(df, path, mode="append")


def compact(spark: SparkSession, source: str, target: str, max_rows_per_file: int = 1_000_000,
            partition_by: list[str] | None = None) -> DataFrame:
    """Rewrite the table at ``source`` into ``target`` in well-sized files.

    Rows get consecutive positions inside each table partition from per-task counts and
    prefix sums (no single task ever sees a whole partition), file number = position div
    ``max_rows_per_file``, and each file number is one shuffle group.  So no file holds more
    than ``max_rows_per_file`` rows and each partition has at most ceil(rows / max) files.
    """
    parts = list(partition_by or [])
    df = spark.read.parquet(source)
    cols = df.columns
    shared_dir(spark)
    # Stored once: a second scan could split the files differently and number rows anew.
    d = df.withColumn("_task", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    counts = d.groupBy(*parts, "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = offsets.select(F.col("_task").alias("_o_task"), "_off",
                             *[F.col(c).alias(f"_o_{c}") for c in parts])
    cond = [F.col("_task") == F.col("_o_task")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in parts]
    joined = d.join(offsets, cond, "inner").select(*cols, "_task", "_mid", "_off")
    local = Window.partitionBy(*parts, "_task").orderBy("_mid")
    pos = F.col("_off") + F.row_number().over(local) - 1
    placed = joined.withColumn("_file", F.floor(pos / F.lit(max_rows_per_file)))
    out = placed.repartition(*parts, "_file").sortWithinPartitions(*parts, "_file").select(*cols)
    write_table(out, target, partition_by=parts or None, max_records_per_file=max_rows_per_file)
    return spark.read.parquet(target)


def files_per_partition(path: str) -> dict[str, int]:
    """Parquet file count per partition folder of a local table (for inspection)."""
    counts: dict[str, int] = {}
    for root, _dirs, files in os.walk(path):
        n = sum(1 for f in files if f.endswith(".parquet"))
        if n:
            counts[os.path.relpath(root, path)] = n
    return counts


def write_partitioned_by_month(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store transactions partitioned by (year, month); NULL dates get their own partition.

    With dynamic partition overwrite a later write only replaces the partitions it holds;
    with ``mode='append'`` it adds files to existing partitions.
    """
    # Rebalance by month: adaptive execution packs small months into few files and splits
    # a busy month over several tasks, so no single task writes a third of the table.
    w = df.hint("rebalance", "year", "month").write.mode(mode).option("compression", COMPRESSION).partitionBy("year", "month")
    if mode == "overwrite":
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def expected_max_files(rows: int, max_rows_per_file: int) -> int:
    return math.ceil(rows / max_rows_per_file) + 1
