"""Batch and streaming readers for the typed change feeds stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas

FEED_SCHEMAS = {
    "customer_feed": schemas.CUSTOMER_FEED,
    "account_feed": schemas.ACCOUNT_FEED,
    "transaction_feed": schemas.TRANSACTION_FEED,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    single = os.path.join(data_dir, f"{name}.parquet")
    return single if os.path.exists(single) or "://" in data_dir else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole Parquet table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a change feed, projected onto its declared column order."""
    df = read_table(spark, data_dir, name)
    return df.select(*FEED_SCHEMAS[name].fieldNames())


def stream_path(data_dir: str, name: str) -> str:
    """Path a file stream can watch for table ``name``: its folder, or a glob matching the
    single Parquet file (file streams list a folder or pattern, never a bare file).  What a
    remote path holds is unknown here, and the glob matches a folder as well."""
    path = table_path(data_dir, name)
    return path if os.path.isdir(path) or not path.endswith(".parquet") else path[:-1] + "[t]"


def stream_feed(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a change feed folder (or glob) incrementally with its declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
