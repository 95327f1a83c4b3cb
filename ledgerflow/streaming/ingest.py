"""Incremental ingest of landed JSON change lines into raw history tables.

Each triggered run reads only lines not seen before (the stream checkpoint remembers
them), parses them with the declared schema, stores the rows with file lineage, and
records fields outside the declared schema so the next schema can include them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.timeutil import DEFAULT_AS_OF
from ledgerflow.sources import landing
from ledgerflow.streaming.jobs import StreamLayout, _write_batch

LANDING_SCHEMA = "line_id bigint, feed string, file_name string, file_time timestamp, line_no int, line string"


def stream_landing_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of landed lines (Parquet) read as a stream."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ingest_batch(spark: SparkSession, feed: str, layout: StreamLayout, as_of: dt.datetime):
    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_lines(batch.filter(F.col("feed") == feed), feed).persist()
        rows = parsed.select(*schemas.FEEDS[feed][0].fieldNames(), F.col("file_name").alias("_file_name"),
                             F.lit(as_of).cast("timestamp").alias("_load_timestamp"))
        _write_batch(rows, layout.table, batch_id)
        new_fields = (parsed.select(F.explode("_unknown").alias("field"))
                      .groupBy("field").agg(F.count(F.lit(1)).alias("lines"))
                      .select(F.lit(feed).alias("feed"), "field", "lines"))
        _write_batch(new_fields.coalesce(1), layout.metrics, batch_id)
        parsed.unpersist()
    return apply


def store_schema(spark: SparkSession, feed: str, path: str, extra_fields: list[str] = ()) -> None:
    """Store the feed's raw schema (as JSON), widened by ``extra_fields`` as nullable strings."""
    schema = schemas.raw_schema(feed)
    for name in extra_fields:
        if name not in schema.fieldNames():
            schema = schema.add(name, "string", True)
    spark.createDataFrame([(feed, schema.json())], "feed string, schema_json string").coalesce(1) \
        .write.mode("overwrite").parquet(path)


def run_ingest(spark: SparkSession, source: str, feed: str, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
               max_files_per_trigger: int | None = None) -> StreamLayout:
    """One triggered run: append newly landed lines of ``feed`` to its raw table."""
    layout = StreamLayout(root)
    q = (stream_landing_lines(spark, source, max_files_per_trigger).writeStream
         .foreachBatch(ingest_batch(spark, feed, layout, as_of))
         .option("checkpointLocation", layout.checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    seen = read_new_fields(spark, layout)
    store_schema(spark, feed, f"{root}/schema", [r["field"] for r in seen.select("field").distinct().collect()]
                 if seen is not None else [])
    return layout


def read_raw(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return spark.read.parquet(layout.table).drop("batch_id")


def read_new_fields(spark: SparkSession, layout: StreamLayout) -> DataFrame | None:
    try:
        return spark.read.parquet(layout.metrics).drop("batch_id")
    except AnalysisException:  # no batch has stored any
        return None


def with_new_fields(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Raw rows widened by fields that appeared after the declared schema: each becomes a
    nullable string column taken from ``_rescued_data`` (NULL in rows that lack it)."""
    out = raw
    for name in fields:
        if name not in out.columns:
            out = out.withColumn(name, F.get_json_object(F.col("_rescued_data"), f"$['{name}']"))
    return out


def read_evolved(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The raw table with every field recorded as new so far surfaced as a column."""
    seen = read_new_fields(spark, layout)
    names = sorted(r["field"] for r in seen.select("field").distinct().collect()) if seen is not None else []
    return with_new_fields(read_raw(spark, layout), names)


def run_file_ingest(spark: SparkSession, folder: str, feed: str, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    max_files_per_trigger: int | None = None) -> StreamLayout:
    """One triggered run over a folder of landed JSON files of one feed: every new file is
    read once, line by line, and appended to the feed's raw table with its file path."""
    layout = StreamLayout(root)
    lines = landing.stream_landed_files(spark, folder, max_files_per_trigger).withColumn("feed", F.lit(feed))
    q = (lines.writeStream.foreachBatch(ingest_batch(spark, feed, layout, as_of))
         .option("checkpointLocation", layout.checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    seen = read_new_fields(spark, layout)
    store_schema(spark, feed, f"{root}/schema", [r["field"] for r in seen.select("field").distinct().collect()]
                 if seen is not None else [])
    return layout
