"""A raw table whose schema grows with its feed.

Every run starts from the schema that the run before it stored.  A field that no run has met goes
into ``_rescued_data`` first; when the run is done it joins the schema, and later runs fill a
column of its own.  Rows of earlier runs are never rewritten: they are read under the widest
schema and have NULL there.

A run is one record in a small table of runs: where its rows lie, which files it read and the
schema it leaves.  The record is written last, so a run that breaks off leaves nothing behind that
a reader or the next run would see, and its files are read again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.functions.timeutil import DEFAULT_AS_OF, instant_lit
from ledgerflow.sources import landing

LINEAGE = [T.StructField("_file_name", T.StringType()), T.StructField("_load_timestamp", T.TimestampType())]
MET = "_met"  # names of the fields that a row's run had no column for


def _runs(spark: SparkSession, root: str) -> list[dict]:
    """The records of all finished runs in order: one small row each."""
    try:
        return [r.asDict() for r in spark.read.parquet(f"{root}/runs").orderBy("run").collect()]
    except AnalysisException:  # no run has finished yet
        return []


def _schema(feed: str, extra: list[str]) -> T.StructType:
    """Declared fields, fields met since as nullable strings, rescued data and lineage."""
    declared = schemas.FEEDS[feed][0].fields
    return T.StructType(declared[:-1] + [T.StructField(name, T.StringType()) for name in extra] + declared[-1:] + LINEAGE)


def load(spark: SparkSession, lines: DataFrame, feed: str, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
         max_new_fields: int = 1000) -> None:
    """One run: append the landed ``lines`` (file_name, line) of ``feed`` to the table under
    ``root``, but for files that an earlier run has read.

    At most ``max_new_fields`` fields join the schema after a run, those on most lines first, so
    that faulty lines can't make columns without end.  The others stay in ``_rescued_data``, as do
    names that differ from a column's only in case, and join later if they are met again.
    """
    runs = _runs(spark, root)
    extra = list(runs[-1]["fields"]) if runs else []
    if runs:
        seen = spark.read.parquet(*[f"{r['path']}/files" for r in runs])
        lines = lines.join(seen, "file_name", "left_anti")
    path, schema = f"{root}/data/{uuid.uuid4().hex}", _schema(feed, extra)
    parsed = landing.parse_lines(lines, feed, extra=extra)
    parsed.withColumns({"_load_timestamp": instant_lit(as_of), "_file_name": F.col("file_name")}).select(
        *[F.col(f"`{name}`") for name in schema.fieldNames()], F.col("_unknown").alias(MET)).write.parquet(f"{path}/rows")
    lines.select("file_name").distinct().write.parquet(f"{path}/files")

    taken = F.array(*[F.lit(name.lower()) for name in schema.fieldNames() + [MET]])
    met = (spark.read.parquet(f"{path}/rows").select(F.explode(MET).alias("field"))
           .filter(~F.array_contains(taken, F.lower("field"))).groupBy("field").agg(F.count("*").alias("lines")))
    first = met.groupBy(F.lower("field")).agg(F.max(F.struct("lines", "field")).alias("f")).select("f.*")
    new = [r["field"] for r in first.orderBy(F.desc("lines"), "field").limit(max_new_fields).collect()]
    spark.createDataFrame([(len(runs), path, extra + sorted(new))], "run int, path string, fields array<string>").coalesce(1) \
        .write.mode("append").parquet(f"{root}/runs")


def read(spark: SparkSession, feed: str, root: str) -> DataFrame:
    """All rows of all finished runs.  Columns are those that some run had; a field that only the
    last run met is not one of them yet."""
    runs = _runs(spark, root)
    held = list(runs[-2]["fields"]) if len(runs) > 1 else []
    schema = _schema(feed, held)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{r['path']}/rows" for r in runs])


def with_fields(table: DataFrame, names: list[str]) -> DataFrame:
    """``table`` with a column for each of ``names``: NULL where no run has made it."""
    missing = [name for name in names if name.lower() not in {c.lower() for c in table.columns}]
    return table.withColumns({name: F.lit(None).cast("string") for name in missing})
