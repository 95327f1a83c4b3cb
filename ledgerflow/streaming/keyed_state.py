"""State of change capture, kept by key, where a batch costs what it touches.

A table has a base in key buckets and, in ``recent``, a ring of folders for the last few
micro-batches.  A batch recomputes the keys it touches from their stored rows and its own changes,
and writes just those keys to the next folder of the ring.  Readers take the rows of a key from the
latest of these batches that has it, else from the base.

When the ring has gone round, its rows replace those of the same keys in the base, and only buckets
that hold such keys are rewritten.  Nothing has to be deleted: a folder is overwritten one round
later, when the base has long had its rows.  Every step can be repeated after a failure, because a
batch that is applied again finds its own changes in the state and they count once.

A key that was written once must have at least one row ever after: deletes are kept as rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOUSEKEEPING = ["bucket", "slot", "_batch"]


@dataclass
class KeyedState:
    """The rows of every ``key``, stored under ``root``."""
    spark: SparkSession
    root: str
    key: str
    buckets: int = 16
    ring: int = 8

    def _stored(self, part: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{part}")
        except AnalysisException:  # nothing written yet
            return None

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def _rows(self, rewriting: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        """Present rows with their bucket: without the folder ``rewriting``, in ``buckets`` only."""
        base, recent = self._stored("base"), self._stored("recent")
        if recent is not None and rewriting is not None:
            recent = recent.filter(F.col("slot") != rewriting)
        if buckets is not None:
            base, recent = [df if df is None else df.filter(F.col("bucket").isin(buckets)) for df in (base, recent)]
        if recent is None:
            return base
        latest = recent.groupBy(self.key).agg(F.max("_batch").alias("_latest"))
        fresh = recent.join(latest, self.key).filter(F.col("_batch") == F.col("_latest")).drop("slot", "_batch", "_latest")
        return fresh if base is None else base.join(latest, self.key, "left_anti").unionByName(fresh)

    def read(self) -> DataFrame:
        """The rows of all keys."""
        rows = self._rows()
        if rows is None:
            raise ValueError(f"{self.root} holds no state yet")
        return rows.drop(*HOUSEKEEPING)

    def earlier(self, changes: DataFrame, batch: int) -> DataFrame | None:
        """The stored rows of the keys in ``changes``, for batch number ``batch`` to build on."""
        if self._stored("base") is None and self._stored("recent") is None:
            return None
        keys = changes.select(self.key, self._bucket().alias("bucket")).distinct()
        touched = [r["bucket"] for r in keys.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
        rows = self._rows(batch % self.ring, touched)
        return None if rows is None else rows.join(keys.select(self.key), self.key, "left_semi").drop(*HOUSEKEEPING)

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Store the new rows of the keys that batch number ``batch`` touches."""
        slot = batch % self.ring
        (rows.withColumns({"bucket": self._bucket(), "_batch": F.lit(batch).cast("long")})
         .write.mode("overwrite").parquet(f"{self.root}/recent/slot={slot}"))
        if slot == self.ring - 1:
            self._fold()

    def _fold(self) -> None:
        touched = [r["bucket"] for r in self._stored("recent").select("bucket").distinct().collect()]
        if touched:
            # A dynamic overwrite replaces partitions when its job has ended, so it may read them.
            (self._rows(buckets=touched).hint("rebalance", "bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{self.root}/base"))

    def start_from(self, rows: DataFrame) -> None:
        """Make ``rows`` the state of a table that no batch has written to."""
        recent = self._stored("recent")
        if recent is not None and recent.head(1):
            raise ValueError(f"{self.root} already has batches of its own")
        (rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(f"{self.root}/base"))
        # Without rows the base has no files; an empty batch keeps the columns.
        self.replace(rows.limit(0), 0)
