"""Point-in-time joins: give each fact the version of a key that was valid at the fact's time.

Versions and facts of a key are put in one sequence by time, and the last version before a fact is
carried forward to it.  Nothing is ordered over whole keys: rows meet in slices of an hour of one
key, and one small row for each slice says which version it hands on to the next.  A key with a
large share of all facts is thus spread over as many tasks as it has active hours, and no pair of a
fact and a version is made that doesn't end up in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, at: str, slice_seconds: int = HOUR) -> DataFrame:
    """``facts`` with the columns of the version of ``key`` that covers the instant ``at``.

    ``versions`` has ``key``, valid_from, valid_to (NULL while open) and any further columns, which
    are added to the facts.  A version covers valid_from <= at < valid_to, and versions of one key
    must not overlap.  Every fact gives one row: the added columns are NULL where no version covers
    it or its key or time is NULL.
    """
    added = [c for c in versions.columns if c not in (key, "valid_from", "valid_to")]
    clash = set(added) & set(facts.columns)
    if clash:
        raise ValueError(f"facts already have {', '.join(sorted(clash))}")

    def sequence(df: DataFrame, time: str, fact: Column, version: Column) -> DataFrame:
        t = F.col(time).cast("timestamp")
        return df.select(F.col(key).alias("_key"), t.alias("_at"), fact.alias("_fact"), version.alias("_version"),
                         F.floor(F.unix_seconds(t) / slice_seconds).alias("_slice"))

    held = versions.filter(F.col(key).isNotNull() & F.col("valid_from").isNotNull())
    fact_type, version = facts.select(F.struct("*")).schema[0].dataType, F.struct("valid_to", *added)
    version_type = held.select(version).schema[0].dataType
    # A NULL key or time matches nothing; such facts are dealt over all tasks.
    nowhere = F.col(key).isNull() | F.col(at).isNull()
    rows = sequence(facts, at, F.struct("*"), F.lit(None).cast(version_type))
    dealt = F.when(F.col("_key").isNull() | F.col("_at").isNull(), F.xxhash64("_fact")).otherwise(F.col("_slice"))
    both = rows.withColumn("_slice", dealt).unionByName(
        sequence(held, "valid_from", F.lit(None).cast(fact_type), version)).repartition("_key", "_slice")

    # A version that starts at the very instant of a fact covers it, so versions go first.
    order = Window.partitionBy("_key", "_slice").orderBy("_at", F.col("_fact").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    own = both.withColumn("_own", F.last("_version", ignorenulls=True).over(order)).filter(F.col("_fact").isNotNull())
    handed = both.filter(F.col("_key").isNotNull() & F.col("_at").isNotNull()).groupBy("_key", "_slice").agg(
        F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = handed.select("_key", "_slice", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    found = own.join(handed, ["_key", "_slice"], "left").withColumn("_found", F.coalesce("_own", "_earlier"))
    covers = F.col("_found.valid_to").isNull() | (F.col("_at") < F.col("_found.valid_to"))
    return found.select("_fact.*", *[F.when(covers, F.col(f"_found.{c}")).alias(c) for c in added])
