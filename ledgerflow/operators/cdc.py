"""Change capture: fold insert/update/delete events into current state (SCD type 1)
and full history (SCD type 2).

Ordering per key is by the sequence column, never by arrival.  Events equal in key and
sequence count once: the greatest tie-breaker (capture time) wins, then D over U over I,
then the greatest payload, so the winner never depends on partitioning.

Both operators are skew-safe:

* SCD1 is a single aggregation (``max`` of an ordered struct) with map-side
  partial aggregation, so a key holding a third of all rows is combined before the
  shuffle.
* SCD2 orders events inside (key, UTC day) partitions instead of whole keys, and links
  the last event of each day to the next day of the same key through a small per-day
  summary.  A hot key is therefore spread over as many tasks as it has active days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.timeutil import utc_day_number

OP_RANK = {"I": 1, "U": 2, "D": 3}


def op_rank(op: Column) -> Column:
    """D over U over I when two events share key, sequence and capture time."""
    return F.when(op == "D", 3).when(op == "U", 2).when(op == "I", 1).otherwise(0)


def _day_bucket(seq: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_date(F.to_date(F.col(seq))).cast("long")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(seq)).cast("long")
    return utc_day_number(seq)


def _packed(df: DataFrame, keys: list[str], seq: str, tiebreak: list[str], op: str) -> Column:
    """Each row as a struct that is greatest for the winning event; ``_p`` holds its other columns."""
    order = [F.col(seq).alias("_s")] + [F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)]
    order.append(op_rank(F.col(op)).alias("_r"))
    return F.struct(*order, F.struct(*[c for c in df.columns if c not in keys]).alias("_p"))


def latest_packed(df: DataFrame, keys: list[str], seq: str, tiebreak: list[str], op: str = "op_type") -> DataFrame:
    """The winning event of each key as a struct ``_w``.  Such structs can be compared again, so
    winners of parts give the winner of the whole."""
    return df.groupBy(*keys).agg(F.max(_packed(df, keys, seq, tiebreak, op)).alias("_w"))


def latest_among(df: DataFrame, keys: list[str], seq: str, tiebreak: list[str], subsets: dict[str, Column],
                 op: str = "op_type") -> DataFrame:
    """The winning event of each key among the rows of each subset, as one struct column per
    subset (NULL where it has no row of the key), from a single aggregation."""
    packed = _packed(df, keys, seq, tiebreak, op)
    won = df.groupBy(*keys).agg(*[F.max(F.when(rows, packed)).alias(name) for name, rows in subsets.items()])
    return won.select(*keys, *[F.col(f"{name}._p").alias(name) for name in subsets])


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    seq: str,
    tiebreak: list[str],
    op: str = "op_type",
) -> DataFrame:
    """SCD1: the winning event of each key (deletes included), one row per key.

    Implemented as ``groupBy(keys).agg(max(struct(seq, tiebreak, rank, payload)))`` so
    Spark combines map-side; callers drop winners that are deletes.
    """
    payload = [c for c in df.columns if c not in keys]
    won = latest_packed(df, keys, seq, tiebreak, op)
    return won.select(*keys, *[F.col(f"_w._p.{c}").alias(c) for c in payload]).select(*df.columns)


def resolve_ties(
    df: DataFrame,
    keys: list[str],
    seq: str,
    tiebreak: list[str],
    op: str = "op_type",
) -> DataFrame:
    """Keep one event per (keys, seq), chosen as described in the module docstring."""
    return latest_per_key(df, keys + [seq], seq, tiebreak, op)


def history(
    df: DataFrame,
    keys: list[str],
    seq: str,
    tiebreak: list[str],
    op: str = "op_type",
    is_delete: Column | None = None,
) -> DataFrame:
    """SCD2: one version per insert or update, valid over [valid_from, valid_to).

    ``valid_to`` is the sequence of the key's next event of any kind (deletes included),
    NULL for the open version.  A delete opens nothing, so a later insert reopens the key
    after a gap.  Rows with a NULL key or sequence must be removed by the caller.
    Returns the input columns plus valid_from, valid_to and is_active.
    """
    cols = df.columns
    dtype = df.schema[seq].dataType
    deleted = is_delete if is_delete is not None else (F.col(op) == "D")
    payload = [c for c in cols if c not in keys and c != seq and c not in tiebreak]
    # One shuffle on (keys, UTC day).  Ties on (keys, seq) fall inside one such partition,
    # so the tie-break, the in-day lead and the per-day summary all reuse it, and the
    # tie-break's sort order also serves the lead.
    d = df.withColumn("_day", _day_bucket(seq, dtype)).withColumn("_r", op_rank(F.col(op)))
    d = d.repartition(*keys, "_day")
    winner_first = ([F.col(c).desc_nulls_last() for c in tiebreak] + [F.col("_r").desc()]
                    + [F.col(c).desc_nulls_last() for c in payload])
    same_instant = Window.partitionBy(*keys, "_day", seq).orderBy(*winner_first)
    one = d.withColumn("_n", F.row_number().over(same_instant)).filter(F.col("_n") == 1)
    one = one.withColumn("_del", deleted)
    in_day = Window.partitionBy(*keys, "_day").orderBy(seq)
    one = one.withColumn("_next", F.lead(seq).over(in_day))
    day_first = one.groupBy(*keys, "_day").agg(F.min(seq).alias("_first"))
    next_day = Window.partitionBy(*keys).orderBy("_day")
    day_first = day_first.withColumn("_next_day_first", F.lead("_first").over(next_day)).drop("_first")
    linked = one.join(day_first, on=[*keys, "_day"], how="left")
    versions = linked.filter(~F.col("_del")).select(
        *cols,
        F.col(seq).alias("valid_from"),
        F.coalesce(F.col("_next"), F.col("_next_day_first")).alias("valid_to"),
    )
    return versions.withColumn("is_active", F.col("valid_to").isNull())


def current_from_history(hist: DataFrame) -> DataFrame:
    """The open version of every key."""
    return hist.filter(F.col("is_active"))


def as_of(hist: DataFrame, at: Column) -> DataFrame:
    """Versions covering instant ``at``: valid_from <= at < valid_to (open-ended)."""
    return hist.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def min_over_later(df: DataFrame, keys: list[str], seq: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the least ``value`` among rows of the same key with a strictly greater
    ``seq`` (NULL when there is none).

    Like :func:`history`, rows are ordered inside (key, UTC day) partitions and later days
    contribute through a per-day summary, so a hot key never lands in a single task.
    """
    dtype = df.schema[seq].dataType
    micros = F.unix_micros(F.col(seq)) if isinstance(dtype, T.TimestampType) else F.col(seq).cast("long")
    d = df.withColumn("_day", _day_bucket(seq, dtype)).withColumn("_m", micros).repartition(*keys, "_day")
    later_in_day = (Window.partitionBy(*keys, "_day").orderBy(F.col("_m").desc())
                    .rangeBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_in_day", F.min(value).over(later_in_day))
    per_day = d.groupBy(*keys, "_day").agg(F.min(value).alias("_day_min"))
    later_days = (Window.partitionBy(*keys).orderBy(F.col("_day").desc())
                  .rowsBetween(Window.unboundedPreceding, -1))
    per_day = per_day.withColumn("_later_days", F.min("_day_min").over(later_days)).drop("_day_min")
    d = d.join(per_day, on=[*keys, "_day"], how="left")
    return d.withColumn(out, F.least(F.col("_in_day"), F.col("_later_days"))).drop(
        "_day", "_m", "_in_day", "_later_days")
