"""Sums over the time before each row, for keys of any size.

A sliding window over a whole key would put a busy key into one task.  Here every row enters a
running total at its own time and leaves it again when it has grown too old, so the sum over a
window is what has entered less what has left.  Running totals can be cut anywhere: the rows of a
busy key meet in slices of an hour, and one small row for each slice carries its totals to later
ones.  Other keys stay whole, since nearly every row of theirs would get a slice of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
BUSY = 10_000  # rows from which a key is cut into slices


def busy_keys(facts: DataFrame, key: str, busy_rows: int = BUSY) -> DataFrame:
    """Keys with at least ``busy_rows`` rows, as ``_busy``: few, however many rows there are."""
    counts = facts.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_busy")).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") >= busy_rows).select("_busy")


def trailing_sums(facts: DataFrame, key: str, at: str, value: str, windows: dict[str, int],
                  slice_seconds: int = HOUR, busy_rows: int = BUSY) -> DataFrame:
    """``facts`` with their number and the sum of ``value`` over earlier rows of the same key.

    ``windows`` maps a name to a length in seconds and adds count_<name> and sum_<name> over rows
    that are older than the row at hand by at most that much; ``previous`` is the time of the latest
    earlier row.  Rows of one instant do not count for each other.  Rows without key or time are
    left out, a NULL value counts as 0, and without earlier rows counts and sums are 0.  ``facts`` is
    read twice, the first time for the busy keys.
    """
    micros = F.unix_micros(F.col(at))
    steps = F.array(*[F.struct(F.lit(i).alias("left"), (micros + F.lit(s * 1_000_000)).alias("t"))
                      for i, s in enumerate([0, *windows.values()])])
    events = facts.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), F.coalesce(F.col(value), F.lit(0)).alias("_value"),
        F.struct("*").alias("_row"), F.explode(steps).alias("_step"))
    own = F.col("_step.left") == 0
    hour = F.floor(F.col("_step.t") / (slice_seconds * 1_000_000))
    events = events.join(F.broadcast(busy_keys(facts, key, busy_rows)), F.col("_key") == F.col("_busy"), "left").select(
        "_key", F.col("_step.t").alias("_t"), F.col("_step.left").alias("_left"), F.when(own, F.col("_row")).alias("_fact"),
        F.when(F.col("_busy").isNotNull(), hour).otherwise(0).alias("_slice"), "_value").repartition("_key", "_slice")

    # By place in the steps: 0 enters every window, i leaves window i.
    totals = {"_previous": F.max(F.when(F.col("_left") == 0, F.col("_t")))}
    for i in range(1, len(windows) + 1):
        change = lambda v: F.when(F.col("_left") == 0, v).when(F.col("_left") == i, -v)
        totals |= {f"_n{i}": F.sum(change(F.lit(1))), f"_s{i}": F.sum(change(F.col("_value")))}
    before = Window.partitionBy("_key", "_slice").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    within = events.select("*", *[c.over(before).alias(n) for n, c in totals.items()]).filter(F.col("_left") == 0)

    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = events.groupBy("_key", "_slice").agg(*[c.alias(n) for n, c in totals.items()])
    carried = slices.select("_key", "_slice", *[
        (F.max(n) if n == "_previous" else F.sum(n)).over(earlier).alias(f"{n}_carried") for n in totals])
    both = within.join(carried, ["_key", "_slice"], "left")

    def total(name: str):
        return F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"{name}_carried"), F.lit(0))

    sums = []
    for i, name in enumerate(windows, 1):
        sums += [total(f"_n{i}").alias(f"count_{name}"), total(f"_s{i}").alias(f"sum_{name}")]
    previous = F.timestamp_micros(F.coalesce("_previous", "_previous_carried")).alias("previous")
    return both.select("_fact.*", *sums, previous)
