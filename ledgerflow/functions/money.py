"""Exact decimal arithmetic for money measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, scale: int = 6) -> Column:
    """Mean of a money column from its exact sum and count, rounded half-up to ``scale``.

    Dividing DECIMAL(38,2) by DECIMAL(20,0) yields DECIMAL(38,6) under Spark's precision
    rules, rounded once half-up, so there is no double rounding.  NULL when count is 0.
    """
    divisor = F.when(count > 0, count).cast("decimal(20,0)")
    return (total.cast("decimal(38,2)") / divisor).cast(f"decimal({13 + scale},{scale})")
