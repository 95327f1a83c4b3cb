"""Which labelled documents classifiers may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Whether a document is kept from learning: one in five, by CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learnable(labels: DataFrame, label: str) -> DataFrame:
    """Labelled rows that may be learnt from: doc_id and label."""
    return labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out()).select(
        "doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
