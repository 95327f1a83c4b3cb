"""Session settings the jobs are designed around.

Adaptive execution re-plans at run time: it coalesces small shuffle partitions, turns a
join into a broadcast when one side's measured size is small, splits skewed join
partitions (a clearing account holding a large share of transactions), and rebalances
partitioned writes.  Timestamps are instants; the session zone is pinned to UTC so shown
values read as UTC (the jobs' own date logic does not depend on it).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(app_name: str = "ledgerflow", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with :func:`recommended_conf`; master and resources come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
