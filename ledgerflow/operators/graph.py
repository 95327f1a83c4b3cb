"""Connected components of entities linked through shared attribute values.

The graph is bipartite (entity -- value).  Labels start as the entity id and shrink by
min-label propagation through the values, with pointer jumping (a node takes the label of
its label) so long chains collapse in a logarithmic number of rounds.  Every round is
joins and hash aggregations -- no group is ever collected, and a value shared by a third
of all entities is combined map-side -- and the label table is checkpointed to the
shared checkpoint folder each round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_links(links: DataFrame, node: str, value: str) -> DataFrame:
    """The links to values that two or more nodes have; only these connect anything."""
    shared = links.groupBy(value).agg(F.min(node).alias("_low"), F.max(node).alias("_high")).filter("_low < _high")
    return links.join(shared.select(value), value, "left_semi").select(node, value)


def connected_components(nodes: DataFrame, links: DataFrame, node: str, value: str,
                         checkpoint: bool = True) -> DataFrame:
    """``node``, ``group_id`` (least node id of its component) and ``group_size``.

    ``nodes`` has one row per node; ``links`` has (node, value) pairs, NULL values ignored.
    """
    edges = links.filter(F.col(value).isNotNull()).select(node, value).distinct()
    if checkpoint:
        edges = edges.checkpoint()
    labels = nodes.select(node).distinct().withColumn("label", F.col(node))
    while True:
        per_value = edges.join(labels, node).groupBy(value).agg(F.min("label").alias("vlabel"))
        offered = edges.join(per_value, value).groupBy(node).agg(F.min("vlabel").alias("offer"))
        stepped = labels.join(offered, node, "left").select(
            node, F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label"))
        lookup = stepped.select(F.col(node).alias("_target"), F.col("label").alias("_jump"))
        jumped = stepped.join(lookup, stepped["label"] == lookup["_target"], "left").select(
            node, "old", F.least("label", F.coalesce("_jump", "label")).alias("label"))
        jumped = jumped.checkpoint() if checkpoint else jumped.cache()
        changed = jumped.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select(node, "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("group_id"), "group_size")
