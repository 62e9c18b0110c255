"""Groups of rows that are connected by links, in any number of steps.

Every node starts with its own name and takes over the least name among its
neighbors.  It then also takes over the name that this name has reached, so a chain
is settled in about the logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(nodes: DataFrame, links: DataFrame, node: str) -> DataFrame:
    """``node`` and ``group``, the least node that can be reached.  ``links`` has ``a`` and
    ``b``, both among the nodes; it may hold repeats and needs only one direction."""
    links = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    names = nodes.select(F.col(node).alias("a"), F.col(node).alias("group")).distinct().checkpoint()
    while True:
        around = links.join(names.select(F.col("a").alias("b"), "group"), "b").select("a", "group")
        least = names.unionByName(around).groupBy("a").agg(F.min("group").alias("near"))
        # the group of a group is at most that group itself
        further = names.select(F.col("a").alias("near"), F.col("group").alias("far"))
        changed = least.join(further, "near").select("a", F.least("near", "far").alias("next")).join(names, "a").checkpoint()
        names = changed.select("a", F.col("next").alias("group"))
        if changed.where(F.col("next") != F.col("group")).isEmpty():
            return names.select(F.col("a").alias(node), "group")
