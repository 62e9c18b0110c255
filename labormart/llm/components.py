"""Connected components of a link table, as rounds of joins and aggregates.

Each round links every node's larger neighbours to the smallest node it knows
(large star), then its smaller ones (small star).  The link table never grows
beyond its first size, no neighbour list is gathered, and the number of rounds
grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.llm.storage import stored


def _star(edges: DataFrame) -> DataFrame:
    """Rows ``(a, b)`` regrouped around the least of each ``a``'s ``b`` and itself."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` that isn't the
    smallest of its component; ``component`` is that smallest node.

    Links may repeat, run either way or join a node to itself.  Nodes are
    integers without NULLs.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        small = _star(large)
        small = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.select("a", F.col("least").alias("b"))))
        edges = stored(small.where("a <> b").distinct(), "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
