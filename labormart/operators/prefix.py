"""Exclusive running maximum over a total order, without a global window.

The rows are range-partitioned and sorted by the order; each partition
computes its own running maximum with a window over that partition only
(bounded by the partition size), and the maxima of all earlier partitions --
one row per partition -- are combined in.  The sorted rows are checkpointed
so partition ids and contents stay fixed if tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclusive_running_max(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over rows strictly before each
    row in ``order`` (rows with an equal ``order`` value do not count).

    ``df`` must have one row per ``order`` value.
    """
    tagged = (df.orderBy(order).select("*", F.spark_partition_id().alias("_pid"))
              .checkpoint(eager=True))
    local = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = tagged.withColumn("_local", F.max(value).over(local))
    part_max = tagged.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: bounded by the partition count, safe to broadcast
    carried = part_max.select("_pid", F.max("_pmax").over(before).alias("_carry"))
    out = with_local.join(F.broadcast(carried), "_pid")
    return out.select(*df.columns, F.greatest("_local", "_carry").alias(name))
