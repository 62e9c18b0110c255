"""Dense row numbers (1..N) in a total order, without a single-partition window.

A window ``row_number()`` over the whole table sends every row to one task.
Instead the rows are range-partitioned and sorted by the order (one
distributed sort), each partition numbers its own rows, and a per-partition
count -- one row per partition, so its size is bounded by the partition
count, not the data -- gives every partition its starting offset.

The sorted rows are checkpointed (reliably, into ``spark.checkpoint.dir``)
before being numbered, so the counts and the positions are taken from the
same materialized data even if an executor is lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id puts the row position in the low 33 bits


def dense_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_number",
                 start: Column | int = 1, checkpoint: bool = True) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in ``order``.

    ``start`` may be a column (for example an offset joined in from an
    existing table).  Rows equal in every order column get consecutive
    numbers in an unspecified order.
    """
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_pid"),
                              F.monotonically_increasing_id().alias("_mid"))
    if checkpoint:
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    upto = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a bounded table, safe to broadcast
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _POSITION_BITS)
    begin = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_pid").select(
        "*", (F.col("_off") + position + begin.cast("bigint")).alias(name))
    return numbered.drop("_pid", "_mid", "_off")
