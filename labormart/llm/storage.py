"""Intermediate tables in the shared folder the session names.

A stored table cuts the lineage: later steps read files that every executor
can reach, so losing an executor costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.session import fresh_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back."""
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """A side of a join, sent to every executor if it was counted to have few
    (narrow) rows; otherwise both sides are shuffled."""
    return F.broadcast(df) if df.count() <= rows else df


def unused_name(name: str, df: DataFrame) -> str:
    """``name``, with underscores after it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
