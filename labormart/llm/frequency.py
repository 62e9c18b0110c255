"""The most frequent keys of a counted table, within a fixed bound."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counted: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the most frequent rows, at most ``limit``, by key.

    Rows whose counts are close (a factor of 2^(1/8)) are taken together or not at all."""
    level = F.floor(8 * F.log2("n"))
    levels = counted.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.desc("level")).toArrow()
    fits = np.cumsum(levels["rows"].to_numpy()) <= limit
    least = int(levels["level"].to_numpy()[fits].min()) if fits.any() else 1 << 30
    top = counted.select("key", "n").where(level >= least).toArrow()
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], top["n"].to_numpy()[order]
