"""Keep-first deduplication with an explicit order.

Spark's ``first`` and ``dropDuplicates`` do not promise which row survives.
``keep_first`` keeps, per key, the values of the row that is least by an
explicit order.  With one numeric order column it uses ``min_by`` (a
fixed-width buffer, so a hash aggregate with map-side partial aggregation);
otherwise ``min(struct(order..., values...))``.  Either way there is no
window, no sort of whole groups, and a key with many rows is combined
piecewise instead of being gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row least by ``order``.

    NULLs in ``order`` sort first with the struct form; with a single order
    column the order must be non-NULL.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if len(order_cols) == 1:
        return df.groupBy(*keys).agg(*[F.min_by(v, order_cols[0]).alias(v) for v in values])
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(v).alias(v) for v in values])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])
