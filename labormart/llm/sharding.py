"""Balanced shards by vector bin packing.

Texts that are equal stay together, so that a shard can be deduplicated on its
own; only a group larger than a shard is cut.  Each group has a size in bytes, words
and rows; it goes to the shard where the dot product of its size with what is still
free is highest.  The largest groups, of which there can only be so many, are packed
first and all together.  The others are packed in independent cells of similar
groups, each of which fills the shards in proportion to what is left of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labormart.llm.storage import small, stored

SIZES = ["size", "words", "rows"]
#: A group larger than a shard is cut into pieces of about this part of one.
PIECES = 16


def pack(groups: pd.DataFrame, free: np.ndarray, totals: np.ndarray, first: int = 0) -> pd.DataFrame:
    """Add ``shard`` and ``start``, the group's first row within this cell's part of the shard.

    ``free`` is what each shard can take in each of ``SIZES``, as shares of ``totals``.
    Of shards that suit a group equally, the one that comes next from ``first`` takes it."""
    groups = groups.sort_values(["size", "group_key", "piece"], ascending=[False, True, True])
    shards = np.roll(np.arange(len(free)), -first)
    free = free[shards]
    sizes = groups[SIZES].to_numpy(float) / np.maximum(totals, 1)
    filled = np.zeros(len(free), np.int64)
    chosen, start = np.empty(len(groups), np.int64), np.empty(len(groups), np.int64)
    for i, (size, rows) in enumerate(zip(sizes, groups["rows"])):
        room = free[:, 0] >= size[0]
        score = np.where(room, free @ size, -np.inf) if room.any() else free[:, 0]
        best = int(np.argmax(score))
        free[best] -= size
        chosen[i], start[i] = best, filled[best]
        filled[best] += rows
    return groups.assign(shard=shards[chosen], start=start)


def assign_shards(docs: DataFrame, shards: int = 16, groups_per_cell: int = 50_000) -> DataFrame:
    """One row per row of ``docs``: its ``size`` (UTF-8 bytes and 1), the text's
    CRC-32, and its ``shard`` and ``slot`` (0, 1, 2, ... in each shard).

    The shards are near equal in bytes; words and rows are balanced where this
    leaves a choice.  Equal texts are in one shard unless together they are larger
    than a shard; a very long text can make its shard larger than others.
    NULL texts count as empty ones.  Repeated rows and rows
    without id get slots of their own.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text, F.length(text)).alias("group_key"),
        F.size(F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), "[ \\x09-\\x0D]+")).alias("words"),
        F.monotonically_increasing_id().alias("row")), "row-sizes")
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    total = np.array([x or 0 for x in rows.agg(*sums).first()], float)
    share = max(1, int(total[0]) // shards)
    large = (rows.groupBy("group_key").agg(*sums).where((F.col("size") > share) & (F.col("rows") > 1))
             .select("group_key", F.ceil(PIECES * F.col("size") / share).alias("pieces")))
    piece = F.coalesce(F.pmod(F.xxhash64("row"), F.col("pieces")), F.lit(0))
    pieces = rows.join(small(large), "group_key", "left").withColumn("piece", piece).drop("pieces")

    groups = stored(pieces.groupBy("group_key", "piece").agg(*sums), "text-groups")
    cells = max(1, groups.count() // groups_per_cell)
    is_head = F.col("size") * groups_per_cell > F.lit(int(total[0]))
    groups = groups.withColumn("cell", F.when(is_head, -1).otherwise(F.pmod(F.xxhash64("group_key", "piece"), F.lit(cells))))
    columns = ["cell", "group_key", "piece", *SIZES, "shard", "start"]
    schema = ", ".join(f"{name} long" for name in columns)

    def packed_head(cell: pd.DataFrame) -> pd.DataFrame:
        return pack(cell, np.full((shards, len(SIZES)), 1 / shards), total)[columns]

    head = stored(groups.where("cell = -1").groupBy("cell").applyInPandas(packed_head, schema), "large-groups")
    used = np.zeros((shards, len(SIZES)))
    for row in head.groupBy("shard").agg(*[F.sum(c).alias(c) for c in SIZES]).collect():
        used[row["shard"]] = [row[c] for c in SIZES]
    left = np.maximum(total / shards - used, 0)
    left = np.where(left.sum(axis=0) > 0, left / np.maximum(left.sum(axis=0), 1), 1 / shards)

    def packed_cell(cell: pd.DataFrame) -> pd.DataFrame:
        return pack(cell, left.copy(), cell[SIZES].sum().to_numpy(float), int(cell["cell"].iloc[0]) % shards)[columns]

    packed = stored(groups.where("cell >= 0").groupBy("cell").applyInPandas(packed_cell, schema).unionByName(head), "packed-groups")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = (packed.groupBy("shard", "cell").agg(F.sum("rows").alias("n"))
                   .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("cell_start")))
    placed = packed.join(cell_starts, ["shard", "cell"]).select("group_key", "piece", "shard", (F.col("cell_start") + F.col("start")).alias("first"))
    within = Window.partitionBy("group_key", "piece").orderBy("doc_id", "row")
    return (pieces.withColumn("place", F.row_number().over(within) - 1).join(placed, ["group_key", "piece"])
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("first") + F.col("place")).alias("slot")))
