"""Hard negatives for contrastive training: rows of another label that score close
to, but below, an anchor's best matches of its own label.

Both searches use the threshold algorithm.  Rows are dealt into blocks; a block
keeps, for each dimension, its rows sorted by that entry.  For an anchor the lists
are read from their high end where the anchor is positive and from their low end
where it is negative.  Every row met is scored exactly by its inner product.  No
row that is still unseen can score more than the anchor's product with the
entries reached, so reading stops once this threshold is below the last place of
every result that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labormart.llm.storage import stored

FIRST_READS = 32


class SortedBlock:
    """Rows of one block with a sorted list of them for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")  # then a smaller place is a smaller id
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        rising = np.argsort(self.points, axis=0, kind="stable").T
        self.lists = np.stack([rising, rising[:, ::-1]]).astype(np.int32)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest and highest score), the places and scores of its
        first ``count`` allowed rows: higher scores first, then smaller ids."""
        used = np.flatnonzero(anchor)
        weights, rows = anchor[used], len(self.ids)
        falling = (weights > 0).astype(int)
        unseen = np.ones(rows, bool)
        found = [(np.empty(0, np.int64), np.empty(0))] * len(windows)
        least = windows[:, 0].copy()
        done, reads = 0, FIRST_READS
        while unseen.any():
            fresh = np.full(rows, not len(used))
            fresh[self.lists[falling, used, done:reads]] = True
            done, reads = min(reads, rows), 2 * reads
            fresh &= unseen
            unseen &= ~fresh
            places = np.flatnonzero(fresh & allowed)
            scores = self.points[places] @ anchor
            for w in range(len(windows)):
                inside = np.flatnonzero((scores >= least[w]) & (scores <= windows[w, 1]))
                if len(inside):
                    place, score = np.append(found[w][0], places[inside]), np.append(found[w][1], scores[inside])
                    order = np.lexsort((place, -score))[:count]
                    found[w] = place[order], score[order]
                    if len(order) == count:
                        least[w] = score[order[-1]]
            if weights @ self.points[self.lists[falling, used, done - 1], used] < least.min():
                break
        return found


def _points(*tables: pa.Table) -> list[np.ndarray]:
    """Grid points as floats if all scores are exact then (below 2^53), else as whole numbers."""
    points = [t["point"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in tables]
    peak = np.prod([float(np.abs(p).max(initial=1)) for p in points]) * points[0].shape[1]
    return [p.astype(float if peak < 2**53 else np.int64) for p in points]


def _search(rows: DataFrame, anchors: DataFrame, block: list[str], blocks: int, same_label: bool, count: int) -> DataFrame:
    """Search each block of ``rows`` for the ``anchors`` sent to it.  Anchors bring
    their ``windows``; a block answers with its own first ``count`` for each."""
    def search(part: pa.Table, asking: pa.Table) -> pa.Table:
        answers: list[tuple[np.ndarray, ...]] = []
        if part.num_rows and asking.num_rows:
            points, asked = _points(part, asking)
            lists = SortedBlock(part["id"].to_numpy(), part["label"].to_numpy(), points)
            for anchor, label, point, windows in zip(asking["id"].to_numpy(), asking["label"].to_numpy(), asked, asking["windows"].to_pylist()):
                allowed = (lists.labels == label) == same_label
                if same_label:
                    allowed &= lists.ids != anchor
                bounds = np.array([(w["low"], w["high"]) for w in windows])
                for w, (place, score) in enumerate(lists.best(point, allowed, bounds, count)):
                    answers.append((np.full(len(place), anchor), np.full(len(place), w), lists.ids[place], score.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*answers)] or [np.empty(0, np.int64)] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "window", "found_id", "score"])

    # dealt by number: a few narrow blocks are much work, so they must not be joined in one task
    return (rows.repartition(blocks, *block).groupBy(*block).cogroup(anchors.repartition(blocks, *block).groupBy(*block))
            .applyInArrow(search, "anchor_id long, window long, found_id long, score long"))


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` of all blocks' answers, numbered from 1 as ``rank``."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _own(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts))


def _every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256, block_rows: int = 8192) -> DataFrame:
    """Hard negatives of every anchor's positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Entries are rounded down to a grid of ``scale`` steps per unit, and
    the score of a row is its inner product with the anchor on that grid.  An
    anchor's positives are its first ``positives`` other rows of the same label.
    For each, the first ``negatives`` rows of another label are returned whose
    score is between ``low`` and ``high`` percent of the positive's.

    Rows with a NULL id, label or vector, or with a NULL, NaN or infinite entry, take
    no part, nor do vectors that don't have the most frequent length.  Of rows
    with one id the least (by label, then vector) counts.  An anchor without
    positives, or a positive without negatives, has no rows.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = stored(usable.groupBy(F.col("vec_id").cast("long").alias("id"))
                  .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), grid.alias("point"))).alias("row"), F.max(is_anchor).alias("is_anchor"))
                  .select("id", "row.label", "row.point", "is_anchor"), "grid-vectors")
    length = rows.groupBy(F.size("point").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("point") == (length["n"] if length else 0))
    anchors = stored(rows.where("is_anchor").drop("is_anchor"), "anchors")
    rows = rows.drop("is_anchor")
    sizes = rows.groupBy("label").count().agg(F.max("count").alias("most"), F.sum("count").alias("all"), F.count("*").alias("labels")).first()
    anchor_parts = max(1, -(-anchors.count() // block_rows))

    def search(asking: DataFrame, most: int | None, labels: int, same_label: bool, count: int) -> DataFrame:
        parts = max(1, -(-(most or 0) // block_rows))
        block = ["label", "part", "asking"] if same_label else ["part", "asking"]
        found = _search(rows.select("*", _own(parts).alias("part"), _every(anchor_parts).alias("asking")),
                        asking.select("*", _own(anchor_parts).alias("asking"), _every(parts).alias("part")),
                        block, max(1, labels) * parts * anchor_parts, same_label, count)
        return _first(found, count)

    any_score = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = stored(search(anchors.withColumn("windows", any_score), sizes["most"], sizes["labels"], True, positives)
                  .select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    window = F.struct("window", (F.col("positive_score") * low / 100).alias("low"), (F.col("positive_score") * high / 100).alias("high"))
    # only scores from zero on have a window; they come first, so places in the list stay the same
    windows = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(window)).alias("windows"))
    found = search(anchors.join(windows, "id"), sizes["all"], 1, False, negatives)
    return found.join(best, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
