"""A learned quality score: boosted trees over statistics of a document's text.

Statistics are taken from whole texts.  Each is cut into at most 64 bins; trees are
grown on sums of gradients per bin and kept as flat arrays, so a batch of
documents walks through every tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.llm.storage import stored
from labormart.llm.words import text_slices, word_hashes, word_runs

_KINDS = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "symbols": "#$%&*+/<=>@[\\]^_`{|}~", "exclamations": "!",
          "punctuation": ",.;:?'\"()-", "lines": "\n"}
_KIND = np.zeros(256, np.uint8)
for _k, _letters in enumerate(_KINDS.values(), 1):
    _KIND[[ord(c) for c in _letters]] = _k

STATISTICS = ["words", "word_bytes", *_KINDS, "other_bytes", "distinct_words", "repeated_words", "distinct_pairs", "distinct_runs"]


def _distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of distinct values of each text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return np.bincount(text[new], minlength=len(offsets) - 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a NULL text counts as empty.
    Shares are of all bytes or of all words, so long texts compare with short ones."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = np.maximum(np.diff(ends), 1)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    kinds = np.zeros((len(texts), len(_KINDS) + 1))
    for k in range(1, len(_KINDS) + 1):
        kinds[:, k - 1] = np.diff(np.searchsorted(np.flatnonzero(_KIND[data] == k), ends - ends[0]))
    kinds[:, -1] = np.diff(np.searchsorted(np.flatnonzero(data >= 128), ends - ends[0]))
    words, offsets = word_hashes(texts)
    count = np.diff(offsets)
    some = np.maximum(count, 1)
    text = np.repeat(np.arange(len(texts)), count)
    again = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    runs = [_distinct(*word_runs(words, offsets, n)) / np.maximum(count - n + 1, 1) for n in (2, 5)]
    return np.column_stack([np.log1p(count), size / some, kinds / size[:, None], _distinct(words, offsets) / some,
                            np.bincount(text[1:][again], minlength=len(texts)) / some, *runs]).astype(np.float32)


class Trees(NamedTuple):
    """Complete binary trees of equal depth.  Node ``i`` of a tree leads to ``2i + 1``
    if the row's bin of ``feature[i]`` is at most ``bin[i]``, else to ``2i + 2``."""

    edges: list[np.ndarray]
    start: float
    feature: np.ndarray
    bin: np.ndarray
    leaf: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = _binned(statistics, self.edges)
        rows, inner = np.arange(len(bins)), self.feature.shape[1]
        total = np.full(len(bins), self.start)
        for feature, bound, leaf in zip(self.feature, self.bin, self.leaf):
            node = np.zeros(len(bins), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (bins[rows, feature[node]] > bound[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def _binned(statistics: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, statistics.T)])


def grow_trees(statistics: np.ndarray, label: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1,
               bins: int = 64, least_rows: int = 10, ridge: float = 1.0) -> Trees:
    """Fit boosted trees to labels 0 and 1 by the logistic loss.  Without rows of
    both labels, every score is the share of label 1 (a half without rows)."""
    share = float(np.clip(label.mean() if len(label) else 0.5, 1e-3, 1 - 1e-3))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) if len(label) else np.empty(0) for column in statistics.T]
    binned = _binned(statistics, edges)
    inner = 2**depth - 1
    model = Trees(edges, np.log(share / (1 - share)), np.zeros((trees, inner), np.int64), np.full((trees, inner), bins), np.zeros((trees, inner + 1)))
    total = np.full(len(label), model.start)
    for t in range(trees if 0 < label.sum() < len(label) else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = label - chance, chance * (1 - chance)
        node = np.zeros(len(label), np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            gain, choice = np.zeros(nodes), np.zeros((nodes, 2), np.int64)
            choice[:, 1] = bins
            for f, column in enumerate(binned.T):
                cell = (node - first) * bins + column
                left = [np.bincount(cell, w, nodes * bins).reshape(nodes, bins).cumsum(1) for w in (slope, bend, None)]
                right = [part[:, -1:] - part for part in left]
                parts = [g * g / (h + ridge) for g, h, _ in (left, right)]
                better = parts[0] + parts[1] - parts[0][:, -1:]
                better[(left[2] < least_rows) | (right[2] < least_rows)] = 0
                best = better.argmax(1)
                won = better[np.arange(nodes), best] > gain
                gain[won], choice[won] = better[np.arange(nodes), best][won], np.column_stack([np.full(nodes, f), best])[won]
            model.feature[t, first:first + nodes], model.bin[t, first:first + nodes] = choice.T
            node = 2 * node + 1 + (binned[np.arange(len(node)), model.feature[t, node]] > model.bin[t, node])
        place = node - inner
        model.leaf[t] = rate * np.bincount(place, slope, inner + 1) / (np.bincount(place, bend, inner + 1) + ridge)
        total += model.leaf[t, place]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, held_out: str = "held_out", training_rows: int = 50_000) -> DataFrame:
    """``doc_id``, the column named by ``held_out``, and ``score``: how likely the text is
    of good quality, from 0 to 1, for every row of ``docs``.

    Trees are learned from rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) whose
    document isn't held out: all of them, or about ``training_rows`` chosen by a hash
    of the id if there are more.  Only texts are used for a score.  A document with
    several labels counts once for each; a NULL label, and a NULL in ``held_out``,
    keep a row from training.  NULL texts count as empty; repeated rows each
    get the same score.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                values = text_statistics(rows.column("text"))
                offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
                yield pa.record_batch([rows.column(0), rows.column(1), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], ["doc_id", held_out, "statistics"])

    kept = docs.select("doc_id", held_out, "text")
    kind = dict(kept.dtypes)["doc_id"]
    measures = stored(kept.mapInArrow(measured, f"doc_id {kind}, `{held_out}` boolean, statistics array<float>"), "text-statistics")
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    training = measures.where(~F.col(held_out)).join(known, "doc_id")
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, training.count()))) < training_rows
    sample = training.where(chosen).select("statistics", "quality").toArrow()
    statistics = sample["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    model = grow_trees(statistics, sample["quality"].to_numpy())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(model.score(values))], ["doc_id", held_out, "score"])

    return measures.mapInArrow(scored, f"doc_id {kind}, `{held_out}` boolean, score double")
