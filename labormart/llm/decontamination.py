"""Benchmark items that leaked into training texts, exact or edited.

Word trigrams of the items seed the search.  Passages that share enough seeds with
an item are aligned with it word by word (Smith-Waterman), which also scores copies
with changed, lost and added words.  They are found without the item's most frequent
seeds, as measured over the whole corpus: one that shares enough has another, too.
Items of similar length are searched together, as their length says how far apart
two seeds of one copy can be and how far it can reach beyond them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labormart.llm.storage import small, stored
from labormart.llm.words import text_slices, word_hashes, word_runs

SEED_WORDS = 3
FILTER_BITS = 24
#: Items of up to 16, 32, ... words are searched together; the last class has all longer ones.
CLASSES = 8
#: Cells of the alignment tables that are filled at a time.
CELLS = 1 << 20


def _bit(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _items(benchmark: DataFrame) -> DataFrame:
    """``(item_id, words, seeds)``; items that are shorter than a seed have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ends = word_hashes(batch.column("text"))
            seeds, seed_ends = word_runs(words, ends, SEED_WORDS)
            cut = lambda values, at: pa.array([values[a:b].view(np.int64) for a, b in zip(at, at[1:])], pa.list_(pa.int64()))
            yield pa.record_batch({"item_id": batch.column("item_id"), "words": cut(words, ends), "seeds": cut(seeds, seed_ends)})
    return benchmark.selectExpr("cast(item_id as long) item_id", "lower(text) text").mapInArrow(run, "item_id long, words array<long>, seeds array<long>")


def _seed_filter(items: DataFrame) -> np.ndarray:
    """A table of 2^24 places, whatever the number of items.  Each says, bit by bit,
    which classes have a seed there."""
    bits = F.transform("seeds", lambda seed: F.shiftrightunsigned(seed, 64 - FILTER_BITS))
    used = items.select("class", F.explode(bits).alias("bit")).groupBy("bit").agg(F.bit_or(F.expr("shiftleft(1, class)")).alias("classes")).toArrow()
    table = np.zeros(1 << FILTER_BITS, np.uint8)
    table[used["bit"].to_numpy()] = used["classes"].to_numpy()
    return table


def _passages(docs: DataFrame, seeds: np.ndarray, reach: dict[int, int]) -> DataFrame:
    """``(doc_id, class, start, words, seeds)``: stretches of texts around possible
    seeds of a class of items, which have up to ``reach`` words."""
    shared = docs.sparkSession.sparkContext.broadcast(pa.compress(seeds.tobytes(), "zstd", asbytes=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(pa.decompress(shared.value, 1 << FILTER_BITS, "zstd"), np.uint8)
        for batch in batches:
            for part in text_slices(batch):
                words, ends = word_hashes(part.column("text"))
                runs, run_ends = word_runs(words, ends, SEED_WORDS)
                classes = table[_bit(runs)]
                for k, words_of_item in reach.items():
                    hits = np.flatnonzero(classes & (1 << k))
                    if not len(hits):
                        continue
                    text = np.searchsorted(run_ends, hits, "right") - 1
                    at = hits - run_ends[text]
                    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(at, prepend=0) > words_of_item))
                    last = np.append(new[1:], len(hits)) - 1
                    low = np.maximum(at[new] - words_of_item, 0)
                    high = np.minimum(at[last] + SEED_WORDS + words_of_item, np.diff(ends)[text[new]])
                    first = ends[text[new]]
                    yield pa.record_batch({
                        "doc_id": part.column("doc_id").take(pa.array(text[new])), "class": np.full(len(new), k), "start": low,
                        "words": pa.array([words[a:b].view(np.int64) for a, b in zip(first + low, first + high)], pa.list_(pa.int64())),
                        "seeds": pa.array([np.unique(runs[hits[a:b + 1]]).view(np.int64) for a, b in zip(new, last)], pa.list_(pa.int64()))})
    return docs.selectExpr("cast(doc_id as long) doc_id", "lower(text) text").mapInArrow(
        run, "doc_id long, class long, start long, words array<long>, seeds array<long>")


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each passage with its item: 1 for an equal
    word, -1 for a changed, lost or added one."""
    wide, tall = max(map(len, passages)), max(map(len, items))
    text = np.zeros((len(passages), wide), np.int64)
    query = np.zeros((len(items), tall), np.int64)
    inside, used = np.zeros(text.shape, bool), np.zeros(query.shape, bool)
    for k, (p, q) in enumerate(zip(passages, items)):
        text[k, :len(p)], inside[k, :len(p)], query[k, :len(q)], used[k, :len(q)] = p, True, q, True
    step = np.arange(wide, dtype=np.int32)
    row = np.zeros((len(passages), wide + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for k in range(tall):
        same = (text == query[:, k, None]) & inside & used[:, k, None]
        score = np.maximum(np.maximum(row[:, :-1] + np.where(same, 1, -1), row[:, 1:] - 1), 0)
        row[:, 1:] = np.maximum.accumulate(score + step, axis=1) - step
        best = np.maximum(best, row.max(axis=1))
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_seeds: int = 2, min_score: float = 0.4) -> DataFrame:
    """``(doc_id, item_id, score)`` of every text that holds a benchmark item.

    ``score`` is the best alignment score over the item's number of words: 1 for
    an exact copy, and 0.4 or more is reported.  A passage is aligned when it has
    ``min_seeds`` of the item's distinct trigrams, however frequent they are, or all
    if the item has fewer.  Equal items are all reported, repeated
    rows once.  NULL, empty and blank texts hold nothing, and very long ones are
    searched whole; items of under three words can't be told from chance and are
    never reported.
    """
    length_class = F.least(F.greatest(F.ceil(F.log2(F.size("words") / 16)), F.lit(0)), F.lit(CLASSES - 1))
    items = stored(_items(benchmark).where(F.size("words") > 0).withColumn("class", length_class.cast("int")), "benchmark-items")
    reach = {r["class"]: r["words"] for r in items.groupBy("class").agg(F.max(F.size("words")).alias("words")).collect()}
    passages = stored(_passages(docs, _seed_filter(items), reach).withColumn("passage", F.monotonically_increasing_id()), "seeded-passages")
    hits = passages.select("passage", "class", F.explode("seeds").alias("seed"))
    found = hits.groupBy("seed", "class").agg(F.count("*").alias("n"))
    of_item = Window.partitionBy("item_id").orderBy(F.desc("n"), "seed")
    # of any min_seeds seeds, one at least is not among the min_seeds - 1 most frequent
    needed = F.least(F.size(F.array_distinct("seeds")), F.lit(min_seeds))
    telling = (items.select("item_id", "class", needed.alias("needed"), F.explode(F.array_distinct("seeds")).alias("seed")).join(found, ["seed", "class"], "left")
               .withColumn("rank", F.row_number().over(of_item)).where("rank >= needed"))
    pairs = hits.join(telling, ["seed", "class"]).select("passage", "item_id").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, k = np.diff(batch.column("words").offsets.to_numpy()), 0
            while k < batch.num_rows:
                fits = np.arange(1, batch.num_rows - k + 1) * np.maximum.accumulate(size[k:]) <= CELLS
                part = batch.slice(k, max(1, int(fits.sum())))
                k += part.num_rows
                arrays = lambda name: [v.values.to_numpy() for v in part.column(name)]
                query = arrays("item_words")
                score = align(arrays("words"), query) / np.array([len(q) for q in query])
                yield pa.record_batch({"doc_id": part.column("doc_id"), "item_id": part.column("item_id"), "score": score}).filter(pa.array(score >= min_score))

    aligned = (pairs.join(passages.select("passage", "doc_id", "words", "seeds"), "passage")
               .join(items.select("item_id", F.col("words").alias("item_words"), F.col("seeds").alias("item_seeds"), needed.alias("needed")), "item_id")
               .where(F.size(F.array_intersect("seeds", "item_seeds")) >= F.col("needed"))
               .select("doc_id", "item_id", "words", "item_words").mapInArrow(run, "doc_id long, item_id long, score double"))
    return aligned.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.  Rows without
    ``doc_id`` can't be told apart and stay."""
    leaks = stored(find_leaks(docs, benchmark, **options).select("doc_id").distinct(), "leaking-documents")
    return docs.join(small(leaks), "doc_id", "left_anti").select(*docs.columns)
