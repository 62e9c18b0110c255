"""A Katz backoff language model of word pairs, trained and applied in Spark.

All pairs of words are counted over the whole training part.  Those of two frequent
words (a vocabulary of bounded size, which every task has) have short keys; pairs with
a rarer word are counted, and weighed, in tables joined by word.  Good-Turing discounts take mass from pairs
seen up to five times, and each context passes it on to the pairs it never had
through a backoff weight, so that the probabilities after any context sum to 1.

Texts meet the pair table bucket by bucket.  On the way, keys travel in packed
blocks, one for each stretch of text and bucket, in which a sorted key takes a few
bytes.  What a task holds is bounded: the vocabulary, the most frequent pairs (which
need no lookup, so a very common pair isn't moved at all), and one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labormart.llm.frequency import most_frequent
from labormart.llm.storage import stored
from labormart.llm.words import mix, text_slices, word_hashes

END = np.uint64(1)
RARE_WORD = np.uint64(1 << 63)  # marks keys of words among those of pairs
RARE_PAIR = np.uint64(1 << 62)  # marks keys of pairs with a rare word
ANY = np.uint64(2**64 - 1)  # stands for the second word where a key is that of a context
STRETCH = 12 << 20
DISCOUNTED = 5
BLOCKS = "bucket long, size long, keys binary, other binary"


def squeeze(values: np.ndarray) -> bytes:
    """Fixed-width values, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def expand(block: bytes, dtype: type, size: int) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(block, size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(dtype).ravel()


def _blocks(keys: np.ndarray, other: np.ndarray, buckets: int) -> dict[str, pa.Array]:
    """Sorted keys with one more value each, as a packed block for each bucket."""
    owner = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(buckets + 1))
    used = [(b, order[low:high]) for b, (low, high) in enumerate(zip(ends, ends[1:])) if high > low]
    return {"bucket": pa.array([b for b, _ in used], pa.int64()), "size": pa.array([len(rows) for _, rows in used], pa.int64()),
            "keys": pa.array([squeeze(np.diff(keys[rows], prepend=np.uint64(0))) for _, rows in used], pa.binary()),
            "other": pa.array([squeeze(other[rows]) for _, rows in used], pa.binary())}


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(expand(row["keys"], np.uint64, row["size"]), dtype=np.uint64), expand(row["other"], np.uint32, row["size"])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the texts' bounds."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _place(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _pair_key(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (mix(before * np.uint64(0x9E3779B97F4A7C15) + after) >> np.uint64(2)) | RARE_PAIR


class Vocabulary(NamedTuple):
    """The frequent words by hash, their counts, and totals over all training tokens."""
    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    @property
    def rest(self) -> int:
        """Count of all other words: their tokens, and one for each of them and for all unknown ones."""
        return self.total - int(self.counts.sum()) + self.distinct - len(self.counts) + 1

    @property
    def mass(self) -> int:
        return self.total + self.distinct + 1

    def priors(self) -> np.ndarray:
        """Log10 probability of each frequent word without context, that of all others last."""
        return np.log10(np.append(self.counts + 1, self.rest) / self.mass)

    def pairs(self, found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token: its code, that of the one before (an end, for the first), and their key.
        The code of a frequent word is its place in the vocabulary, that of a rare one its hash."""
        codes = self._codes(found)
        before = np.roll(codes, 1)
        before[bounds[:-1]] = self._codes(np.array([END]))
        size = np.uint64(len(self.words))
        return codes, before, np.where((codes < size) & (before < size), before * (size + np.uint64(1)) + codes, _pair_key(before, codes))

    def _codes(self, found: np.ndarray) -> np.ndarray:
        at, known = _place(self.words, found)
        return np.where(known, at.astype(np.uint64), found)


class Contexts(NamedTuple):
    """For each frequent word as context: what its pairs' counts are divided by, and its log10 backoff weight."""
    divisor: np.ndarray
    backoff: np.ndarray


def _count(texts: DataFrame, buckets: int, vocabulary=None) -> DataFrame:
    """``(key, n)``: how often the texts have each word or, with a vocabulary, each pair of frequent words."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in (s for batch in batches for s in text_slices(batch, limit=STRETCH)):
            found = []
            for piece in text_slices(stretch):
                keys, bounds = tokens(piece.column("text"))
                if vocabulary is not None:
                    keys = vocabulary.value.pairs(keys, bounds)[2]
                    keys = keys[keys < RARE_PAIR]
                found.append(keys)
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch(_blocks(keys, counts.astype(np.uint32), buckets))

    def merge(bucket: pa.Table) -> pa.Table:
        keys, counts = zip(*map(_opened, bucket.to_pylist()))
        keys, at = np.unique(np.concatenate(keys), return_inverse=True)
        return pa.table({"key": keys.view(np.int64), "n": np.bincount(at, weights=np.concatenate(counts)).astype(np.int64)})

    return texts.mapInArrow(blocks, BLOCKS).groupBy("bucket").applyInArrow(merge, "key long, n long")


def _rare_parts(texts: DataFrame, vocabulary) -> DataFrame:
    """``(before, after, n)``: how often stretches of text have each pair with a rare word, by the words' codes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in (s for batch in batches for s in text_slices(batch, limit=STRETCH)):
            found = []
            for piece in text_slices(stretch):
                after, before, keys = vocabulary.value.pairs(*tokens(piece.column("text")))
                rare = keys >= RARE_PAIR
                found.append((keys[rare], before[rare], after[rare]))
            keys, before, after = map(np.concatenate, zip(*found))
            _, at, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.record_batch({"before": before[at].view(np.int64), "after": after[at].view(np.int64), "n": n})

    return texts.mapInArrow(run, "before long, after long, n long")


def discounts(seen: dict[int, int]) -> np.ndarray:
    """Good-Turing factors by count: 1 to 5, then 1 for all higher ones (0 is unused).

    ``seen[r]`` is the number of pairs with count ``r``.  Where these are too few for
    a factor between 0 and 1, half a count is taken off instead."""
    n = [seen.get(r, 0) for r in range(DISCOUNTED + 2)]
    common = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1
    factors = np.ones(DISCOUNTED + 2)
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0
        factor = (turing - common) / (1 - common) if common != 1 else 0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def weigh_contexts(pairs: DataFrame, rare_pairs: DataFrame, priors: np.ndarray, factors: np.ndarray) -> Contexts:
    """One count more than a context has keeps some mass for pairs it never had."""
    classes = len(priors)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = (batch.column(c).to_numpy() for c in ("key", "n"))
            yield pa.record_batch({"context": keys // classes, "n": n, "kept": n * factors[np.minimum(n, DISCOUNTED + 1)], "prior": 10 ** priors[keys % classes]})

    sums = (pairs.select("key", "n").mapInArrow(parts, "context long, n long, kept double, prior double")
            .unionByName(rare_pairs.select(F.col("before").alias("context"), "n", "kept", "prior")).groupBy("context")
            .agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"), F.sum("prior").alias("prior")).toArrow())
    at, n, kept, prior = (sums[c].to_numpy() for c in ("context", "n", "kept", "prior"))
    divisor, backoff = np.ones(classes), np.zeros(classes)
    full = prior > 1 - 1e-12  # nothing is left to back off to
    divisor[at] = np.where(full, kept, n + 1)
    backoff[at] = np.log10(np.where(full, 1, (1 - kept / divisor[at]) / np.maximum(1 - prior, 1e-12)))
    return Contexts(divisor, backoff)


def _rare_gains(weighed: DataFrame, frequent: Column) -> DataFrame:
    """``(before, after, gain)`` of pairs with a rare word.  Where the first is rare, its
    backoff weight is taken off, and follows in a row of its own; it has few pairs."""
    gain = F.log10(F.col("kept") / F.col("prior"))
    backoff = F.log10((1 - F.col("kept") / (F.col("n") + 1)) / F.greatest(1 - F.col("prior"), F.lit(1e-12)))
    contexts = (weighed.where(~frequent).groupBy("before")
                .agg(*[F.sum(c).alias(c) for c in ("n", "kept", "prior")], F.collect_list(F.struct("after", gain.alias("gain"))).alias("pairs"))
                .select("before", "pairs", backoff.alias("backoff"), F.log10(F.col("n") + 1).alias("divisor")))
    pairs = F.transform("pairs", lambda p: F.struct(p["after"].alias("after"), (p["gain"] - F.col("divisor") - F.col("backoff")).alias("gain")))
    own = F.array(F.struct(F.lit(-1).cast("long").alias("after"), F.col("backoff").alias("gain")))
    return (contexts.select("before", F.inline(F.concat(pairs, own)))
            .unionByName(weighed.where(frequent).select("before", "after", gain.alias("gain"))))


def gains(keys: np.ndarray, n: np.ndarray, priors: np.ndarray, contexts: Contexts, factors: np.ndarray) -> np.ndarray:
    """How far the log10 probability of a seen pair is above that of backing off."""
    before, after = (x.astype(np.int64) for x in np.divmod(keys, np.uint64(len(priors))))
    return np.log10(n * factors[np.minimum(n, DISCOUNTED + 1)] / contexts.divisor[before]) - contexts.backoff[before] - priors[after]


def score_texts(docs: DataFrame, vocabulary_size: int = 1 << 17, frequent_pairs: int = 1 << 20,
                tokens_per_bucket: int = 4_000_000, bytes_per_bucket: int = 32 << 20) -> DataFrame:
    """Log10 probabilities of every text of ``docs (doc_id, text, held_out)``.

    The model learns from the rows that aren't ``held_out`` (NULL counts as not).
    A token is a word, or the end after each text, so a NULL or empty text is one
    token.  ``base_score`` is the add-one unigram log probability, ``score`` that of
    the backoff model; ``n_known`` counts tokens that the training part has, which
    has ``train_tokens`` in all.  Repeated rows train and are scored each for itself.
    Very long texts are learned and scored whole.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"),
                       F.monotonically_increasing_id().alias("row"))
    training = docs.where("not held_out").select("text")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = stored(_count(training, max(partitions, size // bytes_per_bucket)), "word-counts")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = Vocabulary(*most_frequent(counted, vocabulary_size), total, distinct)
    vocabulary = spark.sparkContext.broadcast(frequent)

    buckets = max(partitions, -(-total // tokens_per_bucket))
    pairs = stored(_count(training, buckets, vocabulary), "pair-counts")
    rare = counted.where(F.col("n") < int(frequent.counts.min())) if len(frequent.counts) else counted
    is_frequent = lambda word: F.col(word).between(0, len(frequent.words) - 1)

    def with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of frequent second words come from the vocabulary."""
        counts = vocabulary.value.counts
        for batch in batches:
            after, found = batch.column("after").to_numpy(), batch.column("after_n").fill_null(0).to_numpy()
            if len(counts):
                found = np.where((after >= 0) & (after < len(counts)), counts[np.clip(after, 0, len(counts) - 1)], found)
            yield pa.record_batch({**{c: batch.column(c) for c in ("before", "after", "n")}, "after_n": found})

    # pairs that end in a rare word are added up where its own count is; it has few
    place = F.when(is_frequent("after"), F.xxhash64("before", "after")).otherwise(F.col("after"))
    words = rare.select(F.col("key").alias("place"), F.col("n").alias("after_n")).repartition(buckets, "place")
    rare_pairs = stored(
        _rare_parts(training, vocabulary).withColumn("place", place).repartition(buckets, "place").groupBy("place", "before", "after").agg(F.sum("n").alias("n"))
        .join(words, "place", "left").select("before", "after", "n", "after_n").mapInArrow(with_counts, "before long, after long, n long, after_n long"), "rare-pair-counts")
    few = pairs.select("n").unionByName(rare_pairs.select("n")).where(F.col("n") <= DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("pairs")).collect()
    factors, priors = discounts({r["n"]: r["pairs"] for r in few}), frequent.priors()

    factor = F.element_at(F.array(*[F.lit(float(x)) for x in factors[1:]]), F.least("n", F.lit(DISCOUNTED + 1)).cast("int"))
    weighed = rare_pairs.select("before", "after", "n", (F.col("n") * factor).alias("kept"), ((F.col("after_n") + 1) / F.lit(float(frequent.mass))).alias("prior"))
    contexts = weigh_contexts(pairs, weighed.where(is_frequent("before")), priors, factors)
    common, common_n = most_frequent(pairs, frequent_pairs)
    model = spark.sparkContext.broadcast((priors, contexts, factors, common, gains(common, common_n, priors, contexts, factors)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores as if all but the common pairs backed off, and what to look up."""
        words = vocabulary.value
        priors, contexts, _, common, gain = model.value
        for stretch in (s for batch in batches for s in text_slices(batch, limit=STRETCH)):
            wanted, owners, sums, first = [], [], [], 0
            for piece in text_slices(stretch):
                found, bounds = tokens(piece.column("text"))
                after_code, before_code, keys = words.pairs(found, bounds)
                after, before = (np.minimum(x, np.uint64(len(words.words))).astype(np.int64) for x in (after_code, before_code))
                at, seen = _place(common, keys)
                rare, after_rare = after == len(words.words), before == len(words.words)
                score = contexts.backoff[before] + priors[after] + np.where(seen, gain[at] if len(gain) else 0, 0) - np.where(rare, np.log10(words.rest), 0)
                base = np.where(rare, -np.log10(words.mass), priors[after])
                sums.append([np.diff(bounds)] + [np.add.reduceat(x, bounds[:-1]) for x in ((~rare).astype(np.int64), base, score)])
                text = np.repeat(np.arange(first, first + piece.num_rows, dtype=np.uint32), np.diff(bounds))
                wanted += [keys[~seen], found[rare] | RARE_WORD, _pair_key(before_code[after_rare], ANY)]
                owners += [text[~seen], text[rare], text[after_rare]]
                first += piece.num_rows
            keys, text = np.concatenate(wanted), np.concatenate(owners)
            order = np.argsort(keys, kind="stable")
            blocks = _blocks(keys[order], text[order], buckets)
            row = stretch.column("row")[0].as_py()
            yield _filled(blocks | {"stretch": np.full(len(blocks["bucket"]), row)})
            yield _filled({"bucket": [row % buckets], "stretch": [row], "doc_id": [stretch.column("doc_id").to_pylist()],
                           "held_out": [stretch.column("held_out").to_pylist()],
                           **{name: [np.concatenate(x)] for name, x in zip(("n_tokens", "n_known", "base_score", "score"), zip(*sums))}})

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            yield pa.record_batch(_blocks(keys[order], np.minimum(batch.column("n").to_numpy()[order], 2**32 - 1).astype(np.uint32), buckets))

    def rare_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gains are final here, and take the place of counts."""
        contexts = model.value[1]
        for batch in batches:
            before, after = (batch.column(c).to_numpy().view(np.uint64) for c in ("before", "after"))
            place = np.minimum(before, np.uint64(len(contexts.divisor) - 1)).astype(np.int64)
            gain = batch.column("gain").to_numpy() - np.log10(contexts.divisor[place]) - contexts.backoff[place]
            keys = _pair_key(before, after)
            order = np.argsort(keys)
            yield pa.record_batch(_blocks(keys[order], gain[order].astype(np.float32).view(np.uint32), buckets))

    def look_up(texts: pa.Table, table: pa.Table) -> pa.Table:
        """For each block, what its pairs and rare words add to each text of the stretch."""
        priors, contexts, factors, _, _ = model.value
        results = [texts.filter(texts.column("keys").is_null()).select(SUMS)]
        known = [_opened(row) for row in table.to_pylist()] or [(np.empty(0, np.uint64), np.empty(0, np.uint32))]
        keys, n = (np.concatenate(x) for x in zip(*known))
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        pairs, words = np.searchsorted(keys, np.array([RARE_PAIR, RARE_WORD]))
        gain = np.concatenate([gains(keys[:pairs], n[:pairs].astype(np.int64), priors, contexts, factors),
                               n[pairs:words].view(np.float32), np.log10(n[words:] + 1.0)])
        for row in texts.filter(texts.column("keys").is_valid()).select(["stretch", "size", "keys", "other"]).to_pylist():
            wanted, text = _opened(row)
            at, seen = _place(keys, wanted)
            at, text, is_word = at[seen], text[seen], wanted[seen] >= RARE_WORD
            known, base, score = (np.bincount(text, weights=w) for w in (is_word, gain[at] * is_word, gain[at]))
            results.append(pa.Table.from_batches([_filled({"stretch": [row["stretch"]], "n_known": [known.astype(np.int64)], "base_score": [base], "score": [score]}, SUMS)]))
        return pa.concat_tables(results)

    def total_up(parts: pa.Table) -> pa.Table:
        """The rows of one stretch of texts, with all parts of their sums."""
        texts = parts.filter(parts.column("doc_id").is_valid()).to_pylist()[0]
        sums = {name: np.array(texts[name]) for name in ("n_known", "base_score", "score")}
        for name, total in sums.items():
            for part in parts.filter(parts.column("doc_id").is_null()).column(name):
                total[:len(part)] += part.values.to_numpy()
        return pa.table({"doc_id": pa.array(texts["doc_id"], pa.int64()), "held_out": texts["held_out"], "n_tokens": texts["n_tokens"]} | sums)

    rare_words = rare.select(F.col("key").bitwiseOR(F.lit(-(1 << 63))).alias("key"), "n")
    table = pairs.select("key", "n").unionByName(rare_words).mapInArrow(entries, BLOCKS).unionByName(
        _rare_gains(weighed, is_frequent("before")).mapInArrow(rare_entries, BLOCKS))
    parts = docs.mapInArrow(scan, ", ".join(f"{name} {kind}" for name, (kind, _) in ROW.items()))
    sums = parts.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInArrow(look_up, ", ".join(f"{name} {ROW[name][0]}" for name in SUMS))
    scored = sums.groupBy("stretch").applyInArrow(
        total_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


#: What goes to a bucket: a packed block, or once for each stretch of texts the sums known so far.
ROW = {"bucket": ("long", pa.int64()), "stretch": ("long", pa.int64()), "doc_id": ("array<long>", pa.list_(pa.int64())),
       "held_out": ("array<boolean>", pa.list_(pa.bool_())), "n_tokens": ("array<long>", pa.list_(pa.int64())),
       "n_known": ("array<long>", pa.list_(pa.int64())), "base_score": ("array<double>", pa.list_(pa.float64())),
       "score": ("array<double>", pa.list_(pa.float64())), "size": ("long", pa.int64()), "keys": ("binary", pa.binary()), "other": ("binary", pa.binary())}
SUMS = list(ROW)[1:8]


def _filled(columns: dict, names=tuple(ROW)) -> pa.RecordBatch:
    """A batch of the columns ``names``, NULL where they aren't given."""
    size = len(columns["stretch"])
    return pa.record_batch({name: pa.array(columns[name], ROW[name][1]) if name in columns else pa.nulls(size, ROW[name][1]) for name in names})
