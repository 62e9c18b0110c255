"""Exact similarity join of texts on their sets of five-word shingles.

Two texts link when ``100 * |A & B| >= percent * |A | B|``.  The join loses no
link and never lists all pairs of a group:

1. Texts with equal sets form one class; only classes take part.
2. In any fixed order of shingles, two linked sets share one among the first
   ``n - ceil(percent * n / 100) + 1`` of each.  The order puts the shingles seen
   most often last, so few sets meet there by chance.  It needs a list of at most
   ``REPEATED`` shingles; a shorter list would cost time, not links.
   Of two linked sets, the smaller has more than ``percent`` of its shingles in
   common, so a shorter start of it is enough.
3. A shingle of few classes settles them at once: each meets the larger ones.  For
   other shingles, each class is first compared with a few pivots, then with others
   of groups that it isn't in yet, as long as this still joins groups.  Large groups
   of near copies collapse this way with comparisons in proportion to rows.
4. Classes of different groups that still share such a shingle meet in tiles of
   one shingle and one size band.  Parity bitmaps, wider ones for larger sizes, bound
   the overlap from above (``|A ^ B|`` is at least the bits in which they differ), and
   what passes is decided by intersecting the sorted sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labormart.llm.components import connected_components
from labormart.llm.frequency import most_frequent
from labormart.llm.storage import small, stored, unused_name
from labormart.llm.words import mix, shingle_sets, text_slices

BITMAP_WORDS = 16
#: Shingles among which a task counts repeated ones at a time.
COUNTED_TOGETHER = 2_000_000
#: Most entries of the list of repeated shingles, which goes to every task.
REPEATED = 1 << 20
PIVOTS = 6
#: Pivots are tried again while they join this share of the classes that are left.
STILL_JOINING = 0.02
#: A shingle of up to so many classes needs no pivots and no tiles.
FEW = 6
#: Sets of more shingles than this also have a bitmap of WIDE_WORDS.
LONG = 400
WIDE_WORDS = 8 * BITMAP_WORDS


def _class_key(shingles: np.ndarray) -> int:
    """An order-free 64-bit key of a set."""
    return int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64))


def _bitmap(shingles: np.ndarray, words: int = BITMAP_WORDS) -> np.ndarray:
    """Parity of the number of shingles that fall on each bit."""
    counts = np.bincount(((shingles >> np.uint64(7)) % np.uint64(64 * words)).astype(np.int64), minlength=64 * words)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _sets_of(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for part in text_slices(batch):
            yield part, list(shingle_sets(part.column("text"), width))


def _measure(docs: DataFrame, width: int) -> DataFrame:
    """One row ``(doc_id, n_shingles, class_key, bits, wide)`` per text, and rows
    ``(shingle, seen)`` for shingles that several texts of a stretch have."""
    def repeated(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(list(sets.values()))
        sets.clear()
        shingles.sort()
        same = np.diff(np.concatenate([[False], shingles[1:] == shingles[:-1], [False]]).astype(np.int8))
        first, last = np.flatnonzero(same == 1), np.flatnonzero(same == -1)
        found = {"shingle": pa.array(shingles[first].view(np.int64)), "seen": pa.array(last - first + 1)}
        return pa.record_batch([found.get(f.name, pa.nulls(len(found["seen"]), f.type)) for f in MEASURES], schema=MEASURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch: dict[int, np.ndarray] = {}
        size = 0
        for part, sets in _sets_of(batches, width):
            keys = [_class_key(s) for s in sets]
            none = pa.nulls(len(sets), pa.int64())
            wide = [_bitmap(s, WIDE_WORDS) if len(s) > LONG else None for s in sets]
            yield pa.record_batch([part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.int64()),
                                   pa.array(map(_bitmap, sets), BITS), pa.array(wide, BITS), none, none], schema=MEASURES)
            stretch.update(zip(keys, sets))
            size += sum(map(len, sets))
            del sets
            if size >= COUNTED_TOGETHER:
                yield repeated(stretch)
                size = 0
        if stretch:
            yield repeated(stretch)

    return docs.mapInArrow(run, "doc_id long, n_shingles long, class_key long, bits array<long>, wide array<long>, shingle long, seen long")


BITS = pa.list_(pa.int64())
MEASURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class_key", pa.int64()), ("bits", BITS), ("wide", BITS),
                      ("shingle", pa.int64()), ("seen", pa.int64())])


def _prefixes(docs: DataFrame, width: int, percent: int, repeated: tuple[np.ndarray, np.ndarray], common: int) -> DataFrame:
    """``(shingle, class_key, n, early, common)``: the prefix of each class of ``n``
    shingles, once per task.  ``early`` marks those by which it meets larger sets,
    ``common`` those that were seen at least that often."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, counts = shared.value
        done: set[int] = set()
        for _, sets in _sets_of(batches, width):
            shingles, keys, sizes, early, often = [], [], [], [], []
            for s in sets:
                key = _class_key(s)
                if not len(s) or key in done:
                    continue
                done.add(key)
                size = len(s) - -(-percent * len(s) // 100) + 1
                at = np.minimum(np.searchsorted(listed, s), len(listed) - 1)
                seen = np.where(listed[at] == s, counts[at], 0)
                order = np.argsort(seen, kind="stable")[:size]
                shingles.append(s[order])
                often.append(seen[order] >= common)
                keys.append(np.full(size, key))
                sizes.append(np.full(size, len(s)))
                early.append(np.arange(size) <= len(s) + -2 * percent * len(s) // (100 + percent))
            if keys:
                yield pa.record_batch({"shingle": np.concatenate(shingles).view(np.int64),
                                       "class_key": np.concatenate(keys), "n": np.concatenate(sizes),
                                       "early": np.concatenate(early), "common": np.concatenate(often)})
    return docs.mapInArrow(run, "shingle long, class_key long, n long, early boolean, common boolean")


def _meetings(prefixes: DataFrame, percent: int) -> DataFrame:
    """``(shingle, class_key, n, early, crowded, larger)``: each class once per shingle
    that it shares.  Where few classes do, ``larger`` lists those it may link with that
    come after it by size; otherwise the shingle is ``crowded``."""
    part = F.when(F.col("common"), F.pmod(F.col("class_key"), F.lit(4096))).otherwise(-1)
    group = Window.partitionBy("shingle", "part")
    by_size = group.orderBy("n", "class_key")
    after = F.array(*(F.lead(F.struct("class_key", "n"), i).over(by_size) for i in range(1, FEW)))
    return (prefixes.withColumn("part", part)
            .withColumn("last", F.lag("class_key").over(by_size)).where("last is null or last <> class_key")
            .withColumn("members", F.count("*").over(group)).where("common or members > 1")
            .withColumn("crowded", F.col("common") | (F.col("members") > FEW))
            .withColumn("after", after)
            .withColumn("larger", F.when(F.col("early") & ~F.col("crowded"), F.transform(
                F.filter("after", lambda other: 100 * F.col("n") >= percent * other["n"]), lambda other: other["class_key"])))
            .where("crowded or size(larger) > 0")
            .select("shingle", "class_key", "n", "early", "crowded", "larger"))


def _class_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(class_key, shingles)`` of texts that stand for a class; a row whose text
    has another key only shares the id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets_of(batches, width):
            keys = part.column("class_key").to_pylist()
            right = [(k, s.view(np.int64)) for k, s in zip(keys, sets) if _class_key(s) == k]
            yield pa.record_batch({"class_key": pa.array([k for k, _ in right], pa.int64()), "shingles": pa.array([s for _, s in right], BITS)})
    return docs.mapInArrow(run, "class_key long, shingles array<long>")


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of ``a`` and ``b`` leave a link possible."""
    low, high = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    limit = (100 - percent) * (F.col("a.n") + F.col("b.n"))
    differ = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(BITMAP_WORDS))
    wide = F.aggregate(F.zip_with("a.wide", "b.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return ((100 * low >= percent * high) & ((100 + percent) * differ <= limit)
            & (F.col("a.wide").isNull() | F.col("b.wide").isNull() | ((100 + percent) * wide <= limit)))


def _narrowed(least: Column) -> Column:
    """``wide`` at the width that sets of at least so many shingles need, which
    is less than 64 bits for every 32 shingles; NULL for small ones."""
    half = lambda words, size: F.zip_with(F.slice(words, 1, size), F.slice(words, size + 1, size), lambda x, y: x.bitwiseXOR(y))
    middle = half(F.col("wide"), WIDE_WORDS // 2)
    return (F.when(least <= LONG, None).when(least <= 16 * WIDE_WORDS // 2, half(middle, WIDE_WORDS // 4))
            .when(least <= 16 * WIDE_WORDS, middle).otherwise(F.col("wide")))


def _linked(pairs: DataFrame, marks: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the pairs ``(a, b)`` of class keys, the links, as their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("sa"), batch.column("sb")):
                a, b = (x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (a, b))
                place = np.searchsorted(b, a)
                both = int((b[np.minimum(place, len(b) - 1)] == a).sum())
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    mark = F.struct("class_key", "doc_id", "n", "bits", "wide")
    near = stored(
        pairs.withColumnsRenamed({"a": "ka", "b": "kb"}).join(marks.select(F.col("class_key").alias("ka"), mark.alias("a")), "ka")
        .join(marks.select(F.col("class_key").alias("kb"), mark.alias("b")), "kb")
        .where(_may_link(percent))
        .select("ka", "kb", F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")), "near-pairs")
    wanted = near.select(F.col("ka").alias("class_key"), F.col("a").alias("doc_id")).union(near.select("kb", "b")).distinct()
    sets = stored(_class_sets(docs.join(small(wanted), "doc_id"), width), "shingle-sets")
    found = (near.join(sets.withColumnsRenamed({"class_key": "ka", "shingles": "sa"}), "ka")
             .join(sets.withColumnsRenamed({"class_key": "kb", "shingles": "sb"}), "kb"))
    return found.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def _stars(shared: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of each class with a few pivots of its shingle, others each turn.
    With ``label``, only classes of different groups are paired."""
    known = ["label"] if "label" in shared.columns else []
    own = F.struct("n", "class_key", "early", *known)
    chosen = [F.min_by(own, F.xxhash64("class_key", F.lit(PIVOTS * turn + i))) for i in range(PIVOTS)]
    pivots = (shared.groupBy("shingle").agg(F.array(*chosen).alias("b")).select("shingle", F.explode(F.array_distinct("b")).alias("b"))
              .select("shingle", *(F.col(f"b.{c}").alias(f"pivot_{c}") for c in ("n", "class_key", "early", *known))))
    # plain columns: comparing whole structs makes code that takes hundreds of MB to compile
    n, key, pivot_n, pivot_key = map(F.col, ("n", "class_key", "pivot_n", "pivot_class_key"))
    first = (n < pivot_n) | ((n == pivot_n) & (key < pivot_key))
    apart = F.col("label") != F.col("pivot_label") if known else key != pivot_key
    may_link = F.when(first, F.col("early") & (100 * n >= percent * pivot_n)).otherwise(F.col("pivot_early") & (100 * pivot_n >= percent * n))
    return (shared.join(pivots, "shingle").where(apart & may_link)
            .select(F.when(first, key).otherwise(pivot_key).alias("a"), F.when(first, pivot_key).otherwise(key).alias("b")))


def _undecided(shared: DataFrame, marks: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the shingles that classes of different groups still share, with their group."""
    labels = marks.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("class_key", F.coalesce("component", "doc_id").alias("label"))
    labelled = shared.join(labels, "class_key")
    mixed = labelled.groupBy("shingle").agg(F.min("label").alias("l"), F.max("label").alias("h")).where("l <> h")
    return labelled.join(mixed.select("shingle"), "shingle", "left_semi")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75,
                          common_share: float = 0.0003) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``n_shingles`` is the size of the text's set of ``width``-word shingles;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included.  Texts without words (NULL, empty, white space) have no
    shingles and link with nothing.  Rows without ``doc_id`` can't be named by
    others: they link with nothing and get a NULL component.  Rows that repeat
    a ``doc_id`` each get a row, and share their smallest component.  Other columns are ignored.
    ``common_share`` (of all rows) sets from when on a shingle counts as
    common; it changes the work, not the result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark = docs.sparkSession
    measured = stored(_measure(docs, width), "shingle-counts")
    rows = measured.where("shingle is null")
    common = max(3, math.ceil(common_share * rows.count()))
    seen = measured.where("shingle is not null").groupBy(F.col("shingle").alias("key")).agg(F.sum("seen").alias("n"))
    listed, counts = most_frequent(stored(seen, "repeated-shingles"), REPEATED)
    repeated = np.append(listed, np.uint64(2**64 - 1)), np.append(counts, 0)

    named = docs.where("doc_id is not null")
    classes = rows.where("doc_id is not null and n_shingles > 0").groupBy("class_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("texts"))
    meetings = stored(_meetings(_prefixes(named, width, percent, repeated, common), percent), "shared-shingles")
    settled = meetings.where("not crowded").select(F.col("class_key").alias("a"), F.explode("larger").alias("b")).distinct()
    shared = meetings.where("crowded").select("shingle", "class_key", "n", "early")
    taking_part = settled.select(F.col("a").alias("class_key")).union(settled.select("b")).union(shared.select("class_key")).distinct()
    marks = stored(rows.select("doc_id", "class_key", F.col("n_shingles").alias("n"), "bits", "wide").join(classes.drop("texts"), ["class_key", "doc_id"])
                   .join(taking_part, "class_key", "left_semi"), "class-bitmaps")

    links = _linked(settled.unionByName(_stars(shared, 0, percent)).distinct(), marks, named, width, percent)
    turn, groups = 0, connected_components(links)
    while True:
        turn += 1
        open_rows = stored(_undecided(shared, marks, groups), "labelled-shingles")
        joined = stored(_linked(_stars(open_rows, turn, percent).distinct(), marks, named, width, percent), "pivot-links")
        if not joined.isEmpty():
            groups = connected_components(joined.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
        if joined.count() <= STILL_JOINING * open_rows.select("class_key").distinct().count():
            break

    step = math.log(100 / percent) + 1e-9
    tiles = open_rows.join(marks.select("class_key", "bits", "wide"), "class_key").withColumn("band", F.floor(F.log("n") / step))
    # a tile also has the sets of the next smaller band
    tiles = tiles.withColumn("at", F.explode(F.when(F.col("early"), F.array("band", F.col("band") + 1)).otherwise(F.array("band"))))
    tiles = tiles.withColumn("wide", _narrowed(F.exp((F.col("at") - 1) * step)))
    home, guest = tiles.where("early").alias("a"), tiles.where("at = band").alias("b")
    ordered = F.struct("a.n", "a.class_key") < F.struct("b.n", "b.class_key")
    crossing = (home.join(guest, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.at") == F.col("b.at"))
                          & (F.col("a.label") != F.col("b.label")) & ordered & _may_link(percent))
                .select(F.col("a.class_key").alias("a"), F.col("b.class_key").alias("b")).distinct())
    links = _linked(crossing, marks, named, width, percent).unionByName(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
    final = connected_components(links)

    # only classes of several texts or with links need to be looked up
    members = stored(classes.join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left").where("texts > 1 or component is not null")
                     .select("class_key", F.coalesce("component", "doc_id").alias("group_id")), "class-groups")
    linkable = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("class_key"))
    return (rows.select("doc_id", "n_shingles", linkable.alias("class_key")).join(small(members), "class_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id")))


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest
    ``doc_id``.  Rows without ``doc_id`` belong to no group and stay.  Rows that share
    a ``doc_id`` are told apart by their texts: of equal ones, one stays."""
    node = F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("long"), F.length("text"), "text"))
    groups = near_duplicate_groups(docs.select(node.alias("doc_id"), "text"), **options)
    groups = groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("node")).agg(F.count("*").alias("rows"), F.min("component_id").alias("group"))
    sizes = groups.groupBy("group").agg(F.sum("rows").alias("size")).where("size > 1")
    members = stored(groups.join(sizes, "group").select("node", "group"), "near-duplicates")
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), node.alias("node")).join(small(members), "node")
    first = stored(ids.groupBy("group").agg(F.min(F.struct("doc_id", "node")).alias("first")).select("first.node"), "kept-duplicates")
    kept_name = unused_name("kept", docs)
    placed = docs.withColumn(kept_name, node)
    single = placed.join(small(members.select(F.col("node").alias(kept_name))), kept_name, "left_anti")
    chosen = placed.join(small(first.select(F.col("node").alias(kept_name))), kept_name, "left_semi").dropDuplicates([kept_name])
    return single.select(*docs.columns).unionByName(chosen.select(*docs.columns))
