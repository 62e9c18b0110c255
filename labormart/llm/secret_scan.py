"""Credentials in texts, told apart by who has them across the whole corpus.

Patterns find candidates.  A value that many owners have is an example that
was copied from documentation; one that a single owner or a few have looks
live.  Owners and repositories are counted over all rows, in aggregates that
combine within each task first, so a value in a third of all rows is cheap.
Only built-in Spark expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labormart.llm.storage import small, stored, unused_name

#: kind, pattern, pattern group with the value, its least length.  Spans that start together follow this order.
KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("issued", r"gh[pousr]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{24,}|AIza[A-Za-z0-9_-]{35}", 0, 24),
)
BASE_KINDS = ("assign", "access", "hex")
MARK, OTHER = "\x01", "\x02"
#: An even number of parts whose offsets are added up together.
BLOCK = 128
#: A value may lie in one of another kind: the wider kinds are masked first.
MASKED_IN_TURN = (0, 3, 1, 2)


def _parts(text: Column, order: int) -> Column:
    """The text cut around the matches of one kind; every second part is a match."""
    return F.split(F.regexp_replace(text, F.lit(KINDS[order][1]), F.lit(f"{MARK}$0{MARK}")), MARK, -1)


def _matches(text: Column, order: int) -> Column:
    """Spans of one kind.  Offsets are added up within blocks of parts, then over
    the blocks, so that the work doesn't grow with the square of the matches."""
    kind, _, group, least = KINDS[order]
    none = F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>")

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.regexp_extract(part, KINDS[order][1], group).alias("value"))
        return F.struct(end.alias("at"), (~state["match"]).alias("match"),
                        F.when(state["match"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def spans_of(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")), lambda b: F.slice(parts, b * BLOCK + 1, BLOCK))
        begun = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), none.alias("spans"))
        return F.transform(blocks, lambda block: F.aggregate(block, begun, step))

    def shifted(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda starts, b: F.concat(starts, F.array(F.element_at(starts, -1) + b["at"])))
        place = lambda s, by: F.struct((s["start"] + by).alias("start"), s["kind_order"], (s["end"] + by).alias("end"), s["kind"], s["value"])
        moved = F.transform(F.array(starts), lambda at: F.transform(blocks, lambda b, i: F.transform(b["spans"], lambda s: place(s, at[i]))))[0]
        return F.flatten(moved)

    found = F.transform(F.array(_parts(text, order)), lambda parts: F.when(
        F.size(parts) > 1, F.transform(F.array(spans_of(parts)), shifted)[0]).otherwise(none))[0]
    return F.filter(found, lambda s: F.length(s["value"]) >= least)


def find_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``candidates``: the spans of all kinds by start, then kind.
    Offsets count code points from 0; a NULL text has none."""
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), MARK, OTHER)
    return docs.withColumn("candidates", F.array_sort(F.concat(*[_matches(text, k) for k in range(len(KINDS))])))


def copied_values(found: DataFrame, min_owners: int) -> DataFrame:
    """``value_key`` of every value that at least ``min_owners`` owners have, with
    its numbers of distinct owners and repositories.  Unnamed owners count as one."""
    uses = found.select(F.explode("value_keys").alias("value_key"), F.coalesce("owner", F.lit("")).alias("owner"), "repository")
    by_owner = uses.distinct().groupBy("value_key", "owner").agg(F.count("repository").alias("n"))
    return (by_owner.groupBy("value_key").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
            .where(F.col("owners") >= min_owners))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _scanned(docs: DataFrame, repository: str, owner: str, *more: Column) -> DataFrame:
    """Candidates of each row, with keys in place of the values."""
    spans = F.col("candidates")
    return find_candidates(docs).select(
        *more, F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
        F.transform(spans, lambda s: s.dropFields("value")).alias("spans"),
        F.transform(spans, lambda s: F.sha2(s["value"], 256)).alias("value_keys"))


def scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source", min_owners: int = 5) -> DataFrame:
    """One row per document: counts and spans of its credentials.

    ``n_copied`` of the spans hold a value that ``min_owners`` owners or more
    have; the other ``n_live`` look live.  ``base_sha256`` is a digest of the
    spans of the three base kinds.  Repeated rows each get a row; a text
    without credentials has zero counts and empty spans.  NULL texts count as
    empty; very long ones are searched whole.
    """
    rows = stored(_scanned(docs, repository, owner, F.monotonically_increasing_id().alias("row"), F.col("doc_id")), "credentials")
    copied = copied_values(rows, min_owners).select("value_key")
    of_row = (rows.where(F.size("value_keys") > 0).select("row", F.explode("value_keys").alias("value_key"))
              .join(copied, "value_key").groupBy("row").agg(F.count("*").alias("n_copied")))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    n_copied = F.coalesce("n_copied", F.lit(0))
    return rows.join(of_row, "row", "left").select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS], F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"), n_copied.alias("n_copied"), (F.size("spans") - n_copied).alias("n_live"))


def mask_live(docs: DataFrame, repository: str = "doc_id", owner: str = "source", min_owners: int = 5,
              mask: str = "<secret>") -> DataFrame:
    """``docs`` with every value that looks live replaced by ``mask`` in ``text``.

    Only the credential itself is replaced, not other places with the same letters.
    Copied examples, masks set before, NULL texts and rows without credentials stay
    as they are.  All other columns are returned unchanged, whatever their names.
    """
    rows = stored(_scanned(docs.select(*{repository, owner, "text"}), repository, owner, F.xxhash64("text").alias("text_key"))
                  .where(F.size("value_keys") > 0), "credentials")
    copied = copied_values(rows, min_owners).select("value_key")
    key, live = unused_name("text_key", docs), unused_name("live_keys", docs)
    found = stored(rows.select(F.col("text_key").alias(key), F.explode("value_keys").alias("value_key")).distinct()
                   .join(copied, "value_key", "left_anti").groupBy(key).agg(F.collect_set("value_key").alias(live)), "live-credentials")

    def masked(text: Column, order: int) -> Column:
        _, pattern, group, least = KINDS[order]

        def hidden(part: Column, at: Column) -> Column:
            value = F.regexp_extract(part, pattern, group)
            is_live = (at % 2 == 1) & (F.length(value) >= least) & F.array_contains(F.col(live), F.sha2(value, 256))
            return F.when(is_live, F.concat(F.left(part, F.length(part) - F.length(value)), F.lit(mask))).otherwise(part)

        return F.array_join(F.transform(_parts(text, order), hidden), "")

    changed = reduce(masked, MASKED_IN_TURN, F.translate("text", MARK, OTHER))
    # only a text with both control characters can't get its own marks back
    changed = F.when(F.contains("text", F.lit(OTHER)), changed).otherwise(F.translate(changed, OTHER, MARK))
    return (docs.withColumn(key, F.xxhash64("text")).join(small(found), key, "left")
            .withColumn("text", F.when(F.col(live).isNull(), F.col("text")).otherwise(changed)).select(*docs.columns))
