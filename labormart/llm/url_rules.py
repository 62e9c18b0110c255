"""Allow and block rules for URLs, by a sorted sweep over host intervals.

A host is keyed by its labels in reverse (``www.example.net`` becomes
``net.example.www.``), so a rule's host and all its subdomains are one interval
of keys, and intervals of different rules nest or are apart.  URLs and rules
are cut into the same key ranges; in each range, one pass in key order keeps a
stack of the rules that hold at this point.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sorts after every key that starts with the text before it.
LAST = "\U0010ffff"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RESULT = "page_id string, host string, path string, rule string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _key(host: Column) -> Column:
    """Labels in reverse, each with a dot after it; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit(".")))


def _cuts(urls: DataFrame, ranges: int, rows: int) -> list[str]:
    """Keys that cut the URLs into about ``ranges`` equal parts, from a sample of
    about 50 keys for each part."""
    sample = sorted(r[0] for r in urls.select("key").where(F.rand(7) * rows < 50 * ranges).collect())
    return sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)}) if sample else []


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges in key order, rules before the URLs of their key."""
    stack: list[tuple[str, str, str, str]] = []
    now = None
    for frame in frames:
        out = []
        for part, key, is_url, page, host, path, verdict in frame.itertuples(index=False, name=None):
            if part != now:
                stack, now = [], part
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_url:
                best = max((r for r in stack if path.startswith(r[1])), key=lambda r: (len(r[2]), len(r[0]), r[3]), default=(None,) * 4)
                out.append((page, host, path, best[2], best[3]))
            else:
                stack.append((key, path, host + path, verdict))
        yield pd.DataFrame(out, columns=["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", urls_per_range: int = 500_000) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages (page_id, url)``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains, where the URL's path starts with the rule's.  The longest
    rule wins; of equally long ones that with the longer host, then ``block``.
    Where none fits, ``rule`` is NULL and the verdict is ``default``.  NULL URLs
    and those without ``://`` have an empty host and path.  Repeated rows each
    get a row, also those without id.  Very long URLs are judged whole.  Other
    columns of ``pages`` aren't moved.
    """
    rows = pages.count()
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    # the hash at the end spreads the URLs of a very common host over several ranges
    urls = urls.withColumn("key", F.concat(_key(F.col("host")), F.hex(F.xxhash64("page_id", "path"))))
    ranges = max(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // urls_per_range))
    cuts = _cuts(urls, ranges, rows)

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda key: bisect_right(cuts, key))

    # ids travel as text: pandas would round large ones beside rows without id
    places = urls.select(part_of("key").alias("part"), "key", F.lit(True).alias("is_url"), F.col("page_id").cast("string").alias("page_id"), "host", "path",
                         F.lit(None).cast("string").alias("verdict"))
    held = rules.withColumn("key", _key(F.col("host")))
    held = held.select(F.explode(F.sequence(part_of("key"), part_of(F.concat("key", F.lit(LAST))))).alias("part"), "key",
                       F.lit(False).alias("is_url"), F.lit(None).cast("string").alias("page_id"), "host", "path", "verdict")
    return (places.unionByName(held).repartition(ranges, "part").sortWithinPartitions("part", "key", "is_url")
            .mapInPandas(_sweep, RESULT).fillna(default, ["verdict"]).withColumn("page_id", F.col("page_id").cast("long")))
