"""Upsert of the monthly sector fact by file revision.

The fact is stored per statewide file, each with the landing its rows came from,
and kept in parts by the file's quarter.  Merging a batch of landed rows replaces
the rows of files whose batch landing is newer than the stored one; only quarters
with such a file are written.  Readers see the table before or after a merge,
never in between (see :mod:`labormart.sources.versions`).  A newer landing that is
rejected leaves a single marker row, so the file's old rows disappear and older
landings stay out.  The published fact is :func:`read_merged`: the stored rows with
the cross-file keep-first.

A landing is taken as complete: all its rows must be in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.plans import employment as E
from labormart.sources.versions import publish, read_version

_STORED = ["file_order", "date_id", "state_code", "naics_code", "employment_count", "landed_at", "slice_file", "quarter"]


def merge_landings(spark: SparkSession, rows: DataFrame, path: str, anew: bool = False) -> DataFrame:
    """Merge landed rows into the per-file fact table at ``path``.

    For each statewide file in ``rows`` its latest landing is taken; it
    replaces the stored file only if it is newer.  With ``anew`` whatever was
    stored before is dropped.  Returns the judgement of every file that was
    replaced (``slice_file, reason, row_count``).
    """
    quarter = (F.col("file_year") * 10 + F.col("file_quarter")).alias("quarter")
    latest = E.select_slices(rows, "state").groupBy("slice_file", quarter).agg(F.max("landed_at").alias("landed_at"))
    stored = None if anew else read_version(spark, path, "files")
    if stored is not None:
        have = stored.groupBy("slice_file").agg(F.max("landed_at").alias("_stored"))
        latest = (latest.join(have, "slice_file", "left")
                  .where(F.col("_stored").isNull() | (F.col("landed_at") > F.col("_stored")))
                  .drop("_stored"))
    latest = latest.checkpoint(eager=True)
    per_slice, judged = E.slice_fact_rows(rows.join(latest, ["slice_file", "landed_at"], "left_semi"))
    judged = judged.checkpoint(eager=True)
    # every judged file gets a row, so a revision without usable rows also replaces the old ones
    merged = per_slice.unionByName(judged.select("slice_file"), allowMissingColumns=True).join(latest, "slice_file").select(*_STORED)
    quarters = [row[0] for row in latest.select("quarter").distinct().collect()]  # four a year
    if stored is not None:
        kept = read_version(spark, path, "files", parts=quarters).join(latest, "slice_file", "left_anti")
        merged = merged.unionByName(kept)
    publish(spark, path, {"files": merged}, part="quarter", replaced=None if anew else quarters)
    return judged


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The published sector fact from the per-file table."""
    return E.dedup_slice_rows(read_version(spark, path, "files").where(F.col("date_id").isNotNull()))
