"""Wages by sector, from the same file rows that give the sector its employment.

Wages are added up over ownerships, so an average has to be built from sums: all
wages over thirteen weeks and all jobs.  The average that each row carries can't be
added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labormart.functions.parsing import number, strip
from labormart.operators.dedup import keep_first
from labormart.plans import employment as E

SUMS = ["wages", "paid_wages", "paid_jobs", "suppressed_rows"]
_WEEKS = 13
_PARTS = 6  # the mean of one, two or three months is a whole number of sixths


def sector_wages(rows: DataFrame, kind: str = "state", level: int = E.STATE_LEVEL) -> DataFrame:
    """One row per area, quarter and sector: ``state_code, file_area, row_year, row_qtr,
    naics_code`` and the sums that :func:`weekly_wage` and reports are made of.

    ``paid_wages`` and ``paid_jobs`` (in sixths) come from rows that have both.  Of several files
    with one key the first counts, and of its ownership totals the first."""
    parsed = E.parse_rows(E.first_landings(E.select_slices(rows, kind)), level, ("total_qtrly_wages", "disclosure_code"))
    accepted = E.judge_files(parsed).where("reason is null").select("slice_file", "has_totals")
    used = parsed.where("is_total or is_part").join(accepted, "slice_file").where("is_total = has_totals")
    months = [F.col(m) for m in ("m1", "m2", "m3")]
    known = sum((m.isNotNull().cast("int") for m in months), F.lit(0))
    jobs = sum((F.coalesce(m, F.lit(0)) for m in months), F.lit(0)) * F.when(known > 0, (F.lit(_PARTS) / known).cast("long"))
    wages = number("total_qtrly_wages")
    key = ["state_code", "file_area", "row_year", "row_qtr", "naics_code"]
    file = [*key, "file_year", "file_quarter", "slice_file", "is_total"]
    # copies of a line are identical
    lines = used.groupBy(*file, "line_no").agg(
        F.max(wages).alias("wages"), F.max(F.when(known > 0, wages)).alias("paid_wages"), F.max(F.when(wages.isNotNull(), jobs)).alias("paid_jobs"),
        F.max((F.coalesce(strip("disclosure_code"), F.lit("")) == "N").cast("long")).alias("suppressed_rows"))
    files = lines.groupBy(*file).agg(F.min("line_no").alias("line_no"), F.min(F.struct("line_no", *SUMS)).alias("first"), *[F.sum(c).alias(c) for c in SUMS])
    chosen = files.select(*key, "file_year", "file_quarter", "line_no",
                          *[F.when(F.col("is_total"), F.col(f"first.{c}")).otherwise(F.col(c)).alias(c) for c in SUMS])
    return keep_first(chosen, key, [E.file_order()], SUMS)


def weekly_wage(paid_wages: Column, paid_jobs: Column) -> Column:
    """Average weekly wage over one or more quarters; NULL without jobs."""
    return F.when(paid_jobs != 0, paid_wages.cast("double") * _PARTS / (paid_jobs * _WEEKS))


def sector_wage_summary(rows: DataFrame) -> DataFrame:
    """Total wages and average weekly wage by state, quarter and sector."""
    return sector_wages(rows).select(
        "state_code", F.col("row_year").cast("int").alias("year"), F.col("row_qtr").cast("int").alias("quarter"), F.col("naics_code").cast("int").alias("naics_code"),
        F.col("wages").cast("double").alias("total_wages"), weekly_wage(F.col("paid_wages"), F.col("paid_jobs")).alias("avg_weekly_wage"), "suppressed_rows")
