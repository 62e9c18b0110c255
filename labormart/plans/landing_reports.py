"""How files and releases arrive: against their announcement, how late, and how
much a first figure changes until it is final."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.plans.employment import first_landings, with_file_keys
from labormart.plans.unemployment import observations


def manifest_reconciliation(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per file that was announced, landed or both, with its ``status``.
    Only a file's first landing counts, and repeated lines count once."""
    landed = (first_landings(rows.select("slice_file", "line_no", "landed_at")).groupBy("slice_file")
              .agg(F.count_distinct("line_no").alias("landed_lines")))
    listed = manifest.select("slice_file", F.col("line_count").alias("expected_lines"), F.lit(True).alias("listed"))
    status = (F.when(F.col("landed_lines").isNull(), "missing").when(F.col("listed").isNull(), "unexpected")
              .when(F.col("expected_lines") != F.col("landed_lines"), "line_count_differs").otherwise("complete"))
    return listed.join(landed, "slice_file", "full").select(
        "slice_file", F.substring("slice_file", 1, 2).alias("state_code"), "expected_lines", "landed_lines", status.alias("status"))


def counties_without_files(manifest: DataFrame, reconciled: DataFrame) -> DataFrame:
    """``(area_fips, announced)``: the counties of which no announced file has landed."""
    files = manifest.where(~F.col("area_fips").endswith("000")).join(reconciled.select("slice_file", "status"), "slice_file")
    return (files.groupBy("area_fips").agg(F.count("*").alias("announced"), F.bool_and(F.col("status") == "missing").alias("none"))
            .where("none").drop("none"))


def landing_latency(rows: DataFrame, late_days: int = 90) -> DataFrame:
    """One row per landing of a file: the days since its quarter ended, and whether it
    revises an earlier landing, more than ``late_days`` after the first.  Days are UTC."""
    day = F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone()))
    landings = with_file_keys(rows.select("slice_file", "landed_at").distinct())
    quarter_end = F.last_day(F.make_date("file_year", 3 * F.col("file_quarter"), F.lit(1)))
    first = landings.groupBy("slice_file").agg(F.min("landed_at").alias("first_at"), F.min(day).alias("first_day"))
    revision = F.col("landed_at") > F.col("first_at")
    dated = landings.join(first, "slice_file").select(
        "slice_file", "landed_at", "state_code", F.datediff(day, quarter_end).alias("latency_days"),
        revision.alias("is_revision"), (revision & (F.datediff(day, "first_day") > late_days)).alias("is_late"))
    # one row a state; there are few states, whatever the number of files
    share = dated.where("is_revision").groupBy("state_code").agg(F.avg(F.col("is_late").cast("int")).alias("late_revision_share"))
    return dated.join(share, "state_code", "left").select("slice_file", "landed_at", "state_code", "latency_days", "is_revision", "is_late", "late_revision_share")


def rate_revisions(chosen: DataFrame, releases: DataFrame) -> DataFrame:
    """Per series and month, the first preliminary unemployment rate, the last final one
    and their difference.  Observations without a number don't count."""
    rates = chosen.where("measure_name = 'unemployment_rate'").select("series_id", "geoid")
    seen = observations(releases, months_only=True, also=("footnote_codes", "landed_at")).where("value is not null")
    preliminary = F.coalesce(F.col("footnote_codes") == "P", F.lit(False))
    # of equally early ones the highest: the least of the negated values
    first = F.min(F.when(preliminary, F.struct("landed_at", (-F.col("value")).alias("negated"))))
    last = F.max(F.when(~preliminary, F.struct("landed_at", "value")))
    moved = seen.join(rates, "series_id").groupBy("series_id", "geoid", "date_id").agg(first.alias("first"), last.alias("last"))
    return moved.where("first is not null").select(
        "series_id", "geoid", "date_id", (-F.col("first.negated")).alias("preliminary_rate"), F.col("last.value").alias("final_rate"),
        (F.col("last.value") + F.col("first.negated")).alias("change"))
