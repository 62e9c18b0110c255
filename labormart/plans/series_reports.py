"""Checks and seasonal statistics on individual unemployment series.

These work on series observations directly (not on the pivoted county
fact): adjusted versus unadjusted rates, published annual averages versus
their months, and seasonal factors of unadjusted rates.  Observations are
first reduced to one value per series and month (the least when a series
repeats a month with different values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labormart.plans.unemployment import county_series_candidates, observations, trimmed


def monthly_values(data: DataFrame, months_only: bool = True) -> DataFrame:
    """One numeric value per series and period (least on conflicting repeats)."""
    obs = observations(data, months_only=months_only).where(F.col("value").isNotNull())
    return obs.groupBy("series_id", "year", "month", "date_id").agg(F.min("value").alias("value"))


def rate_series(series: DataFrame, measure: DataFrame) -> DataFrame:
    """County series whose measure is the unemployment rate."""
    return (county_series_candidates(series, measure)
            .where(F.col("measure_name") == "unemployment_rate")
            .select("series_id", "geoid", "seasonal"))


def seasonal_vs_unadjusted_gap(series: DataFrame, measure: DataFrame,
                               data: DataFrame) -> DataFrame:
    """Adjusted minus unadjusted rate per county and month where both exist
    (the least series ID of each kind that has the month)."""
    vals = monthly_values(data).join(rate_series(series, measure), "series_id")
    best = vals.groupBy("geoid", "date_id").agg(
        F.min(F.when(F.col("seasonal") == "S", F.struct("series_id", "value"))).alias("_s"),
        F.min(F.when(F.col("seasonal") == "U", F.struct("series_id", "value"))).alias("_u"))
    both = best.where(F.col("_s").isNotNull() & F.col("_u").isNotNull())
    return both.select("geoid", "date_id", F.col("_s.value").alias("adjusted"),
                       F.col("_u.value").alias("unadjusted"),
                       (F.col("_s.value") - F.col("_u.value")).alias("gap"))


def annual_average_check(series: DataFrame, data: DataFrame) -> DataFrame:
    """Published annual average (M13) against the mean of the twelve months,
    for series-years with all twelve months and the annual value."""
    ids = trimmed(series).select("series_id").distinct()
    vals = monthly_values(data, months_only=False).join(ids, "series_id", "left_semi")
    agg = vals.groupBy("series_id", "year").agg(
        F.max(F.when(F.col("month") == 13, F.col("value"))).alias("annual"),
        F.count(F.when(F.col("month").between(1, 12), F.lit(1))).alias("_months"),
        F.avg(F.when(F.col("month").between(1, 12), F.col("value"))).alias("monthly_mean"))
    full = agg.where(F.col("annual").isNotNull() & (F.col("_months") == 12))
    return full.select("series_id", F.col("year").cast("int").alias("year"), "annual",
                       "monthly_mean", (F.col("annual") - F.col("monthly_mean")).alias("difference"))


def seasonal_factors(series: DataFrame, measure: DataFrame, data: DataFrame) -> DataFrame:
    """Seasonal factors of each county's unadjusted rate (ratio to a 2x12
    centered moving average, averaged per calendar month, normalized to
    mean 1).  The windows are per county over at most 72 months."""
    unadjusted = (rate_series(series, measure).where(F.col("seasonal") == "U")
                  .groupBy("geoid").agg(F.min("series_id").alias("series_id")))
    vals = monthly_values(data).join(unadjusted, "series_id").select(
        "geoid", "month", "value", (F.col("year") * 12 + F.col("month") - 1).alias("mi"))
    w = Window.partitionBy("geoid").orderBy("mi")
    span = w.rangeBetween(-6, 6)
    centered = vals.select(
        "geoid", "month", "value",
        F.count("value").over(span).alias("_n"),
        F.sum("value").over(span).alias("_sum"),
        F.sum("value").over(w.rangeBetween(-6, -6)).alias("_lo"),
        F.sum("value").over(w.rangeBetween(6, 6)).alias("_hi"))
    avg = (F.col("_sum") - F.col("_lo") / 2 - F.col("_hi") / 2) / 12
    ratios = centered.where(F.col("_n") == 13).select(
        "geoid", "month", F.when(avg != 0, F.col("value") / avg).alias("ratio"))
    ratios = ratios.where(F.col("ratio").isNotNull())
    raw = ratios.groupBy("geoid", "month").agg(F.count("*").cast("int").alias("ratios"),
                                               F.avg("ratio").alias("raw"))
    norm = Window.partitionBy("geoid")
    return raw.select("geoid", "month", "ratios",
                      (F.col("raw") / F.avg("raw").over(norm)).alias("factor"))
