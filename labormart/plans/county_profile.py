"""Yearly figures of counties from both sources: a profile for publication, and what
part of a sector's growth a county owes to itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labormart.operators.dedup import keep_first
from labormart.plans.county_neighbors import pooled_rate
from labormart.plans.wages import weekly_wage


def shift_share(fact: DataFrame, start: int = 20191231, end: int = 20241231) -> DataFrame:
    """Each county sector's change in jobs between two dates, in three parts: what it
    had gained at the growth of all jobs, what its sector grew beyond that, and the rest,
    which is the county's own.  County sectors without a count at both dates, or
    with none at the start, take no part."""
    at = lambda day: F.max(F.when(F.col("date_id") == day, F.col("employment_count")))
    cells = (fact.where(F.col("date_id").isin(start, end)).groupBy("area_fips", "naics_code")
             .agg(at(start).alias("start_count"), at(end).alias("end_count")).where("start_count > 0 and end_count is not null")).checkpoint()
    sectors = cells.groupBy("naics_code").agg(F.sum("start_count").alias("s"), F.sum("end_count").alias("e"))
    everything = Window.partitionBy()  # over one row a sector
    growth = sectors.select("naics_code", (F.col("e") / F.col("s") - 1).alias("sector"),
                            (F.sum("e").over(everything) / F.sum("s").over(everything) - 1).alias("overall"))
    begin = F.col("start_count")
    return cells.join(F.broadcast(growth), "naics_code").select(
        "area_fips", "naics_code", "start_count", "end_count", F.round(begin * F.col("overall"), 3).alias("overall_effect"),
        F.round(begin * (F.col("sector") - F.col("overall")), 3).alias("sector_effect"),
        F.round(F.col("end_count") - begin * (1 + F.col("sector")), 3).alias("local_effect"))


def _jobs(fact: DataFrame) -> DataFrame:
    """Jobs of each county and year, with its largest sector and how much larger that
    sector's share is there than in all counties together."""
    sectors = (fact.groupBy(F.col("area_fips").alias("geography_key"), F.floor(F.col("date_id") / 10000).cast("int").alias("year"), "naics_code")
               .agg(F.avg("employment_count").alias("jobs"))).checkpoint()
    nation = sectors.groupBy("year", "naics_code").agg(F.sum("jobs").alias("sector_jobs"))
    # a few sectors a year
    shares = nation.select("year", F.col("naics_code").alias("largest_sector"),
                           (F.col("sector_jobs") / F.nullif(F.sum("sector_jobs").over(Window.partitionBy("year")), F.lit(0.0))).alias("share"))
    largest = keep_first(sectors.where("jobs is not null"), ["geography_key", "year"], [-F.col("jobs"), F.col("naics_code")], ["naics_code", "jobs"])
    largest = largest.select("geography_key", "year", F.col("naics_code").cast("int").alias("largest_sector"), F.col("jobs").alias("largest"))
    total = sectors.groupBy("geography_key", "year").agg(F.sum("jobs").alias("jobs"))
    before = total.select("geography_key", (F.col("year") + 1).alias("year"), F.col("jobs").alias("before"))
    return (total.join(before, ["geography_key", "year"], "left").join(largest, ["geography_key", "year"], "left").join(shares, ["year", "largest_sector"], "left")
            .select("geography_key", "year", "jobs", F.round(F.col("jobs") - F.col("before"), 3).alias("jobs_change"), "largest_sector",
                    (F.col("largest") / F.nullif("jobs", F.lit(0.0)) / F.nullif("share", F.lit(0.0))).alias("concentration")))


def annual_profile(monthly: DataFrame, fact: DataFrame, wages: DataFrame, dimension: DataFrame, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    """One row per county and year that either source knows.

    ``monthly`` has the unemployment of each county and month, ``fact`` the jobs by county, month
    and sector, ``wages`` the sums of :func:`labormart.plans.wages.sector_wages`.  A value is
    NULL if what it is made of is missing."""
    key = ["geography_key", "year"]
    both = F.col("labor_force").isNotNull() & F.col("unemployed").isNotNull()
    rates = (monthly.select("geography_key", F.floor(F.col("date_id") / 100).cast("int").alias("year"),
                            F.when(both, F.col("labor_force")).alias("labor_force"), F.when(both, F.col("unemployed")).alias("unemployed"))
             .groupBy(*key).agg(pooled_rate().alias("unemployment_rate")))
    paid = (wages.groupBy(F.col("file_area").alias("geography_key"), F.col("row_year").cast("int").alias("year"))
            .agg(weekly_wage(F.sum("paid_wages"), F.sum("paid_jobs")).alias("avg_weekly_wage")))
    names = dimension.select("geography_key", "county_name").dropDuplicates(["geography_key"])
    return (rates.join(_jobs(fact), key, "full").where(F.col("year").between(first_year, last_year))
            .join(paid, key, "left").join(names, "geography_key", "left")
            .select(*key, "county_name", "unemployment_rate", "jobs", "jobs_change", "largest_sector", "concentration", "avg_weekly_wage"))
