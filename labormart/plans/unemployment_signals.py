"""Where and when unemployment calls for attention: spells of rising rates in a
state, connected areas of high rates, and groups of people off the overall rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labormart.operators.components import linked_groups
from labormart.plans.county_neighbors import county_neighbors, pooled_rate
from labormart.plans.warehouse import DEMOGRAPHIC_ATTRIBUTES, blank_to_null


def recession_signals(state_rates: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Spells of months in which a state's average rate of three months was at least
    ``threshold`` above the lowest such average of the twelve months before.  A
    month for which one of these rates is missing is no signal and ends a spell."""
    month = F.floor(F.col("date_id") / 100) * 12 + F.col("date_id") % 100 - 1
    order = Window.partitionBy("state_code").orderBy("m")  # a state has one row a month
    recent, year = order.rangeBetween(-2, 0), order.rangeBetween(-12, -1)
    averages = (state_rates.where("derived_rate is not null").select("state_code", "date_id", "derived_rate", month.cast("long").alias("m"))
                .select("state_code", "date_id", "m", F.avg("derived_rate").over(recent).alias("average"), F.count("*").over(recent).alias("n")).where("n = 3"))
    rises = averages.select("state_code", "date_id", "m", (F.col("average") - F.min("average").over(year)).alias("rise"), F.count("*").over(year).alias("n"))
    signals = rises.where((F.col("n") == 12) & (F.col("rise") >= threshold))
    spells = signals.withColumn("spell", F.col("m") - F.row_number().over(order))
    return spells.groupBy("state_code", "spell").agg(
        F.min("date_id").cast("int").alias("start_month"), F.max("date_id").cast("int").alias("end_month"),
        F.count("*").cast("int").alias("months"), F.max("rise").alias("peak_rise")).drop("spell")


def high_unemployment_areas(monthly: DataFrame, dimension: DataFrame, first: int = 202301, last: int = 202412, factor: float = 1.2) -> DataFrame:
    """Counties whose rate over a span of months is at least ``factor`` times that of all
    counties, grouped into areas.  Two of them belong together if one is
    among the nearest neighbors of the other."""
    monthly = monthly.select("geography_key", "date_id", "labor_force", "unemployed").checkpoint()
    used = monthly.where(F.col("date_id").between(first, last) & F.col("labor_force").isNotNull() & F.col("unemployed").isNotNull())
    overall = used.agg(pooled_rate().alias("rate")).first()["rate"]
    counties = used.groupBy("geography_key").agg(F.sum("labor_force").alias("labor_force"), F.sum("unemployed").alias("unemployed"), pooled_rate().alias("county_rate"))
    high = counties.where(F.col("county_rate") >= F.lit(overall) * factor).checkpoint()
    names = high.select("geography_key")
    links = (county_neighbors(monthly, dimension).join(names, "geography_key", "left_semi")
             .join(names.select(F.col("geography_key").alias("neighbor")), "neighbor", "left_semi")
             .select(F.col("geography_key").alias("a"), F.col("neighbor").alias("b")))
    members = high.join(linked_groups(names, links, "geography_key").withColumnRenamed("group", "area_id"), "geography_key")
    areas = members.groupBy("area_id").agg(F.count("*").alias("area_counties"), pooled_rate().alias("area_rate"))
    return members.join(areas, "area_id").select("geography_key", "county_rate", "area_id", "area_counties", "area_rate")


def demographic_rate_gaps(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each group's unemployment rate per year and attribute, and how far it lies from
    that of all.  People without a value are a group of their own (NULL)."""
    profiles = profiles.dropDuplicates(["demographic_id"]).select("demographic_id", *[blank_to_null(c).alias(c) for c in DEMOGRAPHIC_ATTRIBUTES])
    # few rows are left before each is counted once for every attribute
    sums = (facts.where("labor_force is not null").groupBy(F.floor(F.col("date_id") / 10000).cast("int").alias("year"), "demographic_id")
            .agg(F.sum("labor_force").alias("labor_force"), F.sum("unemployed").alias("unemployed")).join(profiles, "demographic_id"))
    groups = (sums.unpivot(["year", "labor_force", "unemployed"], DEMOGRAPHIC_ATTRIBUTES, "attribute", "group_value")
              .groupBy("year", "attribute", "group_value").agg(F.sum("labor_force").alias("labor_force"), F.sum("unemployed").alias("unemployed")))
    rate = lambda force, unemployed: F.when(force != 0, unemployed * 100 / force)
    everyone = Window.partitionBy("year", "attribute")
    own = rate(F.col("labor_force"), F.col("unemployed"))
    return groups.select("*", own.alias("unemployment_rate"),
                         (own - rate(F.sum("labor_force").over(everyone), F.sum("unemployed").over(everyone))).alias("gap"))


DEMOGRAPHIC_RATE_GAPS_SQL = """
WITH profiles AS (SELECT DISTINCT ON (demographic_id) * FROM demo_staging),
facts AS (SELECT date_id // 10000 AS year, labor_force, unemployed, p.* FROM labor_statistics f JOIN profiles p USING (demographic_id)
          WHERE labor_force IS NOT NULL),
groups AS (
  SELECT year, attribute, CASE WHEN trim(value) <> '' THEN value END AS group_value, labor_force, unemployed FROM (
    SELECT year, labor_force, unemployed,
      unnest(['age_group', 'gender', 'race_ethnicity', 'education_level', 'marital_status', 'veteran_status', 'disability_status',
              'citizenship_status', 'english_proficiency']) AS attribute,
      unnest([age_group, gender, race_ethnicity, education_level, marital_status, veteran_status, disability_status,
              citizenship_status, english_proficiency]) AS value
    FROM facts)),
overall AS (SELECT year, sum(unemployed) * 100 / nullif(sum(labor_force), 0) AS rate FROM facts GROUP BY year)
SELECT year, attribute, group_value, sum(labor_force)::BIGINT, sum(unemployed)::BIGINT,
  (sum(unemployed) * 100 / nullif(sum(labor_force), 0))::DOUBLE, (sum(unemployed) * 100 / nullif(sum(labor_force), 0) - any_value(rate))::DOUBLE
FROM groups JOIN overall USING (year) GROUP BY year, attribute, group_value
"""
