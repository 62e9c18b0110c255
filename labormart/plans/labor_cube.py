"""Unemployment by year, region, industry sector and age group, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.plans.warehouse import blank_to_null

DIMENSIONS = ["region", "industry_sector", "age_group"]

LABOR_SUMMARY_SQL = """
WITH geography AS (SELECT DISTINCT geography_id, nullif(region, repeat(' ', length(region))) AS region FROM geo_staging WHERE is_current),
industry AS (SELECT DISTINCT industry_id, nullif(industry_sector, repeat(' ', length(industry_sector))) AS industry_sector FROM industry_staging),
profile AS (SELECT DISTINCT demographic_id, nullif(age_group, repeat(' ', length(age_group))) AS age_group FROM demo_staging)
SELECT date_id // 10000 AS year,
       coalesce(nullif(concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(industry_sector) = 0 THEN 'industry_sector' END,
                                 CASE WHEN grouping(age_group) = 0 THEN 'age_group' END), ''), 'total') AS level,
       region, industry_sector, age_group, sum(labor_force)::BIGINT AS labor_force, sum(employed)::BIGINT AS employed,
       sum(unemployed)::BIGINT AS unemployed, sum(unemployed) * 100.0::DOUBLE / nullif(sum(labor_force), 0) AS unemployment_rate
FROM labor_statistics JOIN geography USING (geography_id) JOIN industry USING (industry_id) JOIN profile USING (demographic_id)
WHERE labor_force IS NOT NULL
GROUP BY date_id // 10000, CUBE (region, industry_sector, age_group)
"""


def labor_summary(facts: DataFrame, geography: DataFrame, industry: DataFrame, demographics: DataFrame) -> DataFrame:
    """One row for each year, set of dimensions and combination of their values.

    ``level`` names the dimensions a row is broken down by (``total``: none); a
    NULL in one of them is the group of facts without that value, in any other
    column it stands for all values.  Facts without a labor force, or without a
    current place, an industry and a profile, are left out at every level.
    """
    # facts are summed by their keys first, so the joins see each combination once
    keys = ["geography_id", "industry_id", "demographic_id"]
    sums = ["labor_force", "employed", "unemployed"]
    by_key = (facts.where(F.col("labor_force").isNotNull()).groupBy(F.expr("date_id div 10000").cast("int").alias("year"), *keys)
              .agg(*[F.sum(c).alias(c) for c in sums]))
    for key, rows, name in zip(keys, [geography.where("is_current"), industry, demographics], DIMENSIONS):
        by_key = by_key.join(rows.select(key, blank_to_null(name).alias(name)).dropDuplicates([key]), key)
    sets = [["year", *chosen] for n in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, n)]
    # grouping() tells a dimension that is summed up from one whose value is NULL
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS])
    cube = by_key.groupingSets([[F.col(c) for c in chosen] for chosen in sets], "year", *DIMENSIONS).agg(
        named.alias("level"), *[F.sum(c).alias(c) for c in sums])
    rate = F.when(F.col("labor_force") != 0, F.col("unemployed") * 100 / F.col("labor_force"))
    return cube.select("year", F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *DIMENSIONS, *sums,
                       rate.alias("unemployment_rate"))
