"""Reports and load steps over the labor statistics fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.functions.dates import key_to_date
from labormart.plans.warehouse import FACT_COLUMNS, number_fact_rows

INDUSTRY_GROUP = ["industry_sector", "industry_name", "seasonal_factor", "automation_risk",
                  "avg_wage_level"]


def industry_performance(industries: DataFrame, facts: DataFrame) -> DataFrame:
    """Mean rate and total labor force per active-industry group, highest
    rate first (NULLs last).

    Facts are aggregated per industry *before* the join (sum and count of
    rates, sum of labor force): the join then sees one row per industry
    instead of every fact row, and the group means are exact ratios of sums.
    Industries without facts keep NULL measures.
    """
    active = industries.where(F.col("is_active")).distinct().select("industry_id", *INDUSTRY_GROUP)
    per_industry = facts.groupBy("industry_id").agg(
        F.sum("unemployment_rate").alias("_rate_sum"),
        F.count("unemployment_rate").alias("_rate_n"),
        F.sum("labor_force").alias("_lf"),
        F.count("labor_force").alias("_lf_n"))
    joined = active.join(per_industry, "industry_id", "left")
    grouped = joined.groupBy(*INDUSTRY_GROUP).agg(
        F.sum("_rate_sum").alias("_rs"), F.sum("_rate_n").alias("_rn"),
        F.sum("_lf").alias("_lf"), F.sum("_lf_n").alias("_ln"))
    out = grouped.select(*INDUSTRY_GROUP,
                         F.when(F.col("_rn") > 0, F.col("_rs") / F.col("_rn")).alias("avg_unemployment_rate"),
                         F.when(F.col("_ln") > 0, F.col("_lf")).cast("bigint").alias("total_labor_force"))
    return out.orderBy(F.col("avg_unemployment_rate").desc_nulls_last())


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, record_count`` for each named table."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.count("*").alias("record_count")).select(
            F.lit(name).alias("table_name"), "record_count")
        out = one if out is None else out.unionByName(one)
    return out


def industry_profile(industries: DataFrame) -> DataFrame:
    """Active industry rows and their distinct sectors, groups and NAICS codes."""
    active = industries.where(F.col("is_active"))
    return active.agg(F.count("*").alias("total_records"),
                      F.count_distinct("industry_sector").alias("unique_sectors"),
                      F.count_distinct("industry_group").alias("unique_groups"),
                      F.count_distinct("naics_code").alias("unique_naics_codes"))


def fact_profile(facts: DataFrame) -> DataFrame:
    """One-row profile: count, rate range and mean, distinct keys, date span."""
    agg = facts.agg(F.count("*").alias("total_records"),
                    F.min("unemployment_rate").alias("min_rate"),
                    F.max("unemployment_rate").alias("max_rate"),
                    F.avg("unemployment_rate").alias("avg_rate"),
                    F.count_distinct("geography_id").alias("unique_geographies"),
                    F.count_distinct("demographic_id").alias("unique_demographics"),
                    F.count_distinct("industry_id").alias("unique_industries"),
                    F.min("date_id").alias("_lo"), F.max("date_id").alias("_hi"))
    return agg.select("total_records", "min_rate", "max_rate", "avg_rate", "unique_geographies",
                      "unique_demographics", "unique_industries",
                      key_to_date("_lo").alias("earliest_date"),
                      key_to_date("_hi").alias("latest_date"))


def yearly_trend(facts: DataFrame) -> DataFrame:
    """Mean rate and rows per year (``date_id div 10000``), in year order."""
    year = (F.col("date_id") / 10000).cast("int")
    agg = facts.groupBy(year.alias("year")).agg(
        F.avg("unemployment_rate").alias("avg_unemployment_rate"),
        F.count("*").alias("record_count"))
    return agg.orderBy("year")


def cast_statistics_decimal(facts: DataFrame) -> DataFrame:
    """Fact rows with rates as ``decimal(5,2)``, rounded half away from zero.

    The cast runs under ANSI rules, so a rate needing more than three integer
    digits makes the job fail instead of loading a wrong value.
    """
    def two_places(c):
        return F.round(F.col(c), 2).cast("decimal(5,2)")
    return facts.select("date_id", "geography_id", "demographic_id", "industry_id",
                        "labor_force", "employed", "unemployed",
                        two_places("unemployment_rate").alias("unemployment_rate"),
                        two_places("participation_rate").alias("participation_rate"),
                        F.lit(None).cast("decimal(5,2)").alias("employment_population_ratio"))


def with_year_month(facts: DataFrame) -> DataFrame:
    """Partition columns for the date layout: ``date_id div 10000`` and the month."""
    return facts.select(*FACT_COLUMNS, (F.col("date_id") / 10000).cast("int").alias("year"),
                        ((F.col("date_id") / 100).cast("int") % 100).cast("int").alias("month"))


def write_fact_by_date(facts: DataFrame, path: str) -> None:
    """Write the facts divided by year and month (overwriting), each month's
    rows sorted by key so Parquet statistics prune well."""
    (with_year_month(facts)
     .repartitionByRange("date_id", "geography_id", "industry_id")  # a large month takes several tasks
     .sortWithinPartitions("date_id", "geography_id", "demographic_id", "industry_id")
     .write.mode("overwrite").partitionBy("year", "month").parquet(path))


def append_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Number a batch of fact rows after the existing maximum ``record_id``.

    The offset comes from a one-row aggregate of the existing table, so the
    batch is numbered without reading existing rows to the driver.
    """
    offset = existing.agg(F.coalesce(F.max("record_id"), F.lit(0)).alias("_max"))
    numbered = number_fact_rows(batch, start=1)
    return (numbered.withColumn("_one", F.lit(1))
            .join(F.broadcast(offset.withColumn("_one", F.lit(1))), "_one")
            .select((F.col("record_id") + F.col("_max")).alias("record_id"), *FACT_COLUMNS))


# Reference SQL (DuckDB dialect) over the landed tables, stating what the
# reports above return; the tests compare the Spark plans with it.
INDUSTRY_PERFORMANCE_SQL = """
WITH active AS (SELECT DISTINCT * FROM industry_staging WHERE is_active)
SELECT a.industry_sector, a.industry_name, a.seasonal_factor, a.automation_risk,
       a.avg_wage_level,
       AVG(f.unemployment_rate) AS avg_unemployment_rate,
       CAST(SUM(f.labor_force) AS BIGINT) AS total_labor_force
FROM active a LEFT JOIN labor_statistics f ON f.industry_id = a.industry_id
GROUP BY ALL
ORDER BY avg_unemployment_rate DESC NULLS LAST
"""

YEARLY_TREND_SQL = """
SELECT CAST(date_id // 10000 AS INTEGER) AS year,
       AVG(unemployment_rate) AS avg_unemployment_rate,
       COUNT(*) AS record_count
FROM labor_statistics GROUP BY 1 ORDER BY 1
"""

FACT_PROFILE_SQL = """
SELECT COUNT(*) AS total_records, MIN(unemployment_rate) AS min_rate,
       MAX(unemployment_rate) AS max_rate, AVG(unemployment_rate) AS avg_rate,
       COUNT(DISTINCT geography_id) AS unique_geographies,
       COUNT(DISTINCT demographic_id) AS unique_demographics,
       COUNT(DISTINCT industry_id) AS unique_industries,
       TRY_STRPTIME(CAST(MIN(date_id) AS VARCHAR), '%Y%m%d')::DATE AS earliest_date,
       TRY_STRPTIME(CAST(MAX(date_id) AS VARCHAR), '%Y%m%d')::DATE AS latest_date
FROM labor_statistics
"""

INDUSTRY_PROFILE_SQL = """
SELECT COUNT(*) AS total_records, COUNT(DISTINCT industry_sector) AS unique_sectors,
       COUNT(DISTINCT industry_group) AS unique_groups,
       COUNT(DISTINCT naics_code) AS unique_naics_codes
FROM industry_staging WHERE is_active
"""

FIRST_FACTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_id NULLS FIRST, geography_id NULLS FIRST,
         demographic_id NULLS FIRST, industry_id NULLS FIRST, labor_force NULLS FIRST,
         employed NULLS FIRST, unemployed NULLS FIRST, unemployment_rate NULLS FIRST,
         participation_rate NULLS FIRST) AS INTEGER) AS position, *
FROM labor_statistics
ORDER BY position LIMIT 10
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'unemployment_statistics' AS table_name, COUNT(*) AS record_count FROM labor_statistics
UNION ALL SELECT 'dim_geography', COUNT(*) FROM geo_staging
UNION ALL SELECT 'dim_demographics', COUNT(*) FROM demo_staging
UNION ALL SELECT 'dim_industry', COUNT(*) FROM industry_staging
UNION ALL SELECT 'dim_date', COUNT(*) FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
"""
