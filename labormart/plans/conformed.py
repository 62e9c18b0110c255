"""County unemployment and sector employment in one fact table with shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.functions.codes import KEPT_SECTORS
from labormart.functions.states import state_fips, states_frame
from labormart.plans.warehouse import LoadRejected

ALL_INDUSTRIES = 10
FACT_COLUMNS = ["date_id", "geography_id", "naics_code", "state_code", "labor_force", "employed", "unemployed", "unemployment_rate", "employment_count"]


def conformed_rows(unemployment: DataFrame, state_sectors: DataFrame, county_sectors: DataFrame, counties: DataFrame) -> DataFrame:
    """Rows of all three sources as ``FACT_COLUMNS``, with ``known``: whether the
    geography dimension has the place.

    ``unemployment``: county months with ``state_code``.  Dates become the month's
    first day, states their FIPS code and ``000``."""
    month = lambda digits: F.expr(f"date_id div {digits} * 100 + 1").cast("int").alias("date_id")
    rates = unemployment.select(month(1), F.col("geography_key").alias("geography_id"), F.lit(ALL_INDUSTRIES).alias("naics_code"), "state_code",
                                "labor_force", "employed", "unemployed", "unemployment_rate", F.lit(True).alias("known"))
    states = state_sectors.select(month(100), F.concat(state_fips("state_code"), F.lit("000")).alias("geography_id"), "naics_code", "state_code",
                                  "employment_count", F.lit(True).alias("known"))
    have = counties.select(F.col("geography_key").alias("geography_id"), F.lit(True).alias("known")).distinct()
    sectors = (county_sectors.select(month(100), F.col("area_fips").alias("geography_id"), "naics_code", "state_code", "employment_count")
               .join(have, "geography_id", "left").withColumn("known", F.coalesce("known", F.lit(False))))
    every = rates.unionByName(states, allowMissingColumns=True).unionByName(sectors, allowMissingColumns=True)
    return every.select(*FACT_COLUMNS, "known")


def shared_dimensions(spark: SparkSession, rows: DataFrame, counties: DataFrame) -> dict[str, DataFrame]:
    """The months that occur, all states and known counties, and all industries."""
    year, month = F.expr("date_id div 10000").cast("int"), F.expr("date_id div 100 % 100").cast("int")
    dates = rows.select("date_id").distinct().select("date_id", year.alias("year"), F.ceil(month / 3).cast("int").alias("quarter"), month.alias("month"))
    states = states_frame(spark).select(F.concat("state_fips", F.lit("000")).alias("geography_id"), "state_code", F.lit(None).cast("string").alias("county_name"),
                                        "state_name", "region", "division")
    places = counties.select(F.col("geography_key").alias("geography_id"), "state_code", "county_name", "state_name", "region", "division")
    codes = spark.createDataFrame([(ALL_INDUSTRIES, True), *[(code, False) for code in KEPT_SECTORS]], "naics_code int, is_total boolean")
    return {"dim_date": dates, "dim_geography": places.dropDuplicates(["geography_id"]).unionByName(states), "dim_industry": codes}


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Refuse a load in which a fact key has no row in its dimension."""
    for key, name in (("date_id", "dim_date"), ("geography_id", "dim_geography"), ("naics_code", "dim_industry")):
        unknown = tables["rows"].select(key).distinct().join(tables[name], key, "left_anti").limit(5).collect()
        if unknown:
            raise LoadRejected(f"{name} lacks {key} {', '.join(str(row[0]) for row in unknown)}")
