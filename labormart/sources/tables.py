"""Fixed schemas and readers for the landed raw tables.

Every raw input is read with an explicit all-text schema (plus the few typed
columns the landing layer adds), never inferred: codes such as FIPS keep
their leading zeros, and a dirty value can never change a column's type from
one file to the next.  Parsing happens later, column by column.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


QCEW_ROWS = T.StructType(
    [T.StructField("slice_file", S, True), T.StructField("line_no", T.IntegerType(), True),
     T.StructField("landed_at", T.TimestampType(), True)]
    + _text("area_fips", "own_code", "industry_code", "agglvl_code", "size_code", "year", "qtr",
            "disclosure_code", "qtrly_estabs", "month1_emplvl", "month2_emplvl", "month3_emplvl",
            "total_qtrly_wages", "taxable_qtrly_wages", "avg_wkly_wage", "lq_month3_emplvl",
            "qtrly_contributions", "lq_disclosure_code", "lq_qtrly_estabs", "lq_month1_emplvl",
            "lq_month2_emplvl", "lq_total_qtrly_wages", "lq_taxable_qtrly_wages",
            "lq_qtrly_contributions", "lq_avg_wkly_wage", "oty_disclosure_code",
            "oty_qtrly_estabs_chg", "oty_qtrly_estabs_pct_chg", "oty_month1_emplvl_chg",
            "oty_month1_emplvl_pct_chg", "oty_month2_emplvl_chg", "oty_month2_emplvl_pct_chg",
            "oty_month3_emplvl_chg", "oty_month3_emplvl_pct_chg", "oty_total_qtrly_wages_chg",
            "oty_total_qtrly_wages_pct_chg", "oty_taxable_qtrly_wages_chg",
            "oty_taxable_qtrly_wages_pct_chg", "oty_qtrly_contributions_chg",
            "oty_qtrly_contributions_pct_chg", "oty_avg_wkly_wage_chg", "oty_avg_wkly_wage_pct_chg"))

LAUS_SERIES = T.StructType(_text(
    "series_id", "area_type_code", "area_code", "measure_code", "seasonal", "srd_code",
    "series_title", "footnote_codes", "begin_year", "begin_period", "end_year", "end_period"))
LAUS_MEASURE = T.StructType(_text("measure_code", "measure_text"))
LAUS_AREA = T.StructType(_text("area_type_code", "area_code", "area_text", "display_level",
                               "selectable", "sort_sequence"))
LAUS_DATA = T.StructType(_text("series_id", "year", "period", "value", "footnote_codes"))
LAUS_RELEASES = T.StructType([*LAUS_DATA.fields, T.StructField("landed_at", T.TimestampType(), True)])
SLICE_MANIFEST = T.StructType([*_text("slice_file", "area_fips"), T.StructField("line_count", T.LongType(), True)])
GAZETTEER = T.StructType(_text("GEOID", "USPS", "NAME", "ALAND", "AWATER", "ALAND_SQMI",
                               "AWATER_SQMI", "INTPTLAT", "INTPTLONG"))

GEO_STAGING = T.StructType(
    _text("geography_id", "country", "state_code", "state_name", "county_fips", "county_name",
          "metro_area", "region", "division")
    + [T.StructField("latitude", T.DecimalType(9, 6), True),
       T.StructField("longitude", T.DecimalType(9, 6), True),
       T.StructField("population", T.IntegerType(), True),
       T.StructField("area_sq_miles", T.DecimalType(12, 2), True),
       T.StructField("effective_date", T.DateType(), True),
       T.StructField("expiration_date", T.DateType(), True),
       T.StructField("is_current", T.BooleanType(), True)])
DEMO_STAGING = T.StructType(_text(
    "demographic_id", "age_group", "gender", "race_ethnicity", "education_level", "marital_status",
    "veteran_status", "disability_status", "citizenship_status", "english_proficiency",
    "staged_id", "staged_date", "created_date"))
INDUSTRY_STAGING = T.StructType(
    _text("industry_id", "naics_code", "industry_name", "industry_sector", "industry_group",
          "seasonal_factor", "automation_risk", "avg_wage_level", "sector_code", "supersector_code")
    + [T.StructField("is_active", T.BooleanType(), True)])
LABOR_STATISTICS = T.StructType(
    [T.StructField("date_id", T.IntegerType(), True)]
    + _text("geography_id", "demographic_id", "industry_id")
    + [T.StructField("labor_force", T.IntegerType(), True),
       T.StructField("employed", T.IntegerType(), True),
       T.StructField("unemployed", T.IntegerType(), True),
       T.StructField("unemployment_rate", T.DoubleType(), True),
       T.StructField("participation_rate", T.DoubleType(), True)])

SCHEMAS = {
    "qcew_area_rows": QCEW_ROWS,
    "laus_series": LAUS_SERIES,
    "laus_measure": LAUS_MEASURE,
    "laus_area": LAUS_AREA,
    "laus_county_data": LAUS_DATA,
    "laus_county_releases": LAUS_RELEASES,
    "slice_manifest": SLICE_MANIFEST,
    "county_gazetteer": GAZETTEER,
    "geo_staging": GEO_STAGING,
    "demo_staging": DEMO_STAGING,
    "industry_staging": INDUSTRY_STAGING,
    "labor_statistics": LABOR_STATISTICS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with its fixed schema.

    Column pruning and filters on the returned frame reach the Parquet scan
    (``ReadSchema`` / ``PushedFilters`` in the plan).
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet.  Any other
    failure to read is raised: a store that is out of reach isn't an empty one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
