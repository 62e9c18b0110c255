"""Calendar, staging, validation, publishing and the fact reports."""

import datetime

import pytest
from pyspark.sql import functions as F

from labormart import jobs
from labormart.operators.numbering import dense_number
from labormart.plans import fact_reports as FR
from labormart.plans import warehouse as W
from labormart.sources.tables import Tables
from tests.oracle import rows_equal, run_sql


def test_calendar_full_counts(spark):
    cal = W.calendar_full(spark)
    assert cal.count() == 2192
    assert cal.where(~F.col("is_weekday")).count() == 626
    assert cal.where("is_holiday").count() == 18
    per = {r.economic_period: r["count"] for r in cal.groupBy("economic_period").count().collect()}
    assert per == {"Pre-Pandemic": 435, "Pandemic Peak": 477, "Recovery": 549,
                   "Post-Pandemic": 365, "Current Period": 366}
    weeks = {r.date_id: r.week_of_year for r in cal.where(
        F.col("date_id").isin(20210101, 20240107, 20241231)).collect()}
    assert weeks == {20210101: 53, 20240107: 1, 20241231: 1}
    row = cal.where("date_id = 20240704").first()
    assert (row.holiday_name, row.quarter_name, row.fiscal_quarter, row.day_name,
            row.month_abbr, row.day_of_week) == ("Independence Day", "Q3 2024", "FY24 Q3",
                                                 "Thursday", "Jul", 5)


def test_calendar_basic_weeks(spark):
    cal = W.calendar_basic(spark)
    assert cal.count() == 731
    weeks = {r.date_id: r.week_of_year for r in cal.where(
        F.col("date_id").isin(20240101, 20240107, 20241231)).collect()}
    assert weeks == {20240101: 1, 20240107: 2, 20241231: 53}


def test_date_spine_bounds(spark):
    from labormart.functions.dates import date_spine
    assert date_spine(spark, "2024-02-27", "2024-03-01").count() == 4
    assert date_spine(spark, "2024-03-01", "2024-02-27").count() == 0


def test_dense_number_is_gapless(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 13).alias("k"), "id")
    out = dense_number(df, ["k", "id"], "n").toPandas().sort_values(["k", "id"])
    assert list(out["n"]) == list(range(1, 5001))


def test_stage_geography_fallbacks(spark):
    # made-up staging rows: blank county and state names, an over-long ID
    geo = spark.createDataFrame(
        [("OH001", "US", "OH", "Ohio", "39001", "   ", None, "Midwest", None),
         ("XX0000000000000000001", "", "XX", " ", None, "", None, "", None)],
        "geography_id string, country string, state_code string, state_name string, "
        "county_fips string, county_name string, metro_area string, region string, division string")
    out = {r.geography_code: r for r in W.stage_geography(geo).collect()}
    assert out["OH001"].geography_name == "Ohio"
    long = out["XX00000000000000"]
    assert long.geography_name == "XX0000000000000000001"
    assert long.country is None and long.state is None and long.region is None
    assert sorted(r.geography_id for r in out.values()) == [1, 2]


def test_stage_industry_quarantine(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.001"))
    dim, quarantine = W.stage_industry(t.industry_staging)
    total = t.industry_staging.count()
    assert dim.count() + quarantine.count() == total
    assert dim.where(F.col("industry_name").isNull() | (F.length("industry_name") > 128)).count() == 0


def test_bad_star_is_not_published(spark, data_dir, tmp_path):
    t = Tables(spark, str(data_dir / "sf0.001"))
    tables = W.candidate_star(spark, t.geo_staging, t.demo_staging, t.industry_staging,
                              t.labor_statistics)
    report = W.publish_star(spark, tables, str(tmp_path))
    rows = {r.table_name: r for r in report.collect()}
    assert set(rows) == {"dim_date", "dim_geography", "dim_demographics", "dim_industry",
                         "unemployment_statistics"}
    assert rows["unemployment_statistics"].violations > 0
    assert not any(r.published for r in rows.values())
    with pytest.raises(FileNotFoundError):
        W.read_published(spark, str(tmp_path), "dim_date")


def test_clean_star_is_published_whole(spark, tmp_path):
    geo = spark.createDataFrame(
        [("G1", "US", "OH", "Ohio", "39001", "Adams", None, "Midwest", "East North Central",
          None, None, None, None, datetime.date(2019, 1, 1), None, True)], W_GEO_SCHEMA)
    demo = spark.createDataFrame([("D1", "20-24", "Female", "A", "B", "C", "D", "E", "F", "G",
                                   None, None, None)], W_DEMO_SCHEMA)
    ind = spark.createDataFrame([("I1", "54", "Services", "Sector 54", "Group 541", "Low", "High",
                                  None, "54", "540", True)], W_IND_SCHEMA)
    facts = spark.createDataFrame([(20200101, "G1", "D1", "I1", 100, 90, 10, 10.0, 60.0)],
                                  W_FACT_SCHEMA)
    report = W.publish_star(spark, W.candidate_star(spark, geo, demo, ind, facts), str(tmp_path))
    assert all(r.published and r.violations == 0 for r in report.collect())
    assert W.read_published(spark, str(tmp_path), "unemployment_statistics").count() == 1
    # a bad build leaves the published star as it is
    bad = W.candidate_star(spark, geo, demo, ind, facts.withColumn("industry_id", F.lit("I2")))
    assert not any(r.published for r in W.publish_star(spark, bad, str(tmp_path)).collect())
    assert [r.industry_id for r in W.read_published(spark, str(tmp_path), "unemployment_statistics").collect()] == ["I1"]


W_GEO_SCHEMA = ("geography_id string, country string, state_code string, state_name string, "
                "county_fips string, county_name string, metro_area string, region string, "
                "division string, latitude decimal(9,6), longitude decimal(9,6), population int, "
                "area_sq_miles decimal(12,2), effective_date date, expiration_date date, "
                "is_current boolean")
W_DEMO_SCHEMA = ("demographic_id string, age_group string, gender string, race_ethnicity string, "
                 "education_level string, marital_status string, veteran_status string, "
                 "disability_status string, citizenship_status string, english_proficiency string, "
                 "staged_id string, staged_date string, created_date string")
W_IND_SCHEMA = ("industry_id string, naics_code string, industry_name string, "
                "industry_sector string, industry_group string, seasonal_factor string, "
                "automation_risk string, avg_wage_level string, sector_code string, "
                "supersector_code string, is_active boolean")
W_FACT_SCHEMA = ("date_id int, geography_id string, demographic_id string, industry_id string, "
                 "labor_force int, employed int, unemployed int, unemployment_rate double, "
                 "participation_rate double")


@pytest.mark.parametrize("name,sql,ordered", [
    ("industry_performance", FR.INDUSTRY_PERFORMANCE_SQL, False),
    ("yearly_trend", FR.YEARLY_TREND_SQL, True),
    ("fact_profile", FR.FACT_PROFILE_SQL, False),
    ("industry_profile", FR.INDUSTRY_PROFILE_SQL, False),
    ("first_facts", FR.FIRST_FACTS_SQL, True),
    ("table_row_counts", FR.TABLE_ROW_COUNTS_SQL, False),
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_match_reference_sql(spark, data_dir, name, sql, ordered, folder):
    from labormart import jobs
    base = str(data_dir / folder)
    got = [tuple(r) for r in getattr(jobs, name)(spark, base).collect()]
    expected = run_sql(base, sql)
    if name == "industry_performance":
        # order among equal rates is open: compare the rate sequence, then the bag
        assert [r[5] for r in got] == pytest.approx([r[5] for r in expected], nan_ok=True)
    assert rows_equal(got, expected, ordered and name != "industry_performance")


def test_number_fact_rows_follow_first_facts(spark, data_dir):
    t = Tables(spark, str(data_dir / "odd"))
    numbered = W.number_fact_rows(t.labor_statistics)
    n = t.labor_statistics.count()
    ids = [r.record_id for r in numbered.select("record_id").collect()]
    assert sorted(ids) == list(range(1, n + 1))
    first = [tuple(r)[1:] for r in W.first_facts(t.labor_statistics).collect()]
    top = [tuple(r)[1:] for r in numbered.where("record_id <= 10").orderBy("record_id").collect()]
    assert first == top


def test_calendar_profile_counts_the_loaded_calendar(spark, data_dir):
    rows = {r["economic_period"]: r for r in jobs.calendar_profile(spark, str(data_dir / "sf0.001")).collect()}
    assert sorted(r["record_count"] for r in rows.values()) == [365, 366, 435, 477, 549]
    assert {(r["total_records"], r["holiday_count"]) for r in rows.values()} == {(2192, 18)}
