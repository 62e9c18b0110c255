"""Arrival of files and releases.  All rows are made up for the tests."""

from datetime import datetime

from labormart import jobs
from labormart.plans import landing_reports as L

ROWS = "slice_file string, line_no int, landed_at timestamp"


def _at(*day):
    return datetime(*day, 12)


def test_files_against_their_announcement(spark):
    manifest = spark.createDataFrame([
        ("TX_2020_Q1.csv", "TX000", 2), ("TX_48001_2020_Q1.csv", "48001", None), ("TX_48003_2020_Q1.csv", "48003", 5),
        ("TX_48003_2020_Q2.csv", "48003", None), ("TX_48001_2020_Q2.csv", "48001", 9)], "slice_file string, area_fips string, line_count long")
    rows = spark.createDataFrame([
        ("TX_2020_Q1.csv", 1, _at(2021, 1, 1)), ("TX_2020_Q1.csv", 1, _at(2021, 1, 1)), ("TX_2020_Q1.csv", 2, _at(2021, 2, 1)),
        ("TX_48001_2020_Q1.csv", 1, _at(2021, 1, 1)), ("UT_2020_Q1.csv", 1, _at(2021, 1, 1))], ROWS)
    report = L.manifest_reconciliation(manifest, rows)
    assert {tuple(r) for r in report.collect()} == {
        ("TX_2020_Q1.csv", "TX", 2, 1, "line_count_differs"), ("TX_48001_2020_Q1.csv", "TX", None, 1, "complete"),
        ("TX_48003_2020_Q1.csv", "TX", 5, None, "missing"), ("TX_48003_2020_Q2.csv", "TX", None, None, "missing"),
        ("TX_48001_2020_Q2.csv", "TX", 9, None, "missing"), ("UT_2020_Q1.csv", "UT", None, 1, "unexpected")}
    assert [tuple(r) for r in L.counties_without_files(manifest, report).collect()] == [("48003", 2)]


def test_latency_of_landings(spark):
    rows = spark.createDataFrame([
        ("TX_2020_Q1.csv", 1, _at(2020, 4, 10)), ("TX_2020_Q1.csv", 2, _at(2020, 4, 10)), ("TX_2020_Q1.csv", 1, _at(2020, 7, 9)),
        ("TX_48001_2020_Q4.csv", 1, _at(2020, 12, 30)), ("TX_48001_2020_Q4.csv", 1, _at(2021, 3, 31)), ("UT_2020_Q1.csv", 1, _at(2020, 4, 1))], ROWS)
    got = {(r["slice_file"], r["latency_days"]): tuple(r)[4:] for r in L.landing_latency(rows).collect()}
    assert got == {("TX_2020_Q1.csv", 10): (False, False, 0.5), ("TX_2020_Q1.csv", 100): (True, False, 0.5),
                   ("TX_48001_2020_Q4.csv", -1): (False, False, 0.5), ("TX_48001_2020_Q4.csv", 90): (True, True, 0.5),
                   ("UT_2020_Q1.csv", 1): (False, False, None)}


def test_preliminary_and_final_rates(spark):
    chosen = spark.createDataFrame([("A", "48001", "unemployment_rate"), ("B", "48001", "employed")], "series_id string, geoid string, measure_name string")
    rows = [("A ", "2020", "M01", "4.0", "P", 1), ("A", "2020", "M01", "4.5", "P ", 1), ("A", "2020", "M01", "9", "P", 2), ("A", "2020", "M01", "5", "", 3),
            ("A", "2020", "M01", " 5.5", "R", 4), ("A", "2020", "M01", "-", "R", 5), ("A", "2020", "M02", "6", "P", 1), ("A", "2020", "M03", "7", None, 1),
            ("A", "2020", "M13", "7", "P", 1), ("A", "2018", "M01", "7", "P", 1), ("B", "2020", "M01", "70", "P", 1)]
    releases = spark.createDataFrame([(*r[:5], _at(2021, 1, r[5])) for r in rows],
                                     "series_id string, year string, period string, value string, footnote_codes string, landed_at timestamp")
    assert {tuple(r) for r in L.rate_revisions(chosen, releases).collect()} == {("A", "48001", 202001, 4.5, 5.5, 1.0), ("A", "48001", 202002, 6.0, None, None)}


def test_reports_over_landed_tables(spark, data_dir):
    base = str(data_dir / "sf0.001")
    report = jobs.manifest_reconciliation(spark, base)
    assert report.count() == report.select("slice_file").distinct().count() > 0
    assert set(jobs.loaded(spark, "manifest_reconciliation", "counties_without_files").columns) == {"area_fips", "announced"}
    assert jobs.landing_latency(spark, base).where("latency_days is null").count() == 0
    assert jobs.county_fact_revision_audit(spark, base).where("final_rate is not null").count() > 0
