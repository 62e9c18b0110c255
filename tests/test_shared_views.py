"""Neighboring counties, the labor cube and the conformed fact.  Small rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from labormart import jobs
from labormart.operators.nearest import nearest_points
from labormart.plans import conformed, county_neighbors
from labormart.plans.labor_cube import LABOR_SUMMARY_SQL
from labormart.plans.warehouse import LoadRejected
from labormart.sources.versions import publish, read_version
from tests.oracle import rows_equal, run_sql

POINT = "key string, lat double, lon double"


def _nearest(rows, k):
    """All pairs by the haversine formula."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    lat, lon = np.radians([r[1] for r in rows]), np.radians([r[2] for r in rows])
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    out = set()
    for i, row in enumerate(rows):
        order = sorted((round(4 * half[i, j], 13), rows[j][0]) for j in range(len(rows)) if j != i)[:k]
        out |= {(row[0], key, rank) for rank, (_, key) in enumerate(order, 1)}
    return out


@pytest.mark.parametrize("spread", [0.5, 5, 90])
def test_nearest_points_match_all_pairs(spark, spread):
    rng = np.random.default_rng(int(spread))
    rows = [(f"a{i:03}", float(lat), float(lon)) for i, (lat, lon) in enumerate(rng.uniform(-1, 1, (150, 2)) * [spread, 2 * spread])]
    # both sides of the date line, a pole, far islands, many points at one place, and no place at all
    rows += [(f"b{i}", 51.0 + i / 100, 179.9 if i % 2 else -179.9) for i in range(8)] + [("north", 90.0, 13.0), ("island", -50.0, 100.0)]
    rows += [(f"c{i:02}", 40.0, -100.0) for i in range(20)] + [("d1", None, 1.0), ("d2", 1.0, None)]
    got = nearest_points(spark.createDataFrame(rows, POINT), "key", "lat", "lon", 5)
    assert {tuple(r) for r in got.collect()} == _nearest(rows, 5)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_all_others_are_neighbors_if_there_are_few(spark, count):
    rows = [(f"p{i}", 10.0 * i, 5.0) for i in range(count)]
    got = nearest_points(spark.createDataFrame(rows, POINT), "key", "lat", "lon", 5)
    assert {tuple(r) for r in got.collect()} == _nearest(rows, 5)


def test_nearby_rates_pool_the_neighbors_of_each_month(spark):
    monthly = spark.createDataFrame([
        ("A", 202001, 100.0, 10.0, 10.0), ("B", 202001, 300.0, 6.0, 2.0), ("C", 202001, 100.0, None, 9.0), ("A", 202002, None, None, 4.0),
        ("A", 202003, 5.0, 1.0, None), ("B", 202002, 0.0, 0.0, 3.0), ("far", 202001, 1.0, 1.0, 1.0)],
        "geography_key string, date_id int, labor_force double, unemployed double, unemployment_rate double")
    dimension = spark.createDataFrame([("A", 1.0, 1.0), ("A", 1.0, 1.0), ("B", 1.0, 2.0), ("C", 2.0, 1.0), ("far", None, 0.0), ("unused", 1.0, 1.0)],
                                      "geography_key string, latitude double, longitude double")
    got = {(r.geography_key, r.date_id): (r.neighbors, r.nearby_rate, r.difference) for r in county_neighbors.nearby_rates(monthly, dimension).collect()}
    assert got == {("A", 202001): (1, 2.0, 8.0), ("B", 202001): (1, 10.0, -8.0), ("C", 202001): (2, 4.0, 5.0), ("A", 202002): (1, None, None), ("B", 202002): (0, None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_labor_cube_matches_sql_and_adds_up(spark, data_dir, folder):
    base = str(data_dir / folder)
    cube = jobs.labor_summary_cube(spark, base)
    assert rows_equal([tuple(r) for r in cube.collect()], run_sql(base, LABOR_SUMMARY_SQL))
    sums = cube.groupBy("year", "level").agg(F.sum("labor_force").alias("n"))
    assert sums.select("level").distinct().count() == 8
    assert sums.groupBy("year").agg(F.count_distinct("n").alias("n")).where("n != 1").count() == 0


def test_conformed_rows_share_keys(spark):
    rates = spark.createDataFrame([("39001", 202001, "OH", 10.0, 9.0, 1.0, 10.0)],
                                  "geography_key string, date_id int, state_code string, labor_force double, employed double, unemployed double, unemployment_rate double")
    states = spark.createDataFrame([(20200131, "OH", 54, 7)], "date_id int, state_code string, naics_code int, employment_count long")
    counties = spark.createDataFrame([(20200229, "39001", "OH", 54, None), (20200229, "39999", "OH", 54, 3)],
                                     "date_id int, area_fips string, state_code string, naics_code int, employment_count long")
    known = spark.createDataFrame([("39001", "OH", "Adams", "Ohio", "Midwest", "East North Central")],
                                  "geography_key string, state_code string, county_name string, state_name string, region string, division string")
    rows = conformed.conformed_rows(rates, states, counties, known)
    assert sorted((r.date_id, r.geography_id, r.naics_code, r.employment_count, r.unemployment_rate, r.known) for r in rows.collect()) == [
        (20200101, "39000", 54, 7, None, True), (20200101, "39001", 10, None, 10.0, True), (20200201, "39001", 54, None, None, True), (20200201, "39999", 54, 3, None, False)]
    dimensions = conformed.shared_dimensions(spark, rows, known)
    assert {tuple(r) for r in dimensions["dim_date"].collect()} == {(20200101, 2020, 1, 1), (20200201, 2020, 1, 2)}
    with pytest.raises(LoadRejected, match="39999"):
        conformed.check_keys({"rows": rows, **dimensions})


def test_a_refused_load_keeps_the_one_before(spark, tmp_path):
    def refuse(tables):
        assert tables["rows"].count() == 5
        raise LoadRejected("no")

    publish(spark, str(tmp_path), {"rows": spark.range(2)})
    with pytest.raises(LoadRejected):
        publish(spark, str(tmp_path), {"rows": spark.range(5)}, check=refuse)
    assert read_version(spark, str(tmp_path), "rows").count() == 2


def test_conformed_fact_sets_unknown_counties_aside(spark, data_dir):
    base = str(data_dir / "sf0.001")
    fact = jobs.conformed_labor_fact(spark, base)
    apart = jobs.loaded(spark, "conformed_labor_fact", "unknown_counties")
    sources = [jobs.county_monthly_panel(spark, base), jobs.industry_employment_fact(spark, base), jobs.county_industry_employment_fact(spark, base)]
    assert fact.count() + apart.count() == sum(s.count() for s in sources)
    assert fact.groupBy("date_id", "geography_id", "naics_code").count().where("count > 1").count() == 0
