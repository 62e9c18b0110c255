"""Loads that build on the one before: the keyed star, the refreshed geography and the
rate alerts.  All rows are made up for the tests."""

import itertools
from datetime import date, datetime

import pytest

from labormart import jobs
from labormart.plans import keyed_star as K
from labormart.plans import warehouse as W
from labormart.plans.geography_refresh import refresh_geography
from labormart.sources import tables as T
from labormart.streaming import alerts


def _rows(spark, schema, *rows):
    return spark.createDataFrame([{**dict.fromkeys(schema.fieldNames()), **r} for r in rows], schema)


def _staged(spark, *places):
    geo = _rows(spark, T.GEO_STAGING, *[{"geography_id": p, "county_name": f"{p} County", "is_current": True} for p in places],
                {"geography_id": "old", "is_current": False})
    demo = _rows(spark, T.DEMO_STAGING, {"demographic_id": "D1", "age_group": "16-19", "gender": "Male"}, {"demographic_id": "D2", "age_group": " ", "gender": "Male"})
    ind = _rows(spark, T.INDUSTRY_STAGING, {"industry_id": "I1", "industry_name": "Mining"}, {"industry_id": "I2", "industry_name": "x" * 129})
    return geo, demo, ind


def test_keys_stay_and_unusable_facts_are_set_aside(spark):
    good = {"date_id": 20200101, "geography_id": "B", "demographic_id": "D1", "industry_id": "I1", "unemployment_rate": 2.345, "participation_rate": None}
    bad = {"unknown_date": {"date_id": 20300101}, "unknown_geography": {"geography_id": "old"}, "unknown_demographic": {"demographic_id": "D2"},
           "unknown_industry": {"industry_id": "I2"}, "unemployment_rate_out_of_range": {"unemployment_rate": 999.996}}
    facts = _rows(spark, T.LABOR_STATISTICS, good, good, *[{**good, **change} for change in bad.values()])
    first = K.keyed_star(spark, *_staged(spark, "B", "C"), facts)
    rows = first["rows"].collect()
    assert first["rows"].columns == K.FACT and len({r.statistic_id for r in rows}) == len(rows) == 2
    assert {(r.geography_name, r.age_group, r.industry_name, str(r.unemployment_rate), r.participation_rate) for r in rows} == {("B County", "16-19", "Mining", "2.35", None)}
    assert sorted(r.reason for r in first["set_aside"].collect()) == sorted(bad)
    keys = lambda tables: {(r.dimension, r.staged_id): r.key for r in tables["keys"].collect()}
    before = keys(first)
    # B is gone for a while, A is new and sorts before all others
    second = K.keyed_star(spark, *_staged(spark, "A", "C"), facts, first["keys"])
    third = K.keyed_star(spark, *_staged(spark, "A", "B", "C"), facts, second["keys"])
    assert {k: keys(third)[k] for k in before} == before and keys(third) == keys(second)
    assert len({v for (name, _), v in keys(third).items() if name == "geography"}) == 3
    assert {r.geography_key for r in third["rows"].collect()} == {before["geography", "B"]}


def test_omitted_columns_get_defaults_and_nulls_stay(spark):
    rows = spark.createDataFrame([("a", None)], "name string, is_active boolean")
    got = K.with_defaults(rows, ["name", "is_active", "is_current", "created_date"]).first()
    assert (got.name, got.is_active, got.is_current) == ("a", None, True) and got.created_date is not None


def test_keyed_star_loads_every_row_once(spark, data_dir):
    base = str(data_dir / "odd")
    for _ in range(2):
        fact = jobs.load_keyed_star(spark, base)
        assert fact.count() + jobs.loaded(spark, "keyed_star", "set_aside").count() == T.read_table(spark, base, "labor_statistics").count()
    assert jobs.loaded(spark, "keyed_star", "dim_date").count() == W.calendar_full(spark).count()


def test_geography_keeps_the_version_before(spark):
    place = {"is_current": True, "effective_date": date(2019, 1, 1), "latitude": None, "longitude": None, "population": 5}
    staged = _rows(spark, T.GEO_STAGING, {**place, "geography_id": "OH001", "county_fips": "39001", "county_name": "Adams"},
                   {**place, "geography_id": "OH003", "county_fips": "39003", "county_name": "Allen"},
                   {**place, "geography_id": "OH005", "county_fips": "39005", "is_current": False}, {**place, "geography_id": "US"})
    gazetteer = _rows(spark, T.GAZETTEER, *[{"GEOID": "39001", "USPS": "OH", "NAME": "Adams ", "INTPTLAT": " 40.1234567", "INTPTLONG": "-"}] * 2,
                      {"GEOID": "39003", "USPS": "OH", "NAME": " "}, {"GEOID": "39005", "USPS": "OH", "NAME": "Ash", "INTPTLAT": "41"})
    once = refresh_geography(staged, gazetteer, date(2025, 1, 1))
    shown = lambda df: {(r.geography_id, r.county_name, str(r.latitude), str(r.effective_date), str(r.expiration_date), r.is_current, r.population, r.region) for r in df.collect()}
    assert once.count() == 6 and shown(once) == {
        ("OH001", "Adams", "40.123457", "2025-01-01", "None", True, 5, None), ("OH001", "Adams", "None", "2019-01-01", "2024-12-31", False, 5, None),
        ("OH003", "Allen", "None", "2019-01-01", "None", True, 5, None), ("OH005", "Ash", "41.000000", "2025-01-01", "None", True, None, "Midwest"),
        ("OH005", None, "None", "2019-01-01", "None", False, 5, None), ("US", None, "None", "2019-01-01", "None", True, 5, None)}
    assert once.schema == staged.schema
    assert shown(refresh_geography(once, gazetteer, date(2026, 1, 1))) == shown(once)


def test_refreshed_geography_is_loaded_in_place(spark, data_dir):
    base = str(data_dir / "sf0.001")
    first = jobs.refresh_geography_dimension(spark, base)
    assert jobs.refresh_loaded_geography(spark, base, date(2026, 1, 1)).exceptAll(first).count() == 0


JAN, FEB, MAR, APR = (datetime(2021, m, 5) for m in (1, 2, 3, 4))


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_alerts_know_what_had_landed(spark, tmp_path, order):
    batches = [[("A", "2020", "M11", "4.3", JAN), ("A", "2020", "M12", "5.3", FEB), ("A", "2020", "M12", "9.9", APR)],
               [("A", "2020", "M11", "9.0", MAR), ("A ", "2021", "M01", "6.2", MAR), ("A", "2021", "M02", "8.0", FEB), ("B", "2021", "M01", "9", FEB)],
               [("A", "2021", "M01", "7.0", FEB), ("A", "2021", "M01", "-", JAN), ("A", "2021", "M01", "6.9", FEB)]]
    rates = spark.createDataFrame([("A", "39001")], "series_id string, geoid string")
    for i in [*order, order[0]]:  # one batch is run again
        batch = spark.createDataFrame([(*row[:4], None, row[4]) for row in batches[i]], T.LAUS_RELEASES)
        alerts.take_release(spark, batch, rates, str(tmp_path))
    got = {r.date_id: tuple(r)[3:] for r in alerts.read_alerts(spark, str(tmp_path)).collect()}
    assert got == {202012: (FEB, 5.3, 4.3, 1.0), 202101: (FEB, 7.0, 5.3, 1.7), 202102: (FEB, 8.0, 7.0, 1.0)}
