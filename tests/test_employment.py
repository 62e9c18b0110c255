"""Sector employment rules: hand cases and a file-by-file brute force."""

import datetime

import pandas as pd
import pytest

from labormart.plans import employment as E
from labormart.sources.tables import QCEW_ROWS, read_table
from tests.brute_force import isnan, sector_fact

T0 = datetime.datetime(2025, 1, 10)


def _rows(spark, rows):
    """Landed rows from (file, line, landed, own, industry, level, year, qtr, m1, m2, m3)."""
    full = []
    for f, line, landed, own, ind, lvl, y, q, m1, m2, m3 in rows:
        rec = dict.fromkeys(QCEW_ROWS.fieldNames())
        rec.update(slice_file=f, line_no=line, landed_at=landed, area_fips="01000", own_code=own,
                   industry_code=ind, agglvl_code=lvl, year=y, qtr=q, month1_emplvl=m1,
                   month2_emplvl=m2, month3_emplvl=m3)
        full.append(rec)
    return spark.createDataFrame(full, QCEW_ROWS)


def _fact(spark, rows):
    fact, rejects = E.industry_employment_fact(_rows(spark, rows))
    got = {(r.date_id, r.state_code, r.naics_code): r.employment_count for r in fact.collect()}
    return got, {r.slice_file: r.reason for r in rejects.collect()}


def test_parts_are_summed_when_no_total(spark):
    got, rej = _fact(spark, [
        ("AL_2020_Q1.csv", 1, T0, "1", "54", "54", "2020", "1", "10", "1", None),
        ("AL_2020_Q1.csv", 2, T0, "5", "54", "54", "2020", "1", "20", "2", None),
        ("AL_2020_Q1.csv", 3, T0, "8", "54", "54", "2020", "1", "99", "9", None),
    ])
    assert rej == {}
    assert got[(20200131, "AL", 54)] == 30
    assert got[(20200229, "AL", 54)] == 3
    assert got[(20200331, "AL", 54)] == 0


def test_one_total_row_switches_the_whole_file(spark):
    got, _ = _fact(spark, [
        ("AL_2020_Q2.csv", 1, T0, "0", "54", "54", "2020", "2", "100", "100", None),
        ("AL_2020_Q2.csv", 2, T0, "5", "62", "54", "2020", "2", "7", "7", "7"),
    ])
    assert got[(20200430, "AL", 54)] == 100
    assert got[(20200630, "AL", 54)] is None
    assert not any(k[2] == 62 for k in got)


def test_first_total_row_in_line_order_wins(spark):
    got, _ = _fact(spark, [
        ("AL_2021_Q1.csv", 2, T0, "0", "541", "54", "2021", "1", "9", "9", "9"),
        ("AL_2021_Q1.csv", 1, T0, "0", "54", "54", "2021", "1", "7", "7", "7"),
    ])
    assert got[(20210131, "AL", 54)] == 7


@pytest.mark.parametrize("bad,reason", [
    (("AL_2020_Q3.csv", 9, T0, "5", "ab-c", "54", "2020", "3", "1", "1", "1"), "bad_sector_code"),
    (("AL_2020_Q3.csv", 9, T0, "5", "10", "50", "2020", "3", "1.5", "1", "1"), "fractional_value"),
    (("AL_2020_Q3.csv", 9, T0, "5", "62", "54", "2020", "5", "1", "1", "1"), "bad_period"),
])
def test_bad_file_is_rejected_whole(spark, bad, reason):
    got, rej = _fact(spark, [
        ("AL_2020_Q3.csv", 1, T0, "5", "54", "54", "2020", "3", "4", "4", "4"),
        bad,
        ("AK_2020_Q3.csv", 1, T0, "5", "54", "54", "2020", "3", "4", "4", "4"),
    ])
    assert rej == {"AL_2020_Q3.csv": reason}
    assert all(k[1] == "AK" for k in got)


def test_earliest_landing_and_copies(spark):
    later = T0 + datetime.timedelta(days=30)
    got, _ = _fact(spark, [
        ("AL_2022_Q1.csv", 1, T0, "5", "54", "54", "2022", "1", "4", "4", "4"),
        ("AL_2022_Q1.csv", 1, T0, "5", "54", "54", "2022", "1", "4", "4", "4"),
        ("AL_2022_Q1.csv", 1, later, "5", "54", "54", "2022", "1", "8", "8", "8"),
    ])
    assert got[(20220131, "AL", 54)] == 4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("kind", ["state", "county"])
def test_matches_brute_force(spark, data_dir, folder, kind):
    base = str(data_dir / folder)
    rows = read_table(spark, base, "qcew_area_rows")
    if kind == "state":
        fact, rejects = E.industry_employment_fact(rows)
        area = "state_code"
    else:
        fact, rejects = E.county_industry_employment_fact(rows)
        area = "area_fips"
    expected, expected_rejects, _ = sector_fact(pd.read_parquet(f"{base}/qcew_area_rows.parquet"),
                                                kind=kind)
    got = {(r.date_id, r[area], r.naics_code): r.employment_count for r in fact.collect()}
    assert got == {k: (None if isnan(v) else int(v)) for k, v in expected.items()}
    assert {r.slice_file: r.reason for r in rejects.collect()} == expected_rejects
