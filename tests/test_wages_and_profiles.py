"""Wages, yearly county profiles and shift-share.  Small rows are made up for the tests."""

import re
from decimal import Decimal

import pandas as pd
import pytest

from labormart import jobs
from labormart.plans import county_profile as CP
from labormart.plans import employment as E
from labormart.plans import wages as P
from labormart.sources.tables import read_table
from tests.brute_force import STATE_ORDER, judge, num, whole


def _wages(rows: pd.DataFrame, kind: str) -> dict:
    """File by file: (wages, weekly wage, suppressed rows) of each area, quarter and sector."""
    pattern = r"([A-Z]{2})_([0-9]{4})_Q([0-9]+)\.csv" if kind == "state" else r"([A-Z]{2})_[0-9]{5}_([0-9]{4})_Q([0-9]+)\.csv"
    found = {}
    names = [n for n in rows["slice_file"].unique() if (m := re.fullmatch(pattern, n)) and m[1] in STATE_ORDER and 2019 <= int(m[2]) <= 2024]
    for name in sorted(names):
        file = rows[rows["slice_file"] == name]
        reason, totals, used = judge(file[file["landed_at"] == file["landed_at"].min()], 54 if kind == "state" else 74)
        if reason:
            continue
        area = name[:2] if kind == "state" else name[3:8]
        for (year, quarter, sector), group in used.sort_values("line_no").groupby([used["year"].map(whole), used["qtr"].map(whole), "naics"]):
            key = (area, year, quarter, sector)
            if key in found:
                continue
            group = group.head(1) if totals else group
            wages, paid, jobs_, hidden = [], 0, 0, 0
            for _, row in group.iterrows():
                levels = [v for m in (1, 2, 3) if (v := whole(row[f"month{m}_emplvl"])) is not None]
                wage = num(row["total_qtrly_wages"])
                wages += [wage] if wage is not None else []
                if wage is not None and levels:
                    paid, jobs_ = paid + wage, jobs_ + sum(levels) / len(levels)
                hidden += (row["disclosure_code"] or "").strip() == "N"
            found[key] = (float(sum(wages)) if wages else None, float(paid) / 13 / jobs_ if jobs_ else None, hidden)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("kind", ["state", "county"])
def test_wages_match_a_loop_over_files(spark, data_dir, folder, kind):
    base = str(data_dir / folder)
    sums = P.sector_wages(read_table(spark, base, "qcew_area_rows"), kind, E.STATE_LEVEL if kind == "state" else E.COUNTY_LEVEL)
    weekly = P.weekly_wage(sums["paid_wages"], sums["paid_jobs"]).alias("weekly")
    area = "state_code" if kind == "state" else "file_area"
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sums.select(area, "row_year", "row_qtr", "naics_code", sums["wages"].cast("double"), weekly, "suppressed_rows").collect()}
    expected = _wages(pd.read_parquet(f"{base}/qcew_area_rows.parquet"), kind)
    assert got.keys() == expected.keys() and got
    for key, values in expected.items():
        assert got[key] == pytest.approx(values), key


FACT = "area_fips string, date_id int, naics_code int, employment_count long"


def test_shift_share_adds_up(spark):
    start, end = 20191231, 20241231
    rows = [("A", start, 11, 100), ("A", end, 11, 150), ("B", start, 11, 300), ("B", end, 11, 290), ("A", start, 22, 50), ("A", end, 22, 70),
            ("B", start, 22, 0), ("B", end, 22, 9), ("C", start, 22, 5), ("C", end, 22, None), ("D", end, 11, 7), ("A", 20201231, 11, 999)]
    got = {(r.area_fips, r.naics_code): r for r in CP.shift_share(spark.createDataFrame(rows, FACT)).collect()}
    assert got.keys() == {("A", 11), ("B", 11), ("A", 22)}
    overall, sector = 510 / 450 - 1, 440 / 400 - 1
    assert tuple(got["A", 11])[2:] == (100, 150, round(100 * overall, 3), round(100 * (sector - overall), 3), 40.0)
    for r in got.values():
        assert r.overall_effect + r.sector_effect + r.local_effect == pytest.approx(r.end_count - r.start_count, abs=0.002)
    assert got["A", 11].local_effect + got["B", 11].local_effect == pytest.approx(0, abs=0.002)


def test_shift_share_of_no_rows(spark):
    assert CP.shift_share(spark.createDataFrame([], FACT)).count() == 0


def test_annual_profile(spark):
    monthly = spark.createDataFrame([("A", 202001, 100.0, 10.0), ("A", 202002, 300.0, 10.0), ("A", 202003, 500.0, None), ("R", 202001, 0.0, 0.0)],
                                    "geography_key string, date_id int, labor_force double, unemployed double")
    fact = spark.createDataFrame([("A", 20191231, 11, 30), ("A", 20200131, 11, 10), ("A", 20200229, 11, 20), ("A", 20200331, 11, None), ("A", 20200131, 22, 15),
                                  ("B", 20200131, 22, 45), ("C", 20200131, 22, None), ("A", 20180131, 11, 7)], FACT)
    wages = spark.createDataFrame([("A", 2020, Decimal(1300), 60), ("A", 2020, Decimal(1300), 60), ("B", 2020, None, None)], "file_area string, row_year long, paid_wages decimal(38,9), paid_jobs long")
    names = spark.createDataFrame([("A", "Adams"), ("A", "Adams")], "geography_key string, county_name string")
    got = {(r.geography_key, r.year): tuple(r)[2:] for r in CP.annual_profile(monthly, fact, wages, names).collect()}
    assert got == {("A", 2019): ("Adams", None, 30.0, 23.0, 11, 1.0, None), ("A", 2020): ("Adams", 5.0, 30.0, 0.0, 11, 2.5, 10.0),
                   ("B", 2020): (None, None, 45.0, None, 22, 1.25, None), ("C", 2020): (None, None, None, None, None, None, None),
                   ("R", 2020): (None, None, None, None, None, None, None)}


def test_profiles_replace_the_previous_ones(spark, data_dir):
    first = jobs.county_annual_profile(spark, str(data_dir / "sf0.001"))
    assert first.groupBy("geography_key", "year").count().where("count > 1").count() == 0
    assert jobs.loaded(spark, "county_annual_profile").count() == first.count() > 0
