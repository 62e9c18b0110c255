"""Revision merge of the sector fact: hand cases and a whole-table check
against the fact built from each file's latest landing."""

import datetime

import pytest

from labormart import jobs
from labormart.plans import employment as E
from labormart.plans import merge as M
from labormart.session import fresh_output_dir
from labormart.sources.tables import QCEW_ROWS, read_table
from labormart.streaming import ingest

T0 = datetime.datetime(2025, 1, 10)
T1 = datetime.datetime(2025, 3, 10)


def _rows(spark, rows):
    """Landed rows from (file, line, landed, own, industry, level, year, qtr, m1, m2, m3)."""
    full = []
    for f, line, landed, own, ind, lvl, y, q, m1, m2, m3 in rows:
        rec = dict.fromkeys(QCEW_ROWS.fieldNames())
        rec.update(slice_file=f, line_no=line, landed_at=landed, area_fips="01000", own_code=own,
                   industry_code=ind, agglvl_code=lvl, year=y, qtr=q,
                   month1_emplvl=m1, month2_emplvl=m2, month3_emplvl=m3)
        full.append(rec)
    return spark.createDataFrame(full, QCEW_ROWS)


def _as_dict(df):
    return {(r.date_id, r.state_code, r.naics_code): r.employment_count for r in df.collect()}


@pytest.fixture()
def landings(spark):
    return _rows(spark, [
        # First landing of the Alabama file, then a revision of it.
        ("AL_2020_Q1.csv", 1, T0, "0", "54", "54", "2020", "1", "10", "11", "12"),
        ("AL_2020_Q1.csv", 1, T1, "0", "54", "54", "2020", "1", "20", "21", "22"),
        # Alabama second quarter landed once, twice in the same landing
        # (an identical double landing counts once).
        ("AL_2020_Q2.csv", 1, T0, "0", "62", "54", "2020", "2", "5", "6", "7"),
        ("AL_2020_Q2.csv", 1, T0, "0", "62", "54", "2020", "2", "5", "6", "7"),
        # A revision with a fractional level is rejected and removes the
        # file's earlier rows.
        ("AL_2020_Q3.csv", 1, T0, "0", "54", "54", "2020", "3", "30", "31", "32"),
        ("AL_2020_Q3.csv", 1, T1, "0", "54", "54", "2020", "3", "30.5", "31", "32"),
    ])


def test_latest_landing_wins_and_rejected_revision_removes_rows(spark, landings):
    path = fresh_output_dir(spark, "merge-test")
    M.merge_landings(spark, E.first_landings(landings), path)
    first = _as_dict(M.read_merged(spark, path))
    assert first[(20200131, "AL", 54)] == 10
    assert first[(20200731, "AL", 54)] == 30

    judged = M.merge_landings(spark, landings, path)
    got = _as_dict(M.read_merged(spark, path))
    assert got[(20200131, "AL", 54)] == 20
    assert got[(20200331, "AL", 54)] == 22
    assert got[(20200430, "AL", 62)] == 5
    assert not any(k[0] // 100 in (202007, 202008, 202009) for k in got)
    reasons = {r.slice_file: r.reason for r in judged.collect()}
    assert reasons["AL_2020_Q3.csv"] is not None
    # The unchanged second-quarter file is not rewritten by the second merge.
    assert "AL_2020_Q2.csv" not in reasons

    expected, _ = E.industry_employment_fact(landings, landing=E.latest_landings)
    assert got == _as_dict(expected)


def test_older_batch_does_not_replace_newer(spark, landings):
    path = fresh_output_dir(spark, "merge-test")
    M.merge_landings(spark, landings, path)
    after_latest = _as_dict(M.read_merged(spark, path))
    M.merge_landings(spark, E.first_landings(landings), path)
    assert _as_dict(M.read_merged(spark, path)) == after_latest


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_merge_matches_latest_landing_fact(spark, data_dir, folder):
    base = str(data_dir / folder)
    got = jobs.merge_revised_slices(spark, base)
    rows = read_table(spark, base, "qcew_area_rows")
    expected, _ = E.industry_employment_fact(rows, landing=E.latest_landings)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_accepted_revision_without_sectors_removes_rows(spark):
    old = ("AL_2021_Q1.csv", 1, T0, "0", "54", "54", "2021", "1", "10", "11", "12")
    empty = ("AL_2021_Q1.csv", 1, T1, "0", "10", "50", "2021", "1", "10", "11", "12")
    path = fresh_output_dir(spark, "merge-test")
    M.merge_landings(spark, _rows(spark, [old]), path)
    assert len(_as_dict(M.read_merged(spark, path))) == 3
    M.merge_landings(spark, _rows(spark, [old, empty]), path)
    assert _as_dict(M.read_merged(spark, path)) == {}


def test_landing_split_over_two_batches_is_taken_whole(spark):
    rows = [("AL_2021_Q1.csv", n, T0, "0", code, "54", "2021", "1", "10", "11", "12") for n, code in ((1, "54"), (2, "62"))]
    path = fresh_output_dir(spark, "ingest-test")
    for batch, row in enumerate(rows):
        ingest.process_landings(spark, _rows(spark, [row]), batch, path)
    assert {key[2] for key in _as_dict(ingest.read_fact(spark, path))} == {54, 62}
