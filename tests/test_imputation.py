"""Suppressed county levels.  All rows are made up for the tests."""

import datetime

import numpy as np
import pandas as pd

from labormart import jobs
from labormart.plans.employment_models import _fill_files, fit_margins, impute_suppressed
from labormart.sources.tables import QCEW_ROWS


def _impute(spark, *rows):
    """Levels and gaps from (ownership, industry, level, suppressed, jobs)."""
    full = []
    for line, (own, industry, level, suppressed, jobs_) in enumerate(rows):
        record = dict.fromkeys(QCEW_ROWS.fieldNames())
        record.update(slice_file="OH_39001_2020_Q1.csv", line_no=line, landed_at=datetime.datetime(2021, 1, 1), own_code=str(own), industry_code=industry,
                      agglvl_code=str(level), disclosure_code="N" if suppressed else None, month1_emplvl=jobs_, month2_emplvl=jobs_, month3_emplvl=jobs_)
        full.append(record)
    found = impute_suppressed(spark.createDataFrame(full, QCEW_ROWS)).where("slot = 1").collect()
    return {(r.own, r.industry_code): (r.level, r.imputed, r.gap) for r in found}


def test_open_cells_meet_both_totals(spark):
    # ownership 1 has a total but no open cell
    got = _impute(spark, (1, "10", 71, False, "40"), (1, "11", 74, False, "40"), (3, "10", 71, False, "30"), (5, "10", 71, False, "100"),
                  (0, "11", 74, False, "90"), (0, "22", 74, False, "80"), (3, "11", 74, True, "0"), (3, "22", 74, True, "0"), (5, "11", 74, True, "0"), (5, "22", 74, True, "0"))
    assert got[1, "11"] == (40, False, 0)
    level = {key: value[0] for key, value in got.items()}
    assert level[3, "11"] + level[3, "22"] == 30 and level[5, "11"] + level[5, "22"] == 100
    assert abs(level[3, "11"] + level[5, "11"] - 50) <= 1 and all(gap <= 1 for _, _, gap in got.values())


def test_contradictions_are_reported_and_unknown_cells_stay_null(spark):
    got = _impute(spark, (5, "10", 71, False, "100"), (0, "11", 74, False, "60"), (5, "11", 74, True, "0"), (2, "22", 74, True, "0"), (3, "11", 74, False, "20"))
    assert got == {(5, "11"): (100, True, 60), (2, "22"): (None, False, 0), (3, "11"): (20, False, 0)}


def test_margins_of_a_known_table_are_met():
    rng = np.random.default_rng(5)
    for _ in range(30):
        table = rng.integers(0, 500, (4, 15)).astype(float)
        places = np.arange(60).reshape(4, 15)
        owners, sectors = [(places[i], table[i].sum()) for i in range(4)], [(places[:, j], table[:, j].sum()) for j in range(15)]
        got = fit_margins(60, owners, sectors, 1000, 1e-3).reshape(4, 15)
        assert (got.sum(axis=1) == table.sum(axis=1)).all()
        assert np.abs(got.sum(axis=0) - table.sum(axis=0)).max() <= 4 and (got >= 0).all()


def test_problems_fitted_together_give_what_each_gives_alone():
    rng = np.random.default_rng(6)
    alone, owners, sectors = [], [], []
    for problem in range(40):
        # totals of every other problem contradict one another
        table = rng.integers(0, 300, (3, 9)).astype(float)
        places = np.arange(27).reshape(3, 9)
        own = [(places[i], table[i].sum() + 50 * (problem % 2)) for i in range(3)]
        sector = [(places[:, j], table[:, j].sum()) for j in range(9)]
        alone.append(fit_margins(27, own, sector, 200, 1e-3))
        owners += [(p + 27 * problem, rest) for p, rest in own]
        sectors += [(p + 27 * problem, rest) for p, rest in sector]
    together = fit_margins(27 * 40, owners, sectors, 200, 1e-3, np.repeat(np.arange(40), 27))
    assert (together == np.concatenate(alone)).all()


def test_files_that_batches_cut_in_two_are_filled_whole():
    own = {"file_area": "39001", "slot": 1, "value": 0.0}
    rows = [{**own, "slice_file": f"{n}.csv", **row} for n in range(5) for row in (
        {"industry_code": "10", "own": 5, "level": 71, "suppressed": False, "value": 90.0 + n},
        {"industry_code": "11", "own": 5, "level": 74, "suppressed": True}, {"industry_code": "22", "own": 5, "level": 74, "suppressed": True})]
    batches = (pd.DataFrame(rows[i:i + 4]) for i in range(0, len(rows), 4))
    filled = pd.concat(_fill_files(1000, 1e-3, rows_together=4)(batches))
    assert filled.groupby("slice_file")["level"].sum().tolist() == [90, 91, 92, 93, 94] and len(filled) == 10


def test_every_sector_cell_is_returned(spark, data_dir):
    got = jobs.impute_suppressed_levels(spark, str(data_dir / "odd"))
    assert got.groupBy("slice_file", "industry_code", "own", "slot").count().where("count > 1").count() == 0
    assert got.where("imputed and level is null").count() == 0 and got.count() > 0
