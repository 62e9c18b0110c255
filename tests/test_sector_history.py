"""History of the sector fact against the fact built from what had landed by then."""

import datetime

import pytest

from labormart.plans import employment as E
from labormart.plans import sector_history as H
from labormart.sources.tables import read_table
from tests.test_merge import T0, T1, _rows

T2 = datetime.datetime(2025, 5, 10)


def test_spans_begin_and_end_with_landings(spark):
    def line(landed, level, file="AL_2020_Q1.csv", year="2020", quarter="1"):
        return (file, 1, landed, "0", "54", "54", year, quarter, level, "11", None)

    rows = _rows(spark, [
        line(T0, "10"), line(T1, "10"), line(T2, "20"),
        # a rejected revision ends all spans of its file, and a later one begins new ones
        line(T0, "5", "AL_2021_Q1.csv", "2021"), line(T1, "5.5", "AL_2021_Q1.csv", "2021"), line(T2, "5", "AL_2021_Q1.csv", "2021"),
        # a later file that carries the same quarter has no say while the first has a row
        line(T0, "99", "AL_2020_Q3.csv"),
    ])
    got = {(r.date_id, r.effective_from): (r.employment_count, r.effective_to, r.is_current) for r in H.sector_fact_history(rows).collect()}
    assert got == {
        (20200131, T0): (10, T2, False), (20200131, T2): (20, None, True), (20200229, T0): (11, None, True), (20200331, T0): (None, None, True),
        (20210131, T0): (5, T1, False), (20210131, T2): (5, None, True), (20210228, T0): (11, T1, False), (20210228, T2): (11, None, True),
        (20210331, T0): (None, T1, False), (20210331, T2): (None, None, True)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_as_of_any_moment(spark, data_dir, folder):
    rows = read_table(spark, str(data_dir / folder), "qcew_area_rows")
    history = H.sector_fact_history(rows).persist()
    moments = [r[0] for r in E.select_slices(rows).select("landed_at").distinct().orderBy("landed_at").collect()]
    for moment in (moments[len(moments) // 3], moments[2 * len(moments) // 3], moments[-1]):
        landed = rows.where(rows.landed_at <= moment)
        expected = E.industry_employment_fact(landed, E.latest_landings)[0].drop("source_system")
        got = H.fact_as_of(history, moment)
        assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    assert history.groupBy(*H.KEYS, "effective_from").count().where("count > 1").count() == 0
    history.unpersist()
