"""County releases in any order against the batch fact.  All rows are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from labormart.plans import unemployment as U
from labormart.sources.tables import LAUS_RELEASES, Tables
from labormart.streaming import releases

JAN, FEB, MAR = (datetime.datetime(2021, m, 5) for m in (1, 2, 3))
RATE, COUNT = "LAUCN390010000000003", "LAUCN390010000000004"


def _chosen(spark):
    return spark.createDataFrame([(RATE, "39001", "unemployment_rate"), (COUNT, "39001", "unemployed")], "series_id string, geoid string, measure_name string")


def _batch(spark, *rows):
    return spark.createDataFrame([(series, "2020", period, value, "P", landed) for series, period, value, landed in rows], LAUS_RELEASES)


def _fact(spark, root):
    return {r.date_id: (r.unemployed, r.unemployment_rate) for r in releases.read_fact(spark, root).collect()}


def test_newest_landing_counts_in_any_order(spark, tmp_path):
    chosen, root = _chosen(spark), str(tmp_path)
    late = _batch(spark, (RATE, "M01", " 5.5", MAR), (RATE, "M01", "5.1", MAR), (RATE + " ", "M02", "6.0", FEB))
    early = _batch(spark, (RATE, "M01", "9.9", JAN), (COUNT, "M01", "70", JAN), (RATE, "M03", "4.0", JAN))
    for batch in (late, early, early, late):
        releases.merge_release(spark, batch, chosen, root)
        assert _fact(spark, root)[202001][1] == 5.5
    assert _fact(spark, root) == {202001: (70.0, 5.5), 202002: (None, 6.0), 202003: (None, 4.0)}


def test_a_value_without_a_number_replaces_an_earlier_one(spark, tmp_path):
    chosen, root = _chosen(spark), str(tmp_path)
    releases.merge_release(spark, _batch(spark, (RATE, "M01", "5.0", JAN), (RATE, "M02", "6.0", JAN)), chosen, root)
    releases.merge_release(spark, _batch(spark, (RATE, "M01", "-", FEB)), chosen, root)
    assert _fact(spark, root) == {202002: (None, 6.0)}  # a month without any measure is absent
    releases.merge_release(spark, _batch(spark, (RATE, "M01", "5.2", JAN), (RATE, "Q01", "1", MAR)), chosen, root)
    assert _fact(spark, root) == {202002: (None, 6.0)}


def test_a_batch_leaves_other_months_alone(spark, tmp_path):
    chosen, root = _chosen(spark), str(tmp_path)
    releases.merge_release(spark, _batch(spark, (RATE, "M01", "5.0", JAN), (RATE, "M02", "6.0", JAN)), chosen, root)
    before = {f for f in releases.read_fact(spark, root).where("date_id = 202001").inputFiles() if "_part=202001" in f}
    releases.merge_release(spark, _batch(spark, (RATE, "M02", "6.5", FEB)), chosen, root)
    assert before and before <= set(releases.read_fact(spark, root).inputFiles())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_with_stops_equals_the_batch_fact(spark, data_dir, tmp_path, folder):
    t = Tables(spark, str(data_dir / folder))
    rows = t.laus_county_releases
    chosen = releases.county_series(t.laus_series, t.laus_area, t.laus_measure, t.county_gazetteer)
    landing, root, checkpoint = (str(tmp_path / name) for name in ("landing", "fact", "checkpoint"))
    for part in (2, 0, 1):  # each file mixes releases, and half of it lands twice
        part_rows = rows.where(F.pmod(F.xxhash64("series_id", "landed_at"), F.lit(3)) == part)
        part_rows.unionByName(part_rows.where("period < 'M06'")).write.mode("append").parquet(landing)
        releases.start_release_merge(spark, landing, chosen, root, checkpoint).awaitTermination()
    trimmed = U.trimmed(rows)
    newest = trimmed.join(trimmed.groupBy("series_id", "year", "period").agg(F.max("landed_at").alias("landed_at")), ["series_id", "year", "period", "landed_at"])
    wide = U.pivot_county_measures(t.laus_series, t.laus_area, t.laus_measure, newest.drop("landed_at").distinct())
    counties = {r[0].strip() for r in t.county_gazetteer.select("GEOID").collect() if r[0]}
    expected = sorted(tuple(r) for r in wide.collect() if r.geoid in counties)
    assert sorted(map(tuple, releases.read_fact(spark, root).collect()), key=repr) == sorted(expected, key=repr) and expected
