"""CSV exports read back exactly as the facts they were written from."""

import pytest
from pyspark.sql import functions as F

from labormart import jobs
from labormart.plans import unemployment as U
from labormart.sources.sinks import export_csv, read_csv_text


def _as_text(df):
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sector_fact_csv_round_trip(spark, data_dir, folder):
    base = str(data_dir / folder)
    back = jobs.export_fact_csv(spark, base)
    assert _same_rows(back, _as_text(jobs.statewide_fact(spark, base)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_county_fact_csv_round_trip(spark, data_dir, folder):
    base = str(data_dir / folder)
    back = jobs.export_county_csv(spark, base)
    series, area, measure, data, gaz = jobs._laus(spark, base)
    fact = U.county_unemployment_fact(series, area, measure, data, gaz)
    assert back.columns == fact.columns
    assert _same_rows(back, _as_text(fact))


def test_csv_quotes_and_nulls(spark, tmp_path):
    # made-up names with separators, quotes and missing values
    df = spark.createDataFrame([("a,b", 1), ('say "hi"', None), (None, 3), ("", 4)],
                               "name string, n int")
    export_csv(df, str(tmp_path / "out"))
    export_csv(df, str(tmp_path / "out"))  # a second run overwrites
    back = read_csv_text(spark, str(tmp_path / "out"), ["name", "n"])
    assert sorted(back.collect(), key=repr) == sorted(
        [("a,b", "1"), ('say "hi"', None), (None, "3"), (None, "4")], key=repr)
