"""Column rules on small hand-made values."""

from pyspark.sql import functions as F

from labormart.functions.codes import classify_measure, county_geoid, sector_code
from labormart.functions.parsing import strip, whole_number
from labormart.plans.employment import month_end_key


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sector_code(spark):
    got = _one_col(spark, ["31-33", "541", "5", " 54", "xx", "", None], sector_code)
    assert got == [31, 54, 5, 5, None, None, None]


def test_whole_number_parsing(spark):
    got = _one_col(spark, ["12.0", "1e3", "-", "1,200", " 7 ", "1.5", ""], whole_number)
    assert got == [12, 1000, None, None, 7, None, None]


def test_strip_unicode_white_space(spark):
    texts = ["\t 12 \n", "\u00a0AL\u3000", "\u2003a b\u2029", "\x1fx\x1c", " ", None, "\u200bz"]
    assert _one_col(spark, texts, strip) == ["12", "AL", "a b", "x", "", None, "\u200bz"]


def test_measure_rules(spark):
    texts = ["Unemployment Rate", "unemployment", "labor force participation rate",
             "employment-population ratio", "employment rate", "  LABOR FORCE  "]
    assert _one_col(spark, texts, classify_measure) == [
        "unemployment_rate", "unemployed", "labor_force", "employed", None, "labor_force"]


def test_county_geoid_falls_back_to_series(spark):
    df = spark.createDataFrame([("CNX", "LAUCN010010000000003"), ("CN0100300000000", "LAUCN99")],
                               "a string, s string")
    assert [r[0] for r in df.select(county_geoid("a", "s")).collect()] == ["01001", "01003"]


def test_month_end_key_leap_years(spark):
    df = spark.createDataFrame([(2020, 2), (2021, 2), (2024, 12), (2019, 4)], "y int, m int")
    got = [r[0] for r in df.select(month_end_key("y", "m")).collect()]
    assert got == [20200229, 20210228, 20241231, 20190430]
