"""Clusters and forecasts of county rate paths on small hand-built rates."""

from collections import Counter

from labormart.plans.county_paths import FIRST_YEAR, LAST_YEAR, forecast_rates, trend_clusters


def test_cluster_sizes_are_counted_without_gathering_each_cluster(spark):
    months = [y * 100 + m for y in range(FIRST_YEAR, LAST_YEAR + 1) for m in range(1, 13)]
    rates = [(county, month, 3.0 if county < 7 else 12.0) for county in range(10) for month in months]
    monthly = spark.createDataFrame(rates, "geography_key long, date_id int, unemployment_rate double")
    found = trend_clusters(monthly, k=2)
    rows = found.collect()
    sizes = Counter(r["cluster"] for r in rows)
    assert sorted(sizes.values()) == [3, 7] and all(r["cluster_size"] == sizes[r["cluster"]] for r in rows)
    assert "Window" not in found._jdf.queryExecution().toString()


def test_every_county_gets_a_forecast_or_a_reason(spark):
    # rates double from one year to the next
    years = {"full": range(2019, 2025), "new": [2023], "gap": [2022], "old": [2020], "unknown": [2024]}
    rates = [(county, year * 100 + month, month / 8 * 2.0 ** (year - 2019)) for county, found in years.items() for year in found for month in range(1, 13)]
    monthly = spark.createDataFrame(rates + rates[:5] + [("empty", 202401, None)], "geography_key string, date_id int, unemployment_rate double")
    rows = {(r["geography_key"], r["date_id"]): r for r in forecast_rates(monthly).collect()}
    assert len(rows) == 12 * len(years)
    bases = {"full": "two years", "new": "one year", "gap": "one year", "old": "county mean", "unknown": "no history"}
    assert all(r["basis"] == bases[county] for (county, _), r in rows.items())
    assert all((r["forecast_rate"] is None) == (r["basis"] == "no history") for r in rows.values())
    assert all(r["abs_error"] < 1e-6 for (county, _), r in rows.items() if county == "full")
    assert len({r["forecast_rate"] for (county, _), r in rows.items() if county == "old"}) == 1


def test_forecasts_work_out_the_monthly_rates_once(spark):
    rates = [("a", year * 100 + month, float(month)) for year in range(2019, 2025) for month in range(1, 13)]
    monthly = spark.createDataFrame(rates, "geography_key string, date_id int, unemployment_rate double").where("geography_key <> 'left out'")
    found = forecast_rates(monthly)
    assert "left out" not in found._jdf.queryExecution().toString() and found.count() == 12
