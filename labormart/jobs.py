"""Runnable jobs: each takes a session and the folder holding the landed
tables, reads what it needs, runs a plan and returns a DataFrame.

Jobs with a load step (writing a fact, a dimension, a published star) replace
the previous load, which later jobs find under the job's name with
:func:`loaded`, and return what they wrote, read back.  Exports and layouts go to
a fresh folder under the session's output root (see :mod:`labormart.session`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.plans import county_profile as CP
from labormart.plans import county_reports as CR
from labormart.plans import employment as E
from labormart.plans import fact_reports as FR
from labormart.plans import landing_reports as L
from labormart.plans import sector_history as H
from labormart.plans import sector_reports as SR
from labormart.plans import series_reports as SE
from labormart.plans import unemployment as U
from labormart.plans import unemployment_signals as S
from labormart.plans import wages as P
from labormart.plans import warehouse as W
from labormart.plans.geography_refresh import refresh_geography
from labormart.plans.keyed_star import keyed_star
from labormart.session import fresh_output_dir, table_dir
from labormart.sources.tables import Tables
from labormart.sources.versions import publish, read_version


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def loaded(spark: SparkSession, name: str, table: str = "rows") -> DataFrame | None:
    """What the job called ``name`` loaded last, or None before its first load."""
    return read_version(spark, table_dir(spark, name), table)


def _load(spark: SparkSession, name: str, rows: DataFrame, check=None, **others: DataFrame) -> DataFrame:
    """Replace the tables of one job together; returns ``rows`` as loaded."""
    publish(spark, table_dir(spark, name), {"rows": rows, **others}, check=check)
    return loaded(spark, name)


# ------------------------------------------------------ sector employment
def industry_employment_fact(spark: SparkSession, base: str) -> DataFrame:
    """Statewide monthly sector fact; writes the fact (overwriting) and the
    rejected-file report, and returns the written fact."""
    fact, rejects = E.industry_employment_fact(_t(spark, base).qcew_area_rows)
    return _load(spark, "industry_employment_fact", fact, rejected_slices=rejects)


def statewide_fact(spark: SparkSession, base: str) -> DataFrame:
    """The statewide sector fact as a plan (no write), for reports."""
    return E.industry_employment_fact(_t(spark, base).qcew_area_rows)[0]


def county_industry_employment_fact(spark: SparkSession, base: str) -> DataFrame:
    fact, rejects = E.county_industry_employment_fact(_t(spark, base).qcew_area_rows)
    return _load(spark, "county_industry_employment_fact", fact, rejected_slices=rejects)


def skip_bad_slices(spark: SparkSession, base: str) -> DataFrame:
    return E.industry_employment_fact(_t(spark, base).qcew_area_rows)[1]


def scan_csv_slices(spark: SparkSession, base: str) -> DataFrame:
    return E.scan_slices(_t(spark, base).qcew_area_rows)


def slice_landing_profile(spark: SparkSession, base: str) -> DataFrame:
    return E.slice_landing_profile(_t(spark, base).qcew_area_rows)


def sector_codes(spark: SparkSession, base: str) -> DataFrame:
    return E.sector_codes(_t(spark, base).qcew_area_rows)


def unpivot_months(spark: SparkSession, base: str) -> DataFrame:
    return E.unpivot_months(_t(spark, base).qcew_area_rows)


def ownership_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return E.ownership_reconciliation(_t(spark, base).qcew_area_rows)


def pending_slices(spark: SparkSession, base: str) -> DataFrame:
    return SR.pending_slices(spark, _t(spark, base).qcew_area_rows)


def state_sector_annual_average(spark: SparkSession, base: str) -> DataFrame:
    return SR.state_sector_annual_average(statewide_fact(spark, base))


def sector_employment_yoy(spark: SparkSession, base: str) -> DataFrame:
    return SR.sector_employment_yoy(statewide_fact(spark, base))


def sector_share_of_state(spark: SparkSession, base: str) -> DataFrame:
    return SR.sector_share_of_state(statewide_fact(spark, base))


def national_sector_monthly(spark: SparkSession, base: str) -> DataFrame:
    return SR.national_sector_monthly(statewide_fact(spark, base))


def top_sectors_by_state(spark: SparkSession, base: str) -> DataFrame:
    return SR.top_sectors_by_state(statewide_fact(spark, base))


def state_growth_leaders(spark: SparkSession, base: str) -> DataFrame:
    return SR.state_growth_leaders(statewide_fact(spark, base))


def county_share_of_state(spark: SparkSession, base: str) -> DataFrame:
    rows = _t(spark, base).qcew_area_rows
    return SR.county_share_of_state(E.county_industry_employment_fact(rows)[0],
                                    E.industry_employment_fact(rows)[0])


def latest_landing_fact(spark: SparkSession, base: str) -> DataFrame:
    return E.industry_employment_fact(_t(spark, base).qcew_area_rows, E.latest_landings)[0]


def revision_impact(spark: SparkSession, base: str) -> DataFrame:
    rows = _t(spark, base).qcew_area_rows
    return SR.revision_impact(E.industry_employment_fact(rows)[0],
                              E.industry_employment_fact(rows, E.latest_landings)[0])


def suppression_by_state(spark: SparkSession, base: str) -> DataFrame:
    return SR.suppression_by_state(_t(spark, base).qcew_area_rows)


def approx_distinct_industry_codes(spark: SparkSession, base: str) -> DataFrame:
    return SR.approx_distinct_industry_codes(_t(spark, base).qcew_area_rows)


def heavy_industry_codes(spark: SparkSession, base: str) -> DataFrame:
    return SR.heavy_industry_codes(_t(spark, base).qcew_area_rows)


# ------------------------------------------------------ county unemployment
def _laus(spark: SparkSession, base: str):
    t = _t(spark, base)
    return t.laus_series, t.laus_area, t.laus_measure, t.laus_county_data, t.county_gazetteer


def county_unemployment_fact(spark: SparkSession, base: str) -> DataFrame:
    """County fact; writes it (overwriting) with its load summary."""
    series, area, measure, data, gaz = _laus(spark, base)
    fact = U.county_unemployment_fact(series, area, measure, data, gaz)
    written = _load(spark, "county_unemployment_fact", fact)
    _load(spark, "county_load_summary", U.county_load_summary(written, U.choose_county_series(series, area, measure)))
    return written


def county_dimension(spark: SparkSession, base: str) -> DataFrame:
    dim = U.county_dimension(_t(spark, base).county_gazetteer)
    return _load(spark, "county_dimension", dim)


def county_load_summary(spark: SparkSession, base: str) -> DataFrame:
    series, area, measure, data, gaz = _laus(spark, base)
    fact = U.county_unemployment_fact(series, area, measure, data, gaz)
    return U.county_load_summary(fact, U.choose_county_series(series, area, measure))


def classify_measures(spark: SparkSession, base: str) -> DataFrame:
    return U.classify_measures(_t(spark, base).laus_measure)


def choose_county_series(spark: SparkSession, base: str) -> DataFrame:
    series, area, measure, _, _ = _laus(spark, base)
    return U.choose_county_series(series, area, measure)


def pivot_county_measures(spark: SparkSession, base: str) -> DataFrame:
    series, area, measure, data, _ = _laus(spark, base)
    return U.pivot_county_measures(series, area, measure, data)


def unmatched_counties(spark: SparkSession, base: str) -> DataFrame:
    series, area, measure, _, gaz = _laus(spark, base)
    return U.unmatched_counties(U.choose_county_series(series, area, measure), gaz)


def seasonal_mix(spark: SparkSession, base: str) -> DataFrame:
    series, area, measure, _, _ = _laus(spark, base)
    return U.seasonal_mix(U.choose_county_series(series, area, measure))


def county_series_gaps(spark: SparkSession, base: str) -> DataFrame:
    series, area, measure, data, _ = _laus(spark, base)
    return U.county_series_gaps(U.choose_county_series(series, area, measure), data)


def county_panel(spark: SparkSession, base: str) -> DataFrame:
    return U.county_panel(*_laus(spark, base))


def county_monthly_panel(spark: SparkSession, base: str) -> DataFrame:
    return U.monthly_panel(county_panel(spark, base))


def county_monthly_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Denormalized county-month table, written partitioned by year."""
    panel = county_panel(spark, base)
    out = fresh_output_dir(spark, "county_monthly_enriched")
    (panel.withColumn("year", (F.col("date_id") / 100).cast("int"))
     .write.mode("overwrite").partitionBy("year").parquet(out))
    return spark.read.parquet(out).drop("year")


def county_rate_rolling_12m(spark: SparkSession, base: str) -> DataFrame:
    return CR.rolling_rate_12m(county_monthly_panel(spark, base))


def county_rate_rank_in_state(spark: SparkSession, base: str) -> DataFrame:
    return CR.rate_rank_in_state(county_monthly_panel(spark, base))


def state_rate_from_counties(spark: SparkSession, base: str) -> DataFrame:
    return CR.state_rate_from_counties(county_monthly_panel(spark, base))


def region_division_monthly(spark: SparkSession, base: str) -> DataFrame:
    return CR.region_division_monthly(county_monthly_panel(spark, base))


def rate_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    return CR.rate_consistency_check(county_panel(spark, base))


def county_peak_unemployment(spark: SparkSession, base: str) -> DataFrame:
    return CR.peak_unemployment(county_monthly_panel(spark, base))


def pandemic_recovery_months(spark: SparkSession, base: str) -> DataFrame:
    return CR.pandemic_recovery_months(county_monthly_panel(spark, base))


def economic_period_summary(spark: SparkSession, base: str) -> DataFrame:
    return CR.economic_period_summary(county_monthly_panel(spark, base))


def approx_rate_quantiles_by_state(spark: SparkSession, base: str) -> DataFrame:
    return CR.rate_quantiles_by_state(county_monthly_panel(spark, base))


def seasonal_vs_unadjusted_gap(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return SE.seasonal_vs_unadjusted_gap(t.laus_series, t.laus_measure, t.laus_county_data)


def annual_average_check(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return SE.annual_average_check(t.laus_series, t.laus_county_data)


def seasonal_factors(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return SE.seasonal_factors(t.laus_series, t.laus_measure, t.laus_county_data)


# ---------------------------------------------------------- both sources
def state_employment_crosscheck(spark: SparkSession, base: str) -> DataFrame:
    """Statewide sector employment against county-based employed persons."""
    fact = statewide_fact(spark, base)
    sector = (fact.groupBy("state_code", (F.col("date_id") / 100).cast("int").alias("month_id"))
              .agg(F.sum("employment_count").alias("sector_total")))
    county = (county_monthly_panel(spark, base)
              .groupBy("state_code", F.col("date_id").alias("month_id"))
              .agg(F.sum("employed").alias("county_employed")))
    joined = sector.join(county, ["state_code", "month_id"])
    return joined.select("state_code", "month_id", "sector_total", "county_employed",
                         F.when(F.col("county_employed") != 0,
                                F.col("sector_total") / F.col("county_employed")).alias("ratio"))


def sector_share_rate_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation per sector between a state's sector share and its
    county-based unemployment rate, over states and months."""
    share = SR.sector_share_of_state(statewide_fact(spark, base)).select(
        "state_code", (F.col("date_id") / 100).cast("int").alias("month_id"), "naics_code", "share")
    rate = CR.state_rate_from_counties(county_monthly_panel(spark, base)).select(
        "state_code", F.col("date_id").alias("month_id"), "derived_rate")
    pairs = share.join(rate, ["state_code", "month_id"]).where(
        F.col("share").isNotNull() & F.col("derived_rate").isNotNull())
    agg = pairs.groupBy("naics_code").agg(
        F.count("*").alias("pairs"), F.corr("share", "derived_rate").alias("_r"),
        F.var_pop("share").alias("_vs"), F.var_pop("derived_rate").alias("_vr"))
    return agg.select("naics_code", "pairs",
                      F.when((F.col("pairs") >= 3) & (F.col("_vs") > 0) & (F.col("_vr") > 0),
                             F.col("_r")).alias("correlation"))


# ------------------------------------------------------------- warehouse
def _star_inputs(spark: SparkSession, base: str):
    t = _t(spark, base)
    return t.geo_staging, t.demo_staging, t.industry_staging, t.labor_statistics


def _calendar_job(spark: SparkSession, base: str, name: str, calendar: DataFrame) -> DataFrame:
    _load(spark, f"{name}_missing_dates", W.missing_dates(calendar, _t(spark, base).labor_statistics))
    return calendar


def calendar_full(spark: SparkSession, base: str) -> DataFrame:
    return _calendar_job(spark, base, "calendar_full", W.calendar_full(spark))


def calendar_basic(spark: SparkSession, base: str) -> DataFrame:
    return _calendar_job(spark, base, "calendar_basic", W.calendar_basic(spark))


def date_spine(spark: SparkSession, base: str) -> DataFrame:
    from labormart.functions.dates import date_spine as spine
    return _calendar_job(spark, base, "date_spine", spine(spark, W.FULL_START, W.FULL_END))


def calendar_profile(spark: SparkSession, base: str) -> DataFrame:
    return W.calendar_profile(calendar_full(spark, base))


def stage_geography(spark: SparkSession, base: str) -> DataFrame:
    return _load(spark, "stage_geography", W.stage_geography(_t(spark, base).geo_staging))


def stage_demographics(spark: SparkSession, base: str) -> DataFrame:
    staging = _t(spark, base).demo_staging
    if W.demographics_load_errors(staging).limit(1).count():
        raise W.LoadRejected("demographic rows without age group or gender")
    return _load(spark, "stage_demographics", W.stage_demographics(staging))


def stage_industry(spark: SparkSession, base: str) -> DataFrame:
    dim, quarantine = W.stage_industry(_t(spark, base).industry_staging)
    return _load(spark, "stage_industry", dim, quarantine=quarantine)


def _candidate(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return W.candidate_star(spark, *_star_inputs(spark, base))


def build_star(spark: SparkSession, base: str) -> DataFrame:
    """Validate the star and publish it in place of the previous one, or leave that."""
    return W.publish_star(spark, _candidate(spark, base), table_dir(spark, "star"))


def check_row_rules(spark: SparkSession, base: str) -> DataFrame:
    return W.check_row_rules(_candidate(spark, base))


def check_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    geo, demo, ind, _ = _star_inputs(spark, base)
    dims = {"dim_date": W.calendar_full(spark)}
    dims.update(W.canonical_dimensions(geo, demo, ind))
    return W.check_primary_keys(dims)


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    geo, demo, ind, facts = _star_inputs(spark, base)
    dims = {"dim_date": W.calendar_full(spark)}
    dims.update(W.canonical_dimensions(geo, demo, ind))
    return W.check_foreign_keys(facts, dims)


def industry_performance(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return FR.industry_performance(t.industry_staging, t.labor_statistics)


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    geo, demo, ind, facts = _star_inputs(spark, base)
    return FR.table_row_counts({"unemployment_statistics": facts, "dim_geography": geo,
                                "dim_demographics": demo, "dim_industry": ind,
                                "dim_date": W.calendar_full(spark)})


def industry_profile(spark: SparkSession, base: str) -> DataFrame:
    return FR.industry_profile(_t(spark, base).industry_staging)


def fact_profile(spark: SparkSession, base: str) -> DataFrame:
    return FR.fact_profile(_t(spark, base).labor_statistics)


def yearly_trend(spark: SparkSession, base: str) -> DataFrame:
    return FR.yearly_trend(_t(spark, base).labor_statistics)


def first_facts(spark: SparkSession, base: str) -> DataFrame:
    return W.first_facts(_t(spark, base).labor_statistics)


def number_fact_rows(spark: SparkSession, base: str) -> DataFrame:
    return W.number_fact_rows(_t(spark, base).labor_statistics)


def cast_statistics_decimal(spark: SparkSession, base: str) -> DataFrame:
    return FR.cast_statistics_decimal(_t(spark, base).labor_statistics)


def layout_fact_by_date(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_output_dir(spark, "fact_by_date")
    FR.write_fact_by_date(_t(spark, base).labor_statistics, out)
    return spark.read.parquet(out).select(*W.FACT_COLUMNS, "year", "month")


# Parameters of the key lookup (a county name, a demographic profile and an
# industry name present in the staged tables).
RESOLVE_DEFAULTS = {"place": "Ewcor County", "age": "55-64", "gender": "Female",
                    "industry": "Media Services Support 23"}


def resolve_fact_keys(spark: SparkSession, base: str, place: str | None = None,
                      age: str | None = None, gender: str | None = None,
                      industry: str | None = None) -> DataFrame:
    p = dict(RESOLVE_DEFAULTS)
    p.update({k: v for k, v in {"place": place, "age": age, "gender": gender,
                                "industry": industry}.items() if v is not None})
    t = _t(spark, base)
    geo = W.stage_geography(t.geo_staging)
    demo = W.stage_demographics(t.demo_staging)
    ind, _ = W.stage_industry(t.industry_staging)
    return W.resolve_fact_keys(geo, demo, ind, p["place"], p["age"], p["gender"], p["industry"])


def append_statistics(spark: SparkSession, base: str, cutoff: int = 20240101) -> DataFrame:
    """Load the rows before ``cutoff`` numbered, then append the later rows
    numbered after them, without rewriting the existing files."""
    facts = _t(spark, base).labor_statistics
    out = fresh_output_dir(spark, "unemployment_statistics")
    W.number_fact_rows(facts.where(F.col("date_id") < cutoff)).write.mode("overwrite").parquet(out)
    existing = spark.read.parquet(out)
    batch = FR.append_batch(existing, facts.where(F.col("date_id") >= cutoff))
    batch.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def merge_revised_slices(spark: SparkSession, base: str) -> DataFrame:
    """Load the first landings, then merge every landing into the per-file
    fact; the result reflects each file's latest landing."""
    from labormart.plans import merge as M
    rows = _t(spark, base).qcew_area_rows
    path = table_dir(spark, "sector_fact_by_file")
    M.merge_landings(spark, E.first_landings(rows), path, anew=True)
    M.merge_landings(spark, rows, path)
    return M.read_merged(spark, path)


def sector_fact_history(spark: SparkSession, base: str) -> DataFrame:
    """Every value of the sector fact with the time in which it held, from all landings."""
    return _load(spark, "sector_fact_history", H.sector_fact_history(_t(spark, base).qcew_area_rows))


def export_fact_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the sector fact as a headed CSV folder and read it back as text."""
    from labormart.sources.sinks import export_csv, read_csv_text
    fact = statewide_fact(spark, base)
    out = fresh_output_dir(spark, "fact_csv")
    export_csv(fact, out)
    return read_csv_text(spark, out, E.FACT_COLUMNS)


def export_county_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the county fact and the county dimension as headed CSV folders
    (overwriting) for spreadsheet and BI users, and read the fact back as
    text."""
    from labormart.sources.sinks import export_csv, read_csv_text
    series, area, measure, data, gaz = _laus(spark, base)
    fact = U.county_unemployment_fact(series, area, measure, data, gaz)
    out = fresh_output_dir(spark, "county_csv")
    export_csv(fact, f"{out}/county_fact")
    export_csv(U.county_dimension(gaz), f"{out}/county_dimension")
    return read_csv_text(spark, f"{out}/county_fact", fact.columns)


def nearby_county_rates(spark: SparkSession, base: str) -> DataFrame:
    """Each county's monthly rate beside that of the five counties around it."""
    from labormart.plans.county_neighbors import nearby_rates
    return nearby_rates(county_monthly_panel(spark, base), U.county_dimension(_t(spark, base).county_gazetteer))


def labor_summary_cube(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard table of unemployment with subtotals at every level."""
    from labormart.plans.labor_cube import labor_summary
    t = _t(spark, base)
    return _load(spark, "labor_summary_cube", labor_summary(t.labor_statistics, t.geo_staging, t.industry_staging, t.demo_staging))


def conformed_labor_fact(spark: SparkSession, base: str) -> DataFrame:
    """One fact of both sources with its dimensions; sector rows of unknown counties
    are kept apart as ``unknown_counties``."""
    from labormart.plans import conformed as C
    landed = _t(spark, base).qcew_area_rows
    counties = U.county_dimension(_t(spark, base).county_gazetteer).dropDuplicates(["geography_key"])
    rows = C.conformed_rows(county_monthly_panel(spark, base), E.industry_employment_fact(landed)[0], E.county_industry_employment_fact(landed)[0],
                            counties).checkpoint()
    facts = rows.where("known").drop("known")
    return _load(spark, "conformed_labor_fact", facts, check=C.check_keys, unknown_counties=rows.where("not known").drop("known"),
                 **C.shared_dimensions(spark, facts, counties))


def county_similarity_neighbors(spark: SparkSession, base: str) -> DataFrame:
    from labormart.plans.county_paths import similarity_neighbors
    return similarity_neighbors(county_monthly_panel(spark, base))


def county_trend_clusters(spark: SparkSession, base: str) -> DataFrame:
    from labormart.plans.county_paths import trend_clusters
    return trend_clusters(county_monthly_panel(spark, base))


def forecast_county_rate(spark: SparkSession, base: str) -> DataFrame:
    from labormart.plans.county_paths import forecast_rates
    return forecast_rates(county_monthly_panel(spark, base))


def employment_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    from labormart.plans.employment_models import anomaly_flags, employment_series
    rows = _t(spark, base).qcew_area_rows
    series = employment_series(E.industry_employment_fact(rows)[0],
                               E.county_industry_employment_fact(rows)[0])
    return anomaly_flags(series)


def sector_employment_forecast(spark: SparkSession, base: str) -> DataFrame:
    from labormart.plans.employment_models import sector_forecast
    return sector_forecast(statewide_fact(spark, base))


def impute_suppressed_levels(spark: SparkSession, base: str) -> DataFrame:
    from labormart.plans.employment_models import impute_suppressed
    return impute_suppressed(_t(spark, base).qcew_area_rows)


# ------------------------------------------------------- arrival of files
def manifest_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Announced against landed files; the counties of which nothing landed are
    loaded beside it, as ``counties_without_files``."""
    manifest = _t(spark, base).slice_manifest
    report = L.manifest_reconciliation(manifest, _t(spark, base).qcew_area_rows)
    return _load(spark, "manifest_reconciliation", report, counties_without_files=L.counties_without_files(manifest, report))


def landing_latency(spark: SparkSession, base: str) -> DataFrame:
    return L.landing_latency(_t(spark, base).qcew_area_rows)


def county_fact_revision_audit(spark: SparkSession, base: str) -> DataFrame:
    return L.rate_revisions(choose_county_series(spark, base), _t(spark, base).laus_county_releases)


# ------------------------------------------- wages, profiles and signals
def sector_wage_summary(spark: SparkSession, base: str) -> DataFrame:
    return P.sector_wage_summary(_t(spark, base).qcew_area_rows)


def shift_share_analysis(spark: SparkSession, base: str) -> DataFrame:
    return CP.shift_share(E.county_industry_employment_fact(_t(spark, base).qcew_area_rows)[0])


def county_annual_profile(spark: SparkSession, base: str) -> DataFrame:
    """Yearly profile of every county from both sources."""
    rows = _t(spark, base).qcew_area_rows
    profile = CP.annual_profile(county_monthly_panel(spark, base), E.county_industry_employment_fact(rows)[0],
                                P.sector_wages(rows, "county", E.COUNTY_LEVEL), U.county_dimension(_t(spark, base).county_gazetteer))
    return _load(spark, "county_annual_profile", profile)


def recession_signals(spark: SparkSession, base: str) -> DataFrame:
    return S.recession_signals(state_rate_from_counties(spark, base))


def high_unemployment_areas(spark: SparkSession, base: str) -> DataFrame:
    return S.high_unemployment_areas(county_monthly_panel(spark, base), U.county_dimension(_t(spark, base).county_gazetteer))


def demographic_rate_gaps(spark: SparkSession, base: str) -> DataFrame:
    return S.demographic_rate_gaps(_t(spark, base).labor_statistics, _t(spark, base).demo_staging)


# ------------------------------------------------ loads that keep history
def load_keyed_star(spark: SparkSession, base: str) -> DataFrame:
    """Load the star with integer keys in place of the previous one, whose keys it keeps.
    Unusable facts are loaded beside it, as ``set_aside``."""
    tables = keyed_star(spark, *_star_inputs(spark, base), known=loaded(spark, "keyed_star", "keys"))
    return _load(spark, "keyed_star", **tables)


def refresh_loaded_geography(spark: SparkSession, base: str, load_date: date) -> DataFrame:
    """Bring the loaded geography dimension up to date from the gazetteer, in place."""
    rows = refresh_geography(loaded(spark, "geography_dimension"), _t(spark, base).county_gazetteer, load_date)
    return _load(spark, "geography_dimension", rows)


def refresh_geography_dimension(spark: SparkSession, base: str, load_date: date = date(2025, 1, 1)) -> DataFrame:
    """Load the dimension anew from staging, then refresh it from the gazetteer.  Later
    gazetteers are taken in by :func:`refresh_loaded_geography`."""
    _load(spark, "geography_dimension", _t(spark, base).geo_staging)
    return refresh_loaded_geography(spark, base, load_date)
