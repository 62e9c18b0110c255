"""County unemployment: four labor measures by county and month.

Inputs are the series metadata, the measure texts, the area texts, the
long observation table and the county gazetteer, all landed as text.

1. Measure texts are classified into labor_force, employed, unemployed and
   unemployment_rate by ordered keyword rules.
2. County series (``LAUCN`` prefix, seasonal S or U, a named measure) get a
   five-digit county code; per county and measure code one series is kept,
   seasonally adjusted before unadjusted, then the least series ID.
3. Observations of the kept series for 2019-2024, monthly periods ``Mnn``
   (the annual ``M13`` included), are pivoted into one row per county and
   period, taking per measure the first non-NULL value in series-ID order.
4. The result joins the gazetteer on the county code.

The metadata tables are small next to the observations; they are joined as
the small side (broadcast when AQE measures them small), and the only
shuffle over observations is the pivot's partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.functions.codes import MEASURES, classify_measure, county_geoid, season_rank
from labormart.functions.parsing import real_number, strip, whole_number
from labormart.functions.states import state_division, state_name, state_region
from labormart.operators.dedup import keep_first

FIRST_YEAR, LAST_YEAR = 2019, 2024
FACT_COLUMNS = ["geography_key", "date_id", *MEASURES]


def trimmed(df: DataFrame) -> DataFrame:
    """Every string column with leading and trailing white space removed."""
    return df.select(*[strip(f.name).alias(f.name) if f.dataType.typeName() == "string"
                       else F.col(f.name) for f in df.schema.fields])


def classify_measures(measure: DataFrame) -> DataFrame:
    """``measure_code, measure_name`` for every measure row (name may be NULL)."""
    m = trimmed(measure)
    return m.select("measure_code", classify_measure("measure_text").alias("measure_name"))


def county_series_candidates(series: DataFrame, measure: DataFrame) -> DataFrame:
    """County series with a named measure and a county code, text trimmed."""
    named = classify_measures(measure).where(F.col("measure_name").isNotNull())
    s = trimmed(series).select("series_id", "area_code", "measure_code",
                               F.upper("seasonal").alias("seasonal"))
    s = s.where(F.col("series_id").startswith("LAUCN") & F.col("seasonal").isin("S", "U"))
    # the measure table is fixed and tiny: broadcasting it is always safe
    s = s.join(F.broadcast(named), "measure_code")
    s = s.withColumn("geoid", county_geoid("area_code", "series_id"))
    return s.where(F.col("geoid").isNotNull())


def choose_county_series(series: DataFrame, area: DataFrame, measure: DataFrame) -> DataFrame:
    """One series per county and measure code: S before U, then least ID."""
    cand = county_series_candidates(series, measure)
    best = keep_first(cand, ["geoid", "measure_code"],
                      [season_rank("seasonal"), F.col("series_id")],
                      ["series_id", "seasonal", "measure_name", "area_code"])
    areas = (trimmed(area).select("area_code", "area_text")
             .dropDuplicates(["area_code"]))
    return (best.join(areas, "area_code", "left")
            .select("geoid", "measure_code", "series_id", "seasonal", "measure_name", "area_text"))


def observations(data: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                 months_only: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed observations in the year span with a monthly period
    (``M01``-``M12``, plus ``M13`` unless ``months_only``), with ``year``,
    ``month``, ``date_id`` (``yyyyMM``), a numeric ``value`` or NULL, and the
    columns named in ``also``."""
    d = trimmed(data)
    year = whole_number("year")
    pattern = r"^M(0[1-9]|1[0-2])$" if months_only else r"^M[0-9]{2}$"
    d = d.select("series_id", year.alias("year"), "period", real_number("value").alias("value"), *also)
    d = d.where(F.col("year").between(first_year, last_year) & F.col("period").rlike(pattern))
    month = F.substring("period", 2, 2).cast("int")
    return d.select("series_id", "year", month.alias("month"),
                    (F.col("year") * 100 + month).cast("int").alias("date_id"), "value", *also)


def pivot_county_measures(series: DataFrame, area: DataFrame, measure: DataFrame,
                          data: DataFrame) -> DataFrame:
    """Wide county-period rows of the four measures (before the gazetteer).

    Per county, period and measure the first non-NULL value in series-ID
    order (least value on a tie inside one series); periods whose four
    measures are all missing are dropped.
    """
    chosen = choose_county_series(series, area, measure).select("series_id", "geoid",
                                                                 "measure_name")
    return pivot_observations(observations(data), chosen)


def pivot_observations(obs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The wide rows of observations (``series_id, date_id, value``) and series."""
    joined = obs.where(F.col("value").isNotNull()).join(chosen, "series_id")
    pivoted = (joined.groupBy("geoid", "date_id")
               .pivot("measure_name", MEASURES)
               .agg(F.min(F.struct("series_id", "value"))))
    return pivoted.select("geoid", "date_id", *[F.col(f"`{m}`.value").alias(m) for m in MEASURES])


def county_unemployment_fact(series: DataFrame, area: DataFrame, measure: DataFrame,
                             data: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The county fact: pivoted measures joined to every gazetteer row of
    the county (a county listed k times yields k identical rows)."""
    wide = pivot_county_measures(series, area, measure, data)
    gaz = trimmed(gazetteer).select(F.col("GEOID").alias("geoid"))
    return wide.join(gaz, "geoid").select(F.col("geoid").alias("geography_key"), "date_id",
                                          *MEASURES)


def county_dimension(gazetteer: DataFrame) -> DataFrame:
    """One row per gazetteer row: names, centroid, areas and census region."""
    g = trimmed(gazetteer)
    return g.select(
        F.col("GEOID").alias("geography_key"),
        F.col("USPS").alias("state_code"),
        F.col("NAME").alias("county_name"),
        real_number("INTPTLAT").alias("latitude"),
        real_number("INTPTLONG").alias("longitude"),
        F.col("ALAND").alias("aland"),
        F.col("AWATER").alias("awater"),
        state_region("USPS").alias("region"),
        state_division("USPS").alias("division"),
        state_name("USPS").alias("state_name"),
    )


def county_panel(series: DataFrame, area: DataFrame, measure: DataFrame, data: DataFrame,
                 gazetteer: DataFrame) -> DataFrame:
    """Distinct county-period rows with the county's dimension attributes.

    Equal to the distinct county fact joined to the distinct dimension:
    gazetteer rows with one GEOID are copies, so one dimension row per
    county is joined to the pivoted measures.
    """
    wide = pivot_county_measures(series, area, measure, data)
    dim = county_dimension(gazetteer).dropDuplicates(["geography_key"])
    return (wide.withColumnRenamed("geoid", "geography_key")
            .join(dim, "geography_key")
            .select("geography_key", "date_id", "state_code", "state_name", "county_name",
                    "region", "division", *MEASURES))


def monthly_panel(panel: DataFrame) -> DataFrame:
    """Only calendar months (the annual M13 rows removed), with ``month``."""
    month = (F.col("date_id") % 100).cast("int")
    return panel.where(month.between(1, 12)).withColumn("month", month)


def county_load_summary(fact: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows, distinct counties, date span and the seasonal mix kept."""
    f = fact.agg(F.count("*").alias("fact_rows"),
                 F.count_distinct("geography_key").alias("counties"),
                 F.min("date_id").alias("min_date_id"), F.max("date_id").alias("max_date_id"))
    s = chosen.agg(F.count_if(F.col("seasonal") == "S").alias("kept_s"),
                   F.count_if(F.col("seasonal") == "U").alias("kept_u"))
    # both sides are single-row aggregates; a constant key pairs them
    return f.withColumn("_one", F.lit(1)).join(s.withColumn("_one", F.lit(1)), "_one").drop("_one")


def unmatched_counties(chosen: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Counties with series but no gazetteer row and the reverse."""
    geo = trimmed(gazetteer).select(F.col("GEOID").alias("geoid")).distinct()
    have = chosen.select("geoid").distinct()
    series_only = have.join(geo, "geoid", "left_anti").withColumn("side", F.lit("series_only"))
    gaz_only = geo.join(have, "geoid", "left_anti").withColumn("side", F.lit("gazetteer_only"))
    return series_only.unionByName(gaz_only)


def seasonal_mix(chosen: DataFrame) -> DataFrame:
    """Number of chosen series per seasonal code (NULL counted as a value)."""
    return chosen.groupBy("seasonal").agg(F.count("*").alias("series"))


def county_series_gaps(chosen: DataFrame, data: DataFrame, first_year: int = FIRST_YEAR,
                       last_year: int = LAST_YEAR) -> DataFrame:
    """Months of the span with no numeric observation in each chosen series.

    Each series row is expanded to its expected months with ``explode`` (a
    fixed number per series, no join), and observed months are removed with
    an anti join.
    """
    months = F.sequence(F.lit(first_year * 12), F.lit(last_year * 12 + 11))
    expected = chosen.select("series_id", "geoid", "measure_name",
                             F.explode(months).alias("_m"))
    expected = expected.select("series_id", "geoid", "measure_name",
                               ((F.col("_m") / 12).cast("int") * 100 + F.col("_m") % 12 + 1)
                               .cast("int").alias("date_id"))
    seen = (observations(data, first_year, last_year, months_only=True)
            .where(F.col("value").isNotNull()).select("series_id", "date_id"))
    return (expected.join(seen, ["series_id", "date_id"], "left_anti")
            .select("series_id", "geoid", "measure_name", "date_id"))
