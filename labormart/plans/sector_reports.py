"""Reports over the monthly sector employment facts and the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labormart.functions.parsing import strip
from labormart.functions.states import STATES
from labormart.plans.employment import FIRST_YEAR, LAST_YEAR, first_landings


def state_sector_annual_average(fact: DataFrame) -> DataFrame:
    """Mean of the non-NULL monthly counts per state, sector and year."""
    year = (F.col("date_id") / 10000).cast("int")
    agg = (fact.where(F.col("employment_count").isNotNull())
           .groupBy("state_code", "naics_code", year.alias("year"))
           .agg(F.avg("employment_count").alias("avg_employment"),
                F.count("*").cast("int").alias("months")))
    return agg


def sector_employment_yoy(fact: DataFrame) -> DataFrame:
    """Each fact row with the same state, sector and month one year earlier.

    The prior value comes from an equi-join on the shifted key (``date_id``
    of the month a year before), not from a window, so no partition has to
    hold a whole state-sector history.
    """
    prior = fact.select(
        "state_code", "naics_code",
        F.col("employment_count").alias("prior_count"),
        # month-end key one year later: February's last day depends on the year
        _shift_year(F.col("date_id"), 1).alias("date_id"))
    joined = fact.join(prior, ["date_id", "state_code", "naics_code"], "left")
    change = F.col("employment_count") - F.col("prior_count")
    return joined.select("date_id", "state_code", "naics_code", "employment_count", "prior_count",
                         change.alias("change"),
                         F.when(F.col("prior_count") != 0, change * 100 / F.col("prior_count"))
                         .alias("pct_change"))


def _shift_year(date_id, years: int):
    """Month-end ``yyyyMMdd`` key of the same month ``years`` later."""
    y = (date_id / 10000).cast("int") + years
    m = ((date_id / 100).cast("int") % 100)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30).otherwise(31))
    return (y * 10000 + m * 100 + days).cast("int")


def sector_share_of_state(fact: DataFrame) -> DataFrame:
    """Each sector's share of its state's summed sector employment per month.

    State-month totals are a partial aggregate joined back, rather than a
    window over each state-month.
    """
    rows = fact.where(F.col("employment_count").isNotNull())
    totals = rows.groupBy("state_code", "date_id").agg(
        F.sum("employment_count").alias("state_total"))
    joined = rows.join(totals, ["state_code", "date_id"])
    return joined.select("date_id", "state_code", "naics_code", "employment_count", "state_total",
                         F.when(F.col("state_total") != 0,
                                F.col("employment_count") / F.col("state_total")).alias("share"))


def national_sector_monthly(fact: DataFrame) -> DataFrame:
    """Employment summed across states per sector and month, with states reporting."""
    return fact.groupBy("date_id", "naics_code").agg(
        F.sum("employment_count").alias("employment"),
        F.count("employment_count").alias("states"))


def top_sectors_by_state(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest sectors per state and month (ties by smaller code).

    The rank filter is planned as a per-partition group limit before the
    final window, so only ``k`` rows per state-month are shuffled whole.
    """
    rows = fact.where(F.col("employment_count").isNotNull())
    w = Window.partitionBy("state_code", "date_id").orderBy(
        F.col("employment_count").desc(), F.col("naics_code").asc())
    ranked = rows.select("date_id", "state_code", F.row_number().over(w).alias("rank"),
                         "naics_code", "employment_count")
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def state_growth_leaders(fact: DataFrame, start: int = 20191231, end: int = 20241231,
                         k: int = 5) -> DataFrame:
    """Per sector, the ``k`` states with the highest growth from ``start`` to ``end``."""
    s = fact.where((F.col("date_id") == start) & F.col("employment_count").isNotNull()
                   & (F.col("employment_count") > 0)).select(
        "state_code", "naics_code", F.col("employment_count").alias("start_count"))
    e = fact.where((F.col("date_id") == end) & F.col("employment_count").isNotNull()).select(
        "state_code", "naics_code", F.col("employment_count").alias("end_count"))
    both = s.join(e, ["state_code", "naics_code"]).withColumn(
        "growth_pct", (F.col("end_count") - F.col("start_count")) * 100 / F.col("start_count"))
    w = Window.partitionBy("naics_code").orderBy(F.col("growth_pct").desc(), F.col("state_code"))
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("naics_code", "rank", "state_code",
                                                   "start_count", "end_count", "growth_pct")


def county_share_of_state(county_fact: DataFrame, state_fact: DataFrame) -> DataFrame:
    """County sector employment as a share of the statewide figure."""
    c = county_fact.where(F.col("employment_count").isNotNull()).select(
        "date_id", "area_fips", "state_code", "naics_code",
        F.col("employment_count").alias("county_count"))
    s = state_fact.where(F.col("employment_count").isNotNull()).select(
        "date_id", "state_code", "naics_code", F.col("employment_count").alias("state_count"))
    joined = c.join(s, ["date_id", "state_code", "naics_code"])
    return joined.select("date_id", "area_fips", "state_code", "naics_code", "county_count",
                         "state_count",
                         F.when(F.col("state_count") != 0,
                                F.col("county_count") / F.col("state_count")).alias("share"))


def revision_impact(first_fact: DataFrame, latest_fact: DataFrame) -> DataFrame:
    """Keys whose monthly count differs between the facts of first and of
    latest landings (NULL-safe; a key missing on one side counts as a change).

    Files landed once, or twice at the same moment, give identical rows in
    both facts, so every difference comes from a file revised later.
    """
    a = first_fact.select("date_id", "state_code", "naics_code",
                          F.col("employment_count").alias("first_count"), F.lit(True).alias("_a"))
    b = latest_fact.select("date_id", "state_code", "naics_code",
                           F.col("employment_count").alias("latest_count"), F.lit(True).alias("_b"))
    both = a.join(b, ["date_id", "state_code", "naics_code"], "full")
    changed = both.where(F.col("_a").isNull() | F.col("_b").isNull()
                         | ~F.col("first_count").eqNullSafe(F.col("latest_count")))
    return changed.select("date_id", "state_code", "naics_code", "first_count", "latest_count",
                          (F.col("latest_count") - F.col("first_count")).alias("change"))


def suppression_by_state(rows: DataFrame) -> DataFrame:
    """Share of suppressed rows (disclosure ``N``) per state and level over
    every file's first landing."""
    first = first_landings(rows).select(
        F.substring("slice_file", 1, 2).alias("state_code"),
        strip("agglvl_code").alias("level"),
        (F.coalesce(strip("disclosure_code"), F.lit("")) == "N").alias("_n"))
    agg = first.groupBy("state_code", "level").agg(
        F.count("*").alias("rows"), F.count_if("_n").alias("suppressed"))
    return agg.select("state_code", "level", "rows", "suppressed",
                      (F.col("suppressed") / F.col("rows")).alias("suppressed_share"))


def pending_slices(spark: SparkSession, rows: DataFrame, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR) -> DataFrame:
    """Expected statewide slices (51 areas by years by quarters) not landed.

    The grid is generated from the state table with ``explode`` over years
    and quarters -- a fixed 51 x years x 4 rows -- and landed names are
    removed with an anti join on the distinct landed file names.
    """
    states = spark.createDataFrame([(s[0], s[1]) for s in STATES], "state_code string, fips string")
    grid = states.select(
        "state_code", "fips",
        F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("quarter"))
    grid = grid.select("state_code", "year", "quarter",
                       F.format_string("%s_%d_Q%d.csv", "state_code", "year", "quarter")
                       .alias("file_name"),
                       F.concat("fips", F.lit("000")).alias("area_fips"))
    landed = rows.select(F.col("slice_file").alias("file_name")).distinct()
    return grid.join(landed, "file_name", "left_anti").select(
        "state_code", "year", "quarter", "file_name", "area_fips")


def approx_distinct_industry_codes(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trimmed industry codes per state (HyperLogLog++,
    mergeable across partitions) with the exact row count."""
    first = first_landings(rows).select(F.substring("slice_file", 1, 2).alias("state_code"),
                                        strip("industry_code").alias("code"))
    return first.groupBy("state_code").agg(
        F.approx_count_distinct(F.when(F.col("code") != "", F.col("code")), rsd)
        .alias("distinct_codes"),
        F.count("*").alias("rows"))


def heavy_industry_codes(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Industry codes holding at least ``share`` of all rows.

    Counts are exact: a partial ``groupBy(code).count()`` combines rows
    map-side, so even a code on a tenth of all rows never reaches one task
    as raw rows, and the distinct codes are few.  The total row count is a
    one-row aggregate attached by a constant key.
    """
    counts = rows.groupBy("industry_code").agg(F.count("*").alias("rows"))
    total = rows.agg(F.count("*").alias("_n"))
    joined = counts.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return joined.where(F.col("rows") >= F.col("_n") * share).select("industry_code", "rows")
