"""The warehouse: calendar, staged dimensions, validation and publishing.

Two schema variants exist.  The *canonical* star keeps string keys and a
23-column calendar for 2019-2024; the *surrogate-key* variant numbers its
dimension rows, uses a 17-column calendar with Sunday-start weeks for
2024-2025 and stores rates as ``decimal(5,2)``.

Validation is a set of violation tables (row rules, primary keys, foreign
keys).  Publishing writes all five tables as one new version folder and
switches readers to it only when every table is clean; a failed build
leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labormart.functions import dates as D
from labormart.operators.numbering import dense_number
from labormart.sources.versions import publish, read_version

FULL_START, FULL_END = "2019-01-01", "2024-12-31"
BASIC_START, BASIC_END = "2024-01-01", "2025-12-31"

FACT_COLUMNS = ["date_id", "geography_id", "demographic_id", "industry_id", "labor_force",
                "employed", "unemployed", "unemployment_rate", "participation_rate"]
DEMOGRAPHIC_ATTRIBUTES = ["age_group", "gender", "race_ethnicity", "education_level",
                          "marital_status", "veteran_status", "disability_status",
                          "citizenship_status", "english_proficiency"]
RATINGS = ["seasonal_factor", "automation_risk", "avg_wage_level"]
RATING_VALUES = ["Low", "Medium", "High"]


# ---------------------------------------------------------------- calendars
def calendar_full(spark: SparkSession, start: str = FULL_START, end: str = FULL_END) -> DataFrame:
    """The 23-column daily date dimension (ISO weeks, fixed holidays, eras)."""
    d = F.col("full_date")
    year, quarter, month = F.year(d), F.quarter(d), F.month(d)
    holiday = D.holiday_name(d)
    return D.date_spine(spark, start, end).select(
        D.date_key(d).alias("date_id"),
        d,
        year.alias("year"),
        year.cast("string").alias("year_name"),
        quarter.alias("quarter_of_year"),
        F.concat(F.lit("Q"), quarter.cast("string"), F.lit(" "), year.cast("string")).alias("quarter_name"),
        month.alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.substring(F.date_format(d, "MMMM"), 1, 3).alias("month_abbr"),
        F.weekofyear(d).alias("week_of_year"),
        D.week_of_month(d).alias("week_of_month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (~F.dayofweek(d).isin(1, 7)).alias("is_weekday"),
        holiday.isNotNull().alias("is_holiday"),
        holiday.alias("holiday_name"),
        D.economic_period(d).alias("economic_period"),
        year.alias("fiscal_year"),
        F.concat(F.lit("FY"), F.substring(year.cast("string"), 3, 2), F.lit(" Q"),
                 quarter.cast("string")).alias("fiscal_quarter"),
        year.alias("year_sort"),
        (year * 10 + quarter).alias("quarter_sort"),
        (year * 100 + month).alias("month_sort"),
    )


def calendar_basic(spark: SparkSession, start: str = BASIC_START, end: str = BASIC_END) -> DataFrame:
    """The 17-column date dimension variant: Sunday-start weeks, no holidays."""
    d = F.col("full_date")
    year, quarter = F.year(d), F.quarter(d)
    return D.date_spine(spark, start, end).select(
        D.date_key(d).alias("date_id"),
        d,
        year.alias("year"),
        year.alias("fiscal_year"),
        quarter.alias("quarter_of_year"),
        quarter.alias("fiscal_quarter"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter_name"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.substring(F.date_format(d, "MMMM"), 1, 3).alias("month_abbr"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        D.sunday_week_of_year(d).alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.lit(None).cast("string").alias("holiday_name"),
    )


def missing_dates(calendar: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct fact ``date_id`` values with no calendar row (coverage report)."""
    keys = facts.select("date_id").distinct()
    known = calendar.select(D.date_key("full_date").alias("date_id"))
    return keys.join(known, "date_id", "left_anti")


def calendar_profile(calendar: DataFrame) -> DataFrame:
    """Days per economic period, with whole-table totals on every row."""
    totals = calendar.agg(F.count("*").alias("total_records"),
                          F.min("full_date").alias("start_date"),
                          F.max("full_date").alias("end_date"),
                          F.count_if("is_holiday").alias("holiday_count"))
    per = calendar.groupBy("economic_period").agg(F.count("*").alias("record_count"))
    # the totals are a single row; a constant key attaches it to each period
    return (per.withColumn("_one", F.lit(1))
            .join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one")
            .select("economic_period", "record_count", "total_records", "start_date",
                    "end_date", "holiday_count"))


# ------------------------------------------------------------------ staging
def blank_to_null(c) -> Column:
    """NULL for NULL, empty or space-only text; other values unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.trim(col) != "", col)


def load_time() -> Column:
    return F.current_timestamp()


def clean_geography(geo: DataFrame, *also: Column) -> DataFrame:
    """Blanks to NULL, name fallback county, state, ID; code cut to 16 characters."""
    return geo.select(
        *also, F.substring("geography_id", 1, 16).alias("geography_code"),
        F.coalesce(blank_to_null("county_name"), blank_to_null("state_name"),
                   F.col("geography_id")).alias("geography_name"),
        blank_to_null("country").alias("country"),
        blank_to_null("state_name").alias("state"),
        blank_to_null("county_fips").alias("county_fips"),
        blank_to_null("region").alias("region"))


def stage_geography(geo: DataFrame) -> DataFrame:
    """Surrogate-key geography: cleaned rows with IDs 1..n."""
    numbered = dense_number(clean_geography(geo), ["geography_code", "geography_name", "state", "county_fips"],
                            "geography_id")
    return numbered.select(F.col("geography_id").cast("int"), "geography_code", "geography_name",
                           "country", "state", "county_fips", "region",
                           load_time().alias("created_date"))


class LoadRejected(RuntimeError):
    """A staged load broke a rule that fails the whole load."""


def stage_demographics(demo: DataFrame) -> DataFrame:
    """Surrogate-key demographics: nine attributes with blanks as NULL."""
    cleaned = demo.select(*[blank_to_null(c).alias(c) for c in DEMOGRAPHIC_ATTRIBUTES])
    numbered = dense_number(cleaned, DEMOGRAPHIC_ATTRIBUTES, "demographic_id")
    return numbered.select(F.col("demographic_id").cast("int"), *DEMOGRAPHIC_ATTRIBUTES,
                           load_time().alias("created_date"))


def demographics_load_errors(staged: DataFrame) -> DataFrame:
    """Rows that fail the demographic load (NULL age group or gender)."""
    return staged.where(blank_to_null("age_group").isNull() | blank_to_null("gender").isNull())


def clean_industry(ind: DataFrame, *also: Column, max_name: int = 128) -> tuple[DataFrame, DataFrame]:
    """Cleaned industries and the quarantined rows.

    Rows whose name is blank or longer than ``max_name`` characters are set
    aside with a reason; the sector falls back from the sector name to the
    supersector code to the sector code.
    """
    name = blank_to_null("industry_name")
    reason = (F.when(name.isNull(), F.lit("blank_name"))
              .when(F.length("industry_name") > max_name, F.lit("name_too_long")))
    tagged = ind.withColumn("_reason", reason)
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        "industry_id", "industry_name", F.col("_reason").alias("reason"))
    kept = tagged.where(F.col("_reason").isNull()).select(
        *also, blank_to_null("naics_code").alias("naics_code"),
        F.col("industry_name"),
        F.coalesce(blank_to_null("industry_sector"), blank_to_null("supersector_code"),
                   blank_to_null("sector_code")).alias("sector"))
    return kept, quarantine


def stage_industry(ind: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Surrogate-key industries with IDs 1..n, and the quarantined rows."""
    kept, quarantine = clean_industry(ind)
    numbered = dense_number(kept, ["industry_name", "naics_code", "sector"], "industry_id")
    dim = numbered.select(F.col("industry_id").cast("int"), "naics_code", "industry_name",
                          "sector", load_time().alias("created_date"))
    return dim, quarantine


def resolve_fact_keys(geography: DataFrame, demographics: DataFrame, industry: DataFrame,
                      place: str, age: str, gender: str, industry_name: str) -> DataFrame:
    """Every combination of the staged rows matching a place name, an age
    group and gender, and an industry name (none if any side is empty)."""
    g = geography.where(F.col("geography_name") == place).select("geography_code")
    d = demographics.where((F.col("age_group") == age) & (F.col("gender") == gender)).select(
        "age_group", "gender")
    i = industry.where(F.col("industry_name") == industry_name).select("industry_name")
    # the product of the three matches is the requested output
    one = F.lit(1).alias("_one")
    return (g.select("*", one).join(d.select("*", one), "_one")
            .join(i.select("*", one), "_one").drop("_one"))


# ----------------------------------------------------------- candidate star
def canonical_dimensions(geo: DataFrame, demo: DataFrame, ind: DataFrame) -> dict[str, DataFrame]:
    """Staging rows as the canonical dimensions (staging-only columns
    dropped, canonical types, ``created_date`` the load time)."""
    dim_geography = geo.select(
        "geography_id", "country", "state_code", "state_name", "county_fips", "county_name",
        "metro_area", "region", "division", F.col("latitude").cast("double"),
        F.col("longitude").cast("double"), "population",
        F.col("area_sq_miles").cast("double"), "effective_date", "expiration_date", "is_current",
        load_time().alias("created_date"))
    dim_demographics = demo.select("demographic_id", *DEMOGRAPHIC_ATTRIBUTES,
                                   load_time().alias("created_date"))
    dim_industry = ind.select("industry_id", "naics_code", "industry_name", "industry_sector",
                              "industry_group", *RATINGS, "sector_code", "supersector_code",
                              "is_active", load_time().alias("created_date"))
    return {"dim_geography": dim_geography, "dim_demographics": dim_demographics,
            "dim_industry": dim_industry}


def first_fact_order() -> list[Column]:
    """Date, geography, demographic, industry, then the remaining columns,
    ascending with NULLs first."""
    return [F.col(c).asc_nulls_first() for c in FACT_COLUMNS]


def number_fact_rows(facts: DataFrame, start: Column | int = 1) -> DataFrame:
    """``record_id`` 1..N in date, geography, demographic, industry, then the
    remaining columns order (NULLs first)."""
    numbered = dense_number(facts.select(*FACT_COLUMNS), first_fact_order(), "record_id", start)
    return numbered.select("record_id", *FACT_COLUMNS)


def first_facts(facts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows in that order, with positions 1..n (a
    top-k: each partition keeps its best n before one small merge)."""
    top = facts.select(*FACT_COLUMNS).orderBy(*first_fact_order()).limit(n)
    # at most n rows remain, so a window over all of them is cheap
    return top.select(F.row_number().over(Window.orderBy(*first_fact_order()))
                      .cast("int").alias("position"), *FACT_COLUMNS)


def candidate_star(spark: SparkSession, geo: DataFrame, demo: DataFrame, ind: DataFrame,
                   facts: DataFrame) -> dict[str, DataFrame]:
    tables = {"dim_date": calendar_full(spark)}
    tables.update(canonical_dimensions(geo, demo, ind))
    tables["unemployment_statistics"] = facts.select(*FACT_COLUMNS, load_time().alias("created_date"))
    return tables


# --------------------------------------------------------------- validation
NOT_NULL = {
    "dim_date": ["date_id", "full_date", "year", "year_name", "quarter_of_year", "quarter_name",
                 "month_of_year", "month_name", "month_abbr", "week_of_year", "week_of_month",
                 "day_of_month", "day_of_week", "day_name", "is_weekday", "is_holiday",
                 "year_sort", "quarter_sort", "month_sort"],
    "dim_geography": ["geography_id", "country", "state_code", "state_name", "effective_date",
                      "is_current"],
    "dim_demographics": ["demographic_id", *DEMOGRAPHIC_ATTRIBUTES],
    "dim_industry": ["industry_id", "naics_code", "industry_name", "industry_sector",
                     "industry_group", "is_active"],
    "unemployment_statistics": ["record_id", "date_id", "geography_id", "demographic_id",
                                "industry_id", "labor_force", "employed", "unemployed",
                                "unemployment_rate", "created_date"],
}

# Declared maximum characters of each text column.
MAX_LENGTH = {
    "dim_date": {"year_name": 10, "quarter_name": 10, "month_name": 20, "month_abbr": 3,
                 "day_name": 20, "holiday_name": 100, "economic_period": 50,
                 "fiscal_quarter": 10},
    "dim_geography": {"geography_id": 10, "country": 100, "state_code": 2, "state_name": 100,
                      "county_fips": 5, "county_name": 100, "metro_area": 100, "region": 50,
                      "division": 50},
    "dim_demographics": {"demographic_id": 10, "age_group": 20, "gender": 10,
                         "race_ethnicity": 50, "education_level": 50, "marital_status": 20,
                         "veteran_status": 20, "disability_status": 20,
                         "citizenship_status": 20, "english_proficiency": 20},
    "dim_industry": {"industry_id": 10, "naics_code": 6, "industry_name": 200,
                     "industry_sector": 100, "industry_group": 100, "seasonal_factor": 20,
                     "automation_risk": 20, "avg_wage_level": 20, "sector_code": 2,
                     "supersector_code": 3},
    "unemployment_statistics": {"geography_id": 10, "demographic_id": 10, "industry_id": 10},
}

RANGES = {"dim_date": {"quarter_of_year": (1, 4), "month_of_year": (1, 12), "day_of_week": (1, 7)}}

PRIMARY_KEYS = {"dim_date": "date_id", "dim_geography": "geography_id",
                "dim_demographics": "demographic_id", "dim_industry": "industry_id"}


def _rule_flags(table: str) -> list[tuple[str, str, Column]]:
    flags = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    flags += [("length", c, F.length(c) > n) for c, n in MAX_LENGTH.get(table, {}).items()]
    flags += [("range", c, ~F.col(c).between(lo, hi)) for c, (lo, hi) in RANGES.get(table, {}).items()]
    if table == "dim_industry":
        flags += [("rating", c, ~F.col(c).isin(RATING_VALUES)) for c in RATINGS]
    return flags


def check_row_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each rule, per table and column (one scan per table:
    every rule is a conditional count in a single aggregate)."""
    parts = []
    for table, df in tables.items():
        # facts get their record numbers only when they are loaded
        flags = [flag for flag in _rule_flags(table) if flag[1] in df.columns]
        if not flags:
            continue
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_{i}")
                          for i, (_, _, cond) in enumerate(flags)])
        entries = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                     F.col(f"_{i}").alias("rows"))
                            for i, (rule, col, _) in enumerate(flags)])
        parts.append(counts.select(F.lit(table).alias("table_name"),
                                   F.inline(entries)).where(F.col("rows") > 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that are NULL or repeated, with their number of rows."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        counts = tables[table].groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count("*").alias("occurrences"))
        parts.append(counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
                     .select(F.lit(table).alias("table_name"), "key_value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact key values without a dimension row, with the number of fact rows.

    Facts are first reduced to (key, rows) per key column -- a partial
    aggregate -- so the anti join only sees distinct key values.
    """
    pairs = [("date_id", dims["dim_date"]), ("geography_id", dims["dim_geography"]),
             ("demographic_id", dims["dim_demographics"]), ("industry_id", dims["dim_industry"])]
    parts = []
    for key, dim in pairs:
        per_key = facts.groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("fact_rows"))
        known = dim.select(F.col(key).alias("_k")).distinct()
        missing = per_key.join(known, "_k", "left_anti")
        parts.append(missing.select(F.lit(key).alias("key_column"),
                                    F.col("_k").cast("string").alias("key_value"), "fact_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, candidate_rows, violations`` for the five tables."""
    rules = check_row_rules(tables).groupBy("table_name").agg(F.sum("rows").alias("_v"))
    keys = check_primary_keys(tables).groupBy("table_name").agg(F.sum("occurrences").alias("_v"))
    dims = {k: v for k, v in tables.items() if k != "unemployment_statistics"}
    fks = check_foreign_keys(tables["unemployment_statistics"], dims).agg(
        F.sum("fact_rows").alias("_v")).select(F.lit("unemployment_statistics").alias("table_name"), "_v")
    sizes = None
    for name, df in tables.items():
        one = df.agg(F.count("*").alias("candidate_rows")).select(
            F.lit(name).alias("table_name"), "candidate_rows")
        sizes = one if sizes is None else sizes.unionByName(one)
    found = rules.unionByName(keys).unionByName(fks).groupBy("table_name").agg(
        F.sum("_v").alias("violations"))
    return sizes.join(found, "table_name", "left").select(
        "table_name", "candidate_rows",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


# ---------------------------------------------------------------- publishing
def publish_star(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Validate the candidate star and publish it as one version, or not at all.

    All five tables become visible together (see :mod:`labormart.sources.versions`).
    With any violation nothing is written and readers keep the previous version.
    Facts are numbered only once they have passed.
    Returns ``table_name, candidate_rows, violations, published``.
    """
    report = star_violations(tables).collect()  # one row per table
    clean = not any(row["violations"] for row in report)
    if clean:
        fact = number_fact_rows(tables["unemployment_statistics"]).select("*", load_time().alias("created_date"))
        publish(spark, root, {**tables, "unemployment_statistics": fact})
    return spark.createDataFrame([(*row, clean) for row in report],
                                 "table_name string, candidate_rows long, violations long, published boolean")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    found = read_version(spark, root, table)
    if found is None:
        raise FileNotFoundError(f"no published star under {root}")
    return found
