"""The star schema with integer keys that stay the same from load to load.

A table of keys remembers which integer each staged ID has got, also of IDs that a
later load doesn't bring.  New IDs are numbered after them.  Fact rows that can't be used
are set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.operators.numbering import dense_number
from labormart.plans import warehouse as W

RATES = ["unemployment_rate", "participation_rate"]
FACT = ["statistic_id", "date_id", "geography_key", "geography_code", "geography_name", "demographic_key", "age_group", "gender", "industry_key", "industry_name",
        "labor_force", "employed", "unemployed", *RATES, "employment_population_ratio", "created_date"]


def table_defaults() -> dict[str, Column]:
    """What a column holds if a load omits it."""
    return {"created_date": W.load_time(), "is_current": F.lit(True), "is_active": F.lit(True), "is_holiday": F.lit(False),
            "employment_population_ratio": F.lit(None).cast("decimal(5,2)")}


def with_defaults(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the given columns; omitted ones get their default.  A NULL that a
    load brings stays.  An omitted column without a default is an error."""
    defaults = table_defaults()
    return rows.select(*[F.col(c) if c in rows.columns or c not in defaults else defaults[c].alias(c) for c in columns])


def _dimensions(geo: DataFrame, demo: DataFrame, ind: DataFrame) -> dict[str, DataFrame]:
    """Cleaned dimension rows, one for each ``staged_id``, without their keys."""
    named = lambda c: F.col(c).alias("staged_id")
    people = demo.select(named("demographic_id"), *[W.blank_to_null(c).alias(c) for c in W.DEMOGRAPHIC_ATTRIBUTES])
    rows = {"geography": W.clean_geography(geo.where("is_current"), named("geography_id")),
            "demographic": people.where("age_group is not null and gender is not null"), "industry": W.clean_industry(ind, named("industry_id"))[0]}
    return {name: df.where("staged_id is not null").dropDuplicates(["staged_id"]) for name, df in rows.items()}


def extend_keys(dimensions: dict[str, DataFrame], known: DataFrame | None) -> DataFrame:
    """``dimension, staged_id, key``: all known keys, and the next ones for new IDs."""
    keys = known
    for name, rows in dimensions.items():
        new, last = rows.select("staged_id"), 0
        if known is not None:
            own = known.where(F.col("dimension") == name)
            new, last = new.join(own, "staged_id", "left_anti"), own.agg(F.max("key")).first()[0] or 0
        numbered = dense_number(new, ["staged_id"], "key", last + 1).select(F.lit(name).alias("dimension"), "staged_id", F.col("key").cast("int").alias("key"))
        keys = numbered if keys is None else keys.unionByName(numbered)
    return keys


def keyed_star(spark: SparkSession, geo: DataFrame, demo: DataFrame, ind: DataFrame, facts: DataFrame, known: DataFrame | None = None) -> dict[str, DataFrame]:
    """All tables of one load: ``rows`` (the facts), ``set_aside``, four dimensions and
    ``keys``, which the next load takes as ``known``.

    A fact is set aside if its date isn't in the calendar, one of its IDs has no dimension
    row, or a rate doesn't fit ``decimal(5,2)``; the first of these is its reason."""
    dimensions = _dimensions(geo, demo, ind)
    keys = extend_keys(dimensions, known).checkpoint()
    calendar = W.calendar_full(spark)
    tables, tagged = {"dim_date": calendar, "keys": keys}, facts.select(*W.FACT_COLUMNS)
    reason = F.when(F.col("known_date").isNull(), "unknown_date")
    # whether a side is small enough to send to every task is found at run time
    tagged = tagged.join(calendar.select("date_id", F.lit(True).alias("known_date")), "date_id", "left")
    shown = {"geography": ["geography_code", "geography_name"], "demographic": ["age_group", "gender"], "industry": ["industry_name"]}
    for name, rows in dimensions.items():
        keyed = rows.join(keys.where(F.col("dimension") == name).drop("dimension"), "staged_id").withColumnRenamed("key", f"{name}_key")
        tables[f"dim_{name}"] = with_defaults(keyed, [f"{name}_key", *rows.columns, "created_date"])
        tagged = tagged.join(keyed.select(F.col("staged_id").alias(f"{name}_id"), f"{name}_key", *shown[name]), f"{name}_id", "left")
        reason = reason.when(F.col(f"{name}_key").isNull(), f"unknown_{name}")
    for rate in RATES:
        rounded = F.round(rate, 2).try_cast("decimal(5,2)")
        reason = reason.when(F.col(rate).isNotNull() & rounded.isNull(), f"{rate}_out_of_range")
    tagged = tagged.withColumn("reason", reason)
    usable = tagged.where("reason is null").select("*", F.monotonically_increasing_id().alias("statistic_id"))
    usable = usable.withColumns({rate: F.round(rate, 2).try_cast("decimal(5,2)") for rate in RATES})
    return {"rows": with_defaults(usable, FACT), "set_aside": tagged.where("reason is not null").select(*W.FACT_COLUMNS, "reason"), **tables}
