"""A new county gazetteer for the geography dimension, with the history kept.

A county whose name or place changed gets a new current row; the earlier one stays,
closed on the day before.  Refreshing again with the same gazetteer changes nothing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.functions.parsing import blank_to_null, number
from labormart.plans.unemployment import county_dimension, trimmed

VALUES = {"county_name": "new_name", "latitude": "new_latitude", "longitude": "new_longitude"}


def refresh_geography(dimension: DataFrame, gazetteer: DataFrame, load_date: date) -> DataFrame:
    """``dimension`` as of ``load_date``, when ``gazetteer`` takes effect.

    Counties are matched with current rows by code.  Blank or unusable values of the
    gazetteer change nothing.  Counties that have no current row are added."""
    degrees = lambda c: F.round(number(c), 6).try_cast("decimal(9,6)")
    landed = trimmed(gazetteer).dropDuplicates(["GEOID"]).select(
        F.col("GEOID").alias("geoid"), F.col("USPS").alias("usps"), blank_to_null("NAME").alias("new_name"),
        degrees("INTPTLAT").alias("new_latitude"), degrees("INTPTLONG").alias("new_longitude"))
    matched = dimension.join(landed, F.col("is_current") & (F.col("county_fips") == F.col("geoid")), "left")
    changed = F.lit(False)
    for old, new in VALUES.items():
        changed |= F.col(new).isNotNull() & ~F.col(old).eqNullSafe(F.col(new))
    day, before = F.lit(load_date), F.lit(load_date - timedelta(days=1))
    as_is = F.struct(*dimension.columns)
    closed = as_is.withField("is_current", F.lit(False)).withField("expiration_date", before)
    opened = as_is.withField("effective_date", day).withField("expiration_date", F.lit(None).cast("date"))
    for old, new in VALUES.items():
        opened = opened.withField(old, F.coalesce(new, old))
    # one pass: a changed row becomes two
    kept = matched.select(F.inline(F.when(changed, F.array(closed, opened)).otherwise(F.array(as_is))))
    missing = landed.join(dimension.where("is_current").select(F.col("county_fips").alias("geoid")), "geoid", "left_anti")
    regions = county_dimension(gazetteer).select(F.col("geography_key").alias("geoid"), "state_name", "region", "division").dropDuplicates(["geoid"])
    added = {"geography_id": F.concat("usps", F.right("geoid", F.lit(3))), "country": F.lit("USA"), "state_code": F.col("usps"), "county_fips": F.col("geoid"),
             "state_name": F.col("state_name"), "region": F.col("region"), "division": F.col("division"), "effective_date": day, "is_current": F.lit(True),
             **{old: F.col(new) for old, new in VALUES.items()}}
    new = missing.join(regions, "geoid").select(*[added.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in dimension.schema])
    return kept.unionByName(new)
