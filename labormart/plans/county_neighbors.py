"""Counties next to the counties around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labormart.operators.nearest import nearest_points

NEIGHBORS = 5


def pooled_rate() -> Column:
    """Unemployment rate of all rows of a group together; NULL without labor force."""
    force = F.sum("labor_force")
    return F.when(force != 0, F.sum("unemployed") * 100 / force)


def county_neighbors(monthly: DataFrame, dimension: DataFrame, count: int = NEIGHBORS) -> DataFrame:
    """``geography_key, neighbor, rank``: the nearest other counties by centroid, among
    those with unemployment rows and a centroid."""
    counties = dimension.select("geography_key", "latitude", "longitude").dropDuplicates(["geography_key"])
    return nearest_points(counties.join(monthly.select("geography_key").distinct(), "geography_key", "left_semi"),
                          "geography_key", "latitude", "longitude", count)


def nearby_rates(monthly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each county's monthly rate beside that of its neighbors together.  A neighbor
    counts in the months for which it has labor force and unemployed."""
    monthly = monthly.checkpoint()
    neighbors = county_neighbors(monthly, dimension).checkpoint(eager=True)
    full = monthly.where(F.col("labor_force").isNotNull() & F.col("unemployed").isNotNull())
    around = (full.select(F.col("geography_key").alias("neighbor"), "date_id", "labor_force", "unemployed").join(neighbors, "neighbor")
              .groupBy("geography_key", "date_id").agg(F.count("*").cast("int").alias("neighbors"), pooled_rate().alias("nearby_rate")))
    located = dimension.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("geography_key").distinct()
    own = monthly.where(F.col("unemployment_rate").isNotNull()).join(located, "geography_key", "left_semi")
    return own.join(around, ["geography_key", "date_id"], "left").select(
        "geography_key", "date_id", "unemployment_rate", F.coalesce("neighbors", F.lit(0)).alias("neighbors"), "nearby_rate",
        (F.col("unemployment_rate") - F.col("nearby_rate")).alias("difference"))
