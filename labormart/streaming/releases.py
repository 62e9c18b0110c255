"""The county unemployment fact, kept up to date from monthly releases.

A release brings a new month and restates earlier ones.  Releases are read as a
stream.  Each batch updates two tables under one root, which change together
(see :mod:`labormart.sources.versions`):

* ``observations``: the newest landing of every series and month;
* ``fact``: the four measures by county and month.

Only months that the batch mentions are read and written again.  Which landing
counts doesn't depend on the order of arrival, so a batch that is run twice, or a
release that arrives late, changes nothing that it shouldn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labormart.plans import unemployment as U
from labormart.sources.tables import LAUS_RELEASES
from labormart.sources.versions import publish, read_version


def county_series(series: DataFrame, area: DataFrame, measure: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The series that feed the fact: chosen ones of counties in the gazetteer."""
    counties = U.trimmed(gazetteer).select(F.col("GEOID").alias("geoid")).distinct()
    return U.choose_county_series(series, area, measure).select("series_id", "geoid", "measure_name").join(counties, "geoid", "left_semi")


def newest_landings(rows: DataFrame) -> DataFrame:
    """One row per series and month: its newest landing, of several at the same
    moment the one with the highest number.  A value without a number counts as
    NULL, also if an earlier landing had one."""
    # in a struct NULL is less than any number
    best = rows.groupBy("series_id", "date_id").agg(F.max(F.struct("landed_at", "value")).alias("best"))
    return best.select("series_id", "date_id", "best.landed_at", "best.value")


def merge_release(spark: SparkSession, batch: DataFrame, chosen: DataFrame, root: str) -> None:
    """Bring landed release rows into both tables under ``root``."""
    landed = newest_landings(U.observations(batch, also=("landed_at",))).persist()
    months = [row[0] for row in landed.select("date_id").distinct().collect()]  # at most 13 a year
    if months:
        known = read_version(spark, root, "observations", parts=months)
        merged = landed if known is None else newest_landings(known.unionByName(landed))
        merged = merged.persist()
        fact = U.pivot_observations(merged, chosen).withColumnRenamed("geoid", "geography_key")
        publish(spark, root, {"observations": merged, "fact": fact}, part="date_id", replaced=months)
        merged.unpersist()
    landed.unpersist()


def start_release_merge(spark: SparkSession, landing_dir: str, chosen: DataFrame, root: str, checkpoint_dir: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Take in the releases that landed since the last run, and stop.  A run that was
    cut off goes on from ``checkpoint_dir``."""
    reader = spark.readStream.schema(LAUS_RELEASES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda batch, _: merge_release(spark, batch, chosen, root)).trigger(availableNow=True).start())


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact as of the last batch that was finished."""
    return read_version(spark, root, "fact").select(*U.FACT_COLUMNS)
