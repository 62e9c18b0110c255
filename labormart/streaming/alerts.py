"""Counties whose newest unemployment rate jumped, as known when it landed.

Releases are read as a stream into two tables that change together: the ``landings`` of
every series and month, and the ``alerts``.  A landing can only change the alerts of its
own month and of the one after, so a batch reads and writes those alone.  Alerts follow from all
landings whatever their order, so a release that is read late corrects them, and a batch
that is run twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labormart.plans import unemployment as U
from labormart.sources.tables import LAUS_RELEASES
from labormart.sources.versions import publish, read_version

ALERT_COLUMNS = ["series_id", "geoid", "date_id", "landed_at", "rate", "previous_rate", "change"]


def _next_month(date_id: Column) -> Column:
    return F.when(date_id % 100 == 12, date_id + 89).otherwise(date_id + 1)


def rate_alerts(landings: DataFrame, threshold: float = 1.0) -> DataFrame:
    """First landed rates that lie at least ``threshold`` points above the month before,
    by the newest landing that month had then.  ``landings`` has ``series_id, geoid,
    date_id, landed_at, value`` (decimal), one row for each moment."""
    first = landings.groupBy("series_id", "geoid", "date_id").agg(F.min(F.struct("landed_at", "value")).alias("first"))
    earlier = landings.select("series_id", _next_month(F.col("date_id")).alias("date_id"), F.struct("landed_at", "value").alias("earlier"))
    known = (first.join(earlier, ["series_id", "date_id"]).where("earlier.landed_at <= first.landed_at")
             .groupBy("series_id", "geoid", "date_id").agg(F.first("first").alias("first"), F.max("earlier").alias("earlier")))
    change = F.col("first.value") - F.col("earlier.value")
    return known.where(change >= F.lit(str(threshold)).cast("decimal(9,6)")).select(
        "series_id", "geoid", "date_id", "first.landed_at", F.col("first.value").cast("double").alias("rate"),
        F.col("earlier.value").cast("double").alias("previous_rate"), change.cast("double").alias("change"))


def _distinct_landings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("series_id", "geoid", "date_id", "landed_at").agg(F.max("value").alias("value"))


def take_release(spark: SparkSession, batch: DataFrame, rates: DataFrame, root: str, threshold: float = 1.0) -> None:
    """Bring landed release rows into both tables.  ``rates`` has the ``series_id`` and ``geoid``
    of the rate series; values without a number count as not landed."""
    numbers = U.observations(batch, months_only=True, also=("landed_at",)).where("value is not null").join(rates, "series_id")
    landed = _distinct_landings(numbers.withColumn("value", F.col("value").cast("decimal(18,6)"))).persist()
    months = [row[0] for row in landed.select("date_id").distinct().collect()]  # at most 12 a year
    if months:
        touched = {m + step for m in months for step in (0, 89 if m % 100 == 12 else 1)}
        around = touched | {m - (89 if m % 100 == 1 else 1) for m in months}
        known = read_version(spark, root, "landings", parts=around)
        merged = (landed if known is None else _distinct_landings(known.unionByName(landed))).persist()
        affected = F.col("date_id").isin(*touched)
        publish(spark, root, {"landings": merged.where(affected), "alerts": rate_alerts(merged, threshold).where(affected)}, part="date_id", replaced=touched)
        merged.unpersist()
    landed.unpersist()


def start_rate_alerts(spark: SparkSession, landing_dir: str, rates: DataFrame, root: str, checkpoint_dir: str, threshold: float = 1.0) -> StreamingQuery:
    """Take in the releases that landed since the last run, and stop.  A run that was cut
    off goes on from ``checkpoint_dir``."""
    return (spark.readStream.schema(LAUS_RELEASES).parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda batch, _: take_release(spark, batch, rates, root, threshold)).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as of the last batch that was finished."""
    return read_version(spark, root, "alerts").select(*ALERT_COLUMNS)
