"""Every value the monthly sector fact has held, with the time in which it held.

Each landing of a statewide file counts from the moment it landed until the file
landed again.  At any moment the fact takes a month's value from the first file
(by quarter and line) that has it.  So a value can begin and end with a landing of
its own file or of an earlier one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labormart.plans import employment as E
from labormart.operators.dedup import keep_first

KEYS = ["date_id", "state_code", "naics_code"]
COLUMNS = [*KEYS, "employment_count", "effective_from", "effective_to", "is_current"]


def landed_values(rows: DataFrame) -> DataFrame:
    """Values of every accepted landing: ``KEYS``, ``file_order``,
    ``employment_count`` and the span ``began`` to ``ended`` (NULL: still the
    file's latest)."""
    landing = F.concat_ws("@", "slice_file", F.unix_micros("landed_at"))
    sliced = E.select_slices(rows, "state").withColumns({"file": F.col("slice_file"), "slice_file": landing})
    following = Window.partitionBy("file").orderBy("landed_at")
    # a few landings for each file; rejected ones too, as they end the one before
    spans = (sliced.select("file", "slice_file", "landed_at").distinct()
             .select("slice_file", F.col("landed_at").alias("began"), F.lead("landed_at").over(following).alias("ended")))
    values = keep_first(E.landing_fact_rows(sliced), ["slice_file", *KEYS], ["file_order"], ["file_order", "employment_count"])
    return values.join(spans, "slice_file").drop("slice_file")


def sector_fact_history(rows: DataFrame) -> DataFrame:
    """One row per key and longest unbroken span with the same count (NULL equals
    NULL).  Spans of one key never overlap; ``effective_to`` is excluded."""
    values = landed_values(rows)
    moments = values.select(*KEYS, F.explode(F.array("began", "ended")).alias("moment")).where(F.col("moment").isNotNull()).distinct()
    valid = (F.col("began") <= F.col("moment")) & (F.col("ended").isNull() | (F.col("moment") < F.col("ended")))
    held = keep_first(moments.join(values, KEYS).where(valid), [*KEYS, "moment"], ["file_order"], ["employment_count"])
    # moments at which no file has the key end a span and begin none
    states = moments.join(held.withColumn("held", F.lit(True)), [*KEYS, "moment"], "left")
    in_time = Window.partitionBy(*KEYS).orderBy("moment")
    same = F.col("held").eqNullSafe(F.lag("held").over(in_time)) & F.col("employment_count").eqNullSafe(F.lag("employment_count").over(in_time))
    changes = states.withColumn("first", F.lag(F.lit(True)).over(in_time).isNull()).withColumn("same", same).where(F.col("first") | ~F.col("same"))
    spans = changes.withColumn("effective_to", F.lead("moment").over(in_time)).where("held")
    return spans.select(*KEYS, "employment_count", F.col("moment").alias("effective_from"), "effective_to", F.col("effective_to").isNull().alias("is_current"))


def fact_as_of(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The sector fact as it stood at ``moment``."""
    at = F.lit(moment)
    held = (F.col("effective_from") <= at) & (F.col("effective_to").isNull() | (at < F.col("effective_to")))
    return history.where(held).select(*KEYS, "employment_count")
