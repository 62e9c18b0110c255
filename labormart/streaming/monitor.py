"""Running landing monitor over landed file rows, as a Structured Stream.

The report has one row per landing day:

* ``landings``: distinct landings of the day;
* ``rows``: rows of the day, repeats included;
* ``revisions``: landings whose file had landed at an earlier time;
* ``late``: first landings of a file whose quarter is at least two quarters
  before the latest quarter of any landing strictly earlier.

Beside it the monitor keeps every day's landings, every file's first landing and
every day's latest quarter, in parts by day and by quarter.  A batch reads and
writes only the parts it touches: its own days, the days of landings that turn out
not to be the first, and later days if an older landing brings a newer quarter.
All tables change together, with the number of the batch, so a batch that runs
again after a failure isn't counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labormart.operators.prefix import exclusive_running_max
from labormart.sources.tables import QCEW_ROWS
from labormart.sources.versions import publish, read_version

_ALL_DAYS = "all"


def _landing_quarter(slice_file):
    """Quarter index (year * 4 + quarter - 1) named by a file name."""
    tail = r"_([0-9]{4})_Q([0-9]+)\.csv$"
    year = F.regexp_extract(slice_file, tail, 1).try_cast("int")
    quarter = F.regexp_extract(slice_file, tail, 2).try_cast("int")
    return year * 4 + quarter - 1


def landings_of(batch: DataFrame) -> DataFrame:
    return batch.groupBy("slice_file", "landed_at").agg(F.count("*").alias("rows"))


def landing_day(landed_at: str = "landed_at") -> Column:
    """UTC calendar day from epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / 86400).cast("int"))


def daily_report(landings: DataFrame, first: DataFrame | None = None, before: DataFrame | None = None) -> DataFrame:
    """Per landing day: landings, rows, revisions and late first landings.

    If ``landings`` are only those of some days, ``first`` has the first landing of
    their files (``slice_file, first_landed``), and ``before`` the latest quarter
    of all landings before each day (``landing_day, before_q``)."""
    per = landings.groupBy("slice_file", "landed_at").agg(F.sum("rows").alias("rows"))
    if first is None:
        first = per.groupBy("slice_file").agg(F.min("landed_at").alias("first_landed"))
    per = per.join(first, "slice_file").withColumn("_q", _landing_quarter(F.col("slice_file")))
    latest_q = per.groupBy("landed_at").agg(F.max("_q").alias("_q"))
    per = per.join(exclusive_running_max(latest_q, "landed_at", "_q", "_prior_q").drop("_q"), "landed_at").withColumn("landing_day", landing_day())
    if before is not None:
        per = per.join(before, "landing_day", "left").withColumn("_prior_q", F.greatest("_prior_q", "before_q"))
    is_first = F.col("landed_at") == F.col("first_landed")
    late = is_first & (F.col("_q") <= F.col("_prior_q") - 2)
    return per.groupBy("landing_day").agg(
        F.count("*").alias("landings"), F.sum("rows").alias("rows"),
        F.count_if(~is_first).alias("revisions"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"))


def _values(df: DataFrame, column: str) -> list[str]:
    """Distinct values of a column of days or quarters, which are few."""
    return [row[0] for row in df.select(column).distinct().collect()]


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Count one batch of landed rows, once."""
    def known(table: str, parts: list[str], schema: str) -> DataFrame:
        found = read_version(spark, root, table, parts=parts)
        return spark.createDataFrame([], schema) if found is None else found

    days = known("days", [_ALL_DAYS], "landing_day date, latest_q int, batch_id long, part string").drop("part").persist()
    new = landings_of(batch).withColumns({"part": landing_day().cast("string"), "quarter": F.concat(F.lit("Q"), F.coalesce(_landing_quarter(F.col("slice_file")), F.lit(-1)))}).persist()
    if new.isEmpty() or not days.where(F.col("batch_id") >= batch_id).isEmpty():
        return
    landing = "slice_file string, landed_at timestamp, rows long, part string, quarter string"
    # first landings: a file of this batch can have had a later one so far
    firsts = known("files", _values(new, "quarter"), "slice_file string, first_landed timestamp, part string")
    earliest = new.groupBy("slice_file", F.col("quarter").alias("part")).agg(F.min("landed_at").alias("first_landed"))
    moved = firsts.join(earliest.select("slice_file", F.col("first_landed").alias("earlier")), "slice_file").where("earlier < first_landed")
    files = firsts.unionByName(earliest).groupBy("slice_file", "part").agg(F.min("first_landed").alias("first_landed"))
    # the latest quarter before each day; one row per day
    latest = new.groupBy(F.col("part").cast("date").alias("landing_day")).agg(F.max(_landing_quarter(F.col("slice_file"))).alias("latest_q"))
    all_days = days.drop("batch_id").unionByName(latest).groupBy("landing_day").agg(F.max("latest_q").alias("latest_q"))
    earlier_days = Window.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, -1)
    before = all_days.select("landing_day", F.max("latest_q").over(earlier_days).alias("before_q")).persist()
    had = days.select("landing_day", F.max("latest_q").over(earlier_days).alias("had_q"))
    raised = before.join(had, "landing_day").where(~F.col("before_q").eqNullSafe(F.col("had_q")))

    own = _values(new, "part")
    touched = sorted({*own, *_values(moved.select(landing_day("first_landed").cast("string").alias("part")), "part"),
                      *_values(raised.select(F.col("landing_day").cast("string").alias("part")), "part")})
    landings = known("landings", touched, landing).unionByName(new.select(*[c.split()[0] for c in landing.split(", ")]))
    landings = landings.groupBy("slice_file", "landed_at", "part", "quarter").agg(F.sum("rows").alias("rows")).persist()
    # files of other quarters that landed on the days touched
    quarters = [q for q in _values(landings, "quarter") if q not in _values(new, "quarter")]
    others = known("files", quarters, "slice_file string, first_landed timestamp, part string")
    files = files.unionByName(others).persist()
    report = daily_report(landings, files.drop("part"), before).withColumn("part", F.col("landing_day").cast("string"))
    publish(spark, root, {"landings": landings, "files": files, "report": report,
                          "days": all_days.select("*", F.lit(batch_id).cast("long").alias("batch_id"), F.lit(_ALL_DAYS).alias("part"))},
            part="part", replaced=[*touched, *_values(files, "part"), _ALL_DAYS])
    for table in (days, new, before, landings, files):
        table.unpersist()


def start_monitor(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  files_per_batch: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(QCEW_ROWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir).select("slice_file", "landed_at")
    return (stream.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, bid: process_batch(spark, df, bid, out_dir))
            .trigger(availableNow=True).start())


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The report as of the last batch that was finished."""
    return read_version(spark, root, "report").drop("part")
