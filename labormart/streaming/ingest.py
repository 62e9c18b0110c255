"""Incremental sector ingest over a landing folder, as a Structured Stream.

Landed file rows arrive as Parquet files in a landing folder.  A file-source
stream picks up new files only (its checkpoint remembers what it read), and
each micro-batch is handled by :func:`process_landings` through
``foreachBatch``:

* a statewide file name is taken once, at its earliest landing; later
  landings of the same name are ignored (a landing that turns out to be
  earlier than the one taken replaces it, so arrival order does not matter);
* the taken landing is judged by the sector rules; an accepted file's
  monthly rows are written to ``slices/``, a rejected file's rows, with the
  reason, to ``quarantine/``, and every judgement to ``judged/``;
* every output is partitioned by ``slice_file`` and written with dynamic
  partition overwrite, so replaying a micro-batch after a failure rewrites
  the same partitions instead of adding rows;
* the names taken are recorded in ``seen/`` under the batch's own partition,
  written last, so a replayed batch recomputes exactly what it did before.

The sector fact is :func:`read_fact`: the stored per-file rows with the same
cross-file keep-first as the batch job, so after all files have arrived it
equals the batch fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labormart.plans import employment as E
from labormart.sources.tables import QCEW_ROWS, read_if_written


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def taken_landings(spark: SparkSession, out_dir: str, before_batch: int) -> DataFrame | None:
    """``slice_file, landed_at`` taken by batches before ``before_batch``."""
    seen = read_if_written(spark, f"{out_dir}/seen")
    if seen is None:
        return None
    return (seen.where(F.col("batch_id") < before_batch)
            .groupBy("slice_file").agg(F.min("landed_at").alias("landed_at")))


def process_landings(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Handle one micro-batch of landed rows (idempotent per ``batch_id``)."""
    rows = E.select_slices(batch.select(*QCEW_ROWS.fieldNames()), "state")
    rows = rows.select(*QCEW_ROWS.fieldNames())
    earliest = rows.groupBy("slice_file").agg(F.min("landed_at").alias("landed_at"))
    taken = taken_landings(spark, out_dir, batch_id)
    if taken is not None:
        # new names, an earlier landing than the one taken before, or more rows of that one
        earliest = (earliest.join(taken.withColumnRenamed("landed_at", "_taken"), "slice_file", "left")
                    .where(F.col("_taken").isNull() | (F.col("landed_at") <= F.col("_taken")))
                    .drop("_taken"))
    earliest = earliest.cache()
    if earliest.limit(1).count() == 0:
        earliest.unpersist()
        return
    fresh = rows.join(earliest, ["slice_file", "landed_at"], "left_semi")
    _overwrite_partitions(fresh.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/landed", "batch_id")
    # a landing can be split over batches: it is judged with all its rows so far, out
    # of the few batches that brought any
    batches = [batch_id]
    if taken is not None:
        seen = spark.read.parquet(f"{out_dir}/seen").where(F.col("batch_id") < batch_id)
        batches += [row[0] for row in seen.join(earliest, ["slice_file", "landed_at"], "left_semi").select("batch_id").distinct().collect()]
    landed = spark.read.parquet(f"{out_dir}/landed").where(F.col("batch_id").isin(batches))
    chosen = landed.join(earliest, ["slice_file", "landed_at"], "left_semi").select(*rows.columns)
    per_slice, judged = E.slice_fact_rows(chosen)
    judged = judged.cache()
    accepted = judged.where(F.col("reason").isNull()).select("slice_file")
    # accepted files: monthly rows; every judged file keeps one empty marker row so
    # its partition is overwritten even if it has no rows now
    fact_rows = per_slice.join(accepted, "slice_file", "left_semi").select(
        "file_order", "date_id", "state_code", "naics_code", "employment_count", "slice_file")
    markers = judged.select(
        F.lit(None).cast("bigint").alias("file_order"), F.lit(None).cast("int").alias("date_id"),
        F.lit(None).cast("string").alias("state_code"), F.lit(None).cast("int").alias("naics_code"),
        F.lit(None).cast("bigint").alias("employment_count"), "slice_file")
    _overwrite_partitions(fact_rows.unionByName(markers), f"{out_dir}/slices", "slice_file")
    rejected = judged.select("slice_file", "reason", "row_count")
    _overwrite_partitions(rejected, f"{out_dir}/judged", "slice_file")
    bad = judged.where(F.col("reason").isNotNull()).select("slice_file", "reason")
    quarantined = (chosen.join(bad, "slice_file")
                   .dropDuplicates(["slice_file", "line_no"])
                   .select("line_no", "landed_at", "reason", "slice_file"))
    # accepted files get a marker row, so a file taken again never keeps stale rows
    passed = accepted.select(F.lit(None).cast("int").alias("line_no"),
                             F.lit(None).cast("timestamp").alias("landed_at"),
                             F.lit(None).cast("string").alias("reason"), "slice_file")
    _overwrite_partitions(quarantined.unionByName(passed), f"{out_dir}/quarantine", "slice_file")
    _overwrite_partitions(earliest.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/seen",
                          "batch_id")
    judged.unpersist()
    earliest.unpersist()


def start_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume, from ``checkpoint_dir``) the incremental ingest."""
    reader = spark.readStream.schema(QCEW_ROWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: process_landings(spark, df, bid, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sector fact from everything ingested so far."""
    slices = spark.read.parquet(f"{out_dir}/slices").where(F.col("date_id").isNotNull())
    return E.dedup_slice_rows(slices)


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    judged = spark.read.parquet(f"{out_dir}/judged")
    return judged.where(F.col("reason").isNotNull()).select("slice_file", "reason", "row_count")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined rows (empty, with the right columns, when none)."""
    q = read_if_written(spark, f"{out_dir}/quarantine")
    if q is None:
        return spark.createDataFrame([], "slice_file string, line_no int, landed_at timestamp, "
                                         "reason string")
    return q.where(F.col("reason").isNotNull()).select("slice_file", "line_no", "landed_at",
                                                       "reason")
