"""Session construction and the shared output folder.

Jobs that write (published tables, CSV exports, streaming progress) put
their files under one *output root*.  On a cluster that root must be a
shared folder; it is taken from the session so every executor sees the same
place:

1. ``spark.labormart.outputDir`` if set,
2. else ``spark.checkpoint.dir`` (the folder the cluster names for
   checkpoints),
3. else, only when Spark runs in local mode, a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.labormart.outputDir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "labormart",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time, ANSI casts (so a bad narrowing cast fails instead of
    silently wrapping), and adaptive execution: AQE measures shuffle output at
    run time, turns joins against small results into broadcast joins only when
    the measured size is under the threshold, coalesces small partitions and
    splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        spark.conf.set(key, conf[key])
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    A folder is only invented for local-mode sessions (tests, laptops); a
    cluster session without ``spark.checkpoint.dir`` is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="labormart-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/labormart-output"
    if not _is_local(spark):
        raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    folder = tempfile.mkdtemp(prefix="labormart-out-")
    spark.conf.set(OUTPUT_DIR_CONF, folder)
    return folder


def table_dir(spark: SparkSession, name: str) -> str:
    """The place under the output root where a table is kept from load to load
    (see :mod:`labormart.sources.versions`)."""
    return f"{output_root(spark).rstrip('/')}/tables/{name}"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the output root for one run of one job."""
    return f"{output_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


__all__ = ["build_session", "ensure_checkpoint_dir", "output_root", "table_dir", "fresh_output_dir"]
