"""Tables that are replaced as a whole at a stable path, one version after another.

A load writes its files to a new folder under ``root/data`` and then adds one small
marker file to ``root/versions`` that lists the folders of every table.  Readers
follow the newest marker.  So a load that fails or stops halfway leaves the
version before it in place, several tables change together, and whoever has
begun to read a version can finish.  Nothing is overwritten or deleted; folders
that no kept version names may be removed by the store's own rules.

A table can be kept in parts, such as months.  A later load then writes only the
parts it replaces, and its marker takes the others over from the version before.

One writer at a time is assumed for each root.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labormart.sources.tables import read_if_written

_MARKER = "version long, table string, part string, folder string, schema string"
_PART = "_part"


def _newest(spark: SparkSession, root: str, before: int | None = None) -> list:
    """Entries of the newest marker: one row for each table, or part of a table."""
    markers = read_if_written(spark, f"{root}/versions")
    if markers is None:
        return []
    if before is not None:
        markers = markers.where(F.col("version") < before)
    newest = markers.agg(F.max("version")).first()[0]
    return markers.where(F.col("version") == newest).collect()


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the newest version, 0 before the first."""
    entries = _newest(spark, root)
    return entries[0]["version"] if entries else 0


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], part: str | None = None,
            replaced: Iterable[object] | None = None, check: Callable[[dict[str, DataFrame]], None] | None = None) -> int:
    """Write ``tables`` as the next version under ``root`` and return its number.

    Without ``part``, the version consists of these tables alone.  With it, rows are
    kept by the value of that column (text or whole numbers, no NULL): the parts in
    ``replaced`` (all by default) get these rows, or vanish if there are none, and
    other parts and tables stay.

    ``check`` gets the tables as written, before any reader sees them; if it raises
    an error, the version before stays.
    """
    before = _newest(spark, root)
    gone = None if replaced is None else {str(p) for p in replaced}
    folder = uuid.uuid4().hex
    entries = [e[1:] for e in before if part and not (e["table"] in tables and (gone is None or e["part"] in gone))]
    for name, df in tables.items():
        path, schema = f"{root}/data/{folder}/{name}", df.schema.json()
        if part is None:
            df.write.parquet(path)
            entries.append((name, None, folder, schema))
            continue
        # the column stays in the files too, so parts can be read without their folder names
        df.withColumn(_PART, F.col(part).cast("string")).hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
        written = spark.read.schema(T.StructType([T.StructField(_PART, T.StringType())])).parquet(path).distinct().collect()
        entries += [(name, row[0], folder, schema) for row in written]
        entries.append((name, None, None, schema))  # the table exists, even without rows
    if check:
        check({name: spark.read.schema(df.schema).parquet(f"{root}/data/{folder}/{name}").select(*df.columns) for name, df in tables.items()})
    version = (before[0]["version"] if before else 0) + 1
    marker = spark.createDataFrame([(version, *e) for e in dict.fromkeys(map(tuple, entries))], _MARKER)
    marker.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def read_version(spark: SparkSession, root: str, table: str, version: int | None = None,
                 parts: Iterable[object] | None = None) -> DataFrame | None:
    """``table`` as of ``version`` (the newest by default), or None if that has no
    such table.  With ``parts``, only the files of those parts are read."""
    entries = [e for e in _newest(spark, root, None if version is None else version + 1) if e["table"] == table]
    if not entries:
        return None
    schema = T.StructType.fromJson(json.loads(entries[0]["schema"]))
    wanted = None if parts is None else {str(p) for p in parts}
    paths = [f"{root}/data/{e['folder']}/{table}" + (f"/{_PART}={e['part']}" if e["part"] is not None else "")
             for e in entries if e["folder"] and (wanted is None or e["part"] in wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_table(df: DataFrame, root: str, table: str = "rows") -> DataFrame:
    """Load ``df`` in place of the previous load under ``root``, and read it back."""
    publish(df.sparkSession, root, {table: df})
    return read_version(df.sparkSession, root, table)
