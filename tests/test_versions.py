"""Versioned tables: what readers see before, during and after a load."""

import pytest
from pyspark.sql import functions as F

from labormart.sources.versions import current_version, publish, read_version, replace_table


def _values(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_load_replaces_the_one_before(spark, tmp_path):
    root = str(tmp_path)
    assert current_version(spark, root) == 0 and read_version(spark, root, "rows") is None
    first = replace_table(spark.range(3), root)
    second = replace_table(spark.range(5), root)
    assert current_version(spark, root) == 2
    assert (first.count(), second.count(), read_version(spark, root, "rows").count()) == (3, 5, 5)
    assert read_version(spark, root, "rows", version=1).count() == 3


def test_a_load_can_read_what_it_replaces(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(3), root)
    replace_table(read_version(spark, root, "rows").where("id > 0"), root)
    assert _values(read_version(spark, root, "rows")) == [(1,), (2,)]


def test_a_failed_load_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    publish(spark, root, {"a": spark.range(1), "b": spark.range(1)})
    # the first table is written, the second fails, so no marker follows
    with pytest.raises(Exception, match="broken row"):
        publish(spark, root, {"a": spark.range(9), "b": spark.range(9).select(F.raise_error(F.lit("broken row")).alias("id"))})
    assert current_version(spark, root) == 1
    assert read_version(spark, root, "a").count() == read_version(spark, root, "b").count() == 1
    publish(spark, root, {"a": spark.range(2), "b": spark.range(2)})
    assert read_version(spark, root, "a").count() == read_version(spark, root, "b").count() == 2


def test_only_named_parts_are_replaced(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "month int, name string")
    publish(spark, root, {"rows": rows}, part="month")
    publish(spark, root, {"rows": spark.createDataFrame([(2, "new")], rows.schema)}, part="month", replaced=[2, 3])
    assert _values(read_version(spark, root, "rows")) == [(1, "a"), (1, "b"), (2, "new")]
    assert _values(read_version(spark, root, "rows", parts=[2, 3])) == [(2, "new")]
    publish(spark, root, {"rows": rows.limit(0)}, part="month")
    assert read_version(spark, root, "rows").schema == rows.schema and read_version(spark, root, "rows").count() == 0


def test_tables_without_rows_keep_their_columns(spark, tmp_path):
    assert replace_table(spark.range(3).where("id > 5"), str(tmp_path)).columns == ["id"]
