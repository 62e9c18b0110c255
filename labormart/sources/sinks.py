"""Writers for published outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed comma-separated text into the folder ``path``,
    replacing earlier output.  Values are written as their decimal text and
    NULL as an empty field; there is no index column."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    (text.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("nullValue", "").option("emptyValue", "").csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV folder back as text columns (empty fields as NULL;
    doubled quotes inside quoted fields, as :func:`export_csv` writes them,
    read as one quote)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.option("header", True).option("escape", '"').schema(schema)
            .csv(path))
