"""labormart: a Spark-native labor-market warehouse.

Turns landed quarterly sector-employment files and county unemployment
series into monthly fact tables, builds calendar, geography, industry and
demographic dimensions, validates and publishes a star schema in Parquet,
and answers trend, ranking and data-quality reports -- all as DataFrame
plans that Spark partitions, shuffles and optimizes.
"""

__version__ = "0.1.0"
