"""Reusable DataFrame operators: deduplication, reshaping, numbering and
validation, each written so that it partitions and aggregates on Spark."""
