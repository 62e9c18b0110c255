"""Run reference SQL with DuckDB over the same Parquet tables and compare."""

import math

import duckdb

TABLES = ["labor_statistics", "industry_staging", "geo_staging", "demo_staging",
          "qcew_area_rows", "laus_series", "laus_measure", "laus_area", "laus_county_data",
          "county_gazetteer"]


def run_sql(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows_equal(got, expected, ordered=False) -> bool:
    a = [tuple(_norm(v) for v in r) for r in got]
    b = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    return a == b
