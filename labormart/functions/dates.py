"""Calendar attributes of a date column.

All are built-in date expressions; month and day names come from
``date_format`` patterns (``MMMM``, ``EEEE``), which give full English names
under the default locale.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Economic eras by their last day (inclusive); later dates are the current period.
ECONOMIC_PERIODS = [
    ("Pre-Pandemic", "2020-03-10"),
    ("Pandemic Peak", "2021-06-30"),
    ("Recovery", "2022-12-31"),
    ("Post-Pandemic", "2023-12-31"),
]
CURRENT_PERIOD = "Current Period"

# Fixed-date holidays: (month, day, name); no observed-day shift.
FIXED_HOLIDAYS = [
    (1, 1, "New Year's Day"),
    (7, 4, "Independence Day"),
    (12, 25, "Christmas Day"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """``yyyyMMdd`` as int."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def key_to_date(k) -> Column:
    """``yyyyMMdd`` int to a date (NULL when it is not a valid date)."""
    return F.try_to_date(_col(k).cast("string"), "yyyyMMdd")


def economic_period(d) -> Column:
    col = _col(d)
    expr = None
    for name, last_day in ECONOMIC_PERIODS:
        cond = col <= F.lit(last_day).cast("date")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(CURRENT_PERIOD))


def holiday_name(d) -> Column:
    col = _col(d)
    expr = None
    for month, day, name in FIXED_HOLIDAYS:
        cond = (F.month(col) == month) & (F.dayofmonth(col) == day)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def sunday_week_of_year(d) -> Column:
    """Week number with weeks starting on Sunday; week 1 holds 1 January."""
    col = _col(d)
    jan1 = F.trunc(col, "year")
    return ((F.dayofyear(col) + F.dayofweek(jan1) - 2) / 7).cast("int") + 1


def week_of_month(d) -> Column:
    return ((F.dayofmonth(_col(d)) - 1) / 7).cast("int") + 1


def date_spine(spark, start: str, end: str, name: str = "full_date"):
    """One row per day from ``start`` to ``end`` inclusive (none if end < start).

    Built from ``range`` over day offsets, so the days are generated in
    parallel partitions and the span has no limit.
    """
    days = max((datetime.date.fromisoformat(end) - datetime.date.fromisoformat(start)).days + 1, 0)
    return spark.range(0, days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias(name))
