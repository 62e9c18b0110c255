"""Code rules of the two source systems.

* Sector codes of the quarterly employment files: the two-digit NAICS sector
  is the first two characters of the text before any hyphen.
* County series of the unemployment files: the five-digit county code is the
  first run of five digits in the area code, else in the series ID.
* Measure texts are classified into four labor measures by keyword rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labormart.functions.parsing import strip

# The fifteen two-digit NAICS sectors the sector fact keeps.
KEPT_SECTORS = [11, 22, 23, 31, 44, 48, 51, 52, 54, 61, 62, 71, 72, 81, 92]

# The four labor measures of the county fact, in output column order.
MEASURES = ["labor_force", "employed", "unemployed", "unemployment_rate"]

# Ownership codes whose levels add up to a total when no total row exists.
PART_OWNERSHIPS = [1, 2, 3, 5]

_INT_TEXT = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sector_start(code) -> Column:
    """First two characters of the text before the first hyphen, trimmed."""
    return strip(F.substring(F.substring_index(_col(code), "-", 1), 1, 2))


def sector_code(code) -> Column:
    """Two-digit sector as int: ``31-33`` gives 31, ``541`` 54, ``5`` 5,
    `` 54`` 5 (the two characters are `` 5``), ``xx`` and empty give NULL."""
    start = sector_start(code)
    return F.when(start.rlike(_INT_TEXT), start.try_cast("int"))


def bad_hyphenated_sector(code) -> Column:
    """True for a hyphenated code whose start is not an integer (``ab-c``)."""
    col = _col(code)
    return F.coalesce(col.contains("-") & ~sector_start(col).rlike(_INT_TEXT), F.lit(False))


def is_kept_sector(sector) -> Column:
    return F.coalesce(_col(sector).isin(KEPT_SECTORS), F.lit(False))


def first_five_digits(c) -> Column:
    """First run of five consecutive ASCII digits, NULL when there is none."""
    return F.regexp_substr(_col(c), F.lit("[0-9]{5}"))


def county_geoid(area_code, series_id) -> Column:
    """County FIPS from the area code, falling back to the series ID."""
    return F.coalesce(first_five_digits(area_code), first_five_digits(series_id))


def classify_measure(text) -> Column:
    """One of the four measure names by ordered keyword rules, else NULL.

    On lowercased, trimmed text, first match wins: ``unemploy`` and ``rate``
    is unemployment_rate; ``labor`` and ``force`` labor_force; ``unemploy``
    unemployed; ``employ`` without ``rate`` employed.
    """
    t = F.lower(strip(text))
    return (F.when(t.contains("unemploy") & t.contains("rate"), F.lit("unemployment_rate"))
            .when(t.contains("labor") & t.contains("force"), F.lit("labor_force"))
            .when(t.contains("unemploy"), F.lit("unemployed"))
            .when(t.contains("employ") & ~t.contains("rate"), F.lit("employed")))


def season_rank(seasonal) -> Column:
    """Preference of a series: adjusted (S) 1, unadjusted (U) 2, else 99."""
    s = F.upper(_col(seasonal))
    return F.when(s == "S", 1).when(s == "U", 2).otherwise(99)
