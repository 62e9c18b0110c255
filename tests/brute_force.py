"""Straightforward single-machine versions of the sector rules.

They loop file by file over pandas frames, the way the rules read, and serve
as independent expectations for the Spark plans on small inputs.
"""

from __future__ import annotations

import calendar
import math
import re
from decimal import Decimal, InvalidOperation

import pandas as pd

KEPT = {11, 22, 23, 31, 44, 48, 51, 52, 54, 61, 62, 71, 72, 81, 92}
STATE_ORDER = ["AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "DC", "FL", "GA", "HI", "ID", "IL",
               "IN", "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE",
               "NV", "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD",
               "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY"]
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def num(text):
    if text is None:
        return None
    t = text.strip()
    if not NUM.match(t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def whole(text):
    v = num(text)
    if v is None or v != v.to_integral_value():
        return None
    return int(v)


def fractional(text):
    v = num(text)
    return v is not None and v != v.to_integral_value()


def sector(code):
    if code is None:
        return None
    start = code.split("-")[0][:2].strip()
    return int(start) if re.fullmatch(r"[+-]?[0-9]+", start) else None


def judge(rows: pd.DataFrame, level: int):
    """(reason or None, has_totals, used rows) for one file's rows."""
    rows = rows.drop_duplicates(["line_no"])
    if any(fractional(r[c]) for _, r in rows.iterrows()
           for c in ["own_code", "agglvl_code", "year", "qtr", "month1_emplvl",
                     "month2_emplvl", "month3_emplvl"]):
        return "fractional_value", False, None
    lev = rows["agglvl_code"].map(whole)
    at = rows[lev == level]
    for code in at["industry_code"]:
        if code is not None and "-" in code and sector(code) is None:
            return "bad_sector_code", False, None
    at = at.assign(naics=at["industry_code"].map(sector), own=at["own_code"].map(whole))
    kept = at[at["naics"].isin(KEPT)]
    has_tot = bool((kept["own"] == 0).any())
    used = kept[kept["own"] == 0] if has_tot else kept[kept["own"].isin([1, 2, 3, 5])]
    for _, r in used.iterrows():
        y, q = whole(r["year"]), whole(r["qtr"])
        if y is None or q is None or not 1 <= q <= 4:
            return "bad_period", has_tot, None
    return None, has_tot, used


def month_rows(used: pd.DataFrame, has_tot: bool):
    out = []
    if has_tot:
        for _, r in used.sort_values("line_no").iterrows():
            y, q = whole(r["year"]), whole(r["qtr"])
            for slot in (1, 2, 3):
                out.append((y, q, slot, r["naics"], whole(r[f"month{slot}_emplvl"]), r["line_no"]))
    else:
        groups = {}
        for _, r in used.sort_values("line_no").iterrows():
            k = (whole(r["year"]), whole(r["qtr"]), r["naics"])
            g = groups.setdefault(k, [0, 0, 0, r["line_no"]])
            for slot in (1, 2, 3):
                g[slot - 1] += whole(r[f"month{slot}_emplvl"]) or 0
        for (y, q, n), g in groups.items():
            for slot in (1, 2, 3):
                out.append((y, q, slot, n, g[slot - 1], g[3]))
    result = []
    for y, q, slot, n, level, line in out:
        m = (q - 1) * 3 + slot
        result.append((y * 10000 + m * 100 + calendar.monthrange(y, m)[1], n, level, line))
    return result


def sector_fact(rows: pd.DataFrame, pick=min, kind="state"):
    """Returns (fact rows as a set of tuples, rejects as dict file->reason)."""
    pat = (r"^([A-Z]{2})_([0-9]{4})_Q([0-9]+)\.csv$" if kind == "state"
           else r"^([A-Z]{2})_([0-9]{5})_([0-9]{4})_Q([0-9]+)\.csv$")
    level = 54 if kind == "state" else 74
    files = []
    for name in rows["slice_file"].unique():
        m = re.match(pat, name)
        if not m or m.group(1) not in STATE_ORDER:
            continue
        year = int(m.group(2 if kind == "state" else 3))
        quarter = int(m.group(3 if kind == "state" else 4))
        if 2019 <= year <= 2024:
            area = m.group(2) if kind == "county" else m.group(1)
            files.append((STATE_ORDER.index(m.group(1)), area, year, quarter, name))
    files.sort()
    fact, rejects, counts = {}, {}, {}
    for _, area, _, _, name in files:
        f = rows[rows["slice_file"] == name]
        f = f[f["landed_at"] == pick(f["landed_at"])]
        counts[name] = f["line_no"].nunique()
        reason, has_tot, used = judge(f, level)
        if reason:
            rejects[name] = reason
            continue
        for date_id, naics, lev, _ in month_rows(used, has_tot):
            key = (date_id, area, naics)
            if key not in fact:
                fact[key] = lev
    return fact, rejects, counts


def isnan(v):
    return v is None or (isinstance(v, float) and math.isnan(v))
