"""Monthly employment by area and two-digit sector from landed quarterly files.

A landed file (a *slice*) holds one area's rows for one quarter: statewide
files are named ``ST_yyyy_Qq.csv`` and county files ``ST_fffff_yyyy_Qq.csv``.
Each row carries three monthly employment levels.  The job:

1. takes each file's earliest landing (later landings are revisions, handled
   by :func:`latest_landings` and the merge job), rows repeated once;
2. judges every file as a whole -- a fractional number, a broken hyphenated
   sector code, or a used row without a valid year/quarter rejects the file;
3. keeps sector-level rows of the fifteen kept sectors, and per file uses
   the ownership-0 totals if the file has any, else sums ownerships 1, 2, 3
   and 5 (missing levels count as 0);
4. turns the three months of each quarter into monthly rows keyed by the
   month's last day (``yyyyMMdd``) and keeps, per key, the row of the first
   file in file order and then line order.

Everything is a handful of aggregations: per-file facts are a partial
``groupBy(slice_file)`` (a huge file never lands in one task), they are
joined back to rows as a small side, and the final keep-first is a partial
``min(struct)`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labormart.functions.codes import (KEPT_SECTORS, PART_OWNERSHIPS, bad_hyphenated_sector,
                                       is_kept_sector, sector_code)
from labormart.functions.parsing import is_number_text, number, strip, whole_number, whole_of
from labormart.functions.states import STATE_CODES
from labormart.operators.dedup import keep_first

SOURCE_SYSTEM = "QCEW sector (summed ownerships)"
FIRST_YEAR, LAST_YEAR = 2019, 2024

STATE_LEVEL, COUNTY_LEVEL = 54, 74

_STATE_FILE = r"^([A-Za-z]{2})_([0-9]{4})_Q([0-9]+)\.csv$"
_COUNTY_FILE = r"^([A-Za-z]{2})_([0-9]{5})_([0-9]{4})_Q([0-9]+)\.csv$"
_NUMERIC_COLUMNS = ["own_code", "agglvl_code", "year", "qtr",
                    "month1_emplvl", "month2_emplvl", "month3_emplvl"]
MONTH_COLUMNS = ["month1_emplvl", "month2_emplvl", "month3_emplvl"]

FACT_COLUMNS = ["date_id", "state_code", "naics_code", "employment_count", "source_system"]
REASONS = ["fractional_value", "bad_sector_code", "bad_period"]


# ---------------------------------------------------------------- file names
def file_area_kind(slice_file="slice_file") -> Column:
    f = F.col(slice_file) if isinstance(slice_file, str) else slice_file
    return (F.when(f.rlike(_STATE_FILE), F.lit("state"))
            .when(f.rlike(_COUNTY_FILE), F.lit("county")))


def with_file_keys(rows: DataFrame) -> DataFrame:
    """Add the keys a file name carries: state, area kind, year, quarter and
    the five-digit area code (``SS000`` statewide, the county code else)."""
    f = F.col("slice_file")
    kind = file_area_kind(f)
    tail = r"_([0-9]{4})_Q([0-9]+)\.csv$"
    return rows.select(
        "*",
        F.substring_index(f, "_", 1).alias("state_code"),
        kind.alias("area_kind"),
        F.regexp_extract(f, tail, 1).try_cast("int").alias("file_year"),
        F.regexp_extract(f, tail, 2).try_cast("int").alias("file_quarter"),
        F.when(kind == "county", F.regexp_extract(f, _COUNTY_FILE, 2)).alias("file_area"),
    )


def scan_slices(rows: DataFrame) -> DataFrame:
    """Tag every landed row with what its file name says (repeats kept)."""
    tagged = with_file_keys(rows)
    return tagged.select(
        "slice_file", "line_no", "landed_at", "state_code", "area_kind", "file_year",
        "file_quarter",
        F.coalesce(strip("year") == F.col("file_year").cast("string"), F.lit(False))
        .alias("year_matches"))


# ----------------------------------------------------------------- landings
def _landing(rows: DataFrame, pick) -> DataFrame:
    chosen = rows.groupBy("slice_file").agg(pick("landed_at").alias("landed_at"))
    return rows.join(chosen, ["slice_file", "landed_at"], "left_semi")


def first_landings(rows: DataFrame) -> DataFrame:
    """Rows of each file's earliest landing (copies not yet removed)."""
    return _landing(rows, F.min)


def latest_landings(rows: DataFrame) -> DataFrame:
    """Rows of each file's latest landing (copies not yet removed)."""
    return _landing(rows, F.max)


def select_slices(rows: DataFrame, kind: str = "state",
                  first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Rows of statewide (or county) files of the 51 areas within the years."""
    tagged = with_file_keys(rows)
    return tagged.where((F.col("area_kind") == kind)
                        & F.col("file_year").between(first_year, last_year)
                        & F.col("state_code").isin(STATE_CODES))


# ------------------------------------------------------------------ parsing
def parse_rows(rows: DataFrame, level: int, also: tuple[str, ...] = ()) -> DataFrame:
    """Parsed columns and per-row rule flags used by the sector rules, and the
    columns named in ``also`` as they are.

    Each numeric text is parsed to a decimal once; the whole-number value and
    the fractional flag are both read off that decimal."""
    decimals = rows.select(
        "slice_file", "line_no", "landed_at", "state_code", "file_year", "file_quarter",
        "file_area", "industry_code", *also,
        *[number(c).alias(f"_d_{c}") for c in _NUMERIC_COLUMNS])
    frac = F.lit(False)
    for c in _NUMERIC_COLUMNS:
        frac = frac | F.coalesce(F.col(f"_d_{c}") != F.floor(f"_d_{c}"), F.lit(False))
    parsed = decimals.select(
        "slice_file", "line_no", "landed_at", "state_code", "file_year", "file_quarter",
        "file_area", *also,
        whole_of("_d_own_code").alias("own"),
        whole_of("_d_agglvl_code").alias("level"),
        whole_of("_d_year").alias("row_year"),
        whole_of("_d_qtr").alias("row_qtr"),
        *[whole_of(f"_d_{c}").alias(f"m{i + 1}") for i, c in enumerate(MONTH_COLUMNS)],
        sector_code("industry_code").alias("naics_code"),
        bad_hyphenated_sector("industry_code").alias("_hyphen_bad"),
        frac.alias("fractional"),
    )
    at_level = F.coalesce(F.col("level") == level, F.lit(False))
    kept = at_level & is_kept_sector("naics_code")
    bad_period = (F.col("row_year").isNull() | F.col("row_qtr").isNull()
                  | ~F.col("row_qtr").between(1, 4))
    return parsed.select(
        "*",
        (at_level & F.col("_hyphen_bad")).alias("bad_sector"),
        kept.alias("kept"),
        F.coalesce(kept & (F.col("own") == 0), F.lit(False)).alias("is_total"),
        F.coalesce(kept & F.col("own").isin(PART_OWNERSHIPS), F.lit(False)).alias("is_part"),
        F.coalesce(bad_period, F.lit(True)).alias("bad_period"),
    ).drop("_hyphen_bad")


def judge_files(parsed: DataFrame) -> DataFrame:
    """One row per file: ``reason`` (NULL when accepted), ``has_totals`` and
    ``row_count`` (distinct lines).  A partial aggregate per file."""
    agg = parsed.groupBy("slice_file").agg(
        F.bool_or("fractional").alias("_frac"),
        F.bool_or("bad_sector").alias("_sector"),
        F.bool_or("is_total").alias("has_totals"),
        F.bool_or(F.col("is_total") & F.col("bad_period")).alias("_period_total"),
        F.bool_or(F.col("is_part") & F.col("bad_period")).alias("_period_part"),
        F.count_distinct("line_no").alias("row_count"),
    )
    period = F.when(F.col("has_totals"), F.col("_period_total")).otherwise(F.col("_period_part"))
    reason = (F.when(F.col("_frac"), F.lit(REASONS[0]))
              .when(F.col("_sector"), F.lit(REASONS[1]))
              .when(F.coalesce(period, F.lit(False)), F.lit(REASONS[2])))
    return agg.select("slice_file", reason.alias("reason"),
                      F.coalesce("has_totals", F.lit(False)).alias("has_totals"), "row_count")


def month_end_key(year, month) -> Column:
    """``yyyyMMdd`` of the month's last day, leap years included, computed
    arithmetically so odd years never raise."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30).otherwise(31))
    return (y * 10000 + m * 100 + days).try_cast("int")


def monthly_levels(wide: DataFrame, ids: list[str]) -> DataFrame:
    """Three month columns ``m1..m3`` to one row per month slot, NULLs kept."""
    long = wide.unpivot(ids, ["m1", "m2", "m3"], "slot_name", "level")
    return long.select(*ids, F.substring("slot_name", 2, 1).cast("int").alias("slot"), "level")


def file_order(file_year="file_year", file_quarter="file_quarter", line_no="line_no") -> Column:
    """One ``bigint`` that orders rows by file year, file quarter, then line.

    Candidates for one fact key always share the area prefix of the file
    name, so this is file-name order followed by line order."""
    return (F.col(file_year).cast("bigint") * 100_000_000_000
            + F.col(file_quarter).cast("bigint") * 10_000_000_000
            + F.col(line_no).cast("bigint"))


def sector_rows(parsed: DataFrame, judged: DataFrame) -> DataFrame:
    """Quarterly sector rows per accepted file after the ownership choice:
    totals as given, or the parts summed (missing levels as 0).

    Copies of a line are identical, so totals keep them (the later
    keep-first picks one) and parts collapse them with a per-line ``max``
    before summing -- two hash aggregates instead of a sort-based distinct.
    """
    accepted = judged.where(F.col("reason").isNull()).select("slice_file", "has_totals")
    rows = parsed.where(F.col("is_total") | F.col("is_part")).join(accepted, "slice_file")
    keys = ["slice_file", "state_code", "file_area", "file_year", "file_quarter", "row_year",
            "row_qtr", "naics_code"]
    totals = rows.where(F.col("has_totals") & F.col("is_total")).select(
        *keys, "line_no", "m1", "m2", "m3")
    lines = (rows.where(~F.col("has_totals") & F.col("is_part"))
             .groupBy(*keys, "line_no")
             .agg(*[F.max(m).alias(m) for m in ("m1", "m2", "m3")]))
    parts = lines.groupBy(*keys).agg(
        F.min("line_no").alias("line_no"),
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in ("m1", "m2", "m3")])
    return totals.unionByName(parts)


def monthly_sector_rows(quarterly: DataFrame) -> DataFrame:
    """Monthly rows with ``date_id`` from the row's own year and quarter."""
    long = monthly_levels(quarterly, ["slice_file", "state_code", "file_area", "file_year",
                                      "file_quarter", "row_year", "row_qtr", "naics_code",
                                      "line_no"])
    month = (F.col("row_qtr") - 1) * 3 + F.col("slot")
    return long.select("*", month_end_key("row_year", month).alias("date_id"))


def _sector_fact(rows: DataFrame, kind: str, level: int, landing) -> tuple[DataFrame, DataFrame, DataFrame]:
    sliced = landing(select_slices(rows, kind))
    parsed = parse_rows(sliced, level)
    judged = judge_files(parsed)
    monthly = monthly_sector_rows(sector_rows(parsed, judged))
    return monthly, judged, parsed


def industry_employment_fact(rows: DataFrame, landing=first_landings) -> tuple[DataFrame, DataFrame]:
    """The statewide monthly sector fact and the rejected files.

    Returns ``(fact, rejects)``: fact columns are ``date_id, state_code,
    naics_code, employment_count, source_system``; rejects are
    ``slice_file, reason, row_count``.
    """
    monthly, judged, _ = _sector_fact(rows, "state", STATE_LEVEL, landing)
    fact = keep_first(monthly, ["date_id", "state_code", "naics_code"], [file_order()], ["level"])
    fact = fact.select("date_id", "state_code", "naics_code",
                       F.col("level").alias("employment_count"),
                       F.lit(SOURCE_SYSTEM).alias("source_system"))
    return fact, rejected_files(judged)


def rejected_files(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select("slice_file", "reason", "row_count")


def landing_fact_rows(sliced: DataFrame) -> DataFrame:
    """Monthly rows of accepted files from rows that :func:`select_slices` gave,
    with ``slice_file`` as what tells one file, or one landing, from another."""
    parsed = parse_rows(sliced, STATE_LEVEL)
    monthly = monthly_sector_rows(sector_rows(parsed, judge_files(parsed)))
    return monthly.select("slice_file", file_order().alias("file_order"), "date_id", "state_code",
                          "naics_code", F.col("level").alias("employment_count"))


def slice_fact_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Monthly fact rows per statewide file *before* the cross-file
    keep-first, with ``slice_file`` and ``line_no``; used by incremental and
    merge jobs that store rows per file and deduplicate when read."""
    monthly, judged, _ = _sector_fact(rows, "state", STATE_LEVEL, lambda d: d)
    return monthly.select("slice_file", file_order().alias("file_order"), "date_id",
                          "state_code", "naics_code",
                          F.col("level").alias("employment_count")), judged


def dedup_slice_rows(per_slice: DataFrame) -> DataFrame:
    """Final keep-first over per-file fact rows: first file, then line."""
    fact = keep_first(per_slice, ["date_id", "state_code", "naics_code"], ["file_order"],
                      ["employment_count"])
    return fact.select("date_id", "state_code", "naics_code", "employment_count",
                       F.lit(SOURCE_SYSTEM).alias("source_system"))


def county_industry_employment_fact(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same rules over county files (level 74): one row per county,
    month-end date and sector.  Returns ``(fact, rejects)``."""
    monthly, judged, _ = _sector_fact(rows, "county", COUNTY_LEVEL, first_landings)
    fact = keep_first(monthly, ["date_id", "file_area", "naics_code"], [file_order()],
                      ["state_code", "level"])
    fact = fact.select("date_id", F.col("file_area").alias("area_fips"), "state_code",
                       "naics_code", F.col("level").alias("employment_count"))
    return fact, rejected_files(judged)


def ownership_reconciliation(rows: DataFrame) -> DataFrame:
    """Sector totals versus the sum of ownerships 1, 2, 3, 5 per statewide
    file, sector and month slot, for accepted files that carry both."""
    sliced = first_landings(select_slices(rows, "state"))
    parsed = parse_rows(sliced, STATE_LEVEL)
    judged = judge_files(parsed).where(F.col("reason").isNull()).select("slice_file")
    used = parsed.where(F.col("is_total") | F.col("is_part")).join(judged, "slice_file")
    long = monthly_levels(used, ["slice_file", "naics_code", "line_no", "is_total"])
    # copies of a line are identical: collapse them before summing parts
    lines = long.groupBy("slice_file", "naics_code", "slot", "line_no", "is_total").agg(
        F.max("level").alias("level"))
    agg = lines.groupBy("slice_file", "naics_code", "slot").agg(
        F.min_by(F.col("level"), F.when(F.col("is_total"), F.col("line_no"))).alias("_total_level"),
        F.count_if("is_total").alias("_totals"),
        F.count_if(~F.col("is_total")).alias("_parts"),
        F.sum(F.when(~F.col("is_total"), F.coalesce("level", F.lit(0)))).alias("parts_level"),
    )
    out = agg.where((F.col("_totals") > 0) & (F.col("_parts") > 0))
    return out.select("slice_file", "naics_code", "slot",
                      F.col("_total_level").alias("total_level"),
                      F.col("parts_level").cast("bigint").alias("parts_level"),
                      (F.col("_total_level") - F.col("parts_level")).cast("bigint").alias("difference"))


def slice_landing_profile(rows: DataFrame) -> DataFrame:
    """Per landed file: landings, first/last landing, rows and sector rows of
    the first landing, whether it has ownership-0 sector rows, and rows with
    an unparseable month level."""
    per_file = rows.groupBy("slice_file").agg(
        F.count_distinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    first = first_landings(rows)
    sector_row = strip("agglvl_code").isin("54", "74")
    bad = F.lit(False)
    for c in MONTH_COLUMNS:
        text = strip(c)
        bad = bad | F.coalesce((text != "") & ~is_number_text(text), F.lit(False))
    # copies of a line are identical, so distinct line numbers count rows once
    stats = first.groupBy("slice_file").agg(
        F.count_distinct("line_no").alias("rows_first"),
        F.count_distinct(F.when(sector_row, F.col("line_no"))).alias("sector_rows"),
        F.coalesce(F.bool_or(sector_row & (strip("own_code") == "0")), F.lit(False))
        .alias("has_totals"),
        F.count_distinct(F.when(bad, F.col("line_no"))).alias("bad_values"))
    return per_file.join(stats, "slice_file").select(
        "slice_file", "landings", "first_landed", "last_landed", "rows_first", "sector_rows",
        "has_totals", "bad_values")


def sector_codes(rows: DataFrame) -> DataFrame:
    """Every distinct industry code with its sector, whether it is kept, and
    how many landed rows carry it."""
    counts = rows.groupBy("industry_code").agg(F.count("*").alias("rows"))
    sector = sector_code("industry_code")
    return counts.select("industry_code", sector.alias("sector"),
                         is_kept_sector(sector).alias("kept"), "rows")


def unpivot_months(rows: DataFrame) -> DataFrame:
    """Three monthly rows (slots 1-3) per landed row, missing levels kept."""
    wide = rows.select("slice_file", "line_no", "landed_at",
                       *[whole_number(c).alias(f"m{i + 1}") for i, c in enumerate(MONTH_COLUMNS)])
    return monthly_levels(wide, ["slice_file", "line_no", "landed_at"])


__all__ = ["industry_employment_fact", "county_industry_employment_fact", "KEPT_SECTORS"]
