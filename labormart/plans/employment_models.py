"""Learned views of monthly sector employment.

* :func:`anomaly_flags` -- flags area-sector-months whose month-over-month
  change departs from the change the same series usually shows in that
  calendar month (its seasonal norm, learned from the other years).
* :func:`sector_forecast` -- forecasts the next four quarters of each state
  sector series from a model of over-the-year growth, fitted across all
  series with Spark ML.
* :func:`impute_suppressed` -- fills suppressed county sector levels so that
  sectors add up to the county's ownership totals and, where published, to
  the sector's all-ownership total, by iterative proportional fitting.

The first two are aggregates and equi-joins on shifted keys; no window holds
a whole series.  The imputation solves one small problem per county file and
month, each bounded by the number of sectors and ownerships.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.functions.parsing import strip, whole_number
from labormart.plans.employment import (COUNTY_LEVEL, MONTH_COLUMNS, first_landings,
                                        month_end_key, select_slices)


def _month_index(date_id):
    """Months since year 0 of a ``yyyyMMdd`` key."""
    return (date_id / 10000).cast("int") * 12 + ((date_id / 100).cast("int") % 100) - 1


def _from_month_index(mi):
    year = (mi / 12).cast("int")
    return month_end_key(year, mi - year * 12 + 1)


def employment_series(state_fact: DataFrame, county_fact: DataFrame) -> DataFrame:
    """State and county sector facts as one set of series:
    ``area_kind, area_code, naics_code, mi, date_id, employment_count``."""
    s = state_fact.select(F.lit("state").alias("area_kind"), F.col("state_code").alias("area_code"),
                          "naics_code", "date_id", "employment_count")
    c = county_fact.select(F.lit("county").alias("area_kind"), F.col("area_fips").alias("area_code"),
                           "naics_code", "date_id", "employment_count")
    both = s.unionByName(c).where(F.col("employment_count").isNotNull())
    return both.withColumn("mi", _month_index(F.col("date_id")))


def anomaly_flags(series: DataFrame, threshold: float = 3.0, min_years: int = 3,
                  min_spread: float = 0.01) -> DataFrame:
    """Area-sector-months whose log change from the previous month is more
    than ``threshold`` standard deviations from the mean change of the same
    calendar month in the series' other years (at least ``min_years`` of
    them; the deviation is floored at ``min_spread``)."""
    keys = ["area_kind", "area_code", "naics_code"]
    prev = series.select(*keys, (F.col("mi") + 1).alias("mi"),
                         F.col("employment_count").alias("prior_count"))
    moves = (series.join(prev, [*keys, "mi"])
             .where((F.col("employment_count") > 0) & (F.col("prior_count") > 0))
             .withColumn("change", F.log(F.col("employment_count") / F.col("prior_count")))
             .withColumn("month", (F.col("mi") % 12 + 1).cast("int")))
    norms = moves.groupBy(*keys, "month").agg(F.count("*").alias("_n"), F.sum("change").alias("_s"),
                                              F.sum(F.col("change") ** 2).alias("_ss"))
    joined = moves.join(norms, [*keys, "month"])
    others = F.col("_n") - 1
    mean = (F.col("_s") - F.col("change")) / others
    var = (F.col("_ss") - F.col("change") ** 2) / others - mean * mean
    spread = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), F.lit(min_spread))
    scored = joined.where(others >= min_years).select(
        *keys, "date_id", "employment_count", "prior_count",
        (F.exp("change") - 1).alias("change_pct"), (F.exp(mean) - 1).alias("expected_pct"),
        ((F.col("change") - mean) / spread).alias("z_score"))
    return scored.where(F.abs("z_score") > threshold)


def sector_forecast(state_fact: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the ``horizon`` months after each state-sector series' last
    month from the counts 12 and 24 months earlier.

    Model: log growth over twelve months is linear in the previous year's
    log growth plus a calendar-month effect, fitted on every series at once
    (Spark ML linear regression).  Every forecast month's inputs are
    observed months, so forecasts are direct, not chained.
    """
    keys = ["state_code", "naics_code"]
    obs = (state_fact.where(F.col("employment_count") > 0)
           .select(*keys, _month_index(F.col("date_id")).alias("mi"),
                   F.log("employment_count").alias("y")))
    lag = [obs.select(*keys, (F.col("mi") + 12 * k).alias("mi"), F.col("y").alias(f"y{12 * k}"))
           for k in (1, 2)]
    # a series without a count two years back counts as having had no growth
    train = obs.join(lag[0], [*keys, "mi"]).join(lag[1], [*keys, "mi"], "left").select(
        *keys, "mi", (F.col("y") - F.col("y12")).alias("growth"),
        F.coalesce(F.col("y12") - F.col("y24"), F.lit(0.0)).alias("prior_growth"),
        (F.col("mi") % 12).alias("month0"))
    last = obs.groupBy(*keys).agg(F.max("mi").alias("_last"))
    ahead = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.select(*keys, "h", (F.col("_last") + F.col("h")).alias("mi"))
    future = (ahead.join(lag[0], [*keys, "mi"]).join(lag[1], [*keys, "mi"], "left")
              .select(*keys, "h", "mi", "y12",
                      F.coalesce(F.col("y12") - F.col("y24"), F.lit(0.0)).alias("prior_growth"),
                      (F.col("mi") % 12).alias("month0")))
    encoder = OneHotEncoder(inputCols=["month0"], outputCols=["month_vec"], dropLast=True,
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["prior_growth", "month_vec"], outputCol="features")
    if train.limit(1).count() == 0:
        # no series has a year of history: repeat last year's counts
        scored = future.withColumn("prediction", F.lit(0.0))
    else:
        month_values = train.sparkSession.range(12).select(F.col("id").cast("double").alias("month0"))
        fitted_encoder = encoder.fit(month_values)
        prepared = assembler.transform(fitted_encoder.transform(
            train.withColumn("month0", F.col("month0").cast("double"))))
        model = LinearRegression(featuresCol="features", labelCol="growth",
                                 regParam=0.01).fit(prepared)
        scored = model.transform(assembler.transform(fitted_encoder.transform(
            future.withColumn("month0", F.col("month0").cast("double")))))
    year = (F.col("mi") / 12).cast("int")
    return scored.select(
        *keys, _from_month_index(F.col("mi")).alias("date_id"),
        F.format_string("%dQ%d", year, ((F.col("mi") % 12) / 3).cast("int") + 1).alias("quarter"),
        F.col("h").cast("int").alias("horizon"),
        F.round(F.exp(F.col("y12") + F.col("prediction"))).cast("bigint").alias("forecast_count"))


# ---------------------------------------------------------- imputation
def county_cells(rows: DataFrame) -> DataFrame:
    """Sector cells of county files (first landing): one row per file,
    sector code, ownership and month slot with its level and whether it is
    suppressed; plus the ownership totals (level 71) and the sector
    all-ownership totals (level 74, ownership 0) as margins."""
    first = first_landings(select_slices(rows, "county")).select(
        "slice_file", "file_area", "line_no", strip("industry_code").alias("industry_code"),
        whole_number("own_code").alias("own"), whole_number("agglvl_code").alias("level"),
        (F.coalesce(strip("disclosure_code"), F.lit("")) == "N").alias("suppressed"),
        *[whole_number(c).alias(f"m{i + 1}") for i, c in enumerate(MONTH_COLUMNS)])
    lines = first.groupBy("slice_file", "file_area", "line_no").agg(
        *[F.first(c).alias(c) for c in ("industry_code", "own", "level", "suppressed",
                                        "m1", "m2", "m3")])
    long = lines.unpivot(["slice_file", "file_area", "industry_code", "own", "level", "suppressed"],
                         ["m1", "m2", "m3"], "_slot", "value")
    return long.select("slice_file", "file_area", "industry_code", "own", "level", "suppressed",
                       F.substring("_slot", 2, 1).cast("int").alias("slot"),
                       F.col("value").cast("double").alias("value"))


IMPUTED_SCHEMA = ("slice_file string, file_area string, industry_code string, own bigint, "
                  "slot int, level bigint, imputed boolean, gap long")


Margins = list[tuple[np.ndarray, float]]


def _by_size(margins: Margins) -> list[tuple[np.ndarray, np.ndarray]]:
    """Margins of as many cells each as one table of their cells' places, with what they share."""
    found: dict[int, Margins] = {}
    for members, rest in margins:
        found.setdefault(len(members), []).append((members, rest))
    return [(np.array([m for m, _ in same]), np.array([rest for _, rest in same], float)) for same in found.values()]


def _whole_levels(levels: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Rows of levels rounded so that each still adds up to its total: the largest fractions go up."""
    whole = np.floor(levels + 1e-9)
    rank = np.argsort(np.argsort(whole - levels, axis=1, kind="stable"), axis=1, kind="stable")
    return whole + (rank < np.round(totals - whole.sum(axis=1))[:, None])


def fit_margins(cells: int, owners: Margins, sectors: Margins, max_iter: int, tolerance: float, problem: np.ndarray | None = None) -> np.ndarray:
    """Whole levels of ``cells`` open cells that add up to the remainders of their margins.

    A margin is the places of its cells and what they have to share.  Scaling starts
    from equal cells and ends with the ownerships, which are met exactly unless all of
    their cells had to be 0 for a sector.  Cells without a margin are NaN.

    ``problem`` numbers the separate problems that cells belong to (all are one by
    default).  They are scaled together, each until its own cells settle."""
    problem = np.zeros(cells, int) if problem is None else problem
    estimate, unsettled = np.ones(cells), np.ones(problem.max(initial=-1) + 1, bool)
    every = [*_by_size(sectors), *_by_size(owners)]
    left, moving = every, np.arange(cells)
    for _ in range(max_iter):
        before = estimate[moving]
        for members, rest in left:
            total = estimate[members].sum(axis=1)
            estimate[members] *= np.divide(rest, total, out=np.ones(len(rest)), where=total > 0)[:, None]
        # margins that contradict one another settle too, but aren't met
        still = np.zeros(len(unsettled), bool)
        still[problem[moving][np.abs(estimate[moving] - before) > tolerance]] = True
        if not still.any():
            break
        if (still != unsettled).any():
            kept = [(members, rest, still[problem[members[:, 0]]]) for members, rest in left]
            left = [(members[on], rest[on]) for members, rest, on in kept if on.any()]
            moving, unsettled = moving[still[problem[moving]]], still
    whole, bound = np.round(estimate), np.zeros(cells, bool)
    for members, _ in every:
        bound[members] = True
    for members, rest in _by_size(owners):
        levels = estimate[members]
        some = levels.sum(axis=1) > 0
        whole[members[some]] = _whole_levels(levels[some], rest[some])
    return np.where(bound, whole, np.nan)


def _fill(pdf: pd.DataFrame, max_iter: int, tolerance: float) -> pd.DataFrame:
    """Fill the open cells of whole county files and month slots."""
    pdf = pdf.assign(problem=pdf.groupby(["slice_file", "slot"], sort=False, dropna=False).ngroup())
    sector = pdf["level"] == COUNTY_LEVEL
    cells = pdf[sector & pdf["own"].isin([1, 2, 3, 5])].sort_values(["problem", "industry_code", "own", "value"])
    cells = cells.drop_duplicates(["problem", "industry_code", "own"]).reset_index(drop=True)
    published = pdf[~pdf["suppressed"] & pdf["value"].notna()]
    totals = {"own": published[published["level"] == COUNTY_LEVEL - 3], "industry_code": published[(published["level"] == COUNTY_LEVEL) & (published["own"] == 0)]}
    suppressed = cells["suppressed"].to_numpy(bool)
    level = cells["value"].to_numpy(float, copy=True)
    cells["known"], cells["place"] = np.where(suppressed, 0.0, np.nan_to_num(level)), np.cumsum(suppressed) - 1
    margins: dict[str, Margins] = {}
    for column, found in totals.items():
        key = ["problem", column]
        total = found.groupby(key)["value"].max()
        rest = (total - cells.groupby(key)["known"].sum().reindex(total.index)).clip(lower=0.0)
        places = cells[suppressed].groupby(key)["place"].agg(list)
        both = pd.concat([places, rest], axis=1, join="inner", keys=["place", "rest"])
        margins[column] = list(zip(both["place"], both["rest"]))
    filled = fit_margins(int(suppressed.sum()), margins["own"], margins["industry_code"], max_iter, tolerance, cells["problem"].to_numpy()[suppressed])
    gaps = np.zeros(len(filled))
    for members, rest in _by_size(margins["own"]) + _by_size(margins["industry_code"]):
        gaps[members] = np.maximum(gaps[members], np.abs(filled[members].sum(axis=1) - rest)[:, None])
    level[suppressed] = filled
    gap = np.zeros(len(cells))
    gap[suppressed] = gaps
    return pd.DataFrame({
        "slice_file": cells["slice_file"], "file_area": cells["file_area"],
        "industry_code": cells["industry_code"], "own": cells["own"].astype("int64"),
        "slot": cells["slot"].astype("int32"), "level": pd.array(level, dtype="Int64"),
        "imputed": suppressed & ~np.isnan(level), "gap": gap.round().astype("int64")})


def _fill_files(max_iter: int, tolerance: float, rows_together: int = 50_000):
    """Fill rows that come file by file, some whole files at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= rows_together:
                rows = pd.concat(waiting, ignore_index=True)
                # the last file may go on in the next batch
                last = (rows["slice_file"] == rows["slice_file"].iloc[-1]).to_numpy()
                if not last.all():
                    yield _fill(rows[~last], max_iter, tolerance)
                waiting, size = [rows[last]], int(last.sum())
        if size:
            yield _fill(pd.concat(waiting, ignore_index=True), max_iter, tolerance)
    return run


def impute_suppressed(rows: DataFrame, max_iter: int = 1000, tolerance: float = 1e-3) -> DataFrame:
    """Suppressed county sector levels filled by iterative proportional fitting.

    Cells are county sector rows by ownership (1, 2, 3, 5).  Margins: the
    county's total for the ownership (level 71) and, where published, the
    sector's all-ownership total (level 74, ownership 0).  Suppressed cells
    start equal, then are rescaled alternately to what the published cells
    leave of each margin, until they change by no more than ``tolerance``.
    Each county file and month slot is one small, fixed-size problem (its
    sectors by ownerships).  Spark spreads the files over the cluster, and a
    task fits the problems of many files together.

    Returns every sector cell with its ``level`` and whether that is
    ``imputed``.  ``gap`` says by how many jobs a total that the cell belongs to
    is missed: by a few where whole numbers can't meet both totals, by more where the
    published totals contradict one another.  A suppressed cell without any
    published total stays NULL.
    """
    cells = county_cells(rows).where(F.col("level").isin(COUNTY_LEVEL, COUNTY_LEVEL - 3))
    by_file = cells.repartition("slice_file").sortWithinPartitions("slice_file")
    return by_file.mapInPandas(_fill_files(max_iter, tolerance), IMPUTED_SCHEMA)
