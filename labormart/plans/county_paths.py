"""Comparing counties by their monthly unemployment-rate paths.

* :func:`similarity_neighbors` -- exact five nearest counties by root mean
  squared rate difference over shared months.  Counties are hashed into
  blocks; every pair of blocks is one task that compares its two blocks
  with vectorized numpy and keeps only each county's best candidates, so
  no task ever holds more than two blocks and no row per county pair is
  ever produced.  A final per-county top-k merges the block results.
* :func:`trend_clusters` -- k-means over the paths (Spark ML), months a
  county lacks filled with its own mean rate.
* :func:`forecast_rates` -- a linear model of a month's rate from the same
  month one and two years earlier, trained on earlier years and applied to
  the forecast year.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_YEAR, LAST_YEAR = 2019, 2024
NEIGHBOR_SCHEMA = ("geography_key string, rank int, neighbor_key string, distance double, "
                   "shared_months int")


def rate_paths(monthly: DataFrame, first_year: int = FIRST_YEAR,
               last_year: int = LAST_YEAR) -> DataFrame:
    """One row per county: ``months`` (index from January of the first year)
    and ``rates`` arrays.  A county has at most one value per month, so the
    arrays are bounded by the span, not by the data size."""
    rows = monthly.where(F.col("unemployment_rate").isNotNull()).select(
        "geography_key",
        (((F.col("date_id") / 100).cast("int") - first_year) * 12 + F.col("date_id") % 100 - 1)
        .cast("int").alias("mi"),
        "unemployment_rate")
    rows = rows.where(F.col("mi").between(0, (last_year - first_year + 1) * 12 - 1))
    return rows.groupBy("geography_key").agg(
        F.sort_array(F.collect_list(F.struct("mi", "unemployment_rate"))).alias("_p")).select(
        "geography_key", F.col("_p.mi").alias("months"),
        F.col("_p.unemployment_rate").alias("rates"))


def _dense(frame: pd.DataFrame, width: int) -> np.ndarray:
    out = np.full((len(frame), width), np.nan)
    for i, (months, rates) in enumerate(zip(frame["months"], frame["rates"])):
        out[i, np.asarray(months, dtype=int)] = np.asarray(rates, dtype=float)
    return out


def _block_pair_neighbors(k: int, min_shared: int, width: int):
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = pdf["_lo"].iloc[0], pdf["_hi"].iloc[0]
        left = pdf[pdf["_block"] == lo].reset_index(drop=True)
        right = pdf[pdf["_block"] == hi].reset_index(drop=True)
        out = []
        pairs = [(left, right)] if lo == hi else [(left, right), (right, left)]
        for a, b in pairs:
            xa, xb = _dense(a, width), _dense(b, width)
            diff = xa[:, None, :] - xb[None, :, :]
            shared = np.sum(~np.isnan(diff), axis=2)
            with np.errstate(invalid="ignore", divide="ignore"):
                dist = np.sqrt(np.nansum(diff * diff, axis=2) / shared)
            keys_a = a["geography_key"].to_numpy()
            keys_b = b["geography_key"].to_numpy()
            ok = (shared >= min_shared) & (keys_a[:, None] != keys_b[None, :])
            for i in range(len(a)):
                cand = np.nonzero(ok[i])[0]
                if len(cand) == 0:
                    continue
                order = sorted(cand, key=lambda j: (dist[i, j], keys_b[j]))[:k]
                for j in order:
                    out.append((keys_a[i], 0, keys_b[j], float(dist[i, j]), int(shared[i, j])))
        return pd.DataFrame(out, columns=["geography_key", "rank", "neighbor_key", "distance",
                                          "shared_months"])
    return compare


def similarity_neighbors(monthly: DataFrame, k: int = 5, min_shared: int = 60,
                         block_size: int = 128) -> DataFrame:
    """For each county, the ``k`` counties with the smallest RMS rate
    difference over months both have (pairs sharing fewer than
    ``min_shared`` months are not compared); ties by neighbor key."""
    paths = rate_paths(monthly).checkpoint(eager=True)
    n = paths.count()
    blocks = max(1, math.ceil(n / block_size))
    width = (LAST_YEAR - FIRST_YEAR + 1) * 12
    tagged = paths.withColumn("_block", F.pmod(F.xxhash64("geography_key"), F.lit(blocks)))
    # each county joins the task of every block pair it belongs to
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    spread = tagged.select("*", F.explode(others).alias("_other")).select(
        "geography_key", "months", "rates", "_block",
        F.least("_block", "_other").alias("_lo"), F.greatest("_block", "_other").alias("_hi"))
    candidates = (spread.groupBy("_lo", "_hi")
                  .applyInPandas(_block_pair_neighbors(k, min_shared, width), NEIGHBOR_SCHEMA))
    w = Window.partitionBy("geography_key").orderBy("distance", "neighbor_key")
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("geography_key", "rank", "neighbor_key",
                                                   "distance", "shared_months")


def filled_paths(monthly: DataFrame, min_months: int = 12) -> DataFrame:
    """Paths as fixed-length vectors, a county's missing months filled with
    its mean rate; counties with fewer than ``min_months`` values dropped."""
    width = (LAST_YEAR - FIRST_YEAR + 1) * 12
    paths = rate_paths(monthly).where(F.size("months") >= min_months)
    by_month = F.map_from_arrays("months", "rates")
    mean = F.aggregate("rates", F.lit(0.0), lambda acc, x: acc + x) / F.size("rates")
    filled = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                         lambda i: F.coalesce(F.element_at(by_month, i), mean))
    return paths.select("geography_key", F.size("months").alias("months_observed"),
                        mean.alias("mean_rate"), array_to_vector(filled).alias("features"))


def trend_clusters(monthly: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 40) -> DataFrame:
    """k-means clusters of county rate paths: ``geography_key, cluster,
    distance`` (to the cluster center), ``cluster_size``, ``months_observed``
    and ``mean_rate``."""
    data = filled_paths(monthly).checkpoint(eager=True)
    n = data.count()
    if n == 0:
        return data.select("geography_key", F.lit(0).alias("cluster"),
                           F.lit(0.0).alias("distance"), F.lit(0).cast("bigint").alias("cluster_size"),
                           "months_observed", "mean_rate")
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=max_iter).fit(data)
    centers = model.clusterCenters()
    assigned = model.transform(data)
    spark = monthly.sparkSession
    center_rows = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centers)],
                                        "prediction int, center array<double>")
    from pyspark.ml.functions import vector_to_array
    sizes = assigned.groupBy("prediction").agg(F.count("*").alias("cluster_size"))
    joined = assigned.join(F.broadcast(center_rows), "prediction").join(F.broadcast(sizes), "prediction")
    sq = F.aggregate(F.zip_with(vector_to_array("features"), "center", lambda a, b: (a - b) * (a - b)),
                     F.lit(0.0), lambda acc, x: acc + x)
    return joined.select("geography_key", F.col("prediction").alias("cluster"),
                         F.sqrt(sq).alias("distance"),
                         "cluster_size", "months_observed", "mean_rate")


def _lagged(months: DataFrame, rates: DataFrame) -> DataFrame:
    """``months`` with the ``rate`` of each and of the same month one and two years earlier."""
    for years, name in ((0, "rate"), (1, "lag12"), (2, "lag24")):
        earlier = rates.select("geography_key", (F.col("date_id") + 100 * years).alias("date_id"), F.col("rate").alias(name))
        months = months.join(earlier, ["geography_key", "date_id"], "left")
    return months


def forecast_rates(monthly: DataFrame, forecast_year: int = 2024, train_from: int = 2021) -> DataFrame:
    """Forecast each county's rate in every month of ``forecast_year`` from the
    same month one and two years earlier, with a linear model fitted on the
    years from ``train_from`` up to the year before.  Returns
    ``geography_key, date_id, forecast_rate, actual_rate, abs_error, basis``.

    ``basis`` says what a forecast rests on: ``two years``, ``one year`` (which
    then stands for both), ``county mean`` of all earlier months where neither
    year has the month, or ``no history`` (no forecast)."""
    # used many times below: kept, so that ``monthly`` and its joins are worked out once
    rates = monthly.where(F.col("unemployment_rate").isNotNull()).select(
        "geography_key", "date_id", F.col("unemployment_rate").alias("rate")).distinct().checkpoint(eager=True)
    past = F.col("date_id") < forecast_year * 100
    usual = rates.groupBy("geography_key").agg(F.avg(F.when(past, F.col("rate"))).alias("usual"))
    ahead = usual.withColumn("date_id", F.explode(F.sequence(F.lit(forecast_year * 100 + 1), F.lit(forecast_year * 100 + 12))))
    basis = (F.when(F.col("lag12").isNotNull() & F.col("lag24").isNotNull(), "two years")
             .when(F.coalesce("lag12", "lag24").isNotNull(), "one year")
             .when(F.col("usual").isNotNull(), "county mean").otherwise("no history"))
    target = _lagged(ahead, rates).withColumn("basis", basis).withColumns(
        {"lag12": F.coalesce("lag12", "lag24", "usual"), "lag24": F.coalesce("lag24", "lag12", "usual")})
    learned = rates.where(past & (F.col("date_id") >= train_from * 100)).select("geography_key", "date_id")
    assembler = VectorAssembler(inputCols=["lag12", "lag24"], outputCol="features", handleInvalid="keep")
    train = assembler.transform(_lagged(learned, rates).dropna(subset=["lag12", "lag24"]))
    if train.isEmpty():
        scored = target.withColumn("prediction", F.col("lag12"))
    else:
        model = LinearRegression(featuresCol="features", labelCol="rate", regParam=0.0).fit(train)
        scored = model.transform(assembler.transform(target))
    forecast = F.when(F.col("basis") != "no history", F.col("prediction"))
    return scored.select("geography_key", "date_id", forecast.alias("forecast_rate"), F.col("rate").alias("actual_rate"),
                         F.abs(forecast - F.col("rate")).alias("abs_error"), "basis")
