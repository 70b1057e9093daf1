"""Model-based forecasts: decline curves, a trend model and a cross-well learner.

* ``fit_hyperbolic_decline`` fits q(t) = qi / (1 + b * di * t) ** (1 / b)
  per well; a well has one volume per reporting year, so its series is one
  row of a few dozen points, and each Arrow batch fits thousands of wells by
  a small NumPy grid search with a closed-form qi.
* ``forecast_trend_model_yearly`` fits a piecewise-linear trend with
  changepoints (ridge-penalised slope changes) to the annual total-oil
  series. The series has one row per year, bounded by the calendar, not by
  the data, so one group holds it.
* ``learned_next_year_oil`` trains one Spark ML linear regression across
  all wells on lagged features built with windows, holding out each well's
  latest year.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrofold.plans.analysis import WELL, YEAR, totals_by_year, well_years

OIL = "oil_produced_bbl"

# Search grid of the hyperbolic exponent b and the initial decline di (per year).
_B_GRID = np.linspace(0.05, 2.0, 40)
_D_GRID = np.geomspace(0.005, 5.0, 60)

HYPERBOLIC_SCHEMA = "api_well_number string, points int, qi double, di double, b double, rmse_log double"


def _fit_hyperbolic(years: np.ndarray, volumes: np.ndarray) -> tuple[float, float, float, float]:
    """qi, di, b and the error of the curve closest to the logarithms of the volumes."""
    t, y = (years - years[0]).astype(float), np.log(volumes)
    b = _B_GRID[:, None, None]
    d = _D_GRID[None, :, None]
    shape = -np.log1p(b * d * t[None, None, :]) / b
    ln_qi = (y[None, None, :] - shape).mean(axis=2, keepdims=True)
    sse = ((y[None, None, :] - shape - ln_qi) ** 2).sum(axis=2)
    i, j = np.unravel_index(np.argmin(sse), sse.shape)
    return float(np.exp(ln_qi[i, j, 0])), float(_D_GRID[j]), float(_B_GRID[i]), float(np.sqrt(sse[i, j] / len(t)))


def _fit_wells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for wells in batches:
        fits = [_fit_hyperbolic(np.asarray(y), np.asarray(v, float)) for y, v in zip(wells["years"], wells["volumes"])]
        found = pd.DataFrame(fits, columns=["qi", "di", "b", "rmse_log"], dtype=float)
        span = {"first_year": [y[0] for y in wells["years"]], "last_year": wells["last_year"].to_numpy()}
        yield found.assign(**{WELL: wells[WELL].to_numpy(), "points": [len(y) for y in wells["years"]], **span})


def _decline_fits(spark: SparkSession, data_dir: str, min_points: int) -> DataFrame:
    """The fits with the first year that counts and the last one reported, in one pass over the well-years."""
    producing = F.when(F.col(OIL) > 0, F.struct(YEAR, OIL))
    series = well_years(spark, data_dir).groupBy(WELL).agg(F.array_sort(F.collect_list(producing)).alias("series"), F.max(YEAR).alias("last_year"))
    enough = series.where(F.size("series") >= min_points)
    columns = enough.select(WELL, "last_year", F.col(f"series.{YEAR}").alias("years"), F.col(f"series.{OIL}").alias("volumes"))
    return columns.mapInPandas(_fit_wells, HYPERBOLIC_SCHEMA + ", first_year long, last_year long")


def fit_hyperbolic_decline(spark: SparkSession, data_dir: str, min_points: int = 3) -> DataFrame:
    """Hyperbolic decline (qi, di, b) per well from its positive annual oil."""
    return _decline_fits(spark, data_dir, min_points).drop("first_year", "last_year")


TREND_SCHEMA = "ds date, y double, yhat double, yhat_lower double, yhat_upper double, is_forecast boolean"


def _trend_forecaster(last_year: int, horizon: int, n_changepoints: int, ridge: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(YEAR)
        years = pdf[YEAR].to_numpy(dtype=float)
        y = pdf[OIL].to_numpy(dtype=float)
        future = np.arange(last_year + 1, last_year + 1 + horizon) if len(years) else np.array([])
        allx = np.concatenate([years, future])
        if len(years) == 0:
            return pd.DataFrame(columns=["ds", "y", "yhat", "yhat_lower", "yhat_upper", "is_forecast"])
        span = max(years[-1] - years[0], 1.0)
        k = min(n_changepoints, max(len(years) - 3, 0))
        cps = years[0] + span * 0.8 * np.arange(1, k + 1) / (k + 1)

        def design(x):
            t = (x - years[0]) / span
            cols = [np.ones_like(t), t] + [np.maximum(0.0, t - (c - years[0]) / span) for c in cps]
            return np.stack(cols, axis=1)

        X = design(years)
        penalty = np.diag([0.0, 0.0] + [ridge] * len(cps))
        scale = max(np.abs(y).max(), 1.0)
        coef = np.linalg.solve(X.T @ X + penalty, X.T @ (y / scale)) * scale
        fitted = design(allx) @ coef
        resid = y - fitted[: len(years)]
        sigma = float(np.sqrt((resid**2).sum() / max(len(years) - X.shape[1], 1)))
        steps = np.concatenate([np.zeros(len(years)), np.arange(1, len(future) + 1)])
        width = 1.96 * sigma * np.sqrt(1.0 + steps)
        fitted = np.maximum(fitted, 0.0)  # a well field never takes oil back
        return pd.DataFrame(
            {
                "ds": [dt.date(int(v), 1, 1) for v in allx],
                "y": np.concatenate([y, np.full(len(future), np.nan)]),
                "yhat": fitted,
                "yhat_lower": np.maximum(fitted - width, 0.0),
                "yhat_upper": fitted + width,
                "is_forecast": np.concatenate([np.zeros(len(years), bool), np.ones(len(future), bool)]),
            }
        )

    return fit


def forecast_trend_model_yearly(
    spark: SparkSession, data_dir: str, horizon: int = 5, n_changepoints: int = 5, ridge: float = 1.0, as_of: dt.date | None = None
) -> DataFrame:
    """Piecewise-linear trend with changepoints over the annual oil series, with 95% intervals.

    The trend is fitted to the years up to that of ``as_of`` (default today) and
    forecasts the years after it. Reports dated later are mistakes and would
    move the forecast with them; a year below 1 is no date.
    """
    last_year = (as_of or dt.date.today()).year
    series = totals_by_year(spark, data_dir).select(YEAR, OIL).where(F.col(YEAR).between(1, last_year))
    fit = _trend_forecaster(last_year, horizon, n_changepoints, ridge)
    return series.groupBy(F.lit(0).alias("_series")).applyInPandas(fit, TREND_SCHEMA).withColumn("y", F.nanvl("y", F.lit(None)))


FEATURES = ["lag1", "lag2", "lag3", "has_lag2", "has_lag3", "age", "prev_months"]


def next_year_features(wy: DataFrame) -> DataFrame:
    """Lagged log-oil features per well-year, and whether the row is the held-out latest one."""
    w = Window.partitionBy(WELL).orderBy(YEAR)
    logoil = F.log1p(F.greatest(F.col(OIL), F.lit(0.0)))
    base = wy.select(WELL, YEAR, OIL, "months_in_production", logoil.alias("_y"))
    feats = base.select(
        WELL,
        YEAR,
        OIL,
        "_y",
        F.lag("_y", 1).over(w).alias("lag1"),
        F.coalesce(F.lag("_y", 2).over(w), F.lit(0.0)).alias("lag2"),
        F.coalesce(F.lag("_y", 3).over(w), F.lit(0.0)).alias("lag3"),
        F.lag("_y", 2).over(w).isNotNull().cast("double").alias("has_lag2"),
        F.lag("_y", 3).over(w).isNotNull().cast("double").alias("has_lag3"),
        (F.col(YEAR) - F.min(YEAR).over(Window.partitionBy(WELL))).cast("double").alias("age"),
        F.coalesce(F.lag("months_in_production", 1).over(w), F.lit(0)).cast("double").alias("prev_months"),
        (F.col(YEAR) == F.max(YEAR).over(Window.partitionBy(WELL))).alias("held_out"),
    )
    return feats.where(F.col("lag1").isNotNull())


def learned_next_year_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression across wells predicting next-year oil; scored on each well's latest year.

    Training uses every well-year before its well's latest year (with at
    least one earlier year as history); the model predicts log(1 + oil).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    feats = next_year_features(well_years(spark, data_dir))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
    train = vec.where(~F.col("held_out"))
    test = vec.where(F.col("held_out"))
    if train.limit(1).count() == 0:
        return spark.createDataFrame([], f"{WELL} string, {YEAR} bigint, actual_oil double, predicted_oil double")
    model = LinearRegression(featuresCol="features", labelCol="_y", regParam=0.01, elasticNetParam=0.0).fit(train)
    pred = model.transform(test)
    return pred.select(
        WELL,
        YEAR,
        F.col(OIL).alias("actual_oil"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_oil"),
    )


def decline_curve_forecast(spark: SparkSession, data_dir: str, horizon: int = 5, min_points: int = 3) -> DataFrame:
    """Oil per well for the next ``horizon`` years from its fitted hyperbolic decline.

    q(t) = qi / (1 + b * di * t) ** (1 / b), with t counted from the well's
    first positive year; the years follow the well's last reported year.
    The fit is ``fit_hyperbolic_decline``; the projection is a built-in
    expression over an exploded year offset.
    """
    fits = _decline_fits(spark, data_dir, min_points)
    steps = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    year = F.col("last_year") + F.col("_k")
    t = (year - F.col("first_year")).cast("double")
    q = F.col("qi") / F.pow(F.lit(1.0) + F.col("b") * F.col("di") * t, F.lit(1.0) / F.col("b"))
    return steps.select(WELL, year.cast("long").alias("forecast_year"), q.alias("forecast_oil"), "qi", "di", "b")
