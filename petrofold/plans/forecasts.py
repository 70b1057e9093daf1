"""Baseline forecasts, backtests and decline-curve fits per well."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.operators import forecast
from petrofold.plans.analysis import WELL, YEAR, well_years

OIL = "oil_produced_bbl"


def forecast_naive(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Next ``horizon`` years of oil per well equal its last reported year's oil."""
    out = forecast.naive(well_years(spark, data_dir), WELL, YEAR, OIL, horizon)
    return out.select(WELL, F.col("forecast_period").alias("forecast_year"), F.col("forecast_value").alias("forecast_oil"))


def forecast_moving_average(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Next year's oil per well as the mean of its last ``k`` reported years."""
    out = forecast.moving_average(well_years(spark, data_dir), WELL, YEAR, OIL, k)
    return out.select(WELL, F.col("forecast_period").alias("forecast_year"), F.col("forecast_value").alias("forecast_oil"), "points")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the naive and 3-year moving-average forecasts on each well's latest year."""
    return forecast.backtest(well_years(spark, data_dir), WELL, YEAR, OIL, k=3, min_points=4)


def decline_rate_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential decline rate per well from a log-linear fit of its positive oil."""
    return forecast.exponential_decline(well_years(spark, data_dir), WELL, YEAR, OIL, min_points=3)


def best_forecast_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's oil of every well, by the method that did best on the well's own past."""
    found = forecast.best_method(well_years(spark, data_dir), WELL, YEAR, OIL)
    return found.withColumnsRenamed({"forecast_period": "forecast_year", "forecast_value": "forecast_oil"})
