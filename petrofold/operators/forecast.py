"""Per-series baseline forecasts and decline fits.

All of them work on a long (key, period, value) table. The per-key work is
bounded by the number of periods of one key, and every step is a built-in
aggregate or window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def naive(df: DataFrame, key: str, period: str, value: str, horizon: int = 1) -> DataFrame:
    """The last observation carried ``horizon`` periods forward."""
    last = df.groupBy(key).agg(F.max(F.struct(F.col(period).alias("p"), F.col(value).alias("v"))).alias("_l"))
    steps = last.select(key, "_l", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    return steps.select(
        key,
        (F.col("_l.p") + F.col("_k")).cast("long").alias("forecast_period"),
        F.col("_l.v").alias("forecast_value"),
    )


def moving_average(df: DataFrame, key: str, period: str, value: str, k: int = 3) -> DataFrame:
    """Mean of each key's last ``k`` observations, for the period after its last one.

    ``row_number() <= k`` is planned as a window group limit, so only ``k``
    rows per key survive the map side.
    """
    rn = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(period)))
    last = df.select(key, period, value, rn.alias("_rn")).where(F.col("_rn") <= k)
    return last.groupBy(key).agg(
        (F.max(period) + 1).cast("long").alias("forecast_period"),
        F.avg(value).alias("forecast_value"),
        F.count(F.lit(1)).cast("int").alias("points"),
    )


def backtest(df: DataFrame, key: str, period: str, value: str, k: int = 3, min_points: int = 4) -> DataFrame:
    """Hold out each key's last observation; score naive and k-mean forecasts.

    Only keys with at least ``min_points`` observations take part. Returns
    one row per method: keys used, mean absolute error and mean bias.
    """
    w = Window.partitionBy(key).orderBy(F.desc(period))
    ranked = df.select(key, value, F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(Window.partitionBy(key)).alias("_n"))
    ranked = ranked.where((F.col("_n") >= min_points) & (F.col("_rn") <= k + 1))
    per_key = ranked.groupBy(key).agg(
        F.max(F.when(F.col("_rn") == 1, F.col(value))).alias("actual"),
        F.max(F.when(F.col("_rn") == 2, F.col(value))).alias("naive"),
        F.avg(F.when(F.col("_rn") >= 2, F.col(value))).alias("moving_average"),
    )
    methods = per_key.select(
        F.explode(
            F.array(
                F.struct(F.lit("naive").alias("method"), (F.col("naive") - F.col("actual")).alias("err")),
                F.struct(F.lit("moving_average").alias("method"), (F.col("moving_average") - F.col("actual")).alias("err")),
            )
        ).alias("m")
    ).select("m.*")
    scored = methods.groupBy("method").agg(
        F.count(F.lit(1)).alias("wells"), F.avg(F.abs("err")).alias("mae"), F.avg("err").alias("bias")
    )
    names = df.sparkSession.createDataFrame([("naive",), ("moving_average",)], "method string")
    return names.join(scored, "method", "left").select(
        "method", F.coalesce("wells", F.lit(0)).cast("long").alias("wells"), "mae", "bias"
    )


def exponential_decline(df: DataFrame, key: str, period: str, value: str, min_points: int = 3) -> DataFrame:
    """Log-linear least squares of positive values on time since the key's first one.

    ``regr_slope`` and ``regr_intercept`` are computed on the period itself
    (centred on the key's first period afterwards), so the fit is a single
    pre-aggregated groupBy.
    """
    pos = df.where(F.col(value) > 0).select(key, F.col(period).cast("double").alias("_x"), F.ln(value).alias("_y"))
    fit = pos.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.min("_x").alias("_x0"),
        F.regr_slope("_y", "_x").alias("_s"),
        F.regr_intercept("_y", "_x").alias("_a"),
    )
    fit = fit.where(F.col("points") >= min_points)
    return fit.select(
        key,
        "points",
        F.exp(F.col("_a") + F.col("_s") * F.col("_x0")).alias("qi"),
        (-F.col("_s")).alias("decline_rate"),
    )


METHODS = ("naive", "moving_average", "decline")


def best_method(df: DataFrame, key: str, period: str, value: str, k: int = 3, min_points: int = 3, same: float = 1e-6) -> DataFrame:
    """Choose for each key the method that forecast its own past best, and forecast its next period.

    Every observation with ``min_points`` earlier ones is forecast from those
    alone, by its last value, by the mean of its last ``k``, and by a log-linear
    decline (the last value where fewer than three are positive). The first
    method whose mean absolute error is within ``same`` of the least wins. A row
    for the next period joins the observations, so that one pass of windows
    gives the tests and the forecast.

    Returns the key, method, backtests, mae, forecast_period, forecast_value.
    """
    ahead = df.groupBy(key).agg((F.max(period) + 1).alias(period), F.lit(None).cast("double").alias(value))
    rows = df.select(key, period, F.col(value).cast("double").alias(value), F.lit(False).alias("_ahead")).unionByName(ahead.withColumn("_ahead", F.lit(True)))
    x, y = F.when(F.col(value) > 0, F.col(period).cast("double")), F.when(F.col(value) > 0, F.ln(value))
    by_time = Window.partitionBy(key).orderBy(period)
    earlier, latest = by_time.rowsBetween(Window.unboundedPreceding, -1), by_time.rowsBetween(-k, -1)
    # A fitted line passes through the means, which keeps large period numbers exact.
    line = F.avg(y).over(earlier) + F.regr_slope(y, x).over(earlier) * (F.col(period) - F.avg(x).over(earlier))
    last = F.lag(value).over(by_time)
    tried = rows.select(
        key, period, value, "_ahead", F.count(value).over(earlier).alias("_known"),
        last.alias("naive"), F.avg(value).over(latest).alias("moving_average"),
        F.when(F.count(y).over(earlier) >= 3, F.exp(line)).otherwise(last).alias("decline"),
    )
    tested = ~F.col("_ahead") & (F.col("_known") >= min_points)
    per_key = tried.groupBy(key).agg(
        F.count_if(tested).alias("backtests"), F.max(period).alias("forecast_period"),
        *[F.avg(F.when(tested, F.abs(F.col(m) - F.col(value)))).alias(f"_error_{m}") for m in METHODS],
        *[F.max(F.when(F.col("_ahead"), F.col(m))).alias(f"_next_{m}") for m in METHODS],
    )
    least = F.least(*[F.col(f"_error_{m}") for m in METHODS])
    chosen = F.coalesce(*[F.when(F.col(f"_error_{m}") <= least + same, m) for m in METHODS], F.lit("naive"))
    of_chosen = lambda prefix: F.coalesce(*[F.when(F.col("method") == m, F.col(prefix + m)) for m in METHODS])
    error = of_chosen("_error_")
    return per_key.withColumn("method", chosen).select(
        key, "method", "backtests", F.when(error < same, 0.0).otherwise(error).alias("mae"),
        F.col("forecast_period").cast("long").alias("forecast_period"), of_chosen("_next_").alias("forecast_value"),
    )
