"""Accuracy metrics of forecasts against actual values, per series or pooled.

All metrics are sums over rows, so they are computed with partial
aggregation; a series of any length never moves whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal


def error_metrics(pairs: DataFrame, keys: Sequence[str], y: str = "y", y_hat: str = "y_hat") -> DataFrame:
    """Per series: n, RMSE, MAE and WMAPE = sum|e| / sum|y| (NULL when that sum is 0).

    Pairs with a NULL on either side are skipped; no pairs give NULL metrics.
    """
    e = F.col(y).cast("double") - F.col(y_hat).cast("double")
    used = F.col(y).isNotNull() & F.col(y_hat).isNotNull()
    agg = pairs.groupBy(*keys).agg(
        F.count_if(used).cast("long").alias("n"),
        F.sum(F.when(used, e * e)).alias("_sse"),
        F.sum(F.when(used, F.abs(e))).alias("_sae"),
        F.sum(F.when(used, F.abs(F.col(y).cast("double")))).alias("_say"),
    )
    return agg.select(*keys, *metric_columns(F.col("n"), F.col("_sse"), F.col("_sae"), F.col("_say")))


def metric_columns(n: Column, sse: Column, sae: Column, say: Column) -> list[Column]:
    nd = n.cast("double")
    return [
        n.alias("n"),
        F.when(n > 0, F.sqrt(sse / nd)).alias("rmse"),
        F.when(n > 0, sae / nd).alias("mae"),
        F.when((n > 0) & (say != 0), sae / say).alias("wmape"),
    ]


def regression_metrics(rows: DataFrame, y: str, y_hat: str) -> DataFrame:
    """Pooled n, RMSE and R-squared = 1 - mean(e^2) / var_pop(y), NULL for zero variance."""
    e = F.col(y).cast("double") - F.col(y_hat).cast("double")
    agg = rows.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(e * e).alias("_mse"),
        F.var_pop(F.col(y).cast("double")).alias("_var"),
    )
    return agg.select(
        "n",
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def seasonal_naive_pairs(series: DataFrame, keys: Sequence[str], grain: str, season: int, value: str = "y") -> DataFrame:
    """Pair each point of regular series with the value ``season`` periods earlier.

    An equi-join on the shifted period, so it needs no window over a whole
    series; points whose earlier period is absent get a NULL forecast.
    """
    past = series.select(
        *keys, cal.period_add("period", season, grain).alias("period"), F.col(value).alias("y_hat")
    )
    return series.select(*keys, "period", F.col(value).alias("y")).join(past, [*keys, "period"], "left")


def last_points(series: DataFrame, keys: Sequence[str], n: int, grain: str) -> DataFrame:
    """The ``n`` newest periods of each regular series (by its last period)."""
    last = series.groupBy(*keys).agg(F.max("period").alias("_last"))
    first_kept = cal.period_add("_last", -(n - 1), grain)
    return series.join(last, list(keys)).where(F.col("period") >= first_kept).drop("_last")


def station_seasonal_naive(counts: DataFrame, grain: str, season: int, horizon: int, last_period: Column) -> DataFrame:
    """Per station: errors of a seasonal-naive forecast over the last ``horizon`` periods.

    ``counts`` holds (start_station_id, period, rides) for periods with
    rides. Periods without rides count 0, so only the horizon and the
    periods one season earlier are needed: both are joined on the shifted
    period instead of building a station x calendar grid.
    """
    first_kept = cal.period_add(last_period, -(horizon - 1), grain)
    recent = counts.where((F.col("period") >= first_kept) & (F.col("period") <= last_period)).select(
        "start_station_id", "period", F.col("rides").alias("y")
    )
    earlier = counts.where(
        (F.col("period") >= cal.period_add(first_kept, -season, grain)) & (F.col("period") <= cal.period_add(last_period, -season, grain))
    ).select("start_station_id", cal.period_add("period", season, grain).alias("period"), F.col("rides").alias("y_hat"))
    pairs = recent.join(earlier, ["start_station_id", "period"], "full_outer")
    e = F.coalesce("y", F.lit(0)).cast("double") - F.coalesce("y_hat", F.lit(0)).cast("double")
    errs = pairs.groupBy("start_station_id").agg(
        F.sum(e * e).alias("_sse"), F.sum(F.abs(e)).alias("_sae"), F.sum(F.coalesce("y", F.lit(0))).cast("double").alias("_say")
    )
    stations = counts.select("start_station_id").distinct()
    n = F.lit(horizon).cast("long")
    out = stations.join(errs, "start_station_id", "left").select(
        "start_station_id",
        F.coalesce("_sse", F.lit(0.0)).alias("_sse"),
        F.coalesce("_sae", F.lit(0.0)).alias("_sae"),
        F.coalesce("_say", F.lit(0.0)).alias("_say"),
    )
    return out.select("start_station_id", *metric_columns(n, F.col("_sse"), F.col("_sae"), F.col("_say")))
