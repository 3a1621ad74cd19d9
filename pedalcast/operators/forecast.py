"""Scoring and multi-step forecasting of demand series.

A model either turns a feature accessor into a Spark column of the log of
expected rides (``log_mean``), so that scoring stays inside generated JVM code,
or scores arrays of rows (``scorer``), as fitted trees and additive models do.

Recursive forecasting feeds each unrounded prediction back as the next
step's first lag. Each series' future steps (bounded by the horizon) are
gathered into one array. A column model folds it with ``aggregate``; an array
model takes one step of all series of a batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcast.functions.numeric import is_finite, round_half_even_long, truncate_to_long
from pedalcast.session import ship_code_by_value

FeatureAccessor = Callable[[str], Column]


@dataclass(frozen=True)
class LogLinearModel:
    """Poisson log-linear model: expected count = exp(intercept + sum of coef * feature).

    Features named in ``logged`` enter as ln(1 + feature).
    """

    intercept: float
    coefficients: Mapping[str, float] = field(default_factory=dict)
    logged: Sequence[str] = ()

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.coefficients)

    def log_mean(self, get: FeatureAccessor) -> Column:
        out = F.lit(float(self.intercept))
        for name, b in self.coefficients.items():
            value = get(name).cast("double")
            out = out + F.lit(float(b)) * (F.log1p(value) if name in self.logged else value)
        return out


def predict(df: DataFrame, model, name: str = "prediction") -> DataFrame:
    """Add the expected count exp(log mean) of each row, unrounded."""
    return df.withColumn(name, F.exp(model.log_mean(F.col)))


def predict_arrays(df: DataFrame, model, name: str = "prediction") -> DataFrame:
    """Add the expected count of each row, by a model that scores arrays."""
    ship_code_by_value()
    features = list(model.features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log_means = model.scorer()
        for rows in batches:
            yield rows.assign(**{name: np.exp(log_means(rows[features].to_numpy(float)))})

    return df.mapInPandas(run, T.StructType([*df.schema.fields, T.StructField(name, T.DoubleType())]))


def rows_with_finite_features(df: DataFrame, features: Sequence[str]) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & is_finite(f)
    return cond


def recursive_forecast(
    steps: DataFrame,
    seed: DataFrame,
    model,
    keys: Sequence[str],
    lag_features: tuple[str, str],
    step_features: Sequence[str],
) -> DataFrame:
    """Forecast each series step by step, feeding predictions back as lags.

    ``steps`` has (keys, step, period, step_features...); ``seed`` has
    (keys, lag1, lag2). ``lag_features`` names the model features that
    receive the first and second lag. Output: (keys, step, period,
    prediction, lag1, lag2), the lags being those used at that step.
    """
    lag1_name, lag2_name = lag_features
    packed = steps.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("step", "period", *step_features))).alias("_steps")
    )
    series = packed.join(seed.select(*keys, "lag1", "lag2"), list(keys))
    if hasattr(model, "scorer"):
        return steps_by_arrays(series, model, keys, lag_features)
    out_type = "array<struct<step:int,period:date,prediction:double,lag1:double,lag2:double>>"
    init = F.struct(
        F.col("lag1").cast("double").alias("lag1"),
        F.col("lag2").cast("double").alias("lag2"),
        F.array().cast(out_type).alias("out"),
    )

    def advance(acc: Column, x: Column) -> Column:
        def get(name: str) -> Column:
            if name == lag1_name:
                return acc["lag1"]
            if name == lag2_name:
                return acc["lag2"]
            return x[name]

        pred = F.exp(model.log_mean(get))
        row = F.struct(
            x["step"].cast("int").alias("step"),
            x["period"].alias("period"),
            pred.alias("prediction"),
            acc["lag1"].alias("lag1"),
            acc["lag2"].alias("lag2"),
        )
        return F.struct(pred.alias("lag1"), acc["lag1"].alias("lag2"), F.concat(acc["out"], F.array(row)).alias("out"))

    folded = series.select(*keys, F.aggregate("_steps", init, advance)["out"].alias("_out"))
    return folded.select(*keys, F.inline("_out"))


def steps_by_arrays(series: DataFrame, model, keys: Sequence[str], lag_features: tuple[str, str]) -> DataFrame:
    """``recursive_forecast`` of packed series (keys, _steps, lag1, lag2) for a model that scores arrays."""
    ship_code_by_value()
    features = list(model.features)
    known = [f for f in features if f not in lag_features]
    places = [features.index(f) if f in features else None for f in lag_features]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log_means = model.scorer()
        for some in batches:
            lengths = some["_x"].map(len).to_numpy()
            table = np.full((len(some), lengths.max(initial=0), len(features)), np.nan)
            for rows, x in zip(table, some["_x"]):
                rows[: len(x), [features.index(f) for f in known]] = np.stack(x) if len(x) else np.empty((0, len(known)))
            lags, out = some[["lag1", "lag2"]].to_numpy(float), np.empty((len(some), table.shape[1], 3))
            for step in range(table.shape[1]):
                for place, lag in zip(places, lags.T):
                    if place is not None:
                        table[:, step, place] = lag
                now = np.exp(log_means(table[:, step]))
                out[:, step] = np.column_stack([now, lags])
                lags = np.column_stack([now, lags[:, 0]])
            yield some.drop(columns=["_x", "lag1", "lag2"]).assign(_out=[list(map(list, o[:n])) for o, n in zip(out, lengths)])

    x = F.transform("_steps", lambda s: F.array(*[s[f].cast("double") for f in known]))
    kept = series.select(*keys, "_steps", x.alias("_x"), "lag1", "lag2")
    names = [F.transform("_steps", lambda s: s["step"].cast("int")).alias("_step"), F.transform("_steps", lambda s: F.unix_date(s["period"])).alias("_day")]
    schema = T.StructType([*series.select(*keys).schema.fields, *(T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("_step", "_day")), T.StructField("_out", T.ArrayType(T.ArrayType(T.DoubleType())))])
    done = kept.select(*keys, *names, "_x", "lag1", "lag2").mapInPandas(run, schema)
    each = done.select(*keys, F.explode(F.arrays_zip("_step", "_day", "_out")).alias("_s"))
    values = [F.col("_s._out")[i].alias(c) for i, c in enumerate(("prediction", "lag1", "lag2"))]
    return each.select(*keys, F.col("_s._step").alias("step"), F.date_from_unix_date("_s._day").alias("period"), *values)


def combine_by_period(forecasts: DataFrame, value: str = "prediction") -> DataFrame:
    """Sum any number of series' forecasts per period; count contributing series."""
    return forecasts.groupBy("period").agg(
        F.sum(value).alias("rides_hat"), F.count(F.col(value)).cast("int").alias("n_series")
    )


def history_and_forecast(history: DataFrame, forecast_totals: DataFrame) -> DataFrame:
    """Stack observed totals (period, rides) and forecast totals (period, rides_hat)."""
    hist = history.select("period", F.col("rides").cast("long"), F.lit("Historical").alias("type"))
    fc = forecast_totals.select("period", truncate_to_long("rides_hat").alias("rides"), F.lit("Forecast").alias("type"))
    return hist.unionByName(fc)


def one_day_backtest(day_rows: DataFrame, model, features: Sequence[str]) -> DataFrame:
    """Per day: summed predictions of its rows, rounded half to even, beside the actual total.

    A day with a NULL or non-finite feature in any of its rows is skipped.
    """
    scored = predict(day_rows, model).withColumn("_ok", rows_with_finite_features(day_rows, features))
    per_day = scored.groupBy("day").agg(
        F.sum("prediction").alias("_pred"),
        F.sum("rides").cast("long").alias("actual"),
        F.count(F.lit(1)).cast("int").alias("n_series"),
        F.bool_and("_ok").alias("_ok"),
    )
    return per_day.where("_ok").select("day", round_half_even_long("_pred").alias("forecast"), "actual", "n_series")


def attach_weather(steps: DataFrame, weather: DataFrame, on_left: str = "period", on_right: str = "week_start") -> DataFrame:
    """Give each step its period's weather; a step without weather fails the job.

    The outlook has one row per future week (bounded by the horizon), so it
    is broadcast.
    """
    w = weather.withColumnRenamed(on_right, "_wk").withColumn("_hit", F.lit(True))
    joined = steps.join(F.broadcast(w), steps[on_left] == F.col("_wk"), "left")
    checked = joined.withColumn(
        "_hit",
        F.when(F.col("_hit").isNull(), F.raise_error(F.concat(F.lit("no outlook weather for period "), F.col(on_left).cast("string")))).otherwise(F.col("_hit")),
    )
    return checked.drop("_wk").where(F.col("_hit")).drop("_hit")
