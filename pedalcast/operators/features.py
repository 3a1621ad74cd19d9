"""Model inputs: clean rows, feature lists, time splits, folds and forecast seeds.

Splits work on whole periods. The distinct periods of a mart are few (one
per day, week or month of the span), so they are ranked on their own and the
labels joined back; rows of one period always share a label, and no split
ever trains on periods after its test periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import calendar as cal
from pedalcast.functions.numeric import is_finite


@dataclass(frozen=True)
class GrainSpec:
    """Settings of one time grain.

    ``holdout`` periods are scored, ``offset`` newest periods are reserved,
    and regression models drop the ``trim`` newest holdout periods.
    """

    name: str
    holdout: int
    offset: int
    trim: int
    period_column: str
    lag_columns: tuple[str, ...]
    uses_weather: bool


GRAIN_SPECS = {
    "day": GrainSpec("day", 365, 90, 1, "year_day", ("rides_lastday",), True),
    "week": GrainSpec("week", 52, 0, 1, "year_week", ("rides_lastweek", "rides_2weeks_ago"), True),
    "month": GrainSpec("month", 12, 0, 0, "year_month", ("rides_lastmonth", "rides_2months_ago"), False),
}

# Feature columns per grain and model family, in the order the models use.
TREE_FEATURES = {
    "day": ("rideable_type", "year", "month", "season", "day_of_year", "day_of_week", "is_weekend", "temp",
            "rides_lastday", "total_rain", "total_snow"),
    "week": ("rideable_type", "year", "week", "season", "rides_2weeks_ago", "rides_lastweek", "max_temp",
             "avg_temp", "min_temp", "total_rain", "total_snow"),
    "month": ("rideable_type", "year", "month", "season", "rides_2months_ago", "rides_lastmonth"),
}
# Additive-model terms per grain: (feature, kind) with kind 'f' factor,
# 's' spline, 'cp' cyclic spline. Weekly snow is a spline like rain.
GAM_TERMS = {
    "day": (("rideable_type", "f"), ("year", "s"), ("season", "f"), ("day_of_year", "cp"), ("day_of_week", "f"),
            ("temp", "s"), ("total_rain", "s"), ("is_snow", "f")),
    "week": (("rideable_type", "f"), ("year", "s"), ("week", "cp"), ("season", "f"), ("avg_temp", "s"),
             ("total_rain", "s"), ("total_snow", "s")),
    "month": (("rideable_type", "f"), ("year", "s"), ("month", "cp"), ("season", "f")),
}
LABEL = "rides"


def period_date(grain: str, col: str | None = None) -> Column:
    """The mart's period column as a date (day, Monday, first of month)."""
    spec = GRAIN_SPECS[grain]
    c = F.col(col or spec.period_column)
    if grain == "day":
        return c.cast("date")
    return cal.parse_period_label(c, grain)


def finite_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL, NaN or infinite value in any of ``columns`` (default all)."""
    cols = list(columns or df.columns)
    cond = None
    for c in cols:
        t = dict(df.dtypes)[c]
        ok = is_finite(c) if t in ("double", "float") or t.startswith("decimal") else F.col(c).isNotNull()
        cond = ok if cond is None else (cond & ok)
    return df.where(cond) if cond is not None else df


def select_features(df: DataFrame, grain: str, family: str = "tree") -> DataFrame:
    """The model's feature columns in fixed order, then the label."""
    feats = TREE_FEATURES[grain] if family == "tree" else tuple(f for f, _ in GAM_TERMS[grain])
    return df.select(*feats, LABEL)


def label_splits(periods: DataFrame, spec: GrainSpec, trimmed: bool = True) -> DataFrame:
    """Label distinct periods from the newest: reserved, trimmed, holdout, train.

    ``periods`` has one column ``period``; its rows are few (one per period).
    Without ``trimmed`` the trimmed periods count as holdout.
    """
    w = Window.orderBy(F.col("period").desc())
    r = F.row_number().over(w)
    v, t, h = spec.offset, spec.trim if trimmed else 0, spec.holdout
    label = (
        F.when(r <= v, "reserved")
        .when(r <= v + t, "trimmed")
        .when(r <= v + h, "holdout")
        .otherwise("train")
    )
    return periods.select("period").distinct().withColumn("rank", r).withColumn("split", label)


def split_rows(rows: DataFrame, grain: str) -> DataFrame:
    """Cleaned mart rows with a ``period`` date and their whole-period split label."""
    spec = GRAIN_SPECS[grain]
    with_period = rows.withColumn("period", period_date(grain))
    labels = label_splits(with_period.select("period"), spec)
    # One row per distinct period: bounded by the span, safe to broadcast.
    return with_period.join(F.broadcast(labels), "period")


def split_points(series: DataFrame, keys: Sequence[str], spec: GrainSpec) -> DataFrame:
    """Label the points of regular series (keys, period, y) for a seasonal model.

    Points are numbered from the end: the ``offset`` newest are reserved, the
    next ``holdout`` are holdout, older ones train. A series shorter than
    holdout + offset + 1 points raises when evaluated.
    """
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    pos = F.row_number().over(part.orderBy(F.col("period").desc()))
    n = F.count(F.lit(1)).over(part)
    need = spec.holdout + spec.offset + 1
    label = F.when(pos <= spec.offset, "reserved").when(pos <= spec.offset + spec.holdout, "holdout").otherwise("train")
    checked = F.when(
        n < need, F.raise_error(F.concat(F.lit(f"series too short for holdout {spec.holdout} and offset {spec.offset}: "), n.cast("string"), F.lit(" points")))
    ).otherwise(label)
    return series.withColumn("split", checked)


def expanding_folds(train_periods: DataFrame, n_folds: int = 3) -> DataFrame:
    """Expanding-window folds over ascending training periods.

    With n periods and t = n div (n_folds + 1), fold k tests the block of t
    periods starting at n - (n_folds - k) t and trains on every earlier
    period. Later periods are left out of the fold.
    """
    w = Window.orderBy("period")
    pos = train_periods.select("period").distinct().withColumn("pos", F.row_number().over(w) - 1)
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    sized = pos.withColumn("n", n).withColumn("t", F.floor(F.col("n") / (n_folds + 1)).cast("int"))
    folds = sized.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold"))
    start = F.col("n") - (F.lit(n_folds) - F.col("fold")) * F.col("t")
    role = F.when(F.col("pos") < start, "train").when(F.col("pos") < start + F.col("t"), "test")
    return folds.withColumn("role", role).where(F.col("role").isNotNull() & (F.col("t") > 0)).select(
        F.col("fold").cast("int"), "period", "role"
    )


def forecast_seed(mart: DataFrame, grain: str, keys: Sequence[str] = ("rideable_type",)) -> DataFrame:
    """Per series: last two observations and the next period's calendar.

    Series with fewer than two rows give no row. The newest two rows are
    found with a per-series limit, so no series is sorted whole.
    """
    with_period = mart.withColumn("period", period_date(grain))
    w = Window.partitionBy(*keys).orderBy(F.col("period").desc())
    top2 = with_period.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    seed = top2.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_rn") == 1, F.col("period"))).alias("last_period"),
        F.max(F.when(F.col("_rn") == 1, F.col(LABEL))).alias("lag1"),
        F.max(F.when(F.col("_rn") == 2, F.col(LABEL))).alias("lag2"),
    ).where(F.col("_n") == 2)
    nxt = cal.period_add("last_period", 1, grain)
    return seed.select(*keys, nxt.alias("next_period"), "lag1", "lag2").transform(
        lambda d: with_calendar(d, "next_period", grain)
    ).select(*keys, "next_period", "year", "period_number", "season", F.col("lag1").cast("long"), F.col("lag2").cast("long"))


def with_calendar(df: DataFrame, period: str, grain: str) -> DataFrame:
    """Year, period number (ISO week, month or day of year) and season of a period start."""
    p = F.col(period)
    number = cal.iso_week(p) if grain == "week" else (cal.calendar_month(p) if grain == "month" else cal.day_of_year(p))
    return df.withColumns({"year": cal.calendar_year(p), "period_number": number, "season": cal.season(p)})


def future_calendar(seed: DataFrame, grain: str, steps: int, keys: Sequence[str] = ("rideable_type",)) -> DataFrame:
    """One row per (series, step 1..steps) with the step's period and calendar."""
    stepped = seed.select(*keys, "next_period", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    stepped = stepped.withColumn("period", cal.period_add("next_period", F.col("step") - 1, grain))
    return with_calendar(stepped, "period", grain).select(
        *keys, F.col("step").cast("int"), "period", "year", "period_number", "season"
    )


def eligible_days(daily_mart: DataFrame, newest: int = 90) -> DataFrame:
    """Newest ``newest`` distinct mart days whose previous calendar day is a mart day."""
    days = daily_mart.select(F.col("year_day").alias("day")).distinct()
    recent = days.withColumn("_rn", F.row_number().over(Window.orderBy(F.col("day").desc()))).where(
        F.col("_rn") <= newest
    )
    prev = days.select(F.date_add("day", 1).alias("day"))
    return recent.join(prev, "day", "left_semi").select("day")


def profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Median (mean of the two middle values for an even count), min and max per feature."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.median(x).alias(f"{f}__med"), F.min(x).alias(f"{f}__min"), F.max(x).alias(f"{f}__max")]
    row = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"{f}__med").cast("double").alias("median"),
                F.col(f"{f}__min").alias("min"),
                F.col(f"{f}__max").alias("max"),
            )
            for f in features
        ]
    )
    return row.select(F.inline(rows))


def factor_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct (feature, value) pairs of factor features."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("value")) for f in features])
    return df.select(F.inline(pairs)).distinct()


def seeded_sample(df: DataFrame, key_columns: Sequence[str], n: int, seed: int) -> DataFrame:
    """At most ``n`` rows chosen by a seeded hash of their key.

    The choice depends only on the seed and the key values, not on the
    partitioning; the top-n is taken per task before the final merge.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_columns])
    return df.withColumn("_h", h).orderBy("_h", *key_columns).limit(n).drop("_h")


def first_row_on(df: DataFrame, day_col: str, day, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per series on one day, by an explicit order."""
    on_day = df.where(F.col(day_col) == day)
    w = Window.partitionBy(*keys).orderBy(*order)
    return on_day.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
