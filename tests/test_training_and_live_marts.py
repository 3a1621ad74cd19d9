"""Model store, training, forecasts side by side, published tables and marts that follow arriving files."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalcast.models import boosting as BO
from pedalcast.models import gam as GA
from pedalcast.models import sarima as SA
from pedalcast.models.store import MODEL_SCHEMA, ModelStore, SeasonalModel, from_rows, to_rows
from pedalcast.models.trees import attributions, importance
from pedalcast.operators import forecast as FC
from pedalcast.operators.quality import QualityGateFailed
from pedalcast.plans import features, marts, models, served, training
from pedalcast.sources import csv_files, snapshots
from pedalcast.streaming import incremental, live_marts

TRIPS = "ride_id string, rideable_type string, started_at timestamp_ntz, start_station_id string, source_file string"


def ride_rows(days, per_day, kind="classic_bike", file=None):
    """Made-up trips: ``per_day(day)`` rides on each day, in the file of their month unless one is named."""
    return [(f"{kind[0]}{d:%y%m%d}{i}", kind, dt.datetime(d.year, d.month, d.day, 8), "S1", file or f"{d:%Y%m}-tripdata.csv") for d in days for i in range(per_day(d))]


def days_between(first, last):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


@pytest.fixture(scope="module")
def seasonal_tables(spark, tmp_path_factory):
    """Five years of rides that follow the month of the year."""
    folder = str(tmp_path_factory.mktemp("seasonal"))
    firsts = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(60)]
    rows = ride_rows(firsts, lambda d: round(40 + 30 * math.sin(d.month * math.pi / 6)) + d.year % 3)
    spark.createDataFrame(rows, TRIPS).write.parquet(f"{folder}/trip_rows.parquet")
    return folder


def test_seasonal_fits_follow_the_season(spark, seasonal_tables):
    ahead = {r.period.month: r.rides_hat for r in models.sarima_default(spark, seasonal_tables).collect()}
    assert len(ahead) == 12
    assert all(abs(ahead[m] - (41 + 30 * math.sin(m * math.pi / 6))) < 8 for m in ahead)
    best = models.sarima_search(spark, seasonal_tables).first()
    assert best.n_tested == 60 and 0 < best.n_succeeded <= 60 and best.holdout_rmse < 5


def test_models_survive_the_store():
    rng = np.random.default_rng(4)
    X = np.column_stack([rng.integers(1, 3, 300), rng.uniform(0, 1, 300)]).astype(float)
    y = rng.poisson(5 * X[:, 0]).astype(float)
    row = lambda values: type("Row", (), dict(zip((c.split()[0] for c in MODEL_SCHEMA.split(", ")), values)))
    again = lambda model: from_rows([row(v) for v in reversed(to_rows(model))])
    trees = BO.fit_arrays(X, y, ["a", "b"], BO.BoostParams(max_depth=4, n_trees=12))
    assert again(trees) == trees
    spec = GA.GamSpec([GA.Term("a", "f", 1, 2, (1.0, 2.0), 1.0), GA.Term("b", "s", 0.0, 1.0, (), 0.5)])
    spec.means, spec.coef, spec.cov = np.zeros(spec.n_coef), rng.normal(size=spec.n_coef), np.eye(spec.n_coef)
    assert np.allclose(again(spec).scorer()(X), spec.scorer()(X)) and np.allclose(again(spec).cov, spec.cov)
    seasonal = SeasonalModel(SA.Order(1, 0, 1, 0, 1, 0, 12), (0.5, -0.1))
    assert again(seasonal) == seasonal


def test_array_and_column_models_forecast_alike(spark):
    rng = np.random.default_rng(2)
    X = rng.uniform(0, 60, size=(400, 3))
    trees = BO.fit_arrays(X, rng.poisson(1 + X[:, 0] / 2 + X[:, 1] / 3).astype(float), ["last", "before", "heat"], BO.BoostParams(max_depth=4, n_trees=20))
    columns = type("Columns", (), {"log_mean": staticmethod(trees.log_mean)})
    steps = spark.range(5).select(F.col("id").alias("series"), F.explode(F.sequence(F.lit(1), F.lit(6) + F.col("id").cast("int"))).alias("step"))
    steps = steps.select("*", F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("step")).alias("period"), (F.col("step") * 7 % 50).alias("heat"))
    seed = spark.range(4).select(F.col("id").alias("series"), (F.col("id") * 9).alias("lag1"), F.lit(20).alias("lag2"))
    told = [{(r.series, r.step, r.period): (r.prediction, r.lag1, r.lag2) for r in FC.recursive_forecast(steps, seed, m, ["series"], ("last", "before"), ["heat"]).collect()} for m in (trees, columns)]
    assert told[0].keys() == told[1].keys() and len(told[0]) == 6 + 7 + 8 + 9
    assert all(np.allclose(told[0][k], told[1][k]) for k in told[0])
    ranked = importance(attributions(steps.selectExpr("step", "step as last", "step as before", "heat"), trees, ["step"]), ["step"]).collect()
    assert sorted(r["rank"] for r in ranked) == [1, 2, 3] and [r.importance for r in sorted(ranked, key=lambda r: r["rank"])] == sorted((r.importance for r in ranked), reverse=True)


def test_explained_rows_are_a_fixed_sample(spark, data_dir):
    sample = features.explain_sample(spark, data_dir, n=30).collect()
    assert len(sample) == 30 and sorted(sample) == sorted(features.explain_sample(spark, data_dir, n=30).collect())
    holdout = {tuple(r) for r in features.explain_population(spark, data_dir).select("year_week", "rideable_type", "rides").collect()}
    assert {(r.year_week, r.rideable_type, r.rides) for r in sample} <= holdout
    assert sorted(sample) != sorted(features.explain_sample(spark, data_dir, n=30, seed=7).collect())


def test_every_model_is_trained_once_and_forecasts(spark, sf01, tmp_path):
    folder, few = str(tmp_path / "models"), training.Candidates(boost=((3, 0.1, 1.0),), tree_counts=(40,), seasonal={"week": ((1, 0, 0, 0, 1, 0),), "month": ((1, 0, 0, 0, 1, 1),)})
    with pytest.raises(QualityGateFailed):
        training.train_models(spark, sf01, folder, tries=few, checked=None)
    store = ModelStore(spark, folder)
    assert store.runs().isEmpty()
    training.train_models(spark, sf01, folder, grains=("month",), tries=few)
    assert store.runs().count() == 3
    for _ in range(2):
        training.train_models(spark, sf01, folder, tries=few)
        runs = {r.model_name: r for r in store.runs().collect()}
        assert store.runs().count() == len(runs) == 8 and all(r.status == "FINISHED" and r.rmse > 0 for r in runs.values())
    for _ in range(2):
        training.register(store)
        assert sorted((r.model_name, r.version) for r in store.versions().collect()) == [(name, 1) for name in sorted(runs)]
    ahead = served.model_forecasts(spark, sf01, folder).toPandas()
    assert ahead.groupby(["grain", "family"]).size().to_dict() == {(g, f): served.STEPS_AHEAD[g] for f, g in (name.split("_") for name in runs)}
    assert ahead["rides_hat"].ge(0).all() and (ahead["usable"] == ahead["rides_hat"].ge(1)).all()


def test_readers_see_only_published_tables(spark, tmp_path):
    root = str(tmp_path)
    snapshots.replace(spark.range(3), root, "numbers")
    spark.range(9).write.parquet(f"{root}/data/unfinished/numbers")  # a run that stopped before publishing
    assert snapshots.read(spark, root, "numbers").count() == 3
    snapshots.replace(spark.range(5), root, "others")
    snapshots.replace(spark.range(4), root, "numbers")
    assert [snapshots.read(spark, root, t).count() for t in ("numbers", "others")] == [4, 5]


def test_live_marts_equal_a_full_rebuild(spark, tmp_path):
    root, data = str(tmp_path / "marts"), str(tmp_path)
    some = days_between(dt.date(2020, 12, 20), dt.date(2021, 4, 10))
    lots = [
        ride_rows([d for d in some if d.month in (1, 4)], lambda d: 1 + d.day % 3),
        ride_rows([d for d in some if d.month == 3], lambda d: 2) + ride_rows([dt.date(2021, 1, 5)], lambda d: 4, file="202103-tripdata.csv"),
        # Late rides before all others, and a second type.
        ride_rows([d for d in some if d.month == 12], lambda d: 1) + ride_rows(some[::3], lambda d: 1, "electric_bike", "202105-tripdata.csv"),
    ]
    weather = spark.createDataFrame([(d, 1.5, 0.1, 0.1, 0.0, 3) for d in some], "weather_date date, temperature_2m_mean double, precipitation_sum double, rain_sum double, snowfall_sum double, weather_code int")
    weather.withColumn("fetched_at", F.lit(dt.datetime(2021, 5, 1)).cast("timestamp_ntz")).write.parquet(f"{data}/weather_days.parquet")
    paths = incremental.IngestPaths(*(f"{data}/{name}" for name in ("trip_rows.parquet", "checkpoint", "fact", "counts")))
    for i, lot in enumerate(lots):
        spark.createDataFrame(lot, TRIPS).coalesce(1).write.mode("append").parquet(paths.landing)
        if i == 1:
            incremental.run_once(spark, TRIPS, paths)  # stopped before the marts: the next refresh makes up for it
        else:
            assert live_marts.ingest(spark, TRIPS, paths, weather, root)
            assert not live_marts.ingest(spark, TRIPS, paths, weather, root)
    for name, whole in (("mart_daily", marts.mart_daily), ("mart_weekly", marts.mart_weekly), ("mart_monthly", marts.mart_monthly)):
        expected = whole(spark, data)
        assert sorted(snapshots.read(spark, root, name).select(*expected.columns).collect()) == sorted(expected.collect())
    assert live_marts.overview(spark, root).where("mart = 'monthly'").count() == 2 + 3


def test_line_breaks_in_csv_values_and_equal_file_names(spark, tmp_path):
    paths = []
    for folder in "ab":
        (tmp_path / folder).mkdir()
        path = tmp_path / folder / "202401-tripdata.csv"
        path.write_text(f'ride_id,start_station_name,started_at\n{folder}1,"Main\nStreet ""1""",2024-01-05 10:00:00\n')
        paths.append(str(path))
    rows = csv_files.read_trip_csvs(spark, paths, path_column="path").collect()
    assert {(r.ride_id, r.start_station_name) for r in rows} == {("a1", 'Main\nStreet "1"'), ("b1", 'Main\nStreet "1"')}
    assert len({r.path for r in rows}) == 2
