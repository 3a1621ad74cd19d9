"""Every job with a SQL statement of its result returns exactly those rows."""

import importlib
import os

import pytest

from pedalcast.plans import reference_sql, reference_sql_names
from tests.compare import assert_same, duckdb_over

PLAN_MODULES = ["marts", "weather", "ingest", "quality", "features", "promotion", "evaluation", "forecast", "stations"]


def job(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"pedalcast.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    if name == "join_horizon_weather" and folder == "sf0.001":
        pytest.skip("steps before the outlook must fail; see test_horizon_without_outlook_week_fails")
    data_dir = os.path.join(data_root, folder)
    df = job(name)(spark, data_dir)
    assert_same(df, duckdb_over(data_dir), reference_sql(name))
