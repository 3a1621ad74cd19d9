"""Fitted models as tables, and a store of runs, versions and models.

A model is a few rows of (part, position, name, numbers), whatever its family.
The store is a folder with the models of each run, the log of runs and the
registered versions. A run is logged after its model is written, so a run that
the log names can always be loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.models.gam import GamSpec, Term
from pedalcast.models.sarima import Order
from pedalcast.models.trees import Tree, TreeEnsemble
from pedalcast.operators.promotion import latest_versions
from pedalcast.sources.csv_files import exists

MODEL_SCHEMA = "part string, position int, name string, numbers array<double>"
RUNS_SCHEMA = (
    "run_id string, model_name string, started_at timestamp_ntz, ended_at timestamp_ntz, status string, n_tested int, n_succeeded int, n_valid int,"
    " label_mean double, rmse double, mae double, wmape double, r2 double, params array<struct<key: string, value: string>>"
)
VERSIONS_SCHEMA = "model_name string, version int, run_id string, registered_at timestamp_ntz, description string"

NODE_PARTS = ("feature", "threshold", "left", "right", "cover", "value")


@dataclass(frozen=True)
class SeasonalModel:
    """A seasonal ARIMA on log1p of a total series; it continues from the series' last period."""

    order: Order
    params: tuple[float, ...]


def to_rows(model: TreeEnsemble | GamSpec | SeasonalModel) -> list[tuple]:
    """The model as rows of MODEL_SCHEMA."""
    floats = lambda values: [float(v) for v in values]
    if isinstance(model, TreeEnsemble):
        rows = [("base", 0, None, [float(model.base)])] + [("tree_feature", i, f, []) for i, f in enumerate(model.features)]
        return rows + [(part, i, None, floats(getattr(t, part))) for i, t in enumerate(model.trees) for part in NODE_PARTS]
    if isinstance(model, GamSpec):
        rows = [(f"term_{t.kind}", i, t.feature, floats([t.lo, t.hi, t.middle, *t.levels])) for i, t in enumerate(model.terms)]
        return rows + [("means", 0, None, floats(model.means)), ("coef", 0, None, floats(model.coef))] + [("cov", i, None, floats(row)) for i, row in enumerate(model.cov)]
    o = model.order
    return [("order", 0, None, floats([o.p, o.d, o.q, o.P, o.D, o.Q, o.s])), ("params", 0, None, floats(model.params))]


def from_rows(rows: list) -> TreeEnsemble | GamSpec | SeasonalModel:
    """The model that ``to_rows`` wrote, its rows in any order."""
    parts: dict[str, list] = {}
    for row in sorted(rows, key=lambda r: r.position):
        parts.setdefault(row.part, []).append(row)
    if "order" in parts:
        return SeasonalModel(Order(*map(int, parts["order"][0].numbers)), tuple(parts["params"][0].numbers))
    if "base" in parts:
        whole = {"feature", "left", "right"}
        nodes = [[tuple(map(int, r.numbers)) if part in whole else tuple(r.numbers) for r in parts.get(part, [])] for part in NODE_PARTS]
        return TreeEnsemble(tuple(r.name for r in parts["tree_feature"]), tuple(Tree(*columns) for columns in zip(*nodes)), parts["base"][0].numbers[0])
    terms = sorted((r for part, found in parts.items() if part.startswith("term_") for r in found), key=lambda r: r.position)
    spec = GamSpec([Term(r.name, r.part.removeprefix("term_"), r.numbers[0], r.numbers[1], tuple(r.numbers[3:]), r.numbers[2]) for r in terms])
    spec.means, spec.coef = (np.array(parts[part][0].numbers) for part in ("means", "coef"))
    spec.cov = np.array([r.numbers for r in parts["cov"]])
    return spec


@dataclass(frozen=True)
class ModelStore:
    """Runs, versions and models under one folder; one writer at a time."""

    spark: SparkSession
    folder: str

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        return self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def runs(self) -> DataFrame:
        return self._table("runs", RUNS_SCHEMA)

    def versions(self) -> DataFrame:
        return self._table("versions", VERSIONS_SCHEMA)

    def holds(self, run_id: str) -> bool:
        return not self.runs().where(F.col("run_id") == run_id).isEmpty()

    def save_run(self, run: dict, model) -> None:
        """Write a run's model, then log the run. Saving a logged run again changes nothing."""
        if self.holds(run["run_id"]):
            return
        if model is not None:
            rows = self.spark.createDataFrame(to_rows(model), MODEL_SCHEMA)
            rows.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/models/{run['run_id']}")
        names = [f.name for f in self._table("runs", RUNS_SCHEMA).schema.fields]
        self.spark.createDataFrame([tuple(run.get(n) for n in names)], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")

    def load(self, run_id: str):
        """The fitted model of a run."""
        return from_rows(self.spark.read.schema(MODEL_SCHEMA).parquet(f"{self.folder}/models/{run_id}").collect())

    def add_versions(self, versions: DataFrame) -> None:
        """Register versions (VERSIONS_SCHEMA)."""
        # Collected first: the rows, one per promoted run, are derived from the table they are added to.
        rows = versions.select(*[f.name for f in self.versions().schema.fields]).collect()
        if rows:
            self.spark.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")

    def latest(self) -> DataFrame:
        """Each model's latest version: model_name, version, run_id, description, baseline_rmse, last_registered_at."""
        return latest_versions(self.versions(), self.runs())
