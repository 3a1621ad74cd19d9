"""Model promotion as table operations over runs, versions and reviewer replies.

With one model per series the run history is a large table, so every step is
a join, an aggregation or a per-model window; nothing loops over models on
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.sources.payloads import REPLY_BOOL_SCHEMA, REPLY_SCHEMA, is_json_object, parse_strict

# Largest allowed relative increase of RMSE over the latest registered version.
MAX_RMSE_INCREASE = 0.05
REASON_LIMIT = 500
INVALID_RESPONSE = "Invalid AI gate response"
INVALID_DECISION = "Invalid decision value from AI gate"
NO_REASON = "No reason provided"


def candidates(runs: DataFrame) -> DataFrame:
    """Finished runs with a holdout RMSE."""
    return runs.where((F.col("status") == "FINISHED") & F.col("rmse").isNotNull())


def best_candidate(runs: DataFrame) -> DataFrame:
    """Per model, the candidate with the lowest RMSE; ties to the earliest start, then run_id."""
    best = F.min_by(F.struct("run_id", "rmse"), F.struct("rmse", "started_at", "run_id"))
    return candidates(runs).groupBy("model_name").agg(best.alias("b")).select("model_name", "b.run_id", "b.rmse")


def _last_value_per_key(params: Column) -> Column:
    """Entries of a key/value list, keeping the last value of a repeated key."""
    indexed = F.transform(params, lambda x, i: F.struct(x["key"].alias("key"), x["value"].alias("value"), i.alias("i")))
    keep = F.filter(
        indexed,
        lambda y: y["key"].isNotNull()
        & ~F.exists(F.slice(params, y["i"] + 2, F.greatest(F.size(params), F.lit(1))), lambda z: z["key"] == y["key"]),
    )
    return F.map_from_entries(F.transform(keep, lambda y: F.struct(y["key"], y["value"])))


def run_log(runs: DataFrame) -> DataFrame:
    """One row per run: family, grain, counts, parameter map and metric map."""
    metric_entries = F.filter(
        F.array(*[F.struct(F.lit(m).alias("key"), F.col(m).cast("double").alias("value")) for m in ("rmse", "mae", "wmape", "r2")]),
        lambda e: e["value"].isNotNull(),
    )
    always = F.array(
        F.struct(F.lit("label_mean").alias("key"), F.col("label_mean").cast("double").alias("value")),
        F.struct(F.lit("n_valid").alias("key"), F.col("n_valid").cast("double").alias("value")),
    )
    params = F.coalesce(F.col("params"), F.array().cast("array<struct<key:string,value:string>>"))
    return runs.dropDuplicates(["run_id"]).select(
        "run_id",
        "model_name",
        F.substring_index("model_name", "_", 1).alias("family"),
        F.when(F.instr("model_name", "_") > 0, F.expr("substring(model_name, instr(model_name, '_') + 1)")).alias("grain"),
        "status",
        "n_tested",
        "n_succeeded",
        _last_value_per_key(params).alias("params"),
        F.map_from_entries(F.concat(metric_entries, always)).alias("metrics"),
    )


def latest_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model: the highest version, its run, description, baseline RMSE and last registration time."""
    latest = versions.groupBy("model_name").agg(
        F.max_by(F.struct("version", "run_id", "description"), "version").alias("v"),
        F.max("registered_at").alias("last_registered_at"),
    )
    rmse = runs.select("run_id", F.col("rmse").alias("baseline_rmse")).dropDuplicates(["run_id"])
    return latest.select("model_name", "v.version", "v.run_id", "v.description", "last_registered_at").join(
        rmse, "run_id", "left"
    ).select("model_name", "version", "run_id", "description", "baseline_rmse", "last_registered_at")


def gate(rmse: Column, baseline: Column) -> Column:
    """Passes without a baseline, else when RMSE is at most 5% above it."""
    return F.when(baseline.isNull(), True).otherwise(rmse <= baseline * (1 + MAX_RMSE_INCREASE))


def gate_as_of_start(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Gate each candidate against the highest version registered before it started.

    Candidates and versions of a model are merged on one time line; a
    running maximum of (version, run_id) gives, at each candidate, the
    highest version registered strictly earlier. This is an as-of join
    without pairing every run with every version.
    """
    cands = candidates(runs).select(
        "run_id", "model_name", "rmse", F.col("started_at").alias("ts"), F.lit(0).alias("kind"),
        F.lit(None).cast("struct<version:int,run_id:string>").alias("v"),
    )
    vers = versions.select(
        F.lit(None).cast("string").alias("run_id"), "model_name", F.lit(None).cast("double").alias("rmse"),
        F.col("registered_at").alias("ts"), F.lit(1).alias("kind"),
        F.struct(F.col("version").cast("int").alias("version"), F.col("run_id").alias("run_id")).alias("v"),
    )
    w = Window.partitionBy("model_name").orderBy("ts", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = cands.unionByName(vers).withColumn("best_before", F.max("v").over(w)).where(F.col("kind") == 0)
    base = runs.select(F.col("run_id").alias("_base_run"), F.col("rmse").alias("baseline_rmse")).dropDuplicates(["_base_run"])
    joined = timeline.join(base, timeline["best_before.run_id"] == base["_base_run"], "left")
    return joined.select(
        "run_id", "model_name", "rmse", "baseline_rmse", gate(F.col("rmse"), F.col("baseline_rmse")).alias("passed")
    )


def review_verdicts(replies: DataFrame) -> DataFrame:
    """Parse reviewer replies into ALLOW or STOP with a reason of at most 500 characters.

    The body must be strict JSON holding an object; anything else is STOP
    with 'Invalid AI gate response'. The decision is upper-cased; an absent
    decision is STOP, any value other than ALLOW or STOP is STOP with
    'Invalid decision value from AI gate'. Surrounding blanks are not
    trimmed. A JSON null reason reads 'None'; booleans read 'True'/'False'.
    """
    body = F.col("body")
    j = parse_strict(body, REPLY_SCHEMA)
    jb = parse_strict(body, REPLY_BOOL_SCHEMA)
    keys = F.json_object_keys(body)
    valid = is_json_object(j, body)
    has_decision = F.array_contains(keys, "decision")
    has_reason = F.array_contains(keys, "reason")

    def py_text(text: Column, as_bool: Column) -> Column:
        return (
            F.when(as_bool == F.lit(True), "True")
            .when(as_bool == F.lit(False), "False")
            .when(text.isNull(), "None")
            .otherwise(text)
        )

    decision_text = F.upper(F.when(has_decision, py_text(j["decision"], jb["decision"])).otherwise("STOP"))
    reason_text = F.when(has_reason, py_text(j["reason"], jb["reason"])).otherwise(NO_REASON)
    ok_value = decision_text.isin("ALLOW", "STOP")
    decision = F.when(~valid, "STOP").when(ok_value, decision_text).otherwise("STOP")
    reason = (
        F.when(~valid, INVALID_RESPONSE)
        .when(ok_value, F.substring(reason_text, 1, REASON_LIMIT))
        .otherwise(INVALID_DECISION)
    )
    return replies.dropDuplicates(["reply_id"]).select(
        "reply_id", "run_id", "replied_at", decision.alias("decision"), reason.alias("reason")
    )


def latest_review(verdicts: DataFrame) -> DataFrame:
    """Per run, the verdict of its latest reply (by replied_at, then reply_id)."""
    last = F.max_by(F.struct("decision", "reason"), F.struct("replied_at", "reply_id"))
    return verdicts.groupBy("run_id").agg(last.alias("r")).select("run_id", "r.decision", "r.reason")


def promotion_candidates(runs: DataFrame, versions: DataFrame, replies: DataFrame) -> DataFrame:
    """Candidates newer than their model's latest registration, with gate and review."""
    latest = latest_versions(versions, runs)
    cands = candidates(runs).dropDuplicates(["run_id"]).alias("c").join(
        latest.select("model_name", F.col("version").alias("latest_version"), "baseline_rmse", "last_registered_at"),
        "model_name",
        "left",
    )
    cands = cands.where(F.col("last_registered_at").isNull() | (F.col("started_at") > F.col("last_registered_at")))
    review = latest_review(review_verdicts(replies))
    out = cands.join(review, "run_id", "left")
    gate_ok = gate(F.col("rmse"), F.col("baseline_rmse"))
    decision = F.coalesce(F.col("decision"), F.lit("STOP"))
    return out.select(
        "run_id",
        "model_name",
        "started_at",
        "rmse",
        "baseline_rmse",
        F.coalesce(F.col("latest_version"), F.lit(0)).alias("latest_version"),
        gate_ok.alias("gate_passed"),
        decision.alias("decision"),
        (gate_ok & (decision == "ALLOW")).alias("promoted"),
    )


def new_versions(promoted: DataFrame) -> DataFrame:
    """Promoted runs numbered after their model's latest version, by start then run_id."""
    w = Window.partitionBy("model_name").orderBy("started_at", "run_id")
    return promoted.where("promoted").select(
        "model_name", (F.col("latest_version") + F.row_number().over(w)).cast("int").alias("version"), "run_id"
    )
