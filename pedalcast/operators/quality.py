"""Data-quality checks on tables and forecasts.

Every table check returns rows of (table_name, column_name, rule, failures,
passed). All checks on one table share one aggregation pass, however many
columns they test.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.numeric import is_finite

CHECK_SCHEMA_COLUMNS = ("table_name", "column_name", "rule", "failures", "passed")


def _stack(agg_row: DataFrame, table: str, specs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Turn one aggregated row of failure counts into one row per check."""
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.coalesce(F.col(alias), F.lit(0)).cast("long").alias("failures"),
            )
            for col, rule, alias in specs
        ]
    )
    return agg_row.select(F.inline(rows)).withColumn("passed", F.col("failures") == 0)


def table_checks(df: DataFrame, table: str, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Run checks given as (column_name, rule, failing-row predicate) in one pass."""
    aggs = [F.count_if(pred).alias(f"_f{i}") for i, (_, _, pred) in enumerate(checks)]
    specs = [(col, rule, f"_f{i}") for i, (col, rule, _) in enumerate(checks)]
    return _stack(df.agg(*aggs), table, specs)


def counted_checks(groups: DataFrame, table: str, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Run checks given as (column_name, rule, failing rows in a group) on a table of pre-counted groups."""
    aggs = [F.sum(failing).alias(f"_f{i}") for i, (_, _, failing) in enumerate(checks)]
    return _stack(groups.agg(*aggs), table, [(col, rule, f"_f{i}") for i, (col, rule, _) in enumerate(checks)])


def not_null(table: str, df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows where a column is NULL fail; NaN is a value here."""
    return table_checks(df, table, [(c, "not_null", F.col(c).isNull()) for c in columns])


def accepted_values(table: str, df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is outside ``values`` fail; NULL never fails."""
    c = F.col(column)
    return table_checks(df, table, [(column, "accepted_values", c.isNotNull() & ~c.isin(list(values)))])


def at_least(table: str, df: DataFrame, columns: Iterable[str], bound: float = 0) -> DataFrame:
    """Rows with a value below ``bound`` fail; NULL never fails."""
    return table_checks(
        df, table, [(c, f">= {bound:g}", F.col(c).isNotNull() & (F.col(c) < F.lit(bound))) for c in columns]
    )


def union_checks(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def with_summary(checks: DataFrame) -> DataFrame:
    """Append the verdict row ('all', '*', 'all_passed') that gates later steps."""
    summary = checks.agg(
        F.count_if(~F.col("passed")).cast("long").alias("failures"),
    ).select(
        F.lit("all").alias("table_name"),
        F.lit("*").alias("column_name"),
        F.lit("all_passed").alias("rule"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )
    return checks.select(*CHECK_SCHEMA_COLUMNS).unionByName(summary)


class QualityGateFailed(RuntimeError):
    """Raised when a run's table checks did not all pass."""


def require_passed(report: DataFrame) -> None:
    """Raise with the failed checks when the report's verdict is not passed."""
    failed = report.where(~F.col("passed") & (F.col("table_name") != "all")).limit(50).collect()
    if failed:
        desc = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.failures}" for r in failed)
        raise QualityGateFailed(f"table checks failed: {desc}")


# ----------------------------------------------------------- per series ---


def history_status(series_counts: DataFrame, keys: Sequence[str], holdout: int, offset: int, as_of) -> DataFrame:
    """Per series: periods with data, the last one, and whether it can be split.

    ``series_counts`` has one row per (keys, period) with data. Status is
    'ok' when there are more than holdout + offset periods and the last is not
    after ``as_of``; else 'too_short' when too short; else 'future'.
    """
    agg = series_counts.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_periods"), F.max("period").alias("last_period")
    )
    long_enough = F.col("n_periods") > F.lit(holdout + offset)
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    not_future = F.col("last_period") <= as_of_col
    status = F.when(long_enough & not_future, "ok").when(~long_enough, "too_short").otherwise("future")
    return agg.withColumn("status", status)


def forecast_check(forecasts: DataFrame, keys: Sequence[str] = ("series_id",), value: str = "rides", period: str = "period", max_offenders: int = 5) -> DataFrame:
    """Per series: rows, failing rows and up to five failing periods, ascending.

    A value fails when it is NULL, NaN or not strictly positive. Offenders
    are kept with a bounded top-k per series (no full group is collected).
    """
    bad = ~(is_finite(value) & (F.col(value).cast("double") > 0))
    flagged = forecasts.withColumn("_bad", bad)
    offenders = _top_offenders(flagged.where("_bad"), keys, period, max_offenders)
    counts = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.count_if("_bad").cast("long").alias("failures")
    )
    out = counts.join(offenders, list(keys), "left")
    return out.select(
        *keys,
        "n_rows",
        "failures",
        (F.col("failures") == 0).alias("passed"),
        F.coalesce(F.col("offenders"), F.array().cast("array<date>")).alias("offenders"),
    )


def _top_offenders(bad_rows: DataFrame, keys: Sequence[str], period: str, k: int) -> DataFrame:
    # row_number() <= k is planned as a window group limit: each task keeps
    # its first k rows per series before the shuffle, so a series with many
    # failing rows never moves whole.
    w = Window.partitionBy(*keys).orderBy(period)
    top = bad_rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return top.groupBy(*keys).agg(F.array_sort(F.collect_list(period)).alias("offenders"))
