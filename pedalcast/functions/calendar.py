"""Calendar column expressions shared by staging, marts and forecasts.

Every expression works on a timestamp without time zone or a date and stays
inside Spark's generated code. The calendar year is paired with the ISO week
number on purpose: 2021-01-03 is year 2021, week 53.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_year(ts) -> Column:
    return F.year(_col(ts)).cast("int")


def calendar_month(ts) -> Column:
    return F.month(_col(ts)).cast("int")


def iso_week(ts) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(_col(ts)).cast("int")


def week_start(ts) -> Column:
    """Monday of the ISO week holding ``ts``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def month_start(ts) -> Column:
    """First day of the month holding ``ts``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def day_of_year(ts) -> Column:
    return F.dayofyear(_col(ts)).cast("int")


def iso_weekday(ts) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def season(ts) -> Column:
    """Zero-based calendar quarter: (month - 1) div 3."""
    return (F.quarter(_col(ts)) - 1).cast("int")


def is_weekend(day_of_week_col) -> Column:
    return F.when(_col(day_of_week_col).isin(6, 7), 1).otherwise(0).cast("int")


def year_month_label(ts) -> Column:
    """'YYYY-MM' label of the month."""
    return F.date_format(_col(ts), "yyyy-MM")


def year_week_label(ts) -> Column:
    """Monday of the week as 'YYYY-MM-DD'."""
    return F.date_format(week_start(ts), "yyyy-MM-dd")


def period_start(ts, grain: str) -> Column:
    """Calendar date, Monday or first of month of ``ts`` for the grain."""
    if grain == "day":
        return F.to_date(_col(ts))
    if grain == "week":
        return week_start(ts)
    if grain == "month":
        return month_start(ts)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def period_add(period, steps, grain: str) -> Column:
    """Move a period start ``steps`` periods forward (negative: backward)."""
    p = _col(period)
    n = steps if isinstance(steps, Column) else F.lit(int(steps))
    if grain == "day":
        return F.date_add(p, n)
    if grain == "week":
        return F.date_add(p, n * 7)
    if grain == "month":
        return F.add_months(p, n)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def period_label(period, grain: str) -> Column:
    """Text label of a period start: 'YYYY-MM' for months, else 'YYYY-MM-DD'."""
    fmt = "yyyy-MM" if grain == "month" else "yyyy-MM-dd"
    return F.date_format(_col(period), fmt)


def parse_period_label(label, grain: str) -> Column:
    fmt = "yyyy-MM" if grain == "month" else "yyyy-MM-dd"
    return F.to_date(_col(label), fmt)


def local_date(instant, zone: str) -> Column:
    """Calendar date of a UTC instant on the wall clock of ``zone``."""
    return F.to_date(F.from_utc_timestamp(_col(instant), zone))
