"""Numeric column expressions: rounding, integer conversion, finiteness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_measure(x, digits: int = 1) -> Column:
    """Round half away from zero through a decimal, then back to double.

    Rounding the exact aggregate as a decimal gives 0.35 + 0.1 -> 0.5, where
    rounding the binary double would give 0.4.
    """
    return F.round(_col(x).cast("decimal(38,12)"), digits).cast("double")


def truncate_to_long(x) -> Column:
    """Integer part toward zero; NULL and NaN stay NULL."""
    c = _col(x)
    return F.when(c.isNull() | F.isnan(c), None).otherwise(c.cast("long"))


def round_half_even_long(x) -> Column:
    """Round half to even (2.5 -> 2, 3.5 -> 4); NULL and NaN stay NULL."""
    c = _col(x)
    return F.when(c.isNull() | F.isnan(c), None).otherwise(F.bround(c, 0).cast("long"))


def is_finite(x) -> Column:
    """True when ``x`` is not NULL, not NaN and not infinite."""
    c = _col(x).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
