"""Aggregate expressions with deterministic tie-breaking and edge-case handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_of_max(col_name: str) -> Column:
    """Return the earliest ``trade_date`` with the group's maximum value, or null if all values are null."""
    return _date_of_min(-F.col(col_name))


def date_of_min(col_name: str) -> Column:
    """Return the earliest ``trade_date`` with the group's minimum value, or null if all values are null."""
    return _date_of_min(F.col(col_name))


def _date_of_min(value: Column) -> Column:
    return F.min(F.when(value.isNotNull(), F.struct(value, "trade_date")))["trade_date"]


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation, clipped to [-1, 1].

    Returns null if either column is constant, whereas ``corr`` fails or returns NaN.
    """
    raw_corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.when(F.abs(raw_corr) > 1, F.signum(raw_corr)).otherwise(raw_corr)
    )
