"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the array elements that match the predicate."""
    return F.array_size(F.filter(values, predicate))


def remove_values(values: Column, excluded: Iterable[str]) -> Column:
    """Remove the excluded strings from an array. Unlike ``array_except``, this preserves duplicates."""
    return F.filter(values, lambda value: ~value.isin(*excluded))
