"""Helpers for parsing, validating and formatting numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone is too lenient: it also accepts "NaN", "inf", "1f", "0x1p3" and surrounding whitespace.
DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"

# Metrics that match to this many decimal places are treated as equal in rankings and threshold checks.
COMPARISON_DECIMALS = 8

MAX_EXACT_DOUBLE = 2.0**53


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Uses a range to allow Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_present(value: Column) -> Column:
    """Check that the value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def is_decimal(text: Column) -> Column:
    """Check whether the string is a decimal number, with optional sign and exponent."""
    return text.rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for invalid input."""
    return F.when(is_decimal(text), text.try_cast("double"))


def whole_part(number: Column) -> Column:
    """Truncate a decimal string to a bigint. The result is exact across the bigint range and null on overflow."""
    double_value = number.try_cast("double")
    exact_value = number.try_cast("decimal(38,18)").try_cast("bigint")
    return F.when(
        F.abs(double_value) < MAX_EXACT_DOUBLE, double_value.try_cast("bigint")
    ).otherwise(exact_value)


def relative_change(new: Column, old: Column) -> Column:
    """Compute the relative change from ``old`` to ``new``."""
    return new / old - 1


def change_pct(new: Column, old: Column) -> Column:
    """Compute the percentage change from ``old`` to ``new``."""
    return 100 * relative_change(new, old)


def round_for_comparison(metric: Column) -> Column:
    """Round a metric to remove floating-point noise caused by summation order."""
    return F.round(metric, COMPARISON_DECIMALS)


def deterministic_uniform(*key_cols: Column) -> Column:
    """Hash the key columns to a uniform value in [0, 1) that is reproducible across retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / MAX_EXACT_DOUBLE


def compact_count(count: Column) -> Column:
    """Format a count as a human-readable string such as ``950``, ``1.0K`` or ``3.4M``, rounding half up."""

    def format_in_units(unit: int, suffix: str) -> Column:
        return F.concat(
            F.round(count.cast("decimal(20,0)") / unit, 1).cast("string"), F.lit(suffix)
        )

    return (
        F.when(count >= 1_000_000, format_in_units(1_000_000, "M"))
        .when(count >= 1_000, format_in_units(1_000, "K"))
        .otherwise(count.cast("string"))
    )
