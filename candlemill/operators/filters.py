"""User-defined filters from form input. Values are passed as typed literals, never interpolated into SQL."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame

MAX_FILTERS = 5

FILTER_OPERATORS: dict[str, Callable[[Column, Any], Column]] = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": lambda column, pattern: column.like(pattern),
    "in": lambda column, values: column.isin(list(values)),
    "is null": lambda column, _: column.isNull(),
    "is not null": lambda column, _: column.isNotNull(),
}


class Filter(NamedTuple):
    """A filter condition: a column, an operator from :data:`FILTER_OPERATORS` and a value if the operator needs one."""

    column: str
    test: str
    value: Any = None


def apply_filters(
    df: DataFrame, filters: Sequence[Filter | Sequence[Any]]
) -> DataFrame:
    """Return the rows that match all filters. Null values only match ``is null``."""
    if len(filters) > MAX_FILTERS:
        raise ValueError(
            f"At most {MAX_FILTERS} filters can be combined, not {len(filters)}."
        )
    for column, op, value in (Filter(*spec) for spec in filters):
        if op not in FILTER_OPERATORS:
            raise ValueError(
                f"Unknown test {op!r}; choose from {', '.join(FILTER_OPERATORS)}."
            )
        df = df.filter(FILTER_OPERATORS[op](df[column], value))
    return df
