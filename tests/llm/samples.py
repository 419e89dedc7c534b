"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.sources.tables import create_dataframe

SYLLABLES = {
    "xa": ("ka", "to", "mi", "ra", "su", "ne", "ho", "yu"),
    "xb": ("sch", "ung", "ei", "ber", "pf", "ü", "lich", "tz"),
    "xc": ("ло", "ми", "ра", "ст", "ов", "ен", "ка", "ць"),
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "12 34 !?",
    "a b c ▁ İ 𝒳 \x00 😀",
    "x" * 3000,
    "so " * 400,
)


def words(seed: int, count: int, language: str = "xa") -> list[str]:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int, language: str = "xa") -> str:
    return " ".join(words(seed, count, language))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return create_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, an exact duplicate, an ID with two different texts, and null IDs."""
    duplicate_row = (first_id - 1, generate_text(901, 70))
    null_id_rows = [(None, generate_text(903, 60)), (None, None)]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 1, generate_text(902, 9)),
        *null_id_rows,
    ]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan uses Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
