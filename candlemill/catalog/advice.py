"""Table layout and Spark configuration recommendations based on single-pass profiling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from candlemill.catalog.publish import quoted
from candlemill.functions.numbers import finite_or_null

GIB = 2**30

# Column name substrings that suggest an identifier or a useful sort key.
ID_HINTS = ("id", "key", "code")
SORT_HINTS = ("date", "time", "day", "id", "key")

MAX_PROFILED_NUMERIC_COLUMNS = 3
# A column is a bucketing candidate if its value range is below this limit. The bucket count scales with the range.
MAX_BUCKET_RANGE = 1_000_000
RANGE_PER_BUCKET = 10_000
# A Bloom filter is worthwhile when the ratio of distinct values to rows is strictly between these bounds.
BLOOM_RATIOS = (0.001, 0.1)

SHUFFLE_PARTITIONS_PER_GIB = 5
GIB_PER_EXECUTOR = 100

# Settings recommended regardless of table size.
DEFAULT_SPARK_CONFIG = {
    "spark.dynamicAllocation.enabled": "true",
    "spark.dynamicAllocation.minExecutors": "2",
    "spark.sql.files.maxPartitionBytes": "134217728",
    "spark.sql.files.openCostInBytes": "4194304",
    "spark.memory.fraction": "0.8",
    "spark.memory.storageFraction": "0.3",
}


@dataclass(frozen=True)
class ValueRange:
    """Min, max and mean of a numeric column's finite values. All fields are None if there are no finite values."""

    min_value: float | None
    max_value: float | None
    avg_value: float | None


@dataclass(frozen=True)
class Distribution:
    """Recommended distribution strategy: ``bucket``, ``date_partition``, or None if no column qualifies."""

    advice: str | None = None
    advised_column: str | None = None
    bucket_count: int | None = None


@dataclass(frozen=True)
class TableProfile:
    """Table statistics used for recommendations. Per-column statistics are in schema order."""

    row_count: int
    ranges: dict[str, ValueRange]
    distinct_counts: dict[str, int]
    date_column: str | None

    @property
    def distribution(self) -> Distribution:
        """Recommend bucketing by the first numeric column with a suitable range, or else partitioning by date."""
        for name, value_range in self.ranges.items():
            span = (
                0
                if value_range.min_value is None
                else value_range.max_value - value_range.min_value
            )
            if 0 < span < MAX_BUCKET_RANGE:
                return Distribution(
                    "bucket", name, _clamp(span / RANGE_PER_BUCKET, 8, 32)
                )
        return (
            Distribution("date_partition", self.date_column)
            if self.date_column
            else Distribution()
        )

    @property
    def distinct_ratios(self) -> dict[str, float]:
        """Ratio of distinct values to rows for each ID-like column. Empty if the table has no rows."""
        return {
            name: count / self.row_count
            for name, count in self.distinct_counts.items()
            if self.row_count
        }

    @property
    def bloom_candidates(self) -> list[str]:
        """ID-like columns whose values repeat, but whose cardinality is high enough to allow data skipping."""
        min_ratio, max_ratio = BLOOM_RATIOS
        return [
            name
            for name, ratio in self.distinct_ratios.items()
            if min_ratio < ratio < max_ratio
        ]

    @property
    def bloom_column(self) -> str | None:
        """The Bloom filter candidate with the lowest cardinality."""
        return min(self.bloom_candidates, key=self.distinct_counts.get, default=None)


def profile_table(
    table: DataFrame, *, ranges: bool = True, distinct_counts: bool = True
) -> TableProfile:
    """Profile a table in a single aggregation.

    Distinct counts are estimated with a HyperLogLog sketch of 2^14 registers (about 1% error). Values are hashed
    first, so the sketch accepts any type and counts null as a distinct value.
    """
    numeric_columns = (
        _get_columns_by_type(table, NumericType)[:MAX_PROFILED_NUMERIC_COLUMNS]
        if ranges
        else []
    )
    id_columns = _get_columns_by_name_hint(table, ID_HINTS) if distinct_counts else []
    finite_values = [
        finite_or_null(F.col(quoted(name)).cast("double")) for name in numeric_columns
    ]
    row_count, range_stats, approx_counts = table.agg(
        F.count("*"),
        F.array(
            *(
                F.array(F.min(value), F.max(value), F.avg(value))
                for value in finite_values
            )
        ),
        F.array(
            *(
                F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(quoted(name)), 14))
                for name in id_columns
            )
        ),
    ).first()
    return TableProfile(
        row_count,
        {
            name: ValueRange(*stats)
            for name, stats in zip(numeric_columns, range_stats, strict=True)
        },
        {
            name: min(count, row_count)
            for name, count in zip(id_columns, approx_counts, strict=True)
        },
        next(
            iter(
                _get_columns_by_type(table, DateType, TimestampType, TimestampNTZType)
            ),
            None,
        ),
    )


def sort_column(table: DataFrame) -> str | None:
    """Return the first column whose name suggests a date, time or identifier."""
    return next(iter(_get_columns_by_name_hint(table, SORT_HINTS)), None)


def target_files(size_bytes: int) -> int:
    """Return the target file count for compaction: two per GiB, clamped between 10 and 200."""
    return _clamp(2 * size_bytes / GIB, 10, 200)


def suggest_spark_config(size_bytes: int) -> dict[str, str]:
    """Suggest baseline Spark settings for a session that mainly processes a table of this size."""
    size_gib = size_bytes / GIB
    return {
        "spark.executor.memory": f"{_clamp(size_gib / 2, 4, 32)}g",
        "spark.sql.shuffle.partitions": str(
            max(10, int(size_gib * SHUFFLE_PARTITIONS_PER_GIB))
        ),
        "spark.sql.autoBroadcastJoinThreshold": str(min(size_bytes // 10, 2 * GIB)),
        "spark.dynamicAllocation.maxExecutors": str(
            max(10, int(size_gib / GIB_PER_EXECUTOR))
        ),
        **DEFAULT_SPARK_CONFIG,
    }


def _clamp(value: float, lower: int, upper: int) -> int:
    return max(lower, min(upper, int(value)))


def _get_columns_by_type(table: DataFrame, *types: type) -> list[str]:
    return [field.name for field in table.schema if isinstance(field.dataType, types)]


def _get_columns_by_name_hint(table: DataFrame, hints: tuple[str, ...]) -> list[str]:
    return [
        name for name in table.columns if any(hint in name.lower() for hint in hints)
    ]
