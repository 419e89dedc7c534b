"""Optimise table layouts for read performance without changing the data."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from candlemill.catalog import advice
from candlemill.catalog.browse import list_objects
from candlemill.catalog.publish import (
    TableLayout,
    describe_table,
    get_table_location,
    recover_and_read_table,
    quoted,
    replace_table,
)
from candlemill.session import run_concurrently
from candlemill.sources.files import get_folder_stats

COLUMNAR_FORMATS = ("parquet", "orc")
BLOOM_FILTER_FPP = 0.05
BYTES_PER_TASK = advice.GIB // 2
SPLITS_PER_PARTITION = 8


@dataclass(frozen=True)
class MaintenanceResult:
    """The result of running maintenance on a table or view."""

    object_name: str
    object_type: str
    optimised: bool
    rows_before: int | None = None
    rows_after: int | None = None
    sort_column: str | None = None
    target_files: int | None = None
    files_after: int | None = None
    suggested_settings: Mapping[str, str] | None = None
    cached: bool = False


def table_size(spark: SparkSession, table: str) -> int:
    """Return a table's size in bytes from its file listing, without scanning the data."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")
    return describe_table(spark, table)["statistics"]["size_in_bytes"]


def compute_statistics(spark: SparkSession, table: str) -> dict[str, int]:
    """Compute table and column statistics for the optimiser, and return ``size_in_bytes`` and ``num_rows``."""
    columns = [
        quoted(field.name)
        for field in spark.table(table).schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    spark.sql(
        f"ANALYZE TABLE {table} COMPUTE STATISTICS"
        + (f" FOR COLUMNS {', '.join(columns)}" if columns else "")
    )
    return describe_table(spark, table)["statistics"]


def build_bloom_filter_options(column: str) -> dict[str, str]:
    """Return writer options for a Parquet Bloom filter on a column, sized adaptively per row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": str(BLOOM_FILTER_FPP),
        "parquet.bloom.filter.adaptive.enabled": "true",
        # Parquet silently omits the Bloom filter for fully dictionary-encoded columns.
        f"parquet.enable.dictionary#{column}": "false",
    }


def _repartition_for_write(
    rows: DataFrame, layout: TableLayout, tasks: int, cluster_by: Sequence[str]
) -> DataFrame:
    """Repartition and sort rows so that writing them in ``layout`` produces a small number of evenly sized files.

    Hash partitioning would send a skewed bucket or partition to a single task and cap parallelism at the bucket
    count. Range partitioning on partition, bucket and sort keys gives each task the same number of rows, from one or
    two buckets. Scan position is the final tiebreaker: it splits even duplicate rows and is stable across task retries.
    """
    if layout.partition_by and not (layout.bucket_by or layout.sort_by):
        # No sort order is required, so salt and rebalance to avoid range sampling. AQE splits oversized partitions.
        salt = F.pmod(
            F.hash(F.lit(0), *map(quoted, cluster_by)), F.lit(SPLITS_PER_PARTITION)
        )
        return (
            rows.withColumn("_share", salt)
            .hint("rebalance", *layout.partition_by, "_share")
            .drop("_share")
        )
    bucket_exprs = (
        [F.pmod(F.hash(*map(quoted, layout.bucket_by)), F.lit(layout.buckets))]
        if layout.bucket_by
        else []
    )
    partition_keys = [*map(quoted, layout.partition_by)]
    sort_keys = [*map(quoted, layout.sort_by)]
    range_keys = [
        *partition_keys,
        *bucket_exprs,
        *map(quoted, cluster_by),
        *sort_keys,
        F.monotonically_increasing_id(),
    ]
    repartitioned_df = rows.repartitionByRange(tasks, *range_keys)
    # The writer handles sorting for bucketed tables.
    return (
        repartitioned_df.sortWithinPartitions(*partition_keys, *sort_keys)
        if sort_keys and not bucket_exprs
        else repartitioned_df
    )


def rewrite_table(
    spark: SparkSession,
    table: str,
    layout: TableLayout,
    *,
    derived: Mapping[str, Column] | None = None,
    cluster_by: Sequence[str] = (),
    row_count: int | None = None,
) -> int:
    """Rewrite a table in a new layout, optionally adding ``derived`` partition columns, and return its row count.

    Rows with the same ``cluster_by`` values are co-located in the same files. The table is replaced only if the row
    count is unchanged; pass ``row_count`` if it is known to avoid an extra count.
    """
    df = recover_and_read_table(spark, table)
    size_bytes = table_size(spark, table)
    num_tasks = max(
        advice.target_files(size_bytes), math.ceil(size_bytes / BYTES_PER_TASK)
    )
    repartitioned_df = _repartition_for_write(
        df.withColumns(dict(derived or {})), layout, num_tasks, cluster_by
    )
    expected_rows = df.count() if row_count is None else row_count
    return replace_table(repartitioned_df, table, layout, expected_rows=expected_rows)[
        "rows"
    ]


def compact_table(spark: SparkSession, table: str) -> int:
    """Compact a table's small files, preserving its layout, and return its row count."""
    recover_and_read_table(spark, table)
    return rewrite_table(spark, table, TableLayout.of(spark, table))


def convert_to_columnar(
    spark: SparkSession,
    table: str,
    partition_by: Mapping[str, Column] | None = None,
    cluster_by: Sequence[str] = (),
) -> bool:
    """Convert a row-based table to Parquet, optionally partitioned by derived columns. Return True if converted."""
    recover_and_read_table(spark, table)
    if TableLayout.of(spark, table).file_format in COLUMNAR_FORMATS:
        return False
    layout = TableLayout(partition_by=tuple(partition_by or ()))
    rewrite_table(spark, table, layout, derived=partition_by, cluster_by=cluster_by)
    compute_statistics(spark, table)
    return True


def check_partition_pruning(
    spark: SparkSession, table: str, column: str, value: Any
) -> dict[str, Any]:
    """Check the query plan to see whether filtering on ``column = value`` triggers partition pruning."""
    plan_df = spark.sql(
        f"EXPLAIN FORMATTED SELECT * FROM {table} WHERE {quoted(column)} = {{value}}",
        value=value,
    )
    filters = [
        line
        for line in plan_df.first()[0].splitlines()
        if line.startswith("PartitionFilters:")
    ]
    return {
        "column": column,
        "value": value,
        "skips_other_partitions": any(column in line for line in filters),
    }


def optimise_table(
    spark: SparkSession, table: str, *, layout_only: bool = False, cache: bool = True
) -> MaintenanceResult:
    """Compact a table into Parquet with the bucketing, sort order and Bloom filter recommended by its profile.

    All changes are applied in one rewrite, since a second would undo the first. Existing partitioning is preserved.
    If date partitioning is recommended, files are clustered by date range instead, which gives similar pruning
    without creating thousands of daily partitions. Unless ``layout_only`` is set, this also computes statistics,
    suggests Spark settings and, if ``cache`` is set, caches the table in memory with spill to disk. Views are skipped.
    """
    name = table.rpartition(".")[2]
    df = recover_and_read_table(spark, table)
    if describe_table(spark, table)["type"] == "VIEW":
        return MaintenanceResult(name, "VIEW", optimised=False)

    size_bytes = table_size(spark, table)
    profile = advice.profile_table(df)
    sort_column = advice.sort_column(df)
    layout = _recommend_layout(
        profile, sort_column, TableLayout.of(spark, table).partition_by
    )
    cluster_columns = (
        [profile.date_column] if profile.distribution.advice == "date_partition" else []
    )
    rows_after = rewrite_table(
        spark, table, layout, cluster_by=cluster_columns, row_count=profile.row_count
    )
    files_after, _ = get_folder_stats(spark, get_table_location(spark, table))
    result = MaintenanceResult(
        name,
        "TABLE",
        True,
        profile.row_count,
        rows_after,
        sort_column,
        advice.target_files(size_bytes),
        files_after,
    )
    if layout_only:
        return result

    compute_statistics(spark, table)
    if cache:
        spark.sql(f"CACHE TABLE {table} OPTIONS ('storageLevel' 'MEMORY_AND_DISK')")
    return replace(
        result, suggested_settings=advice.suggest_spark_config(size_bytes), cached=cache
    )


def _recommend_layout(
    profile: advice.TableProfile, sort_column: str | None, partition_by: tuple[str, ...]
) -> TableLayout:
    distribution = profile.distribution
    bloom_column = profile.bloom_column
    layout = TableLayout(
        partition_by=partition_by,
        options=build_bloom_filter_options(bloom_column) if bloom_column else {},
    )
    if sort_column and sort_column not in partition_by:
        layout = replace(layout, sort_by=(sort_column,))
    if (
        distribution.advice == "bucket"
        and distribution.advised_column not in partition_by
    ):
        layout = replace(
            layout,
            bucket_by=(distribution.advised_column,),
            buckets=distribution.bucket_count,
        )
    return layout


def optimise_database(
    spark: SparkSession, database: str, **options: bool
) -> list[MaintenanceResult]:
    """Run :func:`optimise_table` concurrently on all tables in a database, forwarding ``options``."""
    tables = [f"{database}.{name}" for name in list_objects(spark, database)]
    return run_concurrently(
        spark, *(partial(optimise_table, spark, table, **options) for table in tables)
    )


def benchmark_queries(spark: SparkSession, table: str) -> dict[str, float]:
    """Time four typical queries on a table, each after a warm-up run, and return the durations in seconds."""
    preview_columns = [quoted(name) for name in spark.table(table).columns[:5]]
    first_column = preview_columns[0]
    queries = {
        "count": lambda df: df.agg(F.count("*")),
        "preview": lambda df: df.select(*preview_columns).limit(1000),
        "min_max": lambda df: df.agg(F.min(first_column), F.max(first_column)),
        "grouping": lambda df: df.groupBy(first_column).count().limit(10),
    }
    timings = {}
    for name, query in queries.items():
        # Rebuild the DataFrame for the timed run so that it does not reuse shuffle files from the warm-up.
        query(spark.table(table)).collect()
        start_time = time.perf_counter()
        query(spark.table(table)).collect()
        timings[name] = time.perf_counter() - start_time
    return timings
