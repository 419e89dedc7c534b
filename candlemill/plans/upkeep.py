"""Table maintenance jobs: layout recommendations and the rewrites that apply them.

Jobs that rewrite a table first register it in the workspace database if needed. New files are written to the
workspace, so the input data is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import advice, space, tuning
from candlemill.catalog.browse import estimate_row_counts, list_objects
from candlemill.catalog.publish import (
    TableLayout,
    describe_table,
    get_table_location,
    generate_table_location,
    recover_table,
)
from candlemill.catalog.tables import register_inputs
from candlemill.functions.numbers import finite_or_null
from candlemill.session import run_concurrently
from candlemill.sources.tables import create_dataframe, read_table
from candlemill.workspace import Workspace

LARGE_TABLES = (
    "daily_bars",
    "archive_bars",
    "crypto_bars",
    "spot_ticks",
    "work_tickets",
)

OUTCOME_SCHEMA = (
    "object_name string, object_type string, optimised boolean, rows_before bigint, rows_after bigint, "
    "sort_column string, target_files int, files_after int"
)
BUCKET_ADVICE_SCHEMA = (
    "table_name string, column_name string, min_value double, max_value double, avg_value double, "
    "advice string, advised_column string, bucket_count int"
)
BLOOM_ADVICE_SCHEMA = (
    "table_name string, column_name string, row_count bigint, distinct_count bigint, distinct_ratio double, "
    "is_candidate boolean, is_chosen boolean"
)
SPACE_SCHEMA = (
    "table_name string, row_count bigint, ticker_count bigint, freed_rows bigint, freed_bytes bigint, "
    "live_bytes bigint, leftover_files bigint"
)


def _profile_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str], **profile_options: bool
) -> dict[str, advice.TableProfile]:
    actions = (
        partial(
            advice.profile_table, read_table(spark, data_dir, name), **profile_options
        )
        for name in tables
    )
    return dict(zip(tables, run_concurrently(spark, *actions), strict=True))


def bucket_advice(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = LARGE_TABLES
) -> DataFrame:
    """Profile each table's leading numeric columns, and recommend a column to bucket or partition by."""
    rows = [
        {
            "table_name": table,
            "column_name": column,
            **asdict(column_stats),
            **asdict(profile.distribution),
        }
        for table, profile in _profile_tables(
            spark, data_dir, tables, distinct_counts=False
        ).items()
        for column, column_stats in profile.ranges.items()
    ]
    return create_dataframe(spark, rows, BUCKET_ADVICE_SCHEMA)


def bloom_filter_advice(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = LARGE_TABLES
) -> DataFrame:
    """Estimate the cardinality of ID-like columns, and recommend one per table for a Bloom filter."""
    rows = [
        {
            "table_name": table,
            "column_name": column,
            "row_count": profile.row_count,
            "distinct_count": distinct_count,
            "distinct_ratio": profile.distinct_ratios.get(column),
            "is_candidate": column in profile.bloom_candidates,
            "is_chosen": column == profile.bloom_column,
        }
        for table, profile in _profile_tables(
            spark, data_dir, tables, ranges=False
        ).items()
        for column, distinct_count in profile.distinct_counts.items()
    ]
    return create_dataframe(spark, rows, BLOOM_ADVICE_SCHEMA)


def approx_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("instruments", *LARGE_TABLES),
    seed: int = 0,
) -> DataFrame:
    """Estimate the row counts of large tables from a 1% sample, and count small tables exactly."""
    return estimate_row_counts(
        spark, {name: read_table(spark, data_dir, name) for name in tables}, seed
    )


def optimise_all_tables(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    inputs: Sequence[str] = LARGE_TABLES,
    layout_only: bool = False,
    cache: bool = True,
) -> DataFrame:
    """Compact, bucket, sort and analyse every table in the workspace database without changing its data.

    The ``inputs`` are registered first, along with the ``recent_bars`` view if they include the feed. Pass an empty
    sequence to optimise only existing tables. Reports suggested settings, cached tables and superseded directories.
    """
    workspace = workspace or Workspace.scratch(spark)
    feed_table = workspace.table("daily_bars")
    view = workspace.table("recent_bars")
    if feed_table in register_inputs(workspace, data_dir, *inputs):
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} AS SELECT * FROM {feed_table} WHERE trade_date >= DATE '2025-01-01'"
        )
    results = tuning.optimise_database(
        spark, workspace.database, layout_only=layout_only, cache=cache
    )
    if not layout_only:
        settings = {
            result.object_name: result.suggested_settings
            for result in results
            if result.optimised
        }
        workspace.report("suggested_settings", tables=settings)
        workspace.report(
            "cached_tables",
            tables=[result.object_name for result in results if result.cached],
        )
    report_superseded(workspace)
    return create_dataframe(spark, map(asdict, results), OUTCOME_SCHEMA)


def report_superseded(
    workspace: Workspace, *, free: bool = False
) -> list[space.SupersededVersion]:
    """Report superseded table versions and their sizes. If ``free`` is set, delete those written by this run."""
    database_exists = workspace.spark.catalog.databaseExists(workspace.database)
    versions = (
        space.superseded_folders(workspace.spark, workspace.database, free=free)
        if database_exists
        else []
    )
    workspace.report("superseded_folders", folders=list(map(asdict, versions)))
    return versions


def reclaim_space(workspace: Workspace) -> DataFrame:
    """Delete table versions written and superseded during this run, then return storage metrics for each table."""
    spark = workspace.spark
    superseded_versions = report_superseded(workspace, free=True)

    def collect_table_metrics(name: str) -> dict[str, str | int | None]:
        live_df = spark.table(workspace.table(name))
        old_versions = [
            version for version in superseded_versions if version.table_name == name
        ]
        ticker_count = (
            F.count_distinct("ticker") if "ticker" in live_df.columns else F.lit(None)
        )
        return {
            "table_name": name,
            **live_df.agg(
                F.count("*").alias("row_count"), ticker_count.alias("ticker_count")
            )
            .first()
            .asDict(),
            "freed_rows": sum(
                version.row_count for version in old_versions if version.freed
            ),
            "freed_bytes": sum(
                version.size_bytes for version in old_versions if version.freed
            ),
            "live_bytes": tuning.table_size(spark, workspace.table(name)),
            "leftover_files": sum(
                version.data_files for version in old_versions if not version.freed
            ),
        }

    object_names = list_objects(spark, workspace.database)
    tables = [
        name
        for name in object_names
        if describe_table(spark, workspace.table(name))["type"] != "VIEW"
    ]
    return create_dataframe(
        spark,
        run_concurrently(
            spark, *(partial(collect_table_metrics, name) for name in tables)
        ),
        SPACE_SCHEMA,
    )


def bucketed_sorted_rewrite(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    buckets: int = 32,
) -> DataFrame:
    """Rewrite ``daily_bars`` bucketed by ticker and sorted by date, and return a per-ticker summary of the result."""
    [table] = register_inputs(
        workspace or Workspace.scratch(spark), data_dir, "daily_bars"
    )
    bloom_options = tuning.build_bloom_filter_options("fetch_id")
    layout = TableLayout(
        bucket_by=("ticker",),
        buckets=buckets,
        sort_by=("trade_date",),
        options=bloom_options,
    )
    tuning.rewrite_table(spark, table, layout)
    # Read the files directly: a bucketed scan through the catalog uses one task per bucket, regardless of skew.
    return (
        spark.read.schema(spark.table(table).schema)
        .parquet(get_table_location(spark, table))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trade_date").alias("distinct_days"),
            F.count_distinct("fetch_id").alias("fetch_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum("volume").alias("total_volume"),
        )
    )


def columnar_partitioned_rewrite(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    probe_year: int = 2024,
) -> DataFrame:
    """Convert ``bars_by_year`` from CSV to Parquet partitioned by year, check partition pruning, and summarise it.

    If the table does not exist, it is first created from the feed in CSV format.
    """
    workspace = workspace or Workspace.scratch(spark)
    table = workspace.table("bars_by_year")
    close = F.col("close_price")
    if not recover_table(spark, table):
        csv_writer = TableLayout.plain("csv").writer(
            read_table(spark, data_dir, "daily_bars")
        )
        csv_writer.saveAsTable(table, path=generate_table_location(spark, table))
    converted = tuning.convert_to_columnar(
        spark, table, {"bar_year": F.year("trade_date")}, cluster_by=["ticker"]
    )
    workspace.report(
        "columnar",
        converted=converted,
        **tuning.check_partition_pruning(spark, table, "bar_year", probe_year),
    )
    return (
        spark.table(table)
        .groupBy("bar_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.count_if(close.isNull()).alias("null_closes"),
            F.count_if(F.isnan(close)).alias("nan_closes"),
            F.max(finite_or_null(close)).alias("max_close"),
            F.sum("volume").alias("total_volume"),
        )
    )


def table_benchmark(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    table: str = "daily_bars",
) -> DataFrame:
    """Benchmark count, preview, min/max and group-by queries on a table before and after optimising its layout."""
    [registered_table] = register_inputs(
        workspace or Workspace.scratch(spark), data_dir, table
    )
    before = tuning.benchmark_queries(spark, registered_table)
    tuning.optimise_table(spark, registered_table, layout_only=True)
    after = tuning.benchmark_queries(spark, registered_table)
    rows = [
        {"probe": query, "seconds_before": before[query], "seconds_after": after[query]}
        for query in before
    ]
    timings = create_dataframe(
        spark, rows, "probe string, seconds_before double, seconds_after double"
    )
    return timings.withColumn(
        "speedup", F.try_divide("seconds_before", "seconds_after")
    )
