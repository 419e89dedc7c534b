"""Jobs that maintain the master symbol list and plan downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import instruments, quality
from candlemill.operators.landed import parse_files, profile_files
from candlemill.sources.files import write_csv
from candlemill.sources.landing import read_landed_files
from candlemill.sources.tables import read_table
from candlemill.workspace import Workspace

NUM_WORKERS = 6


def symbol_list_merge(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Merge watch list symbols into the workspace's copy of the master list and report before/after counts."""
    merged_symbols = instruments.merge_symbol_lists(
        read_table(spark, data_dir, "master_tickers"),
        read_table(spark, data_dir, "watch_lists"),
    )
    write_master_list(merged_symbols, workspace or Workspace.scratch(spark))
    return merged_symbols


def write_master_list(merged_symbols: DataFrame, workspace: Workspace) -> None:
    """Overwrite the workspace's master list with the sorted, merged symbols and report before/after counts."""
    observation = Observation()
    observed_df = merged_symbols.orderBy("symbol").observe(
        observation,
        F.sum("master_rows").alias("entries_before"),
        F.count_if(~F.col("is_new")).alias("symbols_before"),
        F.count("*").alias("symbols_after"),
    )
    write_csv(
        observed_df.select(F.col("symbol").alias("Symbol")),
        workspace.path("master_list"),
    )
    workspace.report("master_list", **observation.get)


def symbol_country_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the master list with the instrument details and assign each symbol to a country group."""
    return instruments.assign_country_groups(
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "master_tickers"),
    )


def ticker_worker_assignment(
    spark: SparkSession, data_dir: str, *, workers: int = NUM_WORKERS
) -> DataFrame:
    """Plan a full download by assigning all master list tickers to workers in deterministic round-robin order."""
    return instruments.assign_workers_round_robin(
        read_table(spark, data_dir, "master_tickers").dropna().distinct(), workers
    )


def pending_ticker_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    landing_dir: str | None = None,
    workers: int = NUM_WORKERS,
) -> DataFrame:
    """Plan a resumed download by writing per-worker lists of the master list tickers that have no valid file yet."""
    workspace = workspace or Workspace.scratch(spark)
    profile = profile_files(
        parse_files(read_landed_files(spark, data_dir, landing_dir)),
        quality.ticker_metrics(),
    )
    ticker_status = quality.get_ticker_status(profile)
    pending_tickers = instruments.find_pending_tickers(
        read_table(spark, data_dir, "master_tickers"), ticker_status
    )
    plan = instruments.assign_workers_round_robin(pending_tickers, workers)
    tickers_by_worker = plan.select("worker_no", "ticker").sortWithinPartitions(
        "worker_no", "ticker"
    )
    write_csv(
        tickers_by_worker, workspace.path("fetch_plan"), partition_by=["worker_no"]
    )
    return plan
