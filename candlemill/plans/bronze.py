"""Jobs that load landed CSV files into the bronze layer and repair flat candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog.publish import publish_table
from candlemill.operators import landed, repair
from candlemill.operators.bars import BAR_KEY_COLUMNS, PRICE_COLUMNS
from candlemill.sources.landing import read_landed_files
from candlemill.sources.tables import read_table
from candlemill.workspace import Workspace, materialise, new_run_id

# Parsed columns that a basic bronze load does not need.
NON_BRONZE_COLUMNS = ("local_day", "has_zero_volume", *landed.EMPTY_FLAGS.values())


def publish_quarantine(load_report: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite ``quarantined_files`` with the rejected files from a load report, and return the published table."""
    return publish_table(
        landed.get_rejected_files(load_report), workspace.table("quarantined_files")
    )


def publish_bronze(bronze_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite ``bronze_bars`` after verifying the written row count, and return the published table."""
    return publish_table(bronze_df, workspace.table("bronze_bars"))


def bar_files_to_bronze(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load per-ticker CSV files with schema drift into one typed table, and quarantine the invalid files."""
    workspace = workspace or Workspace.scratch(spark)
    lines = materialise(
        landed.parse_files(read_landed_files(spark, data_dir, landing_dir)).drop(
            *NON_BRONZE_COLUMNS
        )
    )
    rejected_files = publish_quarantine(landed.assess_files(lines), workspace)
    return publish_bronze(landed.build_bronze_rows(lines, rejected_files), workspace)


def bar_files_load_report(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Report each landed file's load status and rejection reason, and append rejected files to ``reject_log``."""
    workspace = workspace or Workspace.scratch(spark)
    load_report = materialise(
        landed.assess_files(
            landed.parse_files(read_landed_files(spark, data_dir, landing_dir))
        )
    )
    rejected_files = landed.get_rejected_files(load_report).withColumn(
        "run_id", F.lit(new_run_id())
    )
    rejected_files.write.mode("append").parquet(workspace.path("reject_log"))
    return load_report


def flat_candle_repair(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    year: int = 2025,
) -> DataFrame:
    """Publish ``stale_tickers``, and copy the feed to ``repaired_bars`` with those tickers' flat candles jittered."""
    workspace = workspace or Workspace.scratch(spark)
    raw_bars = read_table(spark, data_dir, "daily_bars")
    stale_tickers = publish_table(
        repair.stale_tickers(raw_bars, year), workspace.table("stale_tickers")
    )
    repaired_bars = publish_table(
        repair.repair_feed(raw_bars, stale_tickers, year),
        workspace.table("repaired_bars"),
    )
    return repaired_bars.select(
        "bar_id", *BAR_KEY_COLUMNS, *PRICE_COLUMNS, "is_synthetic", "jitter_factor"
    )
