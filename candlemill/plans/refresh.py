"""Main end-to-end pipeline that builds the gold sector table from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import utc_day
from candlemill.operators import landed, quality, repair
from candlemill.operators.bars import estimate_series_partitions
from candlemill.operators.joins import broadcast_or_salted_join
from candlemill.operators.quality import Expectations
from candlemill.operators.silver import bars_from_bronze, count_records_per_ticker
from candlemill.plans import bronze, silver, validation
from candlemill.session import run_concurrently
from candlemill.sources.landing import read_landed_files
from candlemill.sources.tables import read_optional_table, read_table
from candlemill.workspace import Workspace, materialise


def market_refresh_full_run(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    landing_dir: str | None = None,
    expectations: Expectations = Expectations(),
    local_days: bool = False,
) -> DataFrame:
    """Validate and repair the landed data, build bronze, silver, the union view and gold, and return gold.

    Source files are read recursively from ``landing_dir``, or else from ``bar_files``, and are never modified.
    Tables are written to the workspace database. Each step fully overwrites its output, so the job is safe to rerun
    after a failure at any point. Silver uses UTC dates, or the source files' local dates if ``local_days`` is set.
    """
    workspace = workspace or Workspace.scratch(spark)
    parsed_df = landed.parse_files(read_landed_files(spark, data_dir, landing_dir))
    lines = materialise(parsed_df if local_days else parsed_df.drop("local_day"))
    metrics = {
        **quality.issue_metrics(expectations),
        **quality.flat_candle_metrics(expectations),
        **landed.load_metrics(),
    }
    profile = materialise(landed.profile_files(lines, metrics))
    load_report = landed.build_load_report(profile)

    def publish_layers() -> DataFrame:
        bars = landed.build_bronze_rows(
            lines,
            landed.get_rejected_files(load_report),
            *(["local_day"] if local_days else []),
        )
        bronze_df = bronze.publish_bronze(
            _repair_stale_rows(bars, profile, expectations.flat_year), workspace
        )
        return _publish_silver_and_gold(
            bars_from_bronze(bronze_df, local_days),
            data_dir,
            workspace,
            estimate_series_partitions(bronze_df),
        )

    gold_df, *_ = run_concurrently(
        spark,
        publish_layers,
        lambda: bronze.publish_quarantine(load_report, workspace),
        lambda: validation.write_validation(
            profile, read_table(spark, data_dir, "master_tickers"), workspace
        ),
        lambda: validation.write_good_tickers(profile, workspace),
    )
    return gold_df


def _publish_silver_and_gold(
    bars: DataFrame, data_dir: str, workspace: Workspace, num_partitions: int
) -> DataFrame:
    """Rebuild silver, the union view and gold, each from the published upstream layer, and return gold."""
    instruments = read_optional_table(workspace.spark, data_dir, "instruments")
    silver.publish_silver(
        bars.repartition(num_partitions, "ticker"),
        instruments,
        workspace,
        num_partitions,
    )
    union_view = silver.publish_union_view(workspace, data_dir)
    gold_df, _ = run_concurrently(
        workspace.spark,
        lambda: silver.publish_sector_summary(
            count_records_per_ticker(union_view), workspace
        ),
        lambda: silver.report_duplicate_days(union_view, workspace),
    )
    return gold_df


def _repair_stale_rows(bars: DataFrame, profile: DataFrame, year: int) -> DataFrame:
    """Return the bronze rows with jitter applied to flat candles from stale files."""
    stale_files = (
        quality.compute_flat_candle_ratios(profile)
        .filter("is_flagged")
        .select("file_path", "is_flagged")
    )
    joined_df = broadcast_or_salted_join(
        bars, stale_files, ["file_path"], "left", row_id="line_no"
    )
    needs_repair = F.col("is_flagged") & repair.is_flat_bar_in_year(
        year, utc_day(F.col("bar_time"))
    )
    return repair.jitter_flat_bars(
        joined_df, needs_repair, ["file_path", "line_no"]
    ).drop("is_flagged")
