"""Jobs that compute technical indicators, trading signals and investment growth."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.catalog.publish import publish_table, replace_table_partitioned_by_year
from candlemill.operators import indicators, signals
from candlemill.operators.bars import (
    BAR_KEY_COLUMNS,
    repartition_by_ticker,
    clean_bars,
    clean_and_partition_bars,
    estimate_series_partitions,
)
from candlemill.operators.extracts import estimate_export_size
from candlemill.operators.instruments import with_company_name
from candlemill.operators.silver import EMA_PASSES, EMA_PERIODS
from candlemill.operators.years import YEAR_PARTITION_COLUMN, filter_date_range
from candlemill.session import run_concurrently
from candlemill.sources.files import write_csv, write_csv_with_metrics
from candlemill.sources.tables import read_table
from candlemill.workspace import Workspace, materialise

ANALYSIS_START = date(2020, 1, 1)

INDICATOR_SCHEMA = (
    "ticker string, trade_date date, company_name string, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint, dividends double, stock_splits double, sma_20 double, ema_20 double, "
    "rsi double, macd double, macd_signal double, macd_histogram double, bb_upper double, bb_lower double, "
    "volume_sma_20 double, price_change double, price_change_20d double, day_of_week int, bar_month int, "
    "bar_year int, is_month_end boolean"
)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(read_table(spark, data_dir, "daily_bars"))


def _read_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_bars = read_table(spark, data_dir, "daily_bars")
    return clean_and_partition_bars(raw_bars, estimate_series_partitions(raw_bars))


def _build_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_bars = read_table(spark, data_dir, "daily_bars")
    num_partitions = estimate_series_partitions(raw_bars)
    indicators_df = indicators.with_indicators(
        clean_and_partition_bars(raw_bars, num_partitions)
    )
    enriched_df = with_company_name(
        indicators_df, read_table(spark, data_dir, "instruments"), num_partitions
    )
    return enriched_df.to(StructType.fromDDL(INDICATOR_SCHEMA))


def _build_growth_summary(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    growth_df = signals.summarise_growth(signals.compute_growth_path(bars))
    return with_company_name(growth_df, instruments).select(
        "ticker", "company_name", *growth_df.columns[1:]
    )


def indicator_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build ``indicators``: moving averages, RSI, MACD, Bollinger bands, momentum and calendar features per bar."""
    workspace = workspace or Workspace.scratch(spark)
    replace_table_partitioned_by_year(
        _build_indicators(spark, data_dir), workspace.table("indicators")
    )
    indicators_df = spark.table(workspace.table("indicators")).drop(
        YEAR_PARTITION_COLUMN
    )
    write_csv(
        indicators.summarise_indicator_coverage(indicators_df),
        workspace.path("reports", "indicator_coverage"),
    )
    return indicators_df


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per ticker that have enough history for the 20-bar moving average and for the RSI."""
    return indicators.summarise_indicator_coverage(
        indicators.with_indicators(_read_clean_series(spark, data_dir))
    )


def gold_trading_signals(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    since: date = ANALYSIS_START,
) -> DataFrame:
    """Build ``gold_signals``: compare each bar with the monthly market extremes, and add RSI and Bollinger signals."""
    indicators_df = materialise(
        filter_date_range(_build_indicators(spark, data_dir), since).select(
            *BAR_KEY_COLUMNS, *signals.SIGNAL_INPUTS
        )
    )
    signals_df = signals.compute_trading_signals(
        repartition_by_ticker(indicators_df),
        signals.summarise_market_months(indicators_df),
    )
    return publish_table(
        signals_df, (workspace or Workspace.scratch(spark)).table("gold_signals")
    )


def monthly_market_extremes(
    spark: SparkSession, data_dir: str, *, since: date = ANALYSIS_START
) -> DataFrame:
    """Find the bars with each month's market-wide highest and lowest close, which the signals use as benchmarks."""
    return signals.find_market_extremes(
        filter_date_range(_bars(spark, data_dir), since)
    )


def gold_investment_growth(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    since: date = ANALYSIS_START,
) -> DataFrame:
    """Build ``gold_investment_growth``: final value of one unit invested per ticker, with volatility and drawdown."""
    growth_df = _build_growth_summary(
        filter_date_range(_read_clean_series(spark, data_dir), since),
        read_table(spark, data_dir, "instruments"),
    )
    return publish_table(
        growth_df,
        (workspace or Workspace.scratch(spark)).table("gold_investment_growth"),
    )


def investment_growth_path(
    spark: SparkSession, data_dir: str, *, since: date = ANALYSIS_START
) -> DataFrame:
    """Compute the daily value of one unit invested in each ticker."""
    return signals.compute_growth_path(
        filter_date_range(_read_clean_series(spark, data_dir), since)
    ).drop("drawdown_pct")


def signal_insights_full_run(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    export_dir: str | None = None,
    since: date = ANALYSIS_START,
) -> DataFrame:
    """Build the indicator, signal and growth tables, export the signals, and return summary labels per ticker.

    The feed is read once; downstream steps read the published indicator table. The signals are exported as gzipped CSV
    to ``gold_signals`` under ``export_dir``, which defaults to the workspace's ``exports`` directory.
    """
    workspace = workspace or Workspace.scratch(spark)
    indicator_table(spark, data_dir, workspace)
    indicators_df = filter_date_range(spark.table(workspace.table("indicators")), since)
    partitioned_df = repartition_by_ticker(indicators_df)
    growth_df = _build_growth_summary(
        partitioned_df, read_table(spark, data_dir, "instruments")
    )
    signals_df = signals.compute_trading_signals(
        partitioned_df, signals.summarise_market_months(indicators_df)
    )
    gold_df, _ = run_concurrently(
        spark,
        lambda: publish_table(signals_df, workspace.table("gold_signals")),
        lambda: publish_table(growth_df, workspace.table("gold_investment_growth")),
    )
    export_metrics = write_csv_with_metrics(
        gold_df,
        f"{export_dir or workspace.path('exports')}/gold_signals",
        compression="gzip",
    )
    workspace.report(
        "signal_export",
        **estimate_export_size(export_metrics["rows"], len(gold_df.columns)),
    )
    return signals.summarise_signals(gold_df)


def exact_ema(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = EMA_PERIODS
) -> DataFrame:
    """Compute exact recursive exponential moving averages (EMAs) over each ticker's full history."""
    return indicators.compute_exact_emas(_read_clean_series(spark, data_dir), periods)


def ema_pass_convergence(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[int] = EMA_PERIODS,
    passes: int = EMA_PASSES,
) -> DataFrame:
    """Compute the per-pass error of the silver layer's iterative EMA against the exact recursive EMA."""
    return indicators.compute_ema_pass_errors(
        _read_clean_series(spark, data_dir), periods, passes
    )
