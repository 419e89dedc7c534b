"""Daily ingestion pipeline that computes log returns per country group from scraped watch lists and landed files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import instruments, landed
from candlemill.operators.bars import BAR_KEY_COLUMNS, has_valid_close
from candlemill.operators.series import with_log_returns
from candlemill.operators.silver import bars_from_bronze
from candlemill.plans.scraping import watchlist_scrape
from candlemill.plans.symbols import write_master_list
from candlemill.session import run_concurrently
from candlemill.sources.files import write_csv
from candlemill.sources.landing import read_landed_files
from candlemill.sources.tables import read_table
from candlemill.workspace import Workspace, materialise

DOWNLOAD_GROUPS = sorted(
    {*instruments.COUNTRY_GROUPS.values(), instruments.OTHER_GROUP}
)


def country_prices_full_run(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    landing_dir: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Scrape the watch lists, extend the master list, and write log returns for one country group (default: all).

    Bars use the exchange-local date from the source file, so a bar at midnight in Tokyo is not shifted to the
    previous day. The run overwrites ``watch_lists``, ``master_list`` and ``country_prices/<group>`` in the workspace.
    """
    if group is not None and group not in DOWNLOAD_GROUPS:
        raise ValueError(
            f"Unknown country group {group!r}; choose from {', '.join(DOWNLOAD_GROUPS)}."
        )
    workspace, groups = workspace or Workspace.scratch(spark), (
        [group] if group else DOWNLOAD_GROUPS
    )
    ticker_groups, lines = run_concurrently(
        spark,
        lambda: _collect_symbols(data_dir, workspace).filter(
            F.col("country_group").isin(groups)
        ),
        lambda: materialise(
            landed.parse_files(read_landed_files(spark, data_dir, landing_dir))
        ),
    )
    bronze_df = landed.build_bronze_rows(
        lines,
        materialise(landed.get_rejected_files(landed.assess_files(lines))),
        "local_day",
    )
    bars = bars_from_bronze(bronze_df.filter(has_valid_close()), local_days=True)
    returns = with_log_returns(
        bars.select(*BAR_KEY_COLUMNS, "open_price", "close_price")
    ).dropna(subset="open_price")
    columns = [
        "country_group",
        *BAR_KEY_COLUMNS,
        "is_new",
        "open_price",
        "close_price",
        "log_close",
        "log_diff",
    ]
    output_df = materialise(returns.join(ticker_groups, "ticker").select(*columns))

    def write_group(name: str) -> None:
        write_csv(
            output_df.filter(output_df.country_group == name).drop("country_group"),
            workspace.path("country_prices", name),
        )

    run_concurrently(spark, *(partial(write_group, name) for name in groups))
    return output_df


def _collect_symbols(data_dir: str, workspace: Workspace) -> DataFrame:
    """Overwrite the watch lists and master list, and return each ticker's country groups.

    ``is_new`` flags tickers that were not already in the master list.
    """
    spark = workspace.spark
    scraped_df = watchlist_scrape(spark, data_dir, workspace)
    merged_df = materialise(
        instruments.merge_symbol_lists(
            read_table(spark, data_dir, "master_tickers"), scraped_df
        )
    )
    write_master_list(merged_df, workspace)
    instruments_df = read_table(spark, data_dir, "instruments")
    return (
        instruments.assign_country_groups(
            instruments_df, merged_df.select(F.col("symbol").alias("ticker"))
        )
        .join(merged_df, "symbol", "left")
        .select(
            F.col("symbol").alias("ticker"),
            "country_group",
            F.coalesce("is_new", F.lit(False)).alias("is_new"),
        )
        .distinct()
    )
