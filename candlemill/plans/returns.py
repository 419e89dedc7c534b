"""Jobs that export daily, compounded and log returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.bars import (
    BAR_KEY_COLUMNS,
    BAR_VALUE_COLUMNS,
    clean_bars,
    has_valid_close,
)
from candlemill.operators.indicators import (
    compute_return_history,
    with_compounded_returns,
)
from candlemill.operators.instruments import select_tickers, filter_by_tickers
from candlemill.operators.series import with_log_returns
from candlemill.session import run_concurrently
from candlemill.sources.files import read_csv, write_csv
from candlemill.sources.tables import read_table
from candlemill.workspace import Workspace, materialise, materialize_parquet

RETURN_COUNTRIES = (
    "United States",
    "France",
    "Germany",
    "Australia",
    "Canada",
    "Brazil",
)
LOG_PRICE_COUNTRIES = ("United States", "Brazil", "France", "Germany", "Japan")


def history_returns_load(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the master tickers' full history with returns and 20-bar moving averages as CSV, then as Parquet."""
    workspace = workspace or Workspace.scratch(spark)
    tickers = read_table(spark, data_dir, "master_tickers").distinct()
    history = compute_return_history(
        filter_by_tickers(
            clean_bars(read_table(spark, data_dir, "daily_bars")), tickers
        )
    )
    csv_dir = workspace.path("history", "csv")
    write_csv(history, csv_dir)
    parquet_df = materialize_parquet(
        read_csv(spark, csv_dir, history.schema), workspace.path("history", "parquet")
    )
    write_csv(
        parquet_df.groupBy("ticker").count(), workspace.path("reports", "history_rows")
    )
    return parquet_df


def country_returns_append(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    countries: Sequence[str] = RETURN_COUNTRIES,
    since: date = date(2024, 4, 1),
    start_empty: bool = True,
) -> DataFrame:
    """Write returns for the given countries' instruments to one shared CSV dataset, and log tickers without bars.

    Both outputs are overwritten by default. Set ``start_empty=False`` to append to those of an earlier run.
    """
    workspace = workspace or Workspace.scratch(spark)
    tickers = select_tickers(
        read_table(spark, data_dir, "instruments"), F.col("country").isin(*countries)
    )
    raw_bars = read_table(spark, data_dir, "daily_bars").filter(
        F.col("trade_date") >= since
    )
    returns = with_compounded_returns(
        filter_by_tickers(clean_bars(raw_bars), tickers).select(
            *BAR_KEY_COLUMNS, *BAR_VALUE_COLUMNS
        )
    ).dropna()
    missing_tickers = tickers.join(
        raw_bars.filter(has_valid_close()).select("ticker").distinct(),
        "ticker",
        "left_anti",
    )

    output_dir = workspace.path("country_returns", "bars")
    mode = "overwrite" if start_empty else "append"
    run_concurrently(
        spark,
        partial(write_csv, returns, output_dir, header=False, mode=mode),
        partial(
            write_csv,
            missing_tickers,
            workspace.path("country_returns", "missing_tickers"),
            mode=mode,
        ),
    )
    return read_csv(spark, output_dir, returns.schema, header=False)


def country_log_price_files(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    countries: Sequence[str] = LOG_PRICE_COUNTRIES,
) -> DataFrame:
    """Write opens, closes, log prices and log returns as CSV per country, overwriting only the given countries."""
    workspace = workspace or Workspace.scratch(spark)
    country = F.col("country")
    tickers = select_tickers(
        read_table(spark, data_dir, "instruments"), country.isin(*countries), "country"
    )
    bars = clean_bars(read_table(spark, data_dir, "daily_bars")).select(
        *BAR_KEY_COLUMNS, "open_price", "close_price"
    )
    returns = with_log_returns(filter_by_tickers(bars, tickers)).dropna(
        subset="open_price"
    )
    output_df = materialise(
        returns.join(tickers, "ticker").select("country", *returns.columns)
    )

    def write_country(name: str) -> None:
        write_csv(
            output_df.filter(country == name).drop("country"),
            workspace.path("log_prices", name),
            header=False,
        )

    run_concurrently(spark, *(partial(write_country, name) for name in set(countries)))
    return output_df
