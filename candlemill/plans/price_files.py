"""Jobs that clean, summarise and split the appended price files. Outputs are partitioned by input file name."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import price_lines
from candlemill.operators.screens import compute_close_extremes
from candlemill.session import run_concurrently
from candlemill.sources.files import write_csv
from candlemill.sources.tables import read_table
from candlemill.workspace import Workspace, materialise

# Both bounds of each range are exclusive.
DATE_RANGES = (
    (date(2023, 3, 31), date(2023, 4, 4)),
    (date(2023, 4, 3), date(2023, 4, 5)),
    (date(2023, 4, 4), date(2023, 4, 6)),
    (date(2023, 4, 5), date(2023, 4, 7)),
    (date(2023, 4, 6), date(2023, 4, 8)),
    (date(2023, 4, 7), None),
)
# Maps parsed column names to price file header names.
LINE_FIELDS = {
    "trade_date": "Date",
    "ticker": "Ticker",
    "open_price": "Open",
    "close_price": "Close",
}


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_lines.parse_valid_lines(read_table(spark, data_dir, "price_lines"))


def _write_per_file(
    rows: DataFrame, workspace: Workspace, name: str, header: bool = True
) -> None:
    write_csv(
        rows,
        workspace.path("price_files", name),
        header=header,
        partition_by=["file_name"],
    )


def _export(rows: DataFrame, workspace: Workspace | None, name: str) -> DataFrame:
    materialised_df = materialise(rows)
    _write_per_file(
        materialised_df, workspace or Workspace.scratch(rows.sparkSession), name
    )
    return materialised_df


def price_lines_dedupe(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Drop embedded headers, malformed lines and duplicate dates, and write each file with and without a header."""
    workspace = workspace or Workspace.scratch(spark)
    deduplicated_df = materialise(
        price_lines.deduplicate_lines(_read_prices(spark, data_dir))
    )
    output_df = deduplicated_df.select("file_name", *LINE_FIELDS).withColumnsRenamed(
        LINE_FIELDS
    )
    run_concurrently(
        spark,
        partial(_write_per_file, output_df, workspace, "cleaned"),
        partial(
            _write_per_file,
            output_df,
            workspace,
            "cleaned_without_header",
            header=False,
        ),
    )
    return deduplicated_df


def price_lines_log_returns(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute and export log returns for each price file."""
    return _export(
        price_lines.log_returns(_read_prices(spark, data_dir)), workspace, "log_returns"
    )


def min_max_with_dates(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Find each ticker's highest and lowest close in each file, with their dates."""
    return _export(
        compute_close_extremes(_read_prices(spark, data_dir), *price_lines.SERIES_KEY),
        workspace,
        "extremes",
    )


def normalised_close_levels(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Normalise each ticker's closes to a common level per file, so that they can be compared on one chart."""
    return _export(
        price_lines.normalise_closes(_read_prices(spark, data_dir)),
        workspace,
        "normalised",
    )


def price_lines_month_slice(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    year: int = 2022,
    month: int = 12,
) -> DataFrame:
    """Filter each price file to a single month."""
    lines = read_table(spark, data_dir, "price_lines").filter(
        F.col("line_text").startswith(f"{year:04d}-{month:02d}")
    )
    return _export(price_lines.parse_valid_lines(lines), workspace, "month")


def split_by_date_ranges(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    ranges: Sequence[tuple[date, date | None]] = DATE_RANGES,
) -> DataFrame:
    """Split each price file into one output per date range, sorted by date. Ranges may overlap."""
    workspace = workspace or Workspace.scratch(spark)
    prices_with_ranges = price_lines.assign_ranges(
        _read_prices(spark, data_dir), ranges
    )
    output_df = materialise(
        prices_with_ranges.select("range_no", "line_id", "file_name", *LINE_FIELDS)
    )
    partition_columns = ["range_no", "file_name"]
    sorted_df = output_df.orderBy(*partition_columns, "trade_date", "line_id").drop(
        "line_id"
    )
    write_csv(
        sorted_df,
        workspace.path("price_files", "by_range"),
        header=False,
        partition_by=partition_columns,
    )
    return output_df
