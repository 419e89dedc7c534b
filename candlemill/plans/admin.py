"""Table administration jobs: import, export, row updates, schema changes, catalog listing and ad-hoc SQL.

These jobs operate on tables in the workspace database. Only user-supplied SQL can modify the input data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import browse, tables
from candlemill.catalog.publish import recover_table, replace_table
from candlemill.functions.dates import utc_day
from candlemill.operators.filters import Filter, apply_filters
from candlemill.operators.price_lines import parse_valid_lines
from candlemill.operators.ranking import sort_and_limit
from candlemill.session import run_concurrently
from candlemill.sources.files import FILE_FORMATS, read_external_csv, write_files
from candlemill.sources.tables import SCHEMAS, read_table
from candlemill.workspace import Workspace, checkpoint

# Maps price line fields to columns of the closes table, which has no open price column.
CLOSE_MAPPING = {
    "trade_date": "trade_date",
    "ticker": "ticker",
    "close_price": "close_price",
}

RENAMED_SECTOR = {"sector": "Financial Services"}

EXPORT_FILTERS = (
    Filter("sector", "in", ["Technology", "Financials", "Food, Drink & Farming"]),
    Filter("ticker", "is not null"),
    Filter("bar_time", ">=", datetime(2024, 7, 1, tzinfo=UTC)),
    Filter("volume", ">", 0),
    Filter("dividends", "like", "0%"),
)

MARKET_ACTIVITY_STATEMENT = """
    WITH stocks AS (
        SELECT ticker, year(trade_date) AS bar_year, count(*) AS bars, sum(double(volume)) AS volume
        FROM daily_bars GROUP BY ALL
    ), sectors AS (
        SELECT symbol AS ticker, min(sector) AS sector FROM instruments GROUP BY symbol
    )
    SELECT 'stock' AS asset_class, sector, bar_year, count(*) AS tickers, sum(bars) AS bars, sum(volume) AS volume
    FROM stocks LEFT JOIN sectors USING (ticker) GROUP BY ALL
    UNION ALL
    SELECT 'crypto', NULL, year(trade_date), count(DISTINCT ticker), count(*), sum(double(volume))
    FROM crypto_bars GROUP BY ALL
    ORDER BY bar_year DESC, asset_class, sector
"""


def csv_import_mapped(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    csv_dir: str | None = None,
    table: str = "closes",
    mapping: Mapping[str, str] | None = CLOSE_MAPPING,
    mode: str = "append",
    any_layout: bool = False,
) -> DataFrame:
    """Import CSV price files into a table using a column mapping, skipping malformed lines, and return the table.

    ``mode`` is ``append``, ``overwrite``, or ``create`` for a new table with only the mapped columns. In the first two
    modes, a missing table is seeded with closes from ``archive_bars``. Without ``csv_dir``, the files are generated
    from ``price_lines``. ``any_layout`` accepts arbitrary CSV files, with names from the header and inferred types.
    """
    workspace = workspace or Workspace.scratch(spark)
    target_table = workspace.table(table)
    if csv_dir is None:
        csv_dir = workspace.path("uploads")
        lines = read_table(spark, data_dir, "price_lines").select(
            "file_name", "line_text"
        )
        lines.write.mode("overwrite").partitionBy("file_name").text(csv_dir)
    if mode != "create" and not recover_table(spark, target_table):
        trade_date = utc_day(F.col("bar_time")).alias("trade_date")
        archive = read_table(spark, data_dir, "archive_bars")
        replace_table(
            archive.select("ticker", trade_date, "close_price", "volume"), target_table
        )
    if any_layout:
        source_df = read_external_csv(spark, csv_dir)
    else:
        source_df = parse_valid_lines(
            spark.read.text(csv_dir, recursiveFileLookup=True).toDF("line_text")
        )
    tables.import_rows(source_df, target_table, mapping, mode)
    return spark.table(target_table)


def filtered_table_export(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    table: str = "archive_bars",
    filters: Sequence[Filter] = EXPORT_FILTERS,
    sort_by: str | None = "bar_time",
    descending: bool = True,
    limit: int | None = None,
    formats: Sequence[str] = FILE_FORMATS,
) -> DataFrame:
    """Export the rows of a table that match up to five filters, optionally sorted and limited, in several formats.

    ``table`` resolves to a workspace table, falling back to an input table. It is read and sorted once for all formats.
    """
    workspace = workspace or Workspace.scratch(spark)
    [source_table] = tables.register_inputs(workspace, data_dir, table)
    export_df = apply_filters(spark.table(source_table), filters)
    if sort_by or limit is not None:
        # Break ties by scan position to avoid skew on equal sort keys and to make the limit deterministic.
        sort_columns = (
            [F.desc(sort_by) if descending else F.asc(sort_by)] if sort_by else []
        )
        indexed_df = export_df.withColumn("_place", F.monotonically_increasing_id())
        export_df = checkpoint(
            sort_and_limit(indexed_df, [*sort_columns, "_place"], limit).drop("_place")
        )

    def write_format(file_format: str) -> None:
        write_files(
            export_df,
            workspace.path("exports", table, file_format),
            file_format,
            header=True,
        )

    run_concurrently(
        spark, *(partial(write_format, file_format) for file_format in formats)
    )
    return export_df


def table_update_delete(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    table: str = "archive_bars",
    set_values: Mapping[str, Any] = RENAMED_SECTOR,
    update_where: str = "sector = 'Financials'",
    delete_where: str = "volume = 0",
) -> DataFrame:
    """Update and then delete rows of a stored table; by default, rename a sector and delete zero-volume bars."""
    [target_table] = tables.register_inputs(
        workspace or Workspace.scratch(spark), data_dir, table
    )
    update = tables.update(
        {name: F.lit(value) for name, value in set_values.items()}, F.expr(update_where)
    )
    tables.edit_rows(spark, target_table, update, tables.delete(F.expr(delete_where)))
    return spark.table(target_table)


def table_schema_change(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    file_format: str = "parquet",
    second_load_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Build ``coin_quotes`` in two loads, adding ``load_note`` in between and dropping ``open_price`` afterwards."""
    workspace = workspace or Workspace.scratch(spark)
    table = workspace.table("coin_quotes")
    quotes = read_table(spark, data_dir, "crypto_bars")
    is_first_load = F.col("trade_date") < second_load_from
    tables.drop_table(spark, table)
    tables.create_table(spark, table, dict(quotes.dtypes), file_format)
    tables.insert_rows(quotes.filter(is_first_load), table)
    tables.add_column(spark, table, "load_note", "string")
    tables.insert_rows(
        quotes.filter(~is_first_load).withColumn("load_note", F.lit("second load")),
        table,
    )
    tables.drop_column(spark, table, "open_price")
    workspace.report(
        "coin_quotes", create_statement=tables.get_create_statement(spark, table)
    )
    return spark.table(table)


def required_columns_load(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    source: str = "archive_bars",
    table: str = "checked_bars",
    required: Sequence[str] = ("ticker", "bar_time", "close_price"),
) -> DataFrame:
    """Recreate ``table`` from ``source`` with NOT NULL constraints, and return nullability and null counts per column.

    Rows with a null in a required column are routed to ``<table>_refused``, including in later inserts and imports.
    """
    workspace = workspace or Workspace.scratch(spark)
    source_df = read_table(spark, data_dir, source)
    target_table = workspace.table(table)
    output_tables = [target_table, target_table + tables.REJECTED_SUFFIX]
    for name in output_tables:
        tables.drop_table(spark, name)
    tables.create_table(spark, target_table, dict(source_df.dtypes), required=required)
    tables.insert_rows(source_df, target_table)

    null_counts = F.array(*(F.count_if(F.isnull(name)) for name in source_df.columns))
    counts = F.struct(null_counts.alias("nulls"), F.count("*").alias("rows"))
    loaded_counts, rejected_counts = (
        spark.table(name).agg(counts).scalar() for name in output_tables
    )
    return (
        browse.list_columns(spark, workspace.database)
        .filter(F.col("table_name") == table.lower())
        .drop("table_name")
        .withColumns(
            {
                "stored_nulls": F.get(loaded_counts["nulls"], F.col("column_no") - 1),
                "refused_nulls": F.get(
                    rejected_counts["nulls"], F.col("column_no") - 1
                ),
                "stored_rows": loaded_counts["rows"],
                "refused_rows": rejected_counts["rows"],
            }
        )
    )


def catalog_common_columns(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """List the columns of all input and workspace tables, and flag those shared between tables."""
    workspace = workspace or Workspace.scratch(spark)
    tables.register_inputs(workspace, data_dir, *SCHEMAS)
    return browse.mark_shared_columns(
        browse.list_columns(spark, workspace.database).drop("is_nullable")
    )


def adhoc_sql_run(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    statement: str = MARKET_ACTIVITY_STATEMENT,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run user-supplied SQL against bars, instruments and workspace tables; return up to 10,000 rows, or the error."""
    workspace = workspace or Workspace.scratch(spark)
    tables.register_inputs(
        workspace, data_dir, "daily_bars", "crypto_bars", "instruments"
    )
    return browse.run_sql(spark, statement, workspace.database, args)
