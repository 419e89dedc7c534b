"""Tests for the files, tables and reports that jobs write."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from candlemill.operators.filters import apply_filters
from candlemill.plans import (
    admin,
    price_files,
    returns,
    signals,
    symbols,
    tickets,
    user_requests,
)
from candlemill.sources.files import (
    FILE_FORMATS,
    read_csv,
    read_files,
    write_csv,
    write_text,
)
from candlemill.sources.tables import create_dataframe, read_table
from tests.compare import assert_same_rows, read_csv_rows
from tests.made_up import REFERENCE_TIMESTAMP, append_rows, make_daily_bar_rows


def test_export_round_trips_in_all_formats_and_is_sorted(spark, dirty_dir, workspace):
    df = admin.filtered_table_export(spark, dirty_dir, workspace, filters=[])
    for file_format in FILE_FORMATS:
        export_dir = workspace.path("exports", "archive_bars", file_format)
        assert_same_rows(
            read_files(spark, export_dir, file_format, df.schema, header=True), df
        )
    timestamps = [
        row[1]
        for row in read_csv_rows(
            workspace.path("exports", "archive_bars", "csv"), df.columns
        )
    ]
    assert timestamps == sorted(timestamps, reverse=True)


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trips_special_characters_and_nulls(spark, workspace, header):
    texts = [
        None,
        "",
        " ",
        "a\nb",
        "a\r\nb",
        "\r",
        '"',
        '""',
        "a,b",
        "\\",
        r"\N",
        "#",
        "null",
        "NaN",
        "text",
        "😀\t",
    ]
    df = create_dataframe(
        spark, ({"text": text} for text in texts), "text string, nothing double"
    )
    write_csv(df, workspace.path("texts"), header=header)
    assert_same_rows(
        read_csv(spark, workspace.path("texts"), df.schema, header=header), df
    )


def test_export_with_limit_matches_returned_rows(spark, dirty_dir, workspace):
    df = admin.filtered_table_export(
        spark, dirty_dir, workspace, sort_by="volume", limit=3, formats=["json"]
    )
    assert [row.volume for row in df.collect()] == sorted(
        (row.volume for row in df.collect()), reverse=True
    )
    assert_same_rows(
        read_files(
            spark, workspace.path("exports", "archive_bars", "json"), "json", df.schema
        ),
        df,
    )
    assert df.count() == 3


@pytest.mark.parametrize(
    ("stated", "kept"),
    [
        (("=", "b"), ["b"]),
        (("!=", "b"), ["a'", "c"]),
        (("<", "b"), ["a'"]),
        (("<=", "b"), ["a'", "b"]),
        ((">", "b"), ["c"]),
        ((">=", "b"), ["b", "c"]),
        (("like", "%'"), ["a'"]),
        (("in", ["a'", "C"]), ["a'"]),
        (("is null",), [None]),
        (("is not null",), ["a'", "b", "c"]),
    ],
)
def test_filters(spark, stated, kept):
    df = spark.sql(
        """SELECT * FROM VALUES ("a'"), ("b"), ("c"), (NULL) AS texts(text)"""
    )
    assert [
        row.text for row in apply_filters(df, [("text", *stated)]).collect()
    ] == kept


def test_signal_insights_run_writes_tables_and_export(
    spark, sample_dir, tmp_path, workspace
):
    insights_df = signals.signal_insights_full_run(
        spark, sample_dir, workspace, export_dir=str(tmp_path)
    )
    gold_df = spark.table(workspace.table("gold_signals"))
    report = workspace.reports["signal_export"]
    assert (
        len(read_csv_rows(str(tmp_path / "gold_signals"), gold_df.columns))
        == gold_df.count()
        == report["row_count"]
    )
    assert {file.suffix for file in tmp_path.rglob("part-*")} == {".gz"}
    assert report["estimated_bytes"] == 10 * report["row_count"] * len(gold_df.columns)
    assert sum(row.record_count for row in insights_df.collect()) == report["row_count"]
    growth_df = spark.table(workspace.table("gold_investment_growth"))
    assert_same_rows(growth_df, signals.gold_investment_growth(spark, sample_dir))
    assert read_csv_rows(workspace.path("reports", "indicator_coverage"))


def test_country_files_are_overwritten_and_missing_symbols_logged(
    spark, tmp_path, workspace
):
    column_values = dict.fromkeys(
        [
            "open_price",
            "high_price",
            "low_price",
            "dividends",
            "stock_splits",
            "volume",
        ],
        1,
    )
    bars = make_daily_bar_rows({"A": [1, 2], "B": [4, 1]}, date(2025, 1, 1))
    append_rows(tmp_path, "daily_bars", [{**bar, **column_values} for bar in bars])
    instruments = [
        ("A", "", "", "France"),
        ("B", "", "", "Brazil"),
        ("C", "", "", "Brazil"),
    ]
    data_dir = append_rows(tmp_path, "instruments", instruments)

    for _ in range(2):
        returns.country_returns_append(spark, data_dir, workspace, countries=["France"])
    assert (
        returns.country_returns_append(
            spark, data_dir, workspace, countries=["Brazil"], start_empty=False
        ).count()
        == 2
    )
    assert read_csv_rows(
        workspace.path("country_returns", "missing_tickers"), ["ticker"]
    ) == [["C"]]

    returns.country_log_price_files(spark, data_dir, workspace)
    returns.country_log_price_files(spark, data_dir, workspace, countries=["France"])
    assert read_csv_rows(workspace.path("log_prices", "France")) == [
        ["A", "2025-01-02", "1.0", "2.0", "1.0", "1.0"]
    ]
    assert read_csv_rows(workspace.path("log_prices", "Brazil")) == [
        ["B", "2025-01-02", "1.0", "1.0", "0.0", "-2.0"]
    ]


def test_price_lines_dedupe_is_idempotent(spark, sample_dir, tmp_path, workspace):
    cleaned_df = (
        price_files.price_lines_dedupe(spark, sample_dir, workspace)
        .drop("line_id", "file_name")
        .distinct()
    )
    rows = read_csv_rows(
        workspace.path("price_files", "cleaned"), ["Date", "Ticker", "Open", "Close"]
    )
    assert_same_rows(
        read_csv_rows(workspace.path("price_files", "cleaned_without_header")), rows
    )
    cleaned_dir = append_rows(
        tmp_path,
        "price_lines",
        [(line_id, "all.csv", ",".join(row)) for line_id, row in enumerate(rows)],
    )
    assert_same_rows(
        price_files.price_lines_dedupe(spark, cleaned_dir).drop("line_id", "file_name"),
        cleaned_df,
    )


def test_split_by_overlapping_date_ranges_writes_sorted_rows(
    spark, tmp_path, workspace
):
    data_dir = append_rows(
        tmp_path,
        "price_lines",
        [(-day, "f.csv", f"2023-01-0{day},A,1,2") for day in (5, 2, 4, 1, 3)],
    )
    ranges = [(date(2023, 1, 1), date(2023, 1, 5)), (date(2023, 1, 3), None)]
    price_files.split_by_date_ranges(spark, data_dir, workspace, ranges=ranges)
    for range_no, days in {1: "234", 2: "45"}.items():
        rows = read_csv_rows(
            workspace.path(
                "price_files", "by_range", f"range_no={range_no}", "file_name=f.csv"
            )
        )
        assert rows == [[f"2023-01-0{day}", "A", "1.0", "2.0"] for day in days]


def test_symbol_lists_are_written_sorted(spark, sample_dir, workspace):
    merged = sorted(
        row.symbol
        for row in symbols.symbol_list_merge(spark, sample_dir, workspace).collect()
    )
    assert read_csv_rows(workspace.path("master_list"), ["Symbol"]) == [
        [symbol] for symbol in merged
    ]
    assert workspace.reports["master_list"]["symbols_after"] == len(merged)

    fetch_plan_df = symbols.pending_ticker_fetch_plan(
        spark, sample_dir, workspace, workers=2
    )
    pending = sorted([row.ticker] for row in fetch_plan_df.collect())
    assert (
        read_csv_rows(workspace.path("fetch_plan", "worker_no=2"), ["ticker"])
        == pending[1::2]
    )


def test_only_latest_valid_saved_query_is_run(spark, tmp_path, workspace):
    # Synthetic requests; the latest attempts SQL injection with a second statement.
    query = (
        "SELECT Close, Date, Close FROM bars WHERE Date BETWEEN 2024-01-01 AND '2024-01-03' "
        "AND Ticker IN (A) ORDER BY Date DESC LIMIT 2"
    )
    append_rows(
        tmp_path, "daily_bars", make_daily_bar_rows({"A": [1, 2, 3, 4], "B": [9, 9, 9]})
    )
    requests = [
        (1, "builder", REFERENCE_TIMESTAMP, query),
        (2, "builder", REFERENCE_TIMESTAMP, f"{query}; DROP TABLE x"),
    ]
    data_dir = append_rows(tmp_path, "data_requests", requests)
    user_requests.saved_query_export(spark, data_dir, workspace)
    exported = read_csv_rows(
        workspace.path("exports", "20250407"), ["Close", "Date", "Close"]
    )
    assert exported == [["3.0", "2024-01-03", "3.0"], ["2.0", "2024-01-02", "2.0"]]
    assert spark.read.text(workspace.path("saved_query")).first().value == query

    write_text(spark, "DROP TABLE x", workspace.path("saved_query"))
    with pytest.raises(ValueError, match="does not hold a query"):
        user_requests.run_saved_query(
            read_table(spark, data_dir, "daily_bars"), workspace.path("saved_query")
        )


def test_empty_ticker_list_extracts_all_tickers(spark, tmp_path, workspace):
    data_dir = append_rows(
        tmp_path, "daily_bars", make_daily_bar_rows({"B": [1, 2], "A": [3, 4]})
    )

    def extract_closes(tickers):
        options = {"tickers": tickers, "columns": ["close_price"], "limit": 3}
        df = user_requests.query_builder_extract(spark, data_dir, workspace, **options)
        return [row.close_price for row in df.collect()]

    assert (extract_closes([]), extract_closes(["B", "B"])) == ([4, 2, 3], [2, 1])
    assert list(workspace.reports["builder_choices"].values()) == [
        2,
        date(2024, 1, 1),
        date(2024, 1, 2),
    ]


def test_sector_export_is_complete_and_sorted_by_date_descending(
    spark, sample_dir, configure, workspace
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = user_requests.sector_extract_export(
        spark, sample_dir, workspace, start=date(2000, 1, 1)
    )
    rows = read_csv_rows(workspace.path("sector_extract"), df.columns)
    assert len(list(Path(workspace.path("sector_extract")).glob("part-*"))) > 1
    assert rows == sorted(
        rows, key=lambda row: (-date.fromisoformat(row[0]).toordinal(), row[1])
    )
    assert workspace.reports["sector_extract"]["rows"] == len(rows) == df.count()


def test_overdue_snapshot_upsert_replaces_only_matching_dates(
    spark, tmp_path, workspace
):
    def run_upsert(name, *extracts):
        rows = [
            (REFERENCE_TIMESTAMP + timedelta(hours=hours), 1, platform, status)
            for hours, platform, status in extracts
        ]
        history_df = tickets.overdue_snapshot_upsert(
            spark, append_rows(tmp_path / name, "work_tickets", rows), workspace
        )
        return sorted((row.date_label, row.platform) for row in history_df.collect())

    initial_extracts = [(0, "P", "Vencida"), (24, "P", "Vencida"), (48, "P", "Vencida")]
    assert len(run_upsert("first", *initial_extracts)) == 3
    updated_history = run_upsert("later", (1, "Q", "Vencida"), (25, "P", "No prazo"))
    assert (
        updated_history
        == run_upsert("repeated", *initial_extracts)
        == [("4/7/2025", "Q"), ("4/9/2025", "P")]
    )

    with pytest.raises(AnalysisException):
        tickets.overdue_snapshot_upsert(spark, str(tmp_path / "nowhere"), workspace)
    status_counts_df = (
        spark.table(workspace.table("overdue_runs")).groupBy("status").count()
    )
    assert_same_rows(status_counts_df, [("success", 8), ("error", 1)])
