"""Test job results and output files against hand-computed rows: ties, range boundaries, nulls and thresholds.

All files, pages and chat requests are synthetic, including their data quality issues.
"""

from __future__ import annotations

import json
import math
import re
from datetime import date

import pytest

from candlemill.operators.bars import PRICE_COLUMNS
from candlemill.plans import (
    collection,
    price_files,
    returns,
    signals,
    silver,
    stocks,
    user_requests,
    validation,
)
from tests.compare import assert_same_rows, read_csv_rows
from tests.made_up import (
    CSV_HEADER,
    REFERENCE_TIMESTAMP,
    append_rows,
    make_daily_bar_rows,
)


def january_date(day: int) -> date:
    return date(2024, 1, day)


def read_report(spark, workspace, name: str) -> dict:
    return json.loads(spark.read.text(workspace.path("reports", name)).first().value)


@pytest.fixture(scope="module")
def files_dir(tmp_path_factory) -> str:
    files = {
        "a/GOOD.csv": [CSV_HEADER, "2025-01-02,5,5,5,5,1,0,0,GOOD"],
        "a/TWICE.csv": [
            CSV_HEADER,
            "2025-01-02,1,2,1,2,0.5,0,0,TWICE",
            "2025-01-02 09:00:00+09:00,-1,9,10,2,0.0,0,0,TWICE",
            "2025-01-02 00:00:01,0,2,2,,n/a,0,0,twice",
            "soon,1,2",
            "soon,1,2",
        ],
        "b/TWICE.csv": ["Date,close,Open,Adj Close", "2025-01-02,-1,,1"],
        "a/LONG.csv": [CSV_HEADER, "2025-01-02,-1,,1,2,0,0,0,OTHER,surplus"],
        "_backup/SKIPPED.csv": [],
    }
    rows = [
        (path, REFERENCE_TIMESTAMP, "\n".join(lines)) for path, lines in files.items()
    ]
    return append_rows(tmp_path_factory.mktemp("files"), "bar_files", rows)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            validation.file_ticker_mismatches,
            [
                ("a/TWICE.csv", "TWICE", "mismatch", 5, 3, ["", "TWICE", "twice"]),
                ("b/TWICE.csv", "TWICE", "no_ticker_column", 1, None, None),
                ("a/LONG.csv", "LONG", "unreadable", None, None, None),
            ],
        ),
        (validation.top_mismatch_tickers, [("TWICE", 2, 1), ("LONG", 1, 2)]),
        (
            validation.file_duplicate_dates,
            [("a/TWICE.csv", "TWICE", 2, [date(2025, 1, 2)])],
        ),
        (
            validation.file_missing_values,
            [
                ("a/TWICE.csv", "TWICE", 5, 0, 0, 2, 3, 2),
                ("b/TWICE.csv", "TWICE", 1, 1, None, None, None, None),
            ],
        ),
        (
            validation.file_price_rule_breaks,
            [("a/TWICE.csv", "TWICE", 1, 0, 0, 0, 1, 1)],
        ),
    ],
)
def test_file_validation_jobs(spark, files_dir, job, expected):
    assert_same_rows(job(spark, files_dir), expected)


def test_reports_missing_and_unexpected_columns(spark, files_dir):
    missing_columns = ["High", "Low", "Close", "Volume", "Dividends", "Stock Splits"]
    expected = (
        "b/TWICE.csv",
        "TWICE",
        4,
        missing_columns,
        ["close", "Adj Close"],
        ["Date", "close", "Open", "Adj Close"],
    )
    assert_same_rows(validation.file_column_issues(spark, files_dir), [expected])


def test_reports_files_with_highest_flat_candle_percentage(spark, files_dir, workspace):
    validation.flat_candle_files(spark, files_dir, workspace)
    [top_file] = read_report(spark, workspace, "flat_candles")["flattest_files"]
    assert (top_file["file_path"], top_file["flat_pct"]) == ("a/GOOD.csv", 100)


def test_chat_date_ranges_are_inclusive_and_ignore_out_of_range_prices(spark, tmp_path):
    messages = [
        " a , 2024-01-02 to 2024-01-05",
        "A, 2024-01-05",
        "A",
        "A, 2024-01-05 to 2024-01-02",
        "A,2024-02-30",
        None,
    ]
    append_rows(tmp_path, "daily_bars", make_daily_bar_rows({"A": [99, 4, 2, 4, 2, 3]}))
    data_dir = append_rows(
        tmp_path,
        "data_requests",
        [
            (request_id, "chat", REFERENCE_TIMESTAMP, text)
            for request_id, text in enumerate(messages)
        ],
    )
    empty_stats = (0, *[None] * 6)
    assert_same_rows(
        user_requests.chat_request_analysis(spark, data_dir),
        [
            (
                0,
                "A",
                january_date(2),
                january_date(5),
                4,
                math.sqrt(7500),
                3.0,
                4.0,
                january_date(2),
                2.0,
                january_date(3),
            ),
            (
                1,
                "A",
                january_date(5),
                REFERENCE_TIMESTAMP.date(),
                2,
                None,
                2.5,
                3.0,
                january_date(6),
                2.0,
                january_date(5),
            ),
            (2, "A", date(2025, 3, 1), REFERENCE_TIMESTAMP.date(), *empty_stats),
            (3, "A", january_date(5), january_date(2), *empty_stats),
        ],
    )
    candles_df = user_requests.chat_request_candles(spark, data_dir).drop(
        "ticker", *PRICE_COLUMNS
    )
    expected = [
        (0, 2, 0.0),
        (0, 3, -50.0),
        (0, 4, 0.0),
        (0, 5, -50.0),
        (1, 5, 0.0),
        (1, 6, 50.0),
    ]
    assert_same_rows(
        candles_df,
        [
            (request_id, january_date(day), return_pct)
            for request_id, day, return_pct in expected
        ],
    )


def test_signals_are_neutral_during_warm_up_and_trigger_on_price_jump(
    spark, tmp_path, workspace
):
    bars = make_daily_bar_rows({"UP": [10] * 20 + [31], "DOWN": [10] * 20 + [1]})
    append_rows(tmp_path, "instruments", [])
    isolated_bar = {
        **bars[0],
        "bar_id": 99,
        "ticker": "ALONE",
        "trade_date": date(2024, 2, 1),
        "close_price": 7,
    }
    signals.gold_trading_signals(
        spark, append_rows(tmp_path, "daily_bars", [*bars, isolated_bar]), workspace
    )
    gold_df = spark.table(workspace.table("gold_signals"))
    columns = [
        "ticker",
        "trade_date",
        "market_extreme",
        "benchmark_close",
        "rsi_signal",
        "bb_signal",
    ]
    assert_same_rows(
        gold_df.filter(
            "day(trade_date) = 21 OR ticker != 'DOWN' AND day(trade_date) = 1"
        ).select(columns),
        [
            ("UP", january_date(1), "High", 31.0, "Neutral", "Within Bands"),
            ("UP", january_date(1), "Low", 1.0, "Neutral", "Within Bands"),
            ("UP", january_date(21), "High", 31.0, "Overbought", "Above Upper Band"),
            ("UP", january_date(21), "Low", 1.0, "Overbought", "Above Upper Band"),
            ("DOWN", january_date(21), "High", 31.0, "Oversold", "Below Lower Band"),
            ("DOWN", january_date(21), "Low", 1.0, "Oversold", "Below Lower Band"),
            ("ALONE", date(2024, 2, 1), "High", 7.0, "Neutral", "Within Bands"),
        ],
    )
    averages_df = (
        gold_df.filter("ticker = 'UP'")
        .select("avg_stock_close", "avg_market_close")
        .distinct()
    )
    assert_same_rows(averages_df, [(11.0, (2 * 432 + 7) / 85)])


def test_volatility_includes_returns_across_year_boundary_and_breaks_ties_by_ticker(
    spark, tmp_path
):
    closes = {
        "b": [1, 2, 1],
        "B": [3, 6, 3],
        "CALM": [5, 5, 5],
        "SHORT": [1, 9],
        "HOLED": [4, math.nan, 4, 0, 5],
    }
    ranking_df = stocks.volatility_ranking(
        spark,
        append_rows(
            tmp_path, "daily_bars", make_daily_bar_rows(closes, date(2023, 12, 31))
        ),
    )
    high_volatility = 150 / math.sqrt(2)
    low_volatility = 25 / math.sqrt(2)
    assert_same_rows(
        ranking_df,
        [
            ("B", 2, high_volatility, 1),
            ("b", 2, high_volatility, 2),
            ("HOLED", 2, low_volatility, 3),
            ("CALM", 2, 0.0, 4),
        ],
    )


def test_computes_metrics_for_requested_tickers(spark, tmp_path):
    bars = make_daily_bar_rows(
        {
            "A": [10, 10.5, 10.5, 10.5, 10.5, 10.5, 10.5, 5.25, 10.5, 5.25],
            "OTHER": [1] * 35,
        }
    )
    data_dir = append_rows(
        tmp_path,
        "daily_bars",
        [{**bar, "volume": 91 if bar["bar_id"] == 2 else 1} for bar in bars],
    )
    append_rows(
        tmp_path, "instruments", [("A", "", "Energy", ""), ("NONE", "", "Energy", "")]
    )
    large_move_dates = [january_date(8), january_date(9), january_date(10)]
    top_closes = [10.5] * 4 + [5.25]
    assert_same_rows(
        stocks.stored_ticker_questions_run(spark, data_dir, tickers=["A", "NONE", "A"]),
        [
            (
                "A",
                "Energy",
                10,
                9.4,
                10.0,
                january_date(3),
                top_closes,
                [january_date(3)],
                large_move_dates,
                january_date(8),
                -50.0,
                january_date(8),
            ),
            ("NONE", None, 0, None, None, None, [], [], [], None, None, None),
        ],
    )


def test_ticker_filter_is_pushed_down_to_source_or_silver_table_scan(
    spark, dirty_dir, workspace, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    silver.silver_moving_averages(spark, dirty_dir, workspace)
    for job in (
        stocks.ticker_year_profile,
        stocks.top_closes_last_month,
        stocks.unusual_volume_days,
        stocks.big_price_moves,
        stocks.biggest_daily_drop,
        stocks.most_volatile_week_candles,
    ):
        expected = job(spark, dirty_dir).filter("ticker IN ('AAA', 'aaa')").collect()
        for table in (None, workspace.table("silver_bars")):
            filtered_df = job(spark, dirty_dir, tickers=["AAA", "aaa"], table=table)
            filtered_df.explain()
            plan = capsys.readouterr().out
            assert all(
                "In(ticker" in filters
                for filters in re.findall("PushedFilters: (.*)", plan)
            )
            assert ("daily_bars" in plan) == (table is None)
            assert_same_rows(filtered_df, expected)


def test_daily_collection_uses_local_trade_dates(spark, tmp_path, workspace):
    def make_file_row(path: str, *lines: str) -> tuple:
        return (
            path,
            REFERENCE_TIMESTAMP,
            "\n".join(["Date,Open,Close,Ticker,High,Low,Volume", *lines]),
        )

    files = [
        make_file_row(
            "a/J.csv",
            "2025-01-06 00:00:00+09:00,1,2,J",
            "2025-01-07 00:00:00+09:00,,4,J",
            "2025-01-08,3,16,J",
        ),
        make_file_row(
            "b/J.csv",
            "2025-01-08 23:00:00-05:00,9,9,J",
            "2025-01-09,9,0,J",
            "2025-01-10,9,1e999,J",
        ),
        make_file_row(
            "a/NEW.csv",
            "2025-01-06,1,8,NEW",
            "2025-01-07,1,4,NEW",
            "2025-01-06,1,1,X",
            "2025-01-07,1,1,X",
        ),
    ]
    page_html = '<table class="cwl-symbols"><tr><td>NEW<tr><td>J<tr><td></table>'
    append_rows(tmp_path, "bar_files", files)
    append_rows(
        tmp_path,
        "web_pages",
        [
            (
                1,
                "watchlist",
                "https://q.example/lists/top",
                REFERENCE_TIMESTAMP,
                page_html,
            )
        ],
    )
    append_rows(
        tmp_path,
        "instruments",
        [("J", "One", "", "Japan"), ("J", "Two", "", "Japan"), ("J", "", "", "Brazil")],
    )
    data_dir = append_rows(tmp_path, "master_tickers", [("Z",), ("J",), (None,)])

    ticker_j_row = ("J", date(2025, 1, 8), False, 3.0, 16.0, 4.0, 2.0)
    expected = [
        ("Japan", *ticker_j_row),
        ("Brazil", *ticker_j_row),
        ("Others", "NEW", date(2025, 1, 7), True, 1.0, 4.0, 2.0, -1.0),
    ]
    result_df = collection.country_prices_full_run(spark, data_dir, workspace)
    assert_same_rows(result_df, expected)
    assert_same_rows(
        collection.country_prices_full_run(spark, data_dir, workspace, group="Japan"),
        expected[:1],
    )
    for group, tickers in {
        "Japan": ["J"],
        "Brazil": ["J"],
        "Others": ["NEW"],
        "United States": [],
    }.items():
        assert [
            row[0]
            for row in read_csv_rows(
                workspace.path("country_prices", group), result_df.columns[1:]
            )
        ] == tickers
    assert read_csv_rows(workspace.path("master_list"), ["Symbol"]) == [
        ["J"],
        ["NEW"],
        ["Z"],
    ]
    assert read_csv_rows(workspace.path("watch_lists"), ["Symbol", "Type"]) == [
        ["NEW", "top"],
        ["J", "top"],
        ["", "top"],
    ]


@pytest.mark.parametrize(
    ("job", "folder", "lines"),
    [
        (
            price_files.min_max_with_dates,
            "extremes",
            [
                "ticker,max_close,max_date,min_close,min_date",
                "A,16.0,2023-01-03,4.0,2023-01-02",
                "B,,,,",
            ],
        ),
        (
            price_files.price_lines_log_returns,
            "log_returns",
            [
                "ticker,trade_date,close_price,log_close,log_diff",
                "A,2023-01-03,16.0,4.0,2.0",
                "A,2023-01-04,16.0,4.0,0.0",
            ],
        ),
    ],
)
def test_writes_derived_price_files(spark, tmp_path, workspace, job, folder, lines):
    input_lines = "2023-01-04,A,1,16 Date,Ticker,Open,Close 2023-01-02,A,1,4 2023-01-03,A,1,16 2023-01-02,B,1,x".split()
    job(
        spark,
        append_rows(
            tmp_path,
            "price_lines",
            [(line_no, "f.csv", line) for line_no, line in enumerate(input_lines)],
        ),
        workspace,
    )
    header, *expected = (line.split(",") for line in lines)
    assert (
        sorted(
            read_csv_rows(
                workspace.path("price_files", folder, "file_name=f.csv"), header
            )
        )
        == expected
    )


def test_normalised_closes_are_centred_on_file_mean(spark, tmp_path, workspace):
    input_lines = ["2023-01-02,A,1,1", "2023-01-03,A,1,3", "2023-01-02,B,1,11"]
    data_dir = append_rows(
        tmp_path,
        "price_lines",
        [(line_no, "f.csv", line) for line_no, line in enumerate(input_lines)],
    )
    header = (
        price_files.normalised_close_levels(spark, data_dir, workspace)
        .drop("file_name")
        .columns
    )
    output_rows = sorted(
        read_csv_rows(workspace.path("price_files", "normalised"), header)
    )
    assert [row[-1] for row in output_rows] == ["4.0", "6.0", "5.0"]


def test_history_load_reports_row_count_per_master_ticker(spark, tmp_path, workspace):
    append_rows(
        tmp_path,
        "daily_bars",
        make_daily_bar_rows({"A": [1, 2, -1], "B": [1], "UNLISTED": [1]}),
    )
    result_df = returns.history_returns_load(
        spark, append_rows(tmp_path, "master_tickers", ["A", "A", "B"]), workspace
    )
    assert sorted(
        read_csv_rows(workspace.path("reports", "history_rows"), ["ticker", "count"])
    ) == [["A", "2"], ["B", "1"]]
    assert len(read_csv_rows(workspace.path("history", "csv"), result_df.columns)) == 3


def test_union_view_reports_duplicate_ticker_dates(spark, tmp_path, workspace):
    append_rows(
        tmp_path,
        "daily_bars",
        make_daily_bar_rows({"A": [1, 2]}, REFERENCE_TIMESTAMP.date()),
    )
    archive_rows = [
        {"ticker": ticker, "bar_time": REFERENCE_TIMESTAMP, "close_price": 1}
        for ticker in "ABB"
    ]
    assert (
        silver.silver_union_view(
            spark, append_rows(tmp_path, "archive_bars", archive_rows), workspace
        ).count()
        == 4
    )
    assert read_report(spark, workspace, "union_view") == {"repeated_ticker_dates": 1}
