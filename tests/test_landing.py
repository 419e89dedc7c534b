"""Tests from CSV landing files to validation reports, bronze, silver and gold. All data and defects are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from candlemill import Workspace
from candlemill.catalog import publish
from candlemill.operators.quality import ISSUE_CHECKS
from candlemill.plans import admin, bronze, refresh, silver, stocks, upkeep, validation
from candlemill.sources.landing import read_folder
from candlemill.sources.tables import read_table
from candlemill.streaming.bars import bar_files_stream_ingest
from candlemill.streaming.sink import TriggerConfig
from tests.compare import assert_same_rows, read_csv_parts, read_csv_rows
from tests.made_up import (
    CSV_HEADER,
    REFERENCE_TIMESTAMP,
    append_rows,
    make_daily_bar_rows,
)

LANDING_FILES = {
    "node-01/^A+B %41.csv": f"{CSV_HEADER}\r\n2025-01-02,1,2,1,2,10,0,0,^A+B %41\r\n",
    "node-01/deep/FLAT.csv": f"{CSV_HEADER}\n2025-01-02,5,5,5,5,1,0,0,FLAT\n2025-01-03,5,5,5,5,1,0,0,FLAT\n",
    "node-02/FLAT.csv": "Ticker,Close,Volume,Low,High,Open,Date\nFLAT,9,1,8,9,8,2025-01-03 12:00:00\n",
    "node-02/BAD.csv": f"{CSV_HEADER}\n2025-01-02,1,2,1,two,10,0,0,OTHER\n",
    "node-02/EMPTY.csv": "",
    "node-02/FLAT.csv.tmp": CSV_HEADER,
    "_backup/OLD.csv": CSV_HEADER,
    "validation_results/REPORT.csv": CSV_HEADER,
}
STREAM_TABLES = ("bronze", "quarantine")


@pytest.fixture
def landing_dir(tmp_path):
    folder = tmp_path / "_my data" / "landing"
    for name, text in LANDING_FILES.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture
def data_dir(tmp_path):
    append_rows(tmp_path, "instruments", [("FLAT", "Flat", "Energy", "Japan")])
    append_rows(
        tmp_path,
        "archive_bars",
        [{"ticker": "FLAT", "bar_time": REFERENCE_TIMESTAMP, "sector": "Energy"}] * 2,
    )
    return append_rows(tmp_path, "master_tickers", [("FLAT",), ("GHOST",)])


def test_read_folder_handles_special_characters_and_empty_files(spark, landing_dir):
    expected = [
        (f"landing/{name}", text)
        for name, text in LANDING_FILES.items()
        if re.fullmatch(r"node.*\.csv", name)
    ]
    assert_same_rows(
        read_folder(spark, landing_dir).select("file_path", "csv_text"), expected
    )
    assert (
        read_folder(spark, f"{landing_dir}/_backup/").first().file_path
        == "landing/OLD.csv"
    )
    with pytest.raises(FileNotFoundError):
        read_folder(spark, f"{landing_dir}/nowhere")


def test_file_deleted_after_listing_reads_as_empty(spark, landing_dir):
    files_df = read_folder(spark, landing_dir)
    Path(landing_dir, "node-02/BAD.csv").unlink()
    assert (
        files_df.filter("file_path = 'landing/node-02/BAD.csv'").first().csv_text == ""
    )


def test_batch_and_streaming_ingestion_match_for_table_and_folder_sources(
    spark, tmp_path
):
    expected_tickers = {
        "n/AAA.csv": "AAA",
        "n/.DJI.csv": ".DJI",
        "n/_X.csv": "_X",
        ".old/B.csv": "B",
        "a=b/É.csv": "É",
    }
    files = {
        name: f"{CSV_HEADER}\n2025-01-02,1,2,1,2,10,0,0,{ticker}\n"
        for name, ticker in expected_tickers.items()
    }
    files |= {
        "n/EMPTY.csv": "",
        "n/._junk.csv": "junk",
        "_backup/C.csv": files["n/AAA.csv"],
        "n/_old/D.csv": "",
    }
    for name, text in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(text.encode())
    input_dir = append_rows(
        tmp_path,
        "bar_files",
        [
            (f"landing/{name}", REFERENCE_TIMESTAMP, text)
            for name, text in files.items()
        ],
    )

    for source in (None, str(tmp_path / "landing")):
        workspace = Workspace.scratch(spark)
        batch_df = bronze.bar_files_to_bronze(
            spark, input_dir, workspace, landing_dir=source
        )
        bar_files_stream_ingest(
            spark,
            input_dir,
            workspace,
            landing_dir=source,
            pace=TriggerConfig(bytes_per_batch=250_000),
        )
        stream_outputs = {
            name: spark.read.parquet(workspace.path("streams", "bar_files", name))
            for name in STREAM_TABLES
        }
        assert {
            row.file_path.removeprefix("landing/"): row.ticker
            for row in batch_df.collect()
        } == expected_tickers
        assert_same_rows(stream_outputs["bronze"].drop("batch_no"), batch_df)
        for rejected_df in (
            spark.table(workspace.table("quarantined_files")),
            stream_outputs["quarantine"],
        ):
            expected_rejects = [
                ("landing/n/EMPTY.csv", "unreadable"),
                ("landing/n/._junk.csv", "missing_columns"),
            ]
            assert_same_rows(
                rejected_df.select("file_path", "reject_reason"), expected_rejects
            )


def test_bronze_loads_valid_files_and_quarantines_invalid_files(
    spark, data_dir, landing_dir, workspace
):
    bronze_df = bronze.bar_files_to_bronze(
        spark, data_dir, workspace, landing_dir=landing_dir
    )
    assert sorted(row.close_price for row in bronze_df.collect()) == [2, 5, 5, 9]
    assert_same_rows(
        spark.table(workspace.table("quarantined_files")),
        [
            ("landing/node-02/BAD.csv", "bad_number", []),
            ("landing/node-02/EMPTY.csv", "unreadable", []),
        ],
    )


def test_folder_stream_ingests_files_incrementally(
    spark, data_dir, landing_dir, workspace
):
    def ingest():
        summary_df = bar_files_stream_ingest(
            spark, data_dir, workspace, landing_dir=landing_dir
        )
        return summary_df.select("ticker", "row_count")

    assert_same_rows(ingest(), [("FLAT", 3), ("^A+B %41", 1)])
    Path(landing_dir, "FLAT.csv").write_text(LANDING_FILES["node-02/FLAT.csv"])
    assert_same_rows(ingest(), [("FLAT", 4), ("^A+B %41", 1)])


def test_running_folder_stream_ingests_files_arriving_between_triggers(
    spark, landing_dir, workspace, monkeypatch
):
    late_file = Path(landing_dir, "node-03", ".LATE.csv")

    def write_file_then_interrupt(_):
        if late_file.exists():
            raise InterruptedError
        late_file.parent.mkdir()
        late_file.write_text(LANDING_FILES["node-02/FLAT.csv"])

    monkeypatch.setattr(
        "candlemill.streaming.bars.time",
        SimpleNamespace(sleep=write_file_then_interrupt),
    )
    with pytest.raises(InterruptedError):
        bar_files_stream_ingest(
            spark,
            "unused",
            workspace,
            landing_dir=landing_dir,
            pace=TriggerConfig(every_seconds=1),
        )
    assert (
        spark.read.parquet(workspace.path("streams", "bar_files", "bronze")).count()
        == 5
    )


def test_reject_log_retains_every_run(spark, data_dir, landing_dir, workspace):
    for _ in range(2):
        bronze.bar_files_load_report(
            spark, data_dir, workspace, landing_dir=landing_dir
        )
    reject_counts_df = (
        spark.read.parquet(workspace.path("reject_log")).groupBy("run_id").count()
    )
    assert [row["count"] for row in reject_counts_df.collect()] == [2, 2]


def test_interrupted_refresh_can_be_rerun(
    spark, data_dir, landing_dir, workspace, monkeypatch
):
    def interrupt_silver_swap(
        session, staging_table, table, original_switch=publish._switch
    ):
        if table.endswith("silver_bars"):
            raise InterruptedError
        original_switch(session, staging_table, table)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "_switch", interrupt_silver_swap)
        refresh.market_refresh_full_run(
            spark, data_dir, workspace, landing_dir=landing_dir
        )
    initial_bronze_rows = spark.table(workspace.table("bronze_bars")).collect()
    gold_df = refresh.market_refresh_full_run(
        spark, data_dir, workspace, landing_dir=landing_dir
    )

    assert_same_rows(gold_df, [("Energy", 1, 3), (None, 1, 1)])
    assert_same_rows(spark.table(workspace.table("bronze_bars")), initial_bronze_rows)
    assert {row.file_path for row in initial_bronze_rows if row.is_synthetic} == {
        "landing/node-01/deep/FLAT.csv"
    }
    repaired_bars = (
        spark.table(workspace.table("silver_bars")).filter("ticker = 'FLAT'").collect()
    )
    assert all(
        bar.low_price < bar.open_price == 5 < bar.high_price for bar in repaired_bars
    )
    assert all(
        Path(landing_dir, name).read_bytes() == text.encode()
        for name, text in LANDING_FILES.items()
    )
    assert read_csv_rows(workspace.path("consistency", "good_tickers"), ["Ticker"]) == [
        ["FLAT"],
        ["^A+B %41"],
    ]
    assert list(workspace.reports["consistency"].values()) == [5, 4, 1, 1]


def test_refreshed_tables_can_be_optimised_exported_and_refreshed_again(
    spark, data_dir, landing_dir, workspace
):
    initial_rows = refresh.market_refresh_full_run(
        spark, data_dir, workspace, landing_dir=landing_dir
    ).collect()
    results = upkeep.optimise_all_tables(
        spark, data_dir, workspace, inputs=[]
    ).collect()
    assert [row.object_name for row in results if not row.optimised] == ["all_bars"]
    assert_same_rows(
        admin.filtered_table_export(
            spark,
            data_dir,
            workspace,
            table="gold_sector_summary",
            filters=[],
            sort_by=None,
        ),
        initial_rows,
    )
    Path(landing_dir, "NEW.csv").write_text(
        f"{CSV_HEADER}\n2025-01-02,1,2,1,2,10,0,0,NEW\n"
    )
    append_rows(
        Path(data_dir),
        "archive_bars",
        [{"ticker": "LATE", "bar_time": REFERENCE_TIMESTAMP, "sector": "Energy"}],
    )
    refreshed_df = refresh.market_refresh_full_run(
        spark, data_dir, workspace, landing_dir=landing_dir
    )
    assert_same_rows(refreshed_df, [("Energy", 2, 4), (None, 2, 2)])


def test_union_view_reflects_new_archive_files_and_changed_input_folder(
    spark, tmp_path, workspace
):
    def archive_and_get_tickers(folder: str, ticker: str) -> set[str]:
        append_rows(tmp_path / folder, "daily_bars", [])
        input_dir = append_rows(tmp_path / folder, "archive_bars", [{"ticker": ticker}])
        return {
            row.ticker
            for row in silver.silver_union_view(spark, input_dir, workspace).collect()
        }

    assert archive_and_get_tickers("one", "A") == {"A"}
    assert archive_and_get_tickers("one", "B") == {"A", "B"}
    assert archive_and_get_tickers("the other", "C") == {"C"}


@pytest.mark.parametrize(("local_days", "day"), [(False, 5), (True, 6)])
def test_refreshed_bars_use_utc_or_local_dates_and_are_queryable(
    spark, data_dir, workspace, local_days, day
):
    append_rows(
        Path(data_dir),
        "bar_files",
        [
            (
                "T.csv",
                REFERENCE_TIMESTAMP,
                f"{CSV_HEADER}\n2025-01-06 00:00:00+09:00,1,2,1,2,10,0,0,T",
            )
        ],
    )
    refresh.market_refresh_full_run(spark, data_dir, workspace, local_days=local_days)
    result = stocks.stored_ticker_questions_run(
        spark, data_dir, workspace, tickers=["T"], year=2025
    ).first()
    assert (result.max_volume_date, result.top_closes) == (date(2025, 1, day), [2])


def test_validation_run_overwrites_all_previous_results(
    spark, dirty_dir, data_dir, landing_dir, workspace
):
    validation.bar_files_validation_run(spark, dirty_dir, workspace)
    for issue_type in ISSUE_CHECKS:
        assert any(
            len(part) > 1
            for part in read_csv_parts(
                workspace.path("validation", "issues", issue_type)
            )
        )

    validation.bar_files_validation_run(
        spark, data_dir, workspace, landing_dir=landing_dir
    )
    mismatched_tickers = read_csv_rows(
        workspace.path("validation", "tickers_by_issue", "issue=ticker"), ["ticker"]
    )
    assert mismatched_tickers == [["BAD"], ["EMPTY"]]
    assert not read_csv_parts(
        workspace.path("validation", "tickers_by_issue", "issue=price_rules")
    )
    assert read_csv_rows(
        workspace.path("validation", "missing_tickers"), ["ticker"]
    ) == [["GHOST"]]
    summary = json.loads(
        spark.read.text(workspace.path("reports", "validation")).first().value
    )
    assert summary["total_files"] == 5
    assert [file["missing_days"] for file in summary["files_missing_most_days"]] == [
        42,
        42,
        42,
        41,
    ]
    assert [tuple(entry.values()) for entry in summary["top_mismatch_tickers"]] == [
        ("BAD", 1, 1),
        ("EMPTY", 1, 2),
    ]


def test_silver_tolerates_missing_instruments_but_union_view_requires_archive(
    spark, tmp_path, workspace
):
    input_dir = append_rows(tmp_path, "daily_bars", make_daily_bar_rows({"A": [1, 2]}))
    with pytest.raises(LookupError, match="no table .*archive_bars"):
        silver.silver_union_view(spark, input_dir, workspace)
    assert workspace.reports["silver"]["rows"] == 2
    assert workspace.reports["silver"]["without_sector_pct"] == 100


def test_archive_upsert_is_idempotent(spark, dirty_dir, workspace):
    initial_rows = (
        silver.archive_latest_upsert(spark, dirty_dir, workspace)
        .drop("change_kind")
        .collect()
    )
    assert_same_rows(
        silver.archive_latest_upsert(spark, dirty_dir, workspace).drop("change_kind"),
        initial_rows,
    )


def test_repair_jitters_only_flat_bars_of_stale_tickers_and_is_deterministic(
    spark, tmp_path
):
    jitter_by_price = {
        500: 0.005,
        100: 0.0075,
        10: 0.01,
        1: 0.015,
        0.1: 0.02,
        0.001: None,
    }
    closes = {"STALE": list(jitter_by_price) * 30, "NINETY_PERCENT": [5] * 10}
    input_bars = [
        {
            **bar,
            **dict.fromkeys(
                ["open_price", "high_price", "low_price"], bar["close_price"]
            ),
        }
        for bar in make_daily_bar_rows(closes, REFERENCE_TIMESTAMP.date())
    ]
    input_bars[0]["trade_date"] = input_bars[0]["trade_date"].replace(year=2024)
    input_bars[1]["high_price"] = input_bars[-1]["high_price"] = None
    input_dir = append_rows(tmp_path / "one", "daily_bars", input_bars)
    repaired_df = bronze.flat_candle_repair(spark, input_dir)

    jittered_bars = repaired_df.filter("is_synthetic").collect()
    assert {bar.bar_id for bar in jittered_bars} == {
        bar_id for bar_id in range(2, 180) if bar_id % 6 != 5
    }
    for bar in jittered_bars:
        high, low, close = (
            price / bar.open_price - 1
            for price in (bar.high_price, bar.low_price, bar.close_price)
        )
        assert bar.jitter_factor == jitter_by_price[bar.open_price]
        assert (
            -bar.jitter_factor
            <= low
            <= min(0, close)
            <= max(0, close)
            <= high
            <= bar.jitter_factor
        )
        assert abs(close) <= bar.jitter_factor / 2
    assert len({bar.close_price for bar in jittered_bars}) == len(jittered_bars)

    unchanged_df = repaired_df.filter(
        ~F.col("is_synthetic") & F.isnull("jitter_factor")
    ).select(*repaired_df.columns[:-2])
    original_df = read_table(spark, input_dir, "daily_bars").filter(
        ~F.col("bar_id").isin([bar.bar_id for bar in jittered_bars])
    )
    assert_same_rows(unchanged_df, original_df.select(*unchanged_df.columns))
    assert_same_rows(
        bronze.flat_candle_repair(
            spark, append_rows(tmp_path / "two", "daily_bars", input_bars[::-1])
        ),
        repaired_df,
    )
