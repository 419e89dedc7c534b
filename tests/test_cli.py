"""Tests for the command-line interface."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest

from candlemill.cli import build_parser, main
from candlemill.jobs import discover_jobs
from candlemill.operators.quality import Expectations


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("coin_correlation", "lead", "123", "123"),
        ("top_volume_days", "year", "2023", 2023),
        ("latest_prices", "today", "2024-02-29", date(2024, 2, 29)),
        ("optimise_all_tables", "layout_only", "true", True),
        (
            "split_by_date_ranges",
            "ranges",
            '[["2023-01-01", null]]',
            [(date(2023, 1, 1), None)],
        ),
        (
            "problem_tickers",
            "expectations",
            '{"last_day": "2025-01-31"}',
            Expectations(last_day=date(2025, 1, 31)),
        ),
        (
            "filtered_table_export",
            "filters",
            '[["volume", ">", 5]]',
            [["volume", ">", 5]],
        ),
    ],
)
def test_options_are_parsed_as_job_parameter_types(job, option, text, value):
    options = build_parser(discover_jobs()).parse_args(
        [job, "--data", "in", f"--{option.replace('_', '-')}", text]
    )
    assert getattr(options, option) == value


def test_help_and_documentation_list_every_job():
    for listing in (
        build_parser(discover_jobs()).format_help(),
        (Path(__file__).parents[1] / "JOBS.md").read_text("utf-8"),
    ):
        assert [name for name in discover_jobs() if name not in listing] == []


def test_job_result_is_printed_and_saved(spark, sample_dir, tmp_path, capsys):
    main(
        [
            "top_volume_days",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path),
            "--count",
            "3",
            "--save",
        ],
        spark,
    )
    assert "volume_rank" in capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path / "results" / "top_volume_days")).count() == 3
    )


def test_relative_paths_resolve_against_working_directory(spark, sample_dir, tmp_path):
    path_args = [
        "--data",
        os.path.relpath(sample_dir),
        "--output",
        os.path.relpath(tmp_path / "my output"),
    ]
    main(["table_update_delete", *path_args, "--database", "relative"], spark)
    assert list((tmp_path / "my output" / "tables").glob("archive_bars-*/part-*"))
    assert not spark.table("relative.archive_bars").isEmpty()
