"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from candlemill.functions import dates, losses, numbers, text
from candlemill.sources.tables import create_dataframe


@pytest.fixture
def check(spark):
    def assert_maps(function, cases: dict, data_type: str = "string") -> None:
        df = create_dataframe(
            spark, ({"value": value} for value in cases), f"value {data_type}"
        )
        results = df.select(function(F.col("value"))).toArrow().column(0).to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_maps


def test_parse_decimal_accepts_only_decimal_literals(check):
    valid_cases = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1E-2": 0.01}
    check(
        numbers.parse_decimal,
        {**valid_cases, **dict.fromkeys(["", " 1", "1\n", "NaN", "1f", "0x1p3", None])},
    )


def test_whole_part_is_exact_beyond_double_precision(check):
    check(
        numbers.whole_part,
        {
            "12.9": 12,
            "-12.9": -12,
            "1e3": 1000,
            "9007199254740993.5": 2**53 + 1,
            "1e30": None,
        },
    )


def test_compact_count_rounds_half_up(check):
    cases = {
        999: "999",
        1000: "1.0K",
        1049: "1.0K",
        1150: "1.2K",
        999_999: "1000.0K",
        3_450_000: "3.5M",
    }
    check(numbers.compact_count, cases, "bigint")


def test_timestamps_without_offset_default_to_utc(check):
    cases = {
        "2025-01-02": datetime(2025, 1, 2, tzinfo=UTC),
        "2025-01-02 03:04:05": datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC),
        "2025-01-02 00:00:00+09:00": datetime(2025, 1, 1, 15, tzinfo=UTC),
    }
    check(
        dates.parse_instant,
        {
            **cases,
            **dict.fromkeys(["2025-02-29", "2025-01-02 24:00:00", "2025", "today"]),
        },
    )


def test_utc_day_floors_pre_epoch_timestamps(check):
    check(
        dates.utc_day,
        {datetime(1969, 12, 31, 23, 59, 59, 500, UTC): date(1969, 12, 31)},
        "timestamp",
    )


def test_halve_doubled_respects_max_length(check):
    check(
        lambda value: text.halve_doubled(value, 4),
        {"AA": "A", "ABAB": "AB", "ABC": "ABC", "ABCABC": "ABCABC"},
    )


def test_text_after_falls_back_on_later_markers(check):
    cases = {
        "x/lists/a/s/b": "a/s/b",
        "x/saved/lists/": "lists/",
        "x/m/c": "c",
        "x/c": "",
    }
    check(lambda url: text.text_after(url, "s/", "d/", "m/"), cases)


def test_cross_entropy_normalises_and_clips_scores(spark):
    examples_df = spark.sql(
        "SELECT * FROM VALUES (0, 3, 1), (1, 2, 0), (1, 1, 1) AS examples(label, a, b)"
    )
    label = F.col("label")
    scores = [F.col("a"), F.col("b")]
    sparse_loss, categorical_loss, accuracy = examples_df.agg(
        losses.sparse_cross_entropy(label, scores),
        losses.categorical_cross_entropy(losses.one_hot(label, 2), scores),
        losses.accuracy(label, scores),
    ).first()
    assert (
        sparse_loss
        == categorical_loss
        == pytest.approx(-(math.log(0.75) + math.log(1e-7) + math.log(0.5)) / 3)
    )
    assert accuracy == pytest.approx(1 / 3)
