"""Data quality checks for landed files.

Each check has metrics, aggregated into the file profile, and an issue expression, evaluated on that profile. A job
running several checks computes all their metrics in one pass and materialises the profile, which has one row per file.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.arrays import count_where, remove_values
from candlemill.functions.dates import business_days, in_year, utc_day
from candlemill.operators.landed import (
    EMPTY_FLAGS,
    NUMBER_COLUMNS,
    PRICE_FIELDS,
    lacking,
)
from candlemill.operators.ranking import rank_top_n
from candlemill.operators.repair import is_flat_bar_in_year, is_stale

# The columns expected in a downloaded file, besides Ticker.
VALUE_COLUMNS = [
    "Date",
    "Open",
    "High",
    "Low",
    "Close",
    "Volume",
    "Dividends",
    "Stock Splits",
]
EXPECTED_COLUMNS = [*VALUE_COLUMNS, "Ticker"]

MISSING_COUNTS = {name: f"missing_{name.lower()}" for name in NUMBER_COLUMNS}
NEGATIVE_COUNTS = {
    column: f"negative_{name.lower()}" for name, column in PRICE_FIELDS.items()
}
RULE_COUNTS = (*NEGATIVE_COUNTS.values(), "high_below_low", "zero_volume_days")
GAP_PATTERNS = ("Start", "End", "Scattered", "Complete")
MAX_LISTED_MISSING_DAYS = 10


@dataclass(frozen=True)
class Expectations:
    """The date range whose business days every file should cover, and the year checked for flat candles."""

    first_day: date = date(2025, 1, 1)
    last_day: date = date(2025, 2, 28)
    flat_year: int = 2025


def ticker_metrics() -> dict[str, Column]:
    """Return metrics for a file's distinct tickers and the number of rows whose ticker differs from the file name."""
    line_ticker = F.when(F.isnotnull("line_no"), F.coalesce("line_ticker", F.lit("")))
    return {
        "foreign_rows": F.count_if(line_ticker != F.col("ticker")),
        "tickers_inside": F.sort_array(F.collect_set(line_ticker)),
    }


def gap_metrics(expectations: Expectations) -> dict[str, Column]:
    """Return metrics for a file's missing business days and its first and last dates."""
    day = utc_day(F.col("bar_time"))
    period = (expectations.first_day, expectations.last_day)
    return {
        "absent_days": F.array_except(
            business_days(*period), F.collect_set(F.when(day.between(*period), day))
        ),
        "first_day": F.min(day),
        "last_day": F.max(day),
    }


def duplicate_metrics() -> dict[str, Column]:
    """Return a metric listing the date of every row with a duplicate timestamp in its file, in ascending order."""
    times = F.sort_array(F.collect_list("bar_time"))
    previous_times = F.array_prepend(times, F.lit(None))
    next_times = F.slice(times, 2, F.array_size(times))
    neighbours = F.arrays_zip(
        previous_times.alias("before"), times.alias("time"), next_times.alias("after")
    )
    duplicates = F.filter(
        neighbours, lambda entry: entry["time"].isin(entry["before"], entry["after"])
    )
    return {"repeated_days": F.transform(duplicates["time"], utc_day)}


def missing_value_metrics() -> dict[str, Column]:
    """Return metrics counting the missing values for each price and the volume."""
    return {
        metric: F.count_if(EMPTY_FLAGS[name]) for name, metric in MISSING_COUNTS.items()
    }


def price_rule_metrics() -> dict[str, Column]:
    """Return metrics counting the violations of each price and volume rule."""
    return {
        **{
            metric: F.count_if(F.col(column) < 0)
            for column, metric in NEGATIVE_COUNTS.items()
        },
        "high_below_low": F.count_if(F.col("high_price") < F.col("low_price")),
        "zero_volume_days": F.count_if("has_zero_volume"),
    }


def flat_candle_metrics(expectations: Expectations) -> dict[str, Column]:
    """Return metrics counting the total rows and flat candles in the checked year."""
    day = utc_day(F.col("bar_time"))
    year = expectations.flat_year
    return {
        "year_rows": F.count_if(in_year(day, year)),
        "flat_rows": F.count_if(is_flat_bar_in_year(year, day)),
    }


def issue_metrics(expectations: Expectations) -> dict[str, Column]:
    """Return all metrics required by :data:`ISSUE_CHECKS`."""
    return {
        **ticker_metrics(),
        **gap_metrics(expectations),
        **duplicate_metrics(),
        **missing_value_metrics(),
        **price_rule_metrics(),
    }


def _has_column(name: str) -> Column:
    return F.array_contains("header", name)


def _issue(condition: Column, **details: Column) -> Column:
    """Return the issue details as a struct when ``condition`` is true, otherwise null."""
    return F.when(
        condition, F.struct(*(detail.alias(name) for name, detail in details.items()))
    )


def column_issue() -> Column:
    """Detect readable files whose columns differ from the nine expected columns."""
    header = F.col("header")
    missing = lacking(VALUE_COLUMNS)
    extra = remove_values(header, EXPECTED_COLUMNS)
    has_mismatch = (F.array_size(missing) + F.array_size(extra) > 0) | (
        F.array_size(header) != len(EXPECTED_COLUMNS)
    )
    return _issue(
        F.col("is_readable") & has_mismatch,
        column_count=F.array_size(header),
        missing_columns=missing,
        extra_columns=extra,
        all_columns=header,
    )


def ticker_issue() -> Column:
    """Detect files that are unreadable, have no Ticker column, or contain tickers that differ from the file name."""
    issue_type = (
        F.when(~F.col("is_readable"), "unreadable")
        .when(~_has_column("Ticker"), "no_ticker_column")
        .when(F.col("foreign_rows") > 0, "mismatch")
    )
    return _issue(
        issue_type.isNotNull(),
        issue=issue_type,
        row_count=F.when(F.col("is_readable"), F.col("line_count")),
        mismatched_rows=F.when(issue_type == "mismatch", F.col("foreign_rows")),
        found_tickers=F.when(issue_type == "mismatch", F.col("tickers_inside")),
    )


def _missing_days() -> Column:
    return F.when(F.col("is_readable") & _has_column("Date"), F.col("absent_days"))


def gap_issue() -> Column:
    """Detect missing business days. The ``Complete`` pattern means contiguous dates with gaps at both ends."""
    days = F.col("absent_days")
    at_start = count_where(days, lambda day: day < F.col("first_day"))
    at_end = count_where(days, lambda day: day > F.col("last_day"))
    in_middle = F.array_size(days) - at_start - at_end
    return _issue(
        F.array_size(_missing_days()) > 0,
        missing_days=F.array_size(days),
        missing_jan=count_where(days, lambda day: F.month(day) == 1),
        missing_feb=count_where(days, lambda day: F.month(day) == 2),
        missing_at_start=at_start,
        missing_in_middle=in_middle,
        missing_at_end=at_end,
        first_missing=F.slice(days, 1, MAX_LISTED_MISSING_DAYS),
        missing_pattern=(
            F.when(in_middle > 0, "Scattered")
            .when(at_end == 0, "Start")
            .when(at_start == 0, "End")
            .otherwise("Complete")
        ),
    )


def duplicate_issue() -> Column:
    """Detect files with duplicate timestamps."""
    row_count = F.array_size("repeated_days").cast("bigint")
    return _issue(
        F.col("is_readable") & (row_count > 0),
        duplicate_rows=row_count,
        duplicate_days=F.array_distinct("repeated_days"),
    )


def missing_value_issue() -> Column:
    """Detect files with missing prices or volumes."""
    counts = {
        metric: F.when(_has_column(name), F.col(metric))
        for name, metric in MISSING_COUNTS.items()
    }
    return _issue(
        F.col("is_readable") & (F.greatest(*counts.values()) > 0),
        total_rows=F.col("line_count"),
        **counts,
    )


def price_rule_issue() -> Column:
    """Detect files with negative prices, highs below lows, or zero-volume days."""
    counts = {name: F.col(name) for name in RULE_COUNTS}
    return _issue(F.col("is_readable") & (F.greatest(*counts) > 0), **counts)


ISSUE_CHECKS: dict[str, Callable[[], Column]] = {
    "columns": column_issue,
    "date_range": gap_issue,
    "duplicate_dates": duplicate_issue,
    "missing_values": missing_value_issue,
    "price_rules": price_rule_issue,
    "ticker": ticker_issue,
}


def _select_files_with_details(profile: DataFrame, details: Column) -> DataFrame:
    # Use a generator to avoid predicate pushdown: a header filter would be pushed to the scan and split the text again.
    return profile.select(
        "file_path", "ticker", F.inline(F.array_compact(F.array(details)))
    )


def build_issue_table(profile: DataFrame, check_name: str) -> DataFrame:
    """Return the files that fail the given check in :data:`ISSUE_CHECKS`, with the issue details."""
    return _select_files_with_details(profile, ISSUE_CHECKS[check_name]())


def problem_tickers(profile: DataFrame) -> DataFrame:
    """Return the tickers with issues, along with their failed checks, affected file count and total issue count."""
    failed_checks = F.array_compact(
        F.array(
            *(F.when(check().isNotNull(), name) for name, check in ISSUE_CHECKS.items())
        )
    )
    return (
        profile.select("ticker", F.posexplode(failed_checks).alias("position", "kind"))
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_set("kind")).alias("issues"),
            F.count_if(F.col("position") == 0).alias("file_count"),
            F.count("*").alias("issue_count"),
        )
    )


def get_ticker_status(profile: DataFrame) -> DataFrame:
    """Return each ticker's file count and ``is_good`` flag.

    A ticker is good if all its files are non-empty and pass the ticker check, and at least one has all expected columns.
    """
    is_complete = F.array_size(lacking(EXPECTED_COLUMNS)) == 0
    is_valid = ticker_issue().isNull() & (F.col("line_count") > 0)
    return (
        profile.select(
            "ticker", is_valid.alias("is_sound"), is_complete.alias("is_complete")
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("file_count"),
            (F.bool_and("is_sound") & F.bool_or("is_complete")).alias("is_good"),
        )
    )


def good_tickers(profile: DataFrame) -> DataFrame:
    """Return the tickers flagged ``is_good``, whose files are safe to use in later runs."""
    return get_ticker_status(profile).filter("is_good").drop("is_good")


def find_tickers_without_file(master_tickers: DataFrame, files: DataFrame) -> DataFrame:
    """Return the tickers in the master list that have no matching data file."""
    return (
        master_tickers.dropna()
        .distinct()
        .join(files.select("ticker").distinct(), "ticker", "left_anti")
    )


def find_most_common_missing_dates(profile: DataFrame, limit: int) -> DataFrame:
    """Return the business days that are missing from the most files."""
    file_counts = (
        profile.select(F.explode(_missing_days()).alias("missing_date"))
        .groupBy("missing_date")
        .agg(F.count("*").alias("file_count"))
    )
    return rank_top_n(
        file_counts, [-F.col("file_count"), "missing_date"], limit, "date_rank"
    )


def find_files_with_most_gaps(profile: DataFrame, limit: int) -> DataFrame:
    """Return the files with the most missing business days."""
    gaps = build_issue_table(profile, "date_range").select(
        "file_path", "ticker", "missing_days", "missing_pattern"
    )
    return rank_top_n(gaps, [-F.col("missing_days"), "file_path"], limit, "gap_rank")


def top_mismatch_tickers(profile: DataFrame, limit: int) -> DataFrame:
    """Return the tickers with the most files failing the ticker check for any reason."""
    file_counts = (
        build_issue_table(profile, "ticker")
        .groupBy("ticker")
        .agg(F.count("*").alias("issue_files"))
    )
    return rank_top_n(
        file_counts, [-F.col("issue_files"), "ticker"], limit, "ticker_rank"
    )


def _readable_headers(profile: DataFrame) -> DataFrame:
    return _select_files_with_details(
        profile, _issue(F.col("is_readable"), header=F.col("header"))
    )


def column_sets(profile: DataFrame) -> DataFrame:
    """Return the distinct column sets of readable files, with their frequency and differences from the expected schema."""
    names = F.col("column_names")
    schema_counts = (
        _readable_headers(profile)
        .groupBy(F.sort_array("header").alias("column_names"))
        .agg(F.count("*").alias("file_count"))
    )
    missing = F.array_except(F.lit(sorted(EXPECTED_COLUMNS)), names)
    extra = remove_values(names, EXPECTED_COLUMNS)
    return schema_counts.withColumns(
        {
            "percentage": F.round(
                100
                * F.col("file_count")
                / schema_counts.agg(F.sum("file_count")).scalar(),
                2,
            ),
            "matches_expected": F.array_size(missing) + F.array_size(extra) == 0,
            "missing_columns": missing,
            "extra_columns": extra,
        }
    )


def column_names(profile: DataFrame) -> DataFrame:
    """Return each column name found in readable files, with the number of files that contain it."""
    return (
        _readable_headers(profile)
        .select(F.explode(F.array_distinct("header")).alias("column_name"))
        .groupBy("column_name")
        .agg(F.count("*").alias("file_count"))
        .withColumn("is_expected", F.col("column_name").isin(EXPECTED_COLUMNS))
    )


def compute_flat_candle_ratios(profile: DataFrame) -> DataFrame:
    """Compute each file's percentage of flat candles in the checked year, and flag those above the stale threshold."""
    year_rows = F.col("year_rows")
    flat_rows = F.col("flat_rows")
    has_prices = F.array_size(lacking(list(PRICE_FIELDS))) == 0
    details = _issue(
        F.col("is_readable") & has_prices & (year_rows > 0),
        year_rows=year_rows,
        flat_rows=flat_rows,
        flat_pct=F.try_divide(100 * flat_rows, year_rows),
        is_flagged=is_stale(flat_rows, year_rows),
    )
    return _select_files_with_details(profile, details)


def summarise_validation(profile: DataFrame, master_tickers: DataFrame) -> DataFrame:
    """Return a one-row summary with counts of files, tickers, each issue type and each gap pattern."""
    issues = profile.select(
        "ticker",
        *(check().alias(f"{name}_issue") for name, check in ISSUE_CHECKS.items()),
    )
    has_issue = F.greatest(
        *(F.col(f"{name}_issue").isNotNull() for name in ISSUE_CHECKS)
    )
    gaps = F.col("date_range_issue")
    metrics = {
        "total_files": F.count("*"),
        "total_tickers": F.count_distinct("ticker"),
        "ticker_issue_files": F.count("ticker_issue"),
        "column_issue_files": F.count("columns_issue"),
        "date_range_files": F.count(gaps),
        "price_rule_files": F.count("price_rules_issue"),
        "duplicate_date_files": F.count("duplicate_dates_issue"),
        "missing_value_files": F.count("missing_values_issue"),
        "problem_ticker_count": F.count_distinct(F.when(has_issue, F.col("ticker"))),
        "missing_ticker_count": find_tickers_without_file(master_tickers, profile)
        .agg(F.count("*"))
        .scalar(),
        **{
            f"{pattern.lower()}_files": F.count_if(gaps["missing_pattern"] == pattern)
            for pattern in GAP_PATTERNS
        },
        "avg_missing_jan": F.avg(gaps["missing_jan"]),
        "avg_missing_feb": F.avg(gaps["missing_feb"]),
    }
    return issues.agg(*(metric.alias(name) for name, metric in metrics.items()))


def summarise_consistency(profile: DataFrame) -> DataFrame:
    """Return a one-row summary with counts of total, readable, unreadable and ticker-mismatched files."""
    is_readable = F.col("is_readable")
    return profile.agg(
        F.count("*").alias("files_found"),
        F.count_if(is_readable).alias("files_loaded"),
        F.count_if(~is_readable).alias("files_unreadable"),
        F.count_if(is_readable & ticker_issue().isNotNull()).alias("files_mismatched"),
    )
