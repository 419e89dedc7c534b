"""Data quality checks for landed files, run individually or together.

Each job reads from ``landing_dir`` if given, and from the ``bar_files`` table otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import quality
from candlemill.operators.landed import data_files, parse_files, profile_files
from candlemill.operators.quality import Expectations
from candlemill.session import run_concurrently
from candlemill.sources.files import write_csv
from candlemill.sources.landing import read_landed_files
from candlemill.sources.tables import create_dataframe, read_table
from candlemill.workspace import Workspace, materialise

MAX_REPORTED_FILES = 10
MAX_REPORTED_TICKERS = 10


def _profile_landed_files(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    return profile_files(
        parse_files(read_landed_files(spark, data_dir, landing_dir)), metrics
    )


def write_validation(
    profile: DataFrame, master_tickers: DataFrame, workspace: Workspace
) -> DataFrame:
    """Overwrite the issue tables and ticker lists under ``validation``, then report and return the summary."""
    ticker_issues = quality.problem_tickers(profile)
    tickers_by_issue = ticker_issues.select(
        F.explode("issues").alias("issue"), "ticker"
    ).orderBy("issue", "ticker")
    summary = quality.summarise_validation(profile, master_tickers)

    def make_write_action(
        df: DataFrame, *path_parts: str, **options: list[str]
    ) -> partial:
        return partial(
            write_csv, df, workspace.path("validation", *path_parts), **options
        )

    totals, files_with_most_gaps, mismatch_tickers, *_ = run_concurrently(
        workspace.spark,
        summary.first,
        quality.find_files_with_most_gaps(profile, MAX_REPORTED_FILES).collect,
        quality.top_mismatch_tickers(profile, MAX_REPORTED_TICKERS).collect,
        make_write_action(tickers_by_issue, "tickers_by_issue", partition_by=["issue"]),
        make_write_action(
            ticker_issues.select("ticker").orderBy("ticker"), "problem_tickers"
        ),
        make_write_action(
            quality.find_tickers_without_file(master_tickers, profile).orderBy(
                "ticker"
            ),
            "missing_tickers",
        ),
        *(
            make_write_action(
                quality.build_issue_table(profile, issue_type), "issues", issue_type
            )
            for issue_type in quality.ISSUE_CHECKS
        ),
    )
    workspace.report(
        "validation",
        **totals.asDict(),
        files_missing_most_days=[row.asDict() for row in files_with_most_gaps],
        top_mismatch_tickers=[row.asDict() for row in mismatch_tickers],
    )
    return create_dataframe(workspace.spark, [totals.asDict()], summary.schema.toDDL())


def write_good_tickers(profile: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the valid ticker list and its supporting reports under ``consistency``, and return the list."""
    valid_tickers = quality.good_tickers(profile)
    issues = quality.build_issue_table(profile, "ticker")
    is_unreadable = F.col("issue") == "unreadable"
    outputs = {
        "good_tickers": valid_tickers.select(F.col("ticker").alias("Ticker")).orderBy(
            "Ticker"
        ),
        "column_sets": quality.column_sets(profile),
        "mismatches": issues.filter(~is_unreadable),
        "unreadable_files": issues.filter(is_unreadable).select("file_path", "ticker"),
    }
    run_concurrently(
        workspace.spark,
        lambda: workspace.report(
            "consistency", **quality.summarise_consistency(profile).first().asDict()
        ),
        *(
            partial(write_csv, df, workspace.path("consistency", name))
            for name, df in outputs.items()
        ),
    )
    return valid_tickers


def bar_files_validation_run(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    landing_dir: str | None = None,
    expectations: Expectations = Expectations(),
) -> DataFrame:
    """Run all checks in one pass over the files, write the results, and return the one-row summary."""
    profile = materialise(
        _profile_landed_files(
            spark, data_dir, landing_dir, quality.issue_metrics(expectations)
        )
    )
    master_tickers = read_table(spark, data_dir, "master_tickers")
    return write_validation(
        profile, master_tickers, workspace or Workspace.scratch(spark)
    )


def good_tickers_list(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """List the tickers whose files all pass the consistency checks, so that later runs can trust or skip them."""
    profile = materialise(
        _profile_landed_files(spark, data_dir, landing_dir, quality.ticker_metrics())
    )
    return write_good_tickers(profile, workspace or Workspace.scratch(spark))


def file_column_issues(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Find files whose columns do not match the expected nine-column schema."""
    return quality.build_issue_table(
        _profile_landed_files(spark, data_dir, landing_dir), "columns"
    )


def file_ticker_mismatches(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Find files that are unreadable or whose rows do not match the ticker in the file name."""
    return quality.build_issue_table(
        _profile_landed_files(spark, data_dir, landing_dir, quality.ticker_metrics()),
        "ticker",
    )


def top_mismatch_tickers(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    count: int = MAX_REPORTED_TICKERS,
) -> DataFrame:
    """List the tickers with the most files that fail the ticker check."""
    return quality.top_mismatch_tickers(
        _profile_landed_files(spark, data_dir, landing_dir, quality.ticker_metrics()),
        count,
    )


def file_duplicate_dates(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Find files that contain duplicate dates."""
    return quality.build_issue_table(
        _profile_landed_files(
            spark, data_dir, landing_dir, quality.duplicate_metrics()
        ),
        "duplicate_dates",
    )


def file_missing_values(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Count missing prices and volumes in each affected file."""
    profile = _profile_landed_files(
        spark, data_dir, landing_dir, quality.missing_value_metrics()
    )
    return quality.build_issue_table(profile, "missing_values")


def file_price_rule_breaks(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Count price rule violations (negative price, high below low, zero volume) in each affected file."""
    return quality.build_issue_table(
        _profile_landed_files(
            spark, data_dir, landing_dir, quality.price_rule_metrics()
        ),
        "price_rules",
    )


def missing_business_days(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    expectations: Expectations = Expectations(),
) -> DataFrame:
    """Find each file's missing business days and classify them as leading, interior or trailing gaps."""
    return quality.build_issue_table(
        _profile_landed_files(
            spark, data_dir, landing_dir, quality.gap_metrics(expectations)
        ),
        "date_range",
    )


def commonest_missing_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    expectations: Expectations = Expectations(),
    count: int = 5,
) -> DataFrame:
    """List the business days missing from the most files, to distinguish holidays and outages from isolated gaps."""
    profile = _profile_landed_files(
        spark, data_dir, landing_dir, quality.gap_metrics(expectations)
    )
    return quality.find_most_common_missing_dates(profile, count)


def problem_tickers(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    expectations: Expectations = Expectations(),
) -> DataFrame:
    """List every ticker that has an issue in any of its files, along with the issue types."""
    return quality.problem_tickers(
        _profile_landed_files(
            spark, data_dir, landing_dir, quality.issue_metrics(expectations)
        )
    )


def missing_ticker_files(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Find master list tickers that have no landed file."""
    files = data_files(read_landed_files(spark, data_dir, landing_dir))
    return quality.find_tickers_without_file(
        read_table(spark, data_dir, "master_tickers"), files
    )


def column_set_census(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Count the files for each distinct set of columns."""
    return quality.column_sets(_profile_landed_files(spark, data_dir, landing_dir))


def landed_column_names(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """List all column names across the files, to detect schema drift before new columns are dropped on load."""
    return quality.column_names(_profile_landed_files(spark, data_dir, landing_dir))


def flat_candle_files(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    landing_dir: str | None = None,
    expectations: Expectations = Expectations(),
) -> DataFrame:
    """Compute each file's flat candle ratio, flag stale files and report those with the highest ratios."""
    workspace = workspace or Workspace.scratch(spark)
    profile = _profile_landed_files(
        spark, data_dir, landing_dir, quality.flat_candle_metrics(expectations)
    )
    flat_ratios = materialise(quality.compute_flat_candle_ratios(profile))
    top_flagged_files = (
        flat_ratios.filter("is_flagged")
        .orderBy(F.desc("flat_pct"), "file_path")
        .take(MAX_REPORTED_FILES)
    )
    workspace.report(
        "flat_candles", flattest_files=[row.asDict() for row in top_flagged_files]
    )
    return flat_ratios
