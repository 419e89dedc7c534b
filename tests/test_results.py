"""Tests for job results against reference SQL and on empty input."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from candlemill.jobs import discover_jobs, load_expected_sql
from candlemill.sources.tables import SCHEMAS, table_path
from tests.compare import assert_same_rows, assert_same_table, run_duckdb
from tests.made_up import append_rows

JOBS = discover_jobs()
JOBS_WITH_EXPECTED_SQL = [name for name in JOBS if load_expected_sql(name)]
# Jobs that return one row per table, probe or optimizer, regardless of the input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_row_counts": 6,
    "bloom_filter_advice": 7,
    "optimise_all_tables": 6,
    "optimizer_comparison": 8,
    "table_benchmark": 4,
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory, sample_dir, dirty_dir):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_rows(empty_dir, table, [])
    return {"sample": sample_dir, "dirty": dirty_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected test case to a future. Jobs run concurrently because they mostly wait on inputs this small."""

    def run_job(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_EXPECTED_SQL]
)
def test_job_returns_expected_row_count_on_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_country_prices_run_matches_reference_sql_on_scraped_symbols(
    spark, larger_sample_dir, tmp_path
):
    for table in ("bar_files", "instruments", "master_tickers"):
        os.symlink(
            table_path(larger_sample_dir, table), table_path(str(tmp_path), table)
        )
    scraped_rows = (
        JOBS["watchlist_scrape"](spark, larger_sample_dir)
        .select("symbol", "list_type")
        .collect()
    )
    expected = run_duckdb(
        load_expected_sql("country_group_log_returns"),
        append_rows(tmp_path, "watch_lists", scraped_rows),
    )
    assert_same_table(
        JOBS["country_prices_full_run"](spark, larger_sample_dir), expected
    )


@pytest.mark.parametrize(
    "other", [[("a", 1.001)], [("a", None)], [("A", 1.0)], [("a", 1.0)] * 2, []]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
