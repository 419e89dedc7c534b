"""Tests that catalog table edits and optimisations preserve data, including after failures."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlemill.catalog import advice, browse, tables, tuning
from candlemill.catalog.publish import (
    RETIRED_SUFFIX,
    TableLayout,
    TableValidationError,
    describe_table,
    replace_table_partitioned_by_year,
    replace_table,
)
from candlemill.plans import admin, upkeep
from candlemill.sources.files import FILE_FORMATS, read_external_csv
from candlemill.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.made_up import append_rows

ROWS = [(1, "a"), (2, None), (3, "")]


@pytest.fixture
def rows(spark):
    return spark.sql(
        "SELECT * FROM VALUES (1L, 'a'), (2L, NULL), (3L, '') AS items(id, `the name`)"
    )


@pytest.fixture
def table(rows, workspace):
    replace_table(rows, workspace.table("items"))
    return workspace.table("items")


def list_table_files(spark, table) -> list[str]:
    return [urlparse(file).path for file in spark.table(table).inputFiles()]


def test_failed_write_preserves_existing_table(spark, table):
    with pytest.raises(PySparkException):
        tables.edit_rows(
            spark,
            table,
            tables.update({"id": F.raise_error("stopped")}, F.col("id") == 3),
        )
    assert_same_rows(spark.table(table), ROWS)


def test_row_count_mismatch_preserves_existing_table(spark, table, workspace):
    with pytest.raises(TableValidationError):
        replace_table(spark.table(table).limit(1), table, expected_rows=3)
    assert_same_rows(spark.table(table), ROWS)
    assert browse.list_objects(spark, workspace.database) == ["items"]
    tables.edit_rows(spark, table, tables.delete(F.col("the name") != "a"))
    assert_same_rows(spark.table(table), ROWS[:2])


def test_interrupted_table_swap_is_rolled_back(spark, table, workspace):
    spark.sql(f"ALTER TABLE {table} RENAME TO {table}{RETIRED_SUFFIX}")
    [outcome] = tuning.optimise_database(spark, workspace.database, layout_only=True)
    assert outcome.rows_after == 3
    assert_same_rows(spark.table(table), ROWS)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_table_lifecycle(spark, rows, workspace, file_format):
    table = workspace.table("items")
    tables.create_table(spark, table, {"the name": "string", "id": "int"}, file_format)
    tables.insert_rows(rows, table)
    tables.add_column(spark, table, "note", "string")
    tables.edit_rows(
        spark,
        table,
        tables.update({"id": F.col("id") * 10, "note": F.col("id")}, F.col("id") < 2),
    )
    assert_same_rows(
        spark.table(table), [("a", 10, "1"), (None, 2, None), ("", 3, None)]
    )

    tables.drop_column(spark, table, "note")
    tables.drop_column(spark, table, "id")
    with pytest.raises(ValueError, match="last column"):
        tables.drop_column(spark, table, "the name")
    assert_same_rows(spark.table(table), [("a",), (None,), ("",)])
    assert f"USING {file_format}" in tables.get_create_statement(spark, table)

    tables.truncate_table(spark, table)
    assert spark.table(table).isEmpty()
    tables.drop_table(spark, table)
    assert browse.list_objects(spark, workspace.database) == []
    assert workspace.database in browse.list_databases(spark)


def test_edits_and_compaction_preserve_table_layout(spark, workspace):
    table = workspace.table("items")
    layout = TableLayout("orc", ("part",), ("id",), 2, ("id",))
    replace_table(spark.range(40).withColumn("part", F.col("id") % 2), table, layout)
    tables.edit_rows(spark, table, tables.delete(F.col("id") >= 10))
    assert tuning.compact_table(spark, table) == 10
    assert TableLayout.of(spark, table) == layout
    with pytest.raises(ValueError, match="arranged by id"):
        tables.drop_column(spark, table, "id")


def test_csv_import_supports_append_overwrite_and_create_modes(
    spark, sample_dir, tmp_path, workspace
):
    # Synthetic CSV data; only the first data row is well formed.
    lines = [
        "Date,Ticker,Open,Close",
        "2023-01-02,A,1,2",
        "2023-01-03,A,1",
        "2023-01-04,A,1,2,3",
    ]
    (tmp_path / "upload.csv").write_text("\n".join(lines))

    def import_uploaded_csv(**options):
        return admin.csv_import_mapped(
            spark, sample_dir, workspace, csv_dir=str(tmp_path), **options
        )

    assert (
        import_uploaded_csv().count()
        == read_table(spark, sample_dir, "archive_bars").count() + 1
    )
    assert_same_rows(
        import_uploaded_csv(mode="overwrite", mapping={"open_price": "volume"}),
        [(None, None, None, 1)],
    )
    assert import_uploaded_csv(
        mode="create", table="fresh", mapping={"ticker": "symbol"}
    ).first().asDict() == {"symbol": "A"}
    inferred_df = import_uploaded_csv(
        mode="create", table="inferred", mapping=None, any_layout=True
    )
    assert inferred_df.dtypes == [
        ("date", "date"),
        ("ticker", "string"),
        ("open", "int"),
        ("close", "int"),
    ]
    with pytest.raises(ValueError, match="no column price"):
        import_uploaded_csv(mapping={"close_price": "price"})


def test_external_csv_import_infers_schema(spark, tmp_path, workspace):
    # Synthetic CSV data; the last two rows are malformed.
    (tmp_path / "upload.csv").write_text(
        'Name; Stock Splits\n"a;b";2.5\nshort\nlong;1;1\n'
    )
    uploaded_df = read_external_csv(spark, str(tmp_path), delimiter=";")
    tables.import_rows(uploaded_df, workspace.table("whole"), mode="create")
    tables.import_rows(
        uploaded_df, workspace.table("names"), {"name": "symbol"}, mode="create"
    )
    assert spark.table(workspace.table("whole")).first().asDict() == {
        "name": "a;b",
        "stock_splits": 2.5,
    }
    assert_same_rows(spark.table(workspace.table("names")), [("a;b",)])


def test_replaced_managed_table_is_renamed_instead_of_dropped(spark, rows, workspace):
    table = workspace.table("items")
    rows.write.saveAsTable(table)
    tables.truncate_table(spark, table)
    assert spark.table(table).isEmpty()
    assert browse.list_objects(spark, workspace.database) == ["items"]
    [superseded_table] = spark.catalog.listTables(workspace.database, "*__superseded")
    assert_same_rows(spark.table(workspace.table(superseded_table.name)), ROWS)


def test_optimisation_preserves_rows_views_and_input_files(
    spark, sample_dir, workspace
):
    outcomes = {
        row.object_name: row
        for row in upkeep.optimise_all_tables(spark, sample_dir, workspace).collect()
    }
    assert tuple(outcomes.pop("recent_bars")) == (
        "recent_bars",
        "VIEW",
        False,
        None,
        None,
        None,
        None,
        None,
    )
    assert not spark.table(workspace.table("recent_bars")).isEmpty()
    assert (
        set(outcomes)
        == set(workspace.reports["suggested_settings"]["tables"])
        == set(upkeep.LARGE_TABLES)
    )
    for name, outcome in outcomes.items():
        table = workspace.table(name)
        original_rows = read_table(spark, sample_dir, name).collect()
        assert spark.catalog.isCached(table)
        spark.catalog.uncacheTable(table)
        assert_same_rows(spark.table(table), original_rows)
        assert (
            outcome.rows_before
            == outcome.rows_after
            == describe_table(spark, table)["statistics"]["num_rows"]
        )
        assert TableLayout.of(spark, table).sort_by == (outcome.sort_column,)
        assert (outcome.target_files, outcome.files_after) == (
            10,
            len(list_table_files(spark, table)),
        )


def test_bucketed_rewrite_sorts_adds_bloom_filters_and_splits_skewed_ticker(
    spark, sample_dir, workspace
):
    table = workspace.table("daily_bars")
    bars_df = read_table(spark, sample_dir, "daily_bars")
    replace_table(
        bars_df.withColumn("ticker", F.expr("if(bar_id % 2 = 0, 'HOT', ticker)")), table
    )
    upkeep.bucketed_sorted_rewrite(spark, sample_dir, workspace)
    layout = TableLayout.of(spark, table)
    files = list_table_files(spark, table)
    assert (layout.bucket_by, layout.buckets, layout.sort_by) == (
        ("ticker",),
        32,
        ("trade_date",),
    )
    dates_per_file = [pq.read_table(file)["trade_date"].to_pylist() for file in files]
    assert all(dates == sorted(dates) for dates in dates_per_file)
    assert max(map(len, dates_per_file)) < 0.2 * bars_df.count()
    bloom_filter_query = f"SELECT bloom_filter_offset FROM parquet_metadata({files}) WHERE path_in_schema = 'fetch_id'"
    assert all(offset for (offset,) in duckdb.sql(bloom_filter_query).fetchall())


def test_table_without_bucket_column_is_clustered_by_date(spark, workspace):
    table = workspace.table("events")
    events_df = spark.range(1000).selectExpr(
        "id * 10000 AS id", "date_from_unix_date(int(id % 100)) AS day"
    )
    replace_table(events_df, table)
    assert advice.profile_table(events_df).distribution == advice.Distribution(
        "date_partition", "day"
    )
    assert tuning.optimise_table(spark, table, layout_only=True).files_after == 10
    for file_data in (
        pq.read_table(file).to_pydict() for file in list_table_files(spark, table)
    ):
        assert file_data["id"] == sorted(file_data["id"])
        assert (max(file_data["day"]) - min(file_data["day"])).days < 20


def test_csv_to_columnar_conversion_is_idempotent_and_enables_year_pruning(
    spark, dirty_dir, workspace
):
    table = workspace.table("bars_by_year")
    upkeep.columnar_partitioned_rewrite(spark, dirty_dir, workspace)
    assert_same_rows(
        spark.table(table).drop("bar_year"), read_table(spark, dirty_dir, "daily_bars")
    )
    assert (
        workspace.reports["columnar"]["converted"]
        and workspace.reports["columnar"]["skips_other_partitions"]
    )
    assert {Path(file).parent.name for file in list_table_files(spark, table)} >= {
        "bar_year=1969",
        "bar_year=2024",
    }
    assert not tuning.convert_to_columnar(spark, table)
    assert not tuning.check_partition_pruning(spark, table, "ticker", "AAA")[
        "skips_other_partitions"
    ]


def test_csv_table_written_by_one_task_is_read_in_parallel(spark, workspace):
    table = workspace.table("numbers")
    rows = spark.range(450_000, numPartitions=1).withColumn("text", F.lit("a\nb"))
    replace_table(rows, table, TableLayout.plain("csv"))
    tables.insert_rows(rows, table)
    partition_counts_df = (
        spark.table(table)
        .filter(F.col("text") == "a\nb")
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 900_000 and max_partition_rows < 450_000


def test_approximate_counts_are_within_tolerance(spark, larger_sample_dir):
    recommendations = upkeep.bloom_filter_advice(spark, larger_sample_dir).collect()
    for row in recommendations:
        exact_count = (
            read_table(spark, larger_sample_dir, row.table_name)
            .select(row.column_name)
            .distinct()
            .count()
        )
        assert row.distinct_count == pytest.approx(exact_count, rel=0.03)
        assert row.is_candidate == (0.001 < row.distinct_count / row.row_count < 0.1)
        candidate_ratios = [
            rec.distinct_ratio
            for rec in recommendations
            if rec.table_name == row.table_name and rec.is_candidate
        ]
        assert row.is_chosen == (
            row.is_candidate and row.distinct_ratio == min(candidate_ratios)
        )

    estimates = upkeep.approx_row_counts(spark, larger_sample_dir).collect()
    assert {row.is_exact for row in estimates} == {True, False}
    for row in estimates:
        exact_count = read_table(spark, larger_sample_dir, row.table_name).count()
        assert abs(row.sample_rows - exact_count / 100) <= exact_count**0.5 / 2 + 3
        assert row.estimated_rows == (
            exact_count if row.sample_rows < 100 else 100 * row.sample_rows
        )


@pytest.mark.parametrize(
    ("gib", "expected"),
    [
        (1, ["4g", "10", "107374182", "10"]),
        (30, ["15g", "150", "2147483648", "10"]),
        (100_000, ["32g", "500000", "2147483648", "1000"]),
    ],
)
def test_suggested_spark_config_scales_with_data_size(gib, expected):
    assert list(advice.suggest_spark_config(gib * advice.GIB).values())[:4] == expected


def test_cache_is_warmed_regardless_of_table_size_unless_disabled(
    spark, table, workspace, monkeypatch
):
    monkeypatch.setattr(tuning, "table_size", lambda *_: 5 * advice.GIB)
    for cache in (False, True):
        upkeep.optimise_all_tables(spark, "unused", workspace, inputs=[], cache=cache)
        assert spark.catalog.isCached(table) == cache
        assert workspace.reports["cached_tables"]["tables"] == ["items"] * cache
    spark.catalog.uncacheTable(table)
    assert [
        folder["freed"] for folder in workspace.reports["superseded_folders"]["folders"]
    ] == [False, False]


def test_registered_input_is_refreshed_and_copied_on_write(spark, tmp_path, workspace):
    def append_and_register(folder: str, ticker: str) -> list[str]:
        data_dir = append_rows(tmp_path / folder, "archive_bars", [{"ticker": ticker}])
        [table] = tables.register_inputs(workspace, data_dir, "archive_bars")
        return sorted(row.ticker for row in spark.table(table).collect())

    assert (
        append_and_register("one", "A"),
        append_and_register("one", "B"),
        append_and_register("two", "C"),
    ) == (["A"], ["A", "B"], ["C"])
    paths_before = set((tmp_path / "two").rglob("*"))
    (tmp_path / "upload.csv").write_text("2023-01-02,NEW,1,2")
    import_options = {
        "csv_dir": str(tmp_path / "upload.csv"),
        "mapping": {"ticker": "ticker"},
    }
    admin.csv_import_mapped(
        spark, "unused", workspace, table="archive_bars", **import_options
    )
    assert set((tmp_path / "two").rglob("*")) == paths_before
    assert append_and_register("two", "D") == ["C", "NEW"]


def test_inserted_and_updated_bars_are_written_to_matching_year_partition(
    spark, workspace
):
    table = workspace.table("bars")
    bar_df = spark.sql("SELECT 'A' AS ticker, DATE '2023-05-01' AS trade_date")
    replace_table_partitioned_by_year(bar_df, table)
    tables.edit_rows(
        spark, table, tables.update({"trade_date": F.lit("2024-05-01")}, F.lit(True))
    )
    tables.insert_rows(bar_df, table)
    assert_same_rows(
        spark.table(table).select(F.year("trade_date"), "year_folder"),
        [(2023, 2023), (2024, 2024)],
    )


def test_added_column_persists_after_input_is_reregistered(
    spark, sample_dir, workspace
):
    [table] = tables.register_inputs(workspace, sample_dir, "master_tickers")
    tables.add_column(spark, table, "note", "string")
    tables.register_inputs(workspace, sample_dir, "master_tickers")
    assert spark.table(table).columns == ["ticker", "note"]


def test_not_null_constraint_persists_across_rewrites_and_is_enforced_on_all_writes(
    spark, rows, workspace
):
    table = workspace.table("items")
    valid_rows = [ROWS[0], ROWS[2]]
    tables.create_table(spark, table, {"id": "bigint", "the name": "string not null"})
    tables.insert_rows(rows, table)
    tuning.optimise_table(spark, table, layout_only=True)
    assert_same_rows(spark.table(table), valid_rows)

    tables.add_column(spark, table, "note", "string")
    tables.import_rows(rows, table, mode="overwrite")
    tables.drop_column(spark, table, "note")
    tables.import_rows(rows, table)
    with pytest.raises(TableValidationError, match="nulls"):
        tables.edit_rows(
            spark, table, tables.update({"the name": F.lit(None)}, F.col("id") == 1)
        )
    assert_same_rows(spark.table(table), valid_rows * 2)
    assert_same_rows(spark.table(table + tables.REJECTED_SUFFIX), [(2, None, None)] * 3)
    columns_df = browse.list_columns(spark, workspace.database).filter(
        "table_name = 'items'"
    )
    assert_same_rows(
        columns_df.select("column_name", "is_nullable"),
        [("id", True), ("the name", False)],
    )


def test_reclaim_space_deletes_only_superseded_versions_from_current_run(
    spark, rows, table, tmp_path, workspace
):
    data_dir = append_rows(tmp_path, "master_tickers", [("A",), ("A",), (None,)])
    [tickers_table] = tables.register_inputs(workspace, data_dir, "master_tickers")
    spark.sql(f"CREATE VIEW {workspace.table('seen')} AS SELECT * FROM {table}")
    rows.coalesce(1).write.parquet(
        workspace.path("tables", "items-20200101_000000_0123abcd")
    )
    old_files = list_table_files(spark, table)
    replace_table(rows.limit(2), table)
    old_bytes = sum(
        Path(file).stat().st_size
        for file in [*old_files, *list_table_files(spark, table)]
    )
    tuning.compact_table(spark, table)
    tuning.compact_table(spark, tickers_table)
    sizes = [
        sum(Path(file).stat().st_size for file in list_table_files(spark, name))
        for name in (table, tickers_table)
    ]

    expected_tickers_row = ("master_tickers", 3, 1, 0, 0, sizes[1], 0)
    assert_same_rows(
        upkeep.reclaim_space(workspace),
        [("items", 2, None, 5, old_bytes, sizes[0], 1), expected_tickers_row],
    )
    assert_same_rows(
        upkeep.reclaim_space(workspace),
        [("items", 2, None, 0, 0, sizes[0], 1), expected_tickers_row],
    )
    assert not any(Path(file).exists() for file in old_files)
    assert (
        read_table(spark, data_dir, "master_tickers").count(),
        spark.table(workspace.table("seen")).count(),
    ) == (3, 2)


def test_benchmark_times_four_queries_before_and_after_optimisation(spark, sample_dir):
    timings = upkeep.table_benchmark(spark, sample_dir).collect()
    assert [row.probe for row in timings] == ["count", "preview", "min_max", "grouping"]
    assert all(row.seconds_before > 0 and row.seconds_after > 0 for row in timings)


def test_ad_hoc_sql_returns_rows_or_error(spark, sample_dir, workspace):
    def run(statement, **args):
        return admin.adhoc_sql_run(
            spark, sample_dir, workspace, statement=statement, args=args
        )

    activity_df = admin.adhoc_sql_run(spark, sample_dir, workspace).filter(
        "asset_class = 'stock'"
    )
    assert (
        activity_df.agg(F.sum("bars")).first()[0]
        == read_table(spark, sample_dir, "daily_bars").count()
    )
    assert run("SELECT * FROM range(20000)").count() == browse.MAX_RESULT_ROWS
    assert run("SELECT :text AS text, '{x}' AS braces", text="it's").first() == (
        "it's",
        "{x}",
    )
    assert run("CREATE VIEW coins AS SELECT * FROM crypto_bars").columns == ["result"]
    assert "coins" in [row.tableName for row in run("SHOW TABLES").collect()]
    assert "TABLE_OR_VIEW_NOT_FOUND" in run("SELECT * FROM nowhere").first().error
    assert "stopped" in run("SELECT raise_error('stopped') FROM coins").first().error
    assert spark.catalog.currentDatabase() == "default"
