"""Scalability tests for large, skewed data: hot key splitting, predicate pushdown and broadcast size limits."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from candlemill.jobs import discover_jobs
from candlemill.operators import chat, day_masks, joins, landed, quality, ranking
from candlemill.operators.bars import clean_bars
from candlemill.operators.correlation import correlate_within_watch_lists, with_series
from candlemill.operators.indicators import with_indicators
from candlemill.operators.silver import silver_bars
from candlemill.sources.tables import read_table, repartition_small_scan
from candlemill.workspace import materialise, get_shared_dir
from tests.compare import assert_same_rows
from tests.made_up import REFERENCE_TIMESTAMP, append_rows, make_daily_bar_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys, configure):
    def get_physical_plan(df) -> str:
        configure({"spark.sql.maxMetadataStringLength": "2000"})
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Simulate large inputs by disabling size-based broadcast joins."""
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(joins, "LARGEST_BROADCAST_BYTES", -1)


@pytest.fixture
def written_plans(monkeypatch, configure):
    """Capture the physical plan of every DataFrame written after this fixture is set up."""
    plans = []

    def capture_plan(writer, df, original_init=DataFrameWriter.__init__):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    configure({"spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which more than half of the rows have key 0."""
    return spark.range(0, 20_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id % 101)")
    )


@pytest.fixture
def many_tickers_dir(tmp_path, monkeypatch):
    """Write a dataset of 4,000 bars and set the target task size to 250 bars."""
    tickers = [f"T{i}" for i in range(800)]
    monkeypatch.setattr("candlemill.operators.bars.BARS_PER_TASK", 250)
    append_rows(
        tmp_path,
        "instruments",
        [(ticker, f"{ticker} Ltd", "Energy", "Japan") for ticker in tickers],
    )
    return append_rows(
        tmp_path,
        "daily_bars",
        make_daily_bar_rows(dict.fromkeys(tickers, [1, 2, 3, 4, 5])),
    )


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def max_rows_written_per_task(stored_df) -> int:
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)-", 1)
    return (
        stored_df.select(task_id.alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_splits_hot_key_and_matches_unsalted_join(
    spark, configure, skewed, how
):
    configure({**NO_BROADCAST_CONF, **MANY_PARTITIONS_CONF})
    right_df = spark.range(150).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("partner")
    )
    salted_df = joins.salted_join(
        skewed, right_df, ["key"], how, row_id="id", rows_per_task=200
    )
    unsalted_df = skewed.join(right_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        max_partition_fraction(unsalted_df)
        > 0.5
        > 0.2
        > max_partition_fraction(salted_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalised_close_levels",
        "duplicate_bar_keys",
        "flat_candle_repair",
        "archive_latest_upsert",
        "bar_files_to_bronze",
        "saved_query_export",
    ],
)
def test_aggregate_too_large_to_broadcast_uses_salted_join(
    spark, dirty_dir, monkeypatch, name
):
    broadcast_df = discover_jobs()[name](spark, dirty_dir)
    calls = []

    def salted_join_spy(*args, salted_join=joins.salted_join, **kwargs):
        calls.append(name)
        return salted_join(*args, **kwargs, rows_per_task=2)

    monkeypatch.setattr(joins, "LARGEST_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    assert_same_rows(discover_jobs()[name](spark, dirty_dir), broadcast_df)
    assert calls


def test_lookup_join_enables_aqe_skew_join(configure, plan_of, skewed):
    configure(
        {
            **NO_BROADCAST_CONF,
            **MANY_PARTITIONS_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    lookup_df = skewed.groupBy("key").count()
    lookup_join_df = joins.lookup_join(skewed, lookup_df, ["key"])
    plain_join_df = skewed.join(lookup_df, "key")
    assert_same_rows(lookup_join_df, plain_join_df)
    assert "skew=true" in plan_of(lookup_join_df)
    assert "skew=true" not in plan_of(plain_join_df)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_distributed_row_number_matches_window_function(configure, skewed, within):
    configure(MANY_PARTITIONS_CONF)
    df = skewed.withColumn("key", F.expr("nullif(key, 3)"))
    order_by = [(F.col("id") % 7).desc(), "id"]
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_same_rows(
        ranking.with_row_number(df, order_by, "number", within), expected_df
    )


def test_large_limit_returns_top_rows_without_take_ordered(spark, configure, plan_of):
    configure({"spark.sql.shuffle.partitions": "100"})
    limit = ranking.MAX_TOP_K_ROWS // 100 + 1
    limited_df = ranking.sort_and_limit(spark.range(limit + 500), [F.desc("id")], limit)
    assert "TakeOrdered" not in plan_of(limited_df)
    assert tuple(limited_df.agg(F.count("*"), F.min("id")).first()) == (limit, 500)


def test_watch_list_correlation_is_independent_of_block_size(spark, dirty_dir):
    bars_df = clean_bars(read_table(spark, dirty_dir, "daily_bars"))
    lists_df = read_table(spark, dirty_dir, "watch_lists")
    assert_same_rows(
        correlate_within_watch_lists(bars_df, lists_df, members_per_block=2),
        correlate_within_watch_lists(bars_df, lists_df),
    )


def test_file_chunking_preserves_results(spark, dirty_dir):
    files_df = read_table(spark, dirty_dir, "bar_files")
    unchunked_df = landed.split_files_into_chunks(files_df)
    chunked_df = landed.split_files_into_chunks(
        files_df, longest_uncut=0, lines_per_piece=6
    )
    assert chunked_df.count() > 5 * unchunked_df.count()
    unchunked_df = landed.parse_lines(unchunked_df)
    chunked_df = landed.parse_lines(chunked_df)
    metrics = {**quality.issue_metrics(quality.Expectations()), **landed.load_metrics()}
    assert_same_rows(
        landed.profile_files(chunked_df, metrics),
        landed.profile_files(unchunked_df, metrics),
    )
    rejected_files = landed.get_rejected_files(landed.assess_files(unchunked_df))
    assert_same_rows(
        landed.build_bronze_rows(chunked_df, rejected_files),
        landed.build_bronze_rows(unchunked_df, rejected_files),
    )


def test_extract_with_limit_pushes_down_date_filter(spark, dirty_dir, plan_of):
    extract_job = discover_jobs()["query_builder_extract"]
    latest_df = extract_job(spark, dirty_dir, limit=100)
    all_rows = extract_job(spark, dirty_dir).collect()
    assert f"GreaterThanOrEqual(trade_date,{all_rows[99].trade_date})" in plan_of(
        latest_df
    )
    assert_same_rows(latest_df, all_rows[:100])


def test_all_indicators_share_one_shuffle_after_cleaning(spark, sample_dir, plan_of):
    plan = plan_of(
        with_indicators(clean_bars(read_table(spark, sample_dir, "daily_bars")))
    )
    assert plan.count("Exchange") == 2
    assert "partial_min_by" in plan
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["indicator_table", "silver_moving_averages"])
def test_moving_average_task_size_is_bounded_on_large_input(
    spark, many_tickers_dir, name
):
    stored_df = discover_jobs()[name](spark, many_tickers_dir)
    assert stored_df.count() == 4000
    assert max_rows_written_per_task(stored_df) < 400


@pytest.mark.parametrize("name", ["indicator_table", "silver_moving_averages"])
def test_join_preserves_bar_partitioning(
    spark, many_tickers_dir, configure, written_plans, name
):
    configure({**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "50"})
    discover_jobs()[name](spark, many_tickers_dir)
    [plan] = [plan for plan in written_plans if "daily_bars.parquet" in plan]
    assert set(
        re.findall(
            r"Exchange hashpartitioning\(ticker[^)]*, (\d+)\), REPARTITION", plan
        )
    ) == {"16"}
    assert plan[: plan.index("daily_bars.parquet")].count("Exchange") == 2


def test_signal_insights_task_size_is_bounded_for_all_tables(
    spark, many_tickers_dir, workspace
):
    assert (
        discover_jobs()["signal_insights_full_run"](
            spark, many_tickers_dir, workspace
        ).count()
        == 800
    )
    for name, row_count in {
        "indicators": 4000,
        "gold_signals": 8000,
        "gold_investment_growth": 800,
    }.items():
        stored_df = spark.table(workspace.table(name))
        assert stored_df.count() == row_count
        assert max_rows_written_per_task(stored_df) < row_count / 10


def test_silver_sector_join_does_not_reshuffle_bars(
    spark, sample_dir, configure, plan_of
):
    configure(NO_BROADCAST_CONF)
    bars_df = clean_bars(read_table(spark, sample_dir, "daily_bars"))
    plan = plan_of(silver_bars(bars_df, read_table(spark, sample_dir, "instruments")))
    assert plan.count("Exchange hashpartitioning(ticker") == 2
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "name", ["ticker_year_profile", "top_closes_last_month", "coin_yearly_highs"]
)
def test_scan_uses_date_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, sample_dir))
    [(filters, columns)] = re.findall(
        r"PushedFilters: \[(.*?)\], ReadSchema: struct<(.*?)>", plan
    )
    assert re.search(r"GreaterThan(OrEqual)?\(trade_date", filters)
    assert len(columns.split(",")) <= 5


@pytest.mark.parametrize(
    "name",
    [
        "sector_coverage_summary",
        "silver_freshness_check",
        "symbol_country_groups",
        "watchlist_pair_correlation",
    ],
)
def test_broadcast_is_not_forced_on_unbounded_tables(
    spark, sample_dir, as_if_large, plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition",
        plan_of(discover_jobs()[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["bar_files_to_bronze", "market_refresh_full_run", "bar_files_stream_ingest"],
)
def test_raw_csv_is_parsed_once_without_joins(
    spark, dirty_dir, as_if_large, written_plans, name
):
    discover_jobs()[name](spark, dirty_dir)
    [parse_plan] = [plan for plan in written_plans if "csv_text" in plan]
    assert "Join" not in parse_plan


@pytest.mark.parametrize("name", ["gold_trading_signals", "archive_latest_upsert"])
def test_daily_bars_are_scanned_once(
    spark, sample_dir, as_if_large, written_plans, name
):
    discover_jobs()[name](spark, sample_dir)
    assert "".join(written_plans).count("daily_bars.parquet") == 1


def test_hot_watch_list_ticker_is_spread_across_partitions(spark, configure):
    configure({**NO_BROADCAST_CONF, **MANY_PARTITIONS_CONF})
    members_df = spark.range(4000).selectExpr(
        "string(id) AS list_type", "'HOT' AS ticker"
    )
    bars_df = spark.sql(
        "SELECT 'HOT' AS ticker, DATE '2024-01-02' AS trade_date, 1d AS close_price"
    )
    joined_df = with_series(members_df, bars_df, entries_per_task=100)
    assert joined_df.count() == 4000 and max_partition_fraction(joined_df) < 0.25


def test_request_date_ranges_are_clamped_to_available_bars(spark, tmp_path):
    # Synthetic requests.
    query_template = "SELECT * FROM bars WHERE Date BETWEEN 1900-01-01 AND 9999-12-31 {} ORDER BY Date DESC LIMIT 900"
    texts = [
        ("builder", query_template.format(ticker_filter))
        for ticker_filter in ("", "AND Ticker IN (A, Z)")
    ]
    texts.append(("chat", "A, 1900-01-01 to 9999-12-31"))
    append_rows(
        tmp_path, "daily_bars", make_daily_bar_rows({"A": [1] * 100, "B": [1] * 7})
    )
    data_dir = append_rows(
        tmp_path,
        "data_requests",
        [
            (i, origin, REFERENCE_TIMESTAMP, text)
            for i, (origin, text) in enumerate(texts)
        ],
    )
    assert (
        discover_jobs()["chat_request_analysis"](spark, data_dir).first().bar_count
        == 100
    )
    assert_same_rows(
        discover_jobs()["saved_query_export"](spark, data_dir).select("row_count"),
        [(107,), (100,)],
    )

    requests_df = chat.parse_requests(read_table(spark, data_dir, "data_requests"))
    assert (
        chat._explode_request_spans(
            requests_df, read_table(spark, data_dir, "daily_bars")
        ).count()
        <= 3
    )
    mask_bounds_df = spark.sql("SELECT 308 AS first_mask, 310 AS last_mask")
    assert (
        day_masks.with_period_masks(
            mask_bounds_df, F.lit(date(1900, 1, 1)), F.lit(date.max)
        ).count()
        == 3
    )


@pytest.mark.parametrize("name", ["chat_request_analysis", "chat_request_candles"])
def test_chat_results_match_with_and_without_broadcast(spark, dirty_dir, request, name):
    broadcast_rows = discover_jobs()[name](spark, dirty_dir).collect()
    request.getfixturevalue("as_if_large")
    assert_same_rows(discover_jobs()[name](spark, dirty_dir), broadcast_rows)


def test_single_year_query_prunes_silver_partitions(
    spark, dirty_dir, workspace, plan_of
):
    discover_jobs()["silver_moving_averages"](spark, dirty_dir, workspace)
    profile_job = discover_jobs()["ticker_year_profile"]
    for year, partition_year in ((2024, 2024), (1969, 2018)):
        profile_df = profile_job(
            spark, dirty_dir, year=year, table=workspace.table("silver_bars")
        )
        assert re.search(
            rf"PartitionFilters: \[[^]]*>= {partition_year}\)[^]]*<= {partition_year}\)",
            plan_of(profile_df),
        )
        assert_same_rows(profile_df, profile_job(spark, dirty_dir, year=year))


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, configure, skewed):
    configure({**NO_BROADCAST_CONF, **MANY_PARTITIONS_CONF})
    numbered_df = ranking.with_row_number(skewed, ["id"], "number", ["key"])
    expected = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df, expected)


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    df = spark.range(100, numPartitions=20)
    assert repartition_small_scan(df) is df
    assert (
        repartition_small_scan(df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialise(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
