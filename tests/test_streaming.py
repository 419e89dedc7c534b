"""Tests that streaming results match batch results regardless of micro-batch boundaries, redelivery or failures."""

from __future__ import annotations

import random
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill.jobs import discover_jobs, load_expected_sql
from candlemill.sources.tables import table_path
from candlemill.streaming.bars import incremental_bars_stream, moving_averages_stream
from candlemill.streaming.sink import TriggerConfig, StreamTable, VersionedTable
from candlemill.streaming.ticks import spot_tick_stream
from tests.compare import assert_same_rows, assert_same_table, run_duckdb
from tests.made_up import REFERENCE_TIMESTAMP, append_rows, make_daily_bar_rows

STREAM_SOURCE_TABLES = {
    "incremental_bars_stream": "daily_bars",
    "moving_averages_stream": "daily_bars",
    "bar_files_stream_ingest": "bar_files",
    "spot_candles_stream": "spot_ticks",
    "spot_tick_stream": "spot_ticks",
}


@pytest.fixture
def stop_at_every_write(monkeypatch):
    """Return a function that injects write failures.

    Once it is called, overwrites fail twice per table, versioned writes fail once per table, and the next append
    fails once. The first overwrite failure is the worst case: the old partitions are deleted before the new ones
    are written. The other failures occur after the write but before Spark commits the batch.
    """
    attempts = Counter()

    def flaky_overwrite(table, df, original_write=StreamTable.overwrite):
        attempts[table.name] += 1
        if attempts[table.name] == 1:
            for partition in df.select(*table.partition_by).distinct().collect():
                partition_dirs = [
                    f"{column}={value}" for column, value in partition.asDict().items()
                ]
                shutil.rmtree(Path(table.path, *partition_dirs), ignore_errors=True)
        else:
            original_write(table, df)
        if attempts[table.name] <= 2:
            raise InterruptedError

    def flaky_append(table, df, original_write=StreamTable.append):
        original_write(table, df)
        attempts["append"] += 1
        if attempts["append"] == 1:
            raise InterruptedError

    def flaky_write_version(table, df, batch_no, original_write=VersionedTable.write):
        attempts[table.name] += 1
        original_write(
            table, df.limit(1) if attempts[table.name] == 1 else df, batch_no
        )
        if attempts[table.name] == 1:
            raise InterruptedError

    def inject_failures():
        monkeypatch.setattr(VersionedTable, "write", flaky_write_version)
        monkeypatch.setattr(StreamTable, "overwrite", flaky_overwrite)
        monkeypatch.setattr(StreamTable, "append", flaky_append)

    return inject_failures


@pytest.mark.parametrize(("name", "table"), STREAM_SOURCE_TABLES.items())
def test_result_is_unaffected_by_batch_boundaries_redelivery_and_failures(
    spark, dirty_dir, tmp_path, workspace, stop_at_every_write, name, table
):
    job = discover_jobs()[name]
    rows = pq.read_table(table_path(dirty_dir, table)).to_pylist()
    random.Random(3).shuffle(rows)
    midpoint = len(rows) // 2
    data_dir = append_rows(tmp_path, table, rows[:midpoint])
    job(spark, data_dir, workspace)

    append_rows(tmp_path, table, rows[midpoint:] + rows[:9])
    append_rows(tmp_path, table, [])
    stop_at_every_write()
    failure_count, result_df = 0, None
    while result_df is None:
        try:
            result_df = job(
                spark, data_dir, workspace, pace=TriggerConfig(bytes_per_batch=1)
            )
        except StreamingQueryException as error:
            assert "InterruptedError" in str(error)
            failure_count += 1
    assert failure_count >= 3
    assert_same_table(result_df, run_duckdb(load_expected_sql(name), dirty_dir))


def test_stream_with_processing_time_trigger_runs_until_stopped(spark, tmp_path):
    def append_tick(tick_id: int) -> str:
        return append_rows(
            tmp_path,
            "spot_ticks",
            [
                (
                    tick_id,
                    "coin",
                    REFERENCE_TIMESTAMP,
                    f'{{"data":{{"amount":"{tick_id}"}}}}',
                )
            ],
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            spot_tick_stream, spark, append_tick(1), pace=TriggerConfig(every_seconds=1)
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_tick(2)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result().select("tick_count", "last_price"), [(2, 2.0)])


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="daily_bars"):
        incremental_bars_stream(spark, str(tmp_path))


def test_year_partition_is_rewritten_only_on_update_or_compaction(
    spark, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr("candlemill.streaming.bars.BATCHES_PER_COMPACTION", 3)

    def ingest_batch(*bars: tuple[int, date]) -> set[Path]:
        [template] = make_daily_bar_rows({"A": [1]})
        rows = [
            {**template, "bar_id": bar_id, "trade_date": day, "open_price": 1.0}
            for bar_id, day in bars
        ]
        incremental_bars_stream(
            spark, append_rows(tmp_path, "daily_bars", rows), workspace
        )
        return set(
            Path(workspace.path("streams", "incremental_bars", "prices")).rglob(
                "part-*"
            )
        )

    initial_files = ingest_batch((5, date(2023, 1, 1)), (6, date(2024, 1, 1)))
    files_after_overlap = ingest_batch((7, date(2023, 1, 1)), (8, date(2024, 1, 2)))
    files_after_late_bar = ingest_batch((1, date(2023, 1, 1)))
    assert initial_files < files_after_overlap
    assert [file.parent.name for file in files_after_overlap - initial_files] == [
        "bar_year=2024"
    ]
    assert [
        file.parent.name for file in files_after_overlap - files_after_late_bar
    ] == ["bar_year=2023"]
    assert len(files_after_late_bar) == 3
    assert len(ingest_batch((9, date(2024, 1, 3)))) == 2
    assert incremental_bars_stream(spark, str(tmp_path), workspace).count() == 4


def test_single_ticker_batch_writes_only_that_ticker(
    spark, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr("candlemill.streaming.sink.BATCHES_PER_SNAPSHOT", 2)
    stream_dir = Path(workspace.path("streams", "moving_averages"))

    def ingest_batch(day: int, closes: dict) -> tuple[set[Path], dict]:
        data_dir = append_rows(
            tmp_path, "daily_bars", make_daily_bar_rows(closes, date(2024, 1, day))
        )
        averages = dict(
            moving_averages_stream(spark, data_dir, workspace)
            .select("ticker", "sma_20")
            .collect()
        )
        return {
            file
            for name in ("closes", "years", "averages")
            for file in (stream_dir / name).rglob("part-*")
        }, averages

    files_before, _ = ingest_batch(1, {"A": [1, 2], "B": [5, 7], "C": [9]})
    files_after, averages = ingest_batch(3, {"A": [6]})
    assert files_before < files_after and averages == {"A": 3, "B": 6, "C": 9}
    assert {
        ticker
        for file in files_after - files_before
        for ticker in pq.read_table(file)["ticker"].to_pylist()
    } == {"A"}

    assert ingest_batch(3, {"B": [3]})[1] == {"A": 3, "B": 5, "C": 9}
    assert pq.read_table(stream_dir / "averages" / "batch_no=2").num_rows == 3
    assert ingest_batch(3, {"C": [1]})[1] == {"A": 3, "B": 5, "C": 5}
