"""Streaming jobs for polled spot prices: one-minute candles and the latest price per coin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.dates import minute_start, utc_day
from candlemill.operators import ticks
from candlemill.sources.tables import read_table, repartition_small_scan, stream_table
from candlemill.streaming.sink import TriggerConfig, Stream, with_shard
from candlemill.workspace import Workspace, materialize_parquet

LOG_SCHEMA = "tick_id bigint, coin string, polled_at timestamp, amount string, poll_day date, batch_no bigint"
CANDLES_SCHEMA = (
    f"coin string, minute_start timestamp, {ticks.SUMMARY_SCHEMA}, poll_day date"
)
LATEST_SCHEMA = f"coin string, {ticks.SUMMARY_SCHEMA}, shard int"


def log_new_ticks(stream: Stream, responses_df: DataFrame, batch_no: int) -> DataFrame:
    """Deduplicate ticks against earlier batches, write the new ones to the tick log, and return them.

    Duplicates share a poll date, so only the log partitions for the batch's dates are read. Each batch writes its
    own partitions, and a replay produces the same ticks.
    """
    tick_log = stream.table("ticks", LOG_SCHEMA, "poll_day", "batch_no")
    new_ticks_df = (
        ticks.parse_ticks(repartition_small_scan(responses_df))
        .distinct()
        .withColumn("poll_day", utc_day(F.col("polled_at")))
    )
    poll_days = None
    if batch_no > 0:
        # Materialize so Spark knows the batch size and can broadcast a small batch instead of shuffling the log's ids.
        incoming_df = materialize_parquet(
            new_ticks_df, stream.path("checkpoint", "arrived")
        )
        poll_days = tick_log.partitions_of(incoming_df)
        existing_df = (
            tick_log.read(poll_days)
            .filter(F.col("batch_no") < batch_no)
            .join(incoming_df, "tick_id", "left_semi")
        )
        new_ticks_df = incoming_df.join(existing_df, "tick_id", "left_anti")
    tick_log.overwrite(new_ticks_df.withColumn("batch_no", F.lit(batch_no)))
    return tick_log.read(poll_days).filter(F.col("batch_no") == batch_no)


def spot_candles_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate the stream of polled prices into one-minute candles per coin. Late ticks update their candles."""
    stream = Stream(workspace or Workspace.scratch(spark), "spot_candles")
    candles = stream.table("candles", CANDLES_SCHEMA, "poll_day")

    def process_batch(responses_df: DataFrame, batch_no: int) -> None:
        new_ticks_df = log_new_ticks(stream, responses_df, batch_no).withColumn(
            "minute_start", minute_start(F.col("polled_at"))
        )
        candles.merge(
            ticks.summarise_ticks(new_ticks_df, "coin", "minute_start", "poll_day"),
            batch_no,
            ticks.add_summaries,
        )

    stream.run(
        stream_table(spark, data_dir, "spot_ticks", pace.bytes_per_batch),
        process_batch,
        pace,
    )
    return ticks.candles(candles.read())


def spot_tick_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each coin's latest price, display message and running counts from the stream of poll responses."""
    stream = Stream(workspace or Workspace.scratch(spark), "spot_prices")
    latest = stream.table("latest", LATEST_SCHEMA, "shard")

    def process_batch(responses_df: DataFrame, batch_no: int) -> None:
        new_ticks_df = log_new_ticks(stream, responses_df, batch_no)
        latest.merge(
            with_shard(ticks.summarise_ticks(new_ticks_df, "coin"), "coin"),
            batch_no,
            ticks.add_summaries,
        )

    stream.run(
        stream_table(spark, data_dir, "spot_ticks", pace.bytes_per_batch),
        process_batch,
        pace,
    )
    return ticks.latest_prices(latest.read())


def spot_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored responses to build the numbered message log that each coin's subscribers receive."""
    return ticks.build_message_log(
        ticks.parse_ticks(
            repartition_small_scan(read_table(spark, data_dir, "spot_ticks"))
        )
    )
