"""Exactly-once Parquet streaming sinks: an interruption at any point neither loses nor duplicates rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.bars import deduplicate_by_order
from candlemill.sources.files import path_exists, list_subfolders
from candlemill.sources.tables import create_dataframe
from candlemill.workspace import Workspace

NUM_SHARDS = 8
BATCHES_PER_SNAPSHOT = 100


def with_shard(df: DataFrame, key: str) -> DataFrame:
    """Add ``shard``, a hash partition column for tables with one row per key and no time column to partition by."""
    return df.withColumn("shard", F.pmod(F.hash(key), F.lit(NUM_SHARDS)))


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. A backlog is processed in batches of about ``bytes_per_batch`` to keep restarts cheap.

    The stream then terminates, unless ``every_seconds`` is set, in which case it polls for new files until stopped.
    """

    bytes_per_batch: int = 256 * 2**30
    every_seconds: int | None = None


@dataclass(frozen=True)
class Stream:
    """A stream whose checkpoint and output tables are stored under ``streams/<name>`` in the workspace."""

    workspace: Workspace
    name: str

    def path(self, *parts: str) -> str:
        """Return a path under the stream's directory."""
        return self.workspace.path("streams", self.name, *parts)

    def table(self, name: str, schema: str, *partition_by: str) -> StreamTable:
        """Return an output table. Its first partition column must be non-null and low-cardinality, such as a date."""
        return StreamTable(self, name, schema, partition_by)

    def run(
        self,
        source_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        pace: TriggerConfig,
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its number, resuming from the checkpoint.

        Spark replays interrupted batches, so ``process_batch`` must be idempotent.
        """
        writer = source_df.writeStream.option(
            "checkpointLocation", self.path("checkpoint")
        )
        trigger = (
            {"processingTime": f"{pace.every_seconds} seconds"}
            if pace.every_seconds
            else {"availableNow": True}
        )
        writer.foreachBatch(process_batch).trigger(**trigger).start().awaitTermination()


@dataclass(frozen=True)
class StreamTable:
    """A partitioned Parquet table written by a single stream."""

    stream: Stream
    name: str
    schema: str
    partition_by: tuple[str, ...]

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self.stream.path(self.name)

    def partition_path(self, value: Any) -> str:
        """Return the directory for a value of the first partition column."""
        return f"{self.path}/{self.partition_by[0]}={value}"

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Collect the distinct values of the first partition column in ``df``."""
        return [
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        ]

    def read(self, partitions: Sequence[Any] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing any other partition directories."""
        spark = self.stream.workspace.spark
        paths = (
            [self.path] if partitions is None else map(self.partition_path, partitions)
        )
        if existing_paths := [path for path in paths if path_exists(spark, path)]:
            return (
                spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*existing_paths)
            )
        return create_dataframe(spark, [], self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must exclude any already written by an interrupted attempt."""
        df.write.partitionBy(*self.partition_by).parquet(self.path, mode="append")

    def overwrite(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, which must not read from those partitions."""
        writer = df.write.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")

    def merge(
        self,
        df: DataFrame,
        batch_no: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by a batch with ``merge_fn(existing_df, df)``, exactly once.

        Overwrites are not atomic, so an interruption could lose existing rows. The full result is therefore staged
        first, and a replayed batch is copied from staging instead of being merged again.
        The first batch has no existing data to merge with and is written directly.
        """
        if batch_no == 0:
            self.overwrite(df)
        elif not self.finish_merge(batch_no):
            merged_df = merge_fn(self.read(self.partitions_of(df)), df).hint(
                "rebalance", *self.partition_by
            )
            staged_df = merged_df.withColumn("batch_no", F.lit(batch_no))
            staged_df.write.parquet(
                self._aside, mode="overwrite", partitionBy="batch_no"
            )
            self.finish_merge(batch_no)

    def finish_merge(self, batch_no: int) -> bool:
        """Copy a batch staged by :meth:`merge` into the table. Return False if it has not been fully staged."""
        spark = self.stream.workspace.spark
        staging_path = f"{self._aside}/batch_no={batch_no}"
        is_complete = path_exists(spark, staging_path) and path_exists(
            spark, f"{self._aside}/_SUCCESS"
        )
        if is_complete:
            self.overwrite(spark.read.schema(self.schema).parquet(staging_path))
        return is_complete

    @property
    def _aside(self) -> str:
        return self.stream.path("checkpoint", f"pending_{self.name}")

    def upsert(self, df: DataFrame, batch_no: int, keys: Sequence[str]) -> None:
        """Upsert a batch by key, replacing matching rows and inserting the rest."""
        self.merge(
            df,
            batch_no,
            lambda existing_df, updates_df: existing_df.join(
                updates_df, list(keys), "left_anti"
            ).unionByName(updates_df),
        )


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table. Each batch writes to its own directory, and reads return the latest row per key.

    Write cost scales with batch size, and an interruption cannot corrupt earlier rows. A full snapshot is written
    periodically. Directories older than the latest snapshot are never read again and can have a retention policy.
    """

    stream: Stream
    name: str
    schema: str
    keys: tuple[str, ...]

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch, overwriting any interrupted attempt. Rows are sorted by key to enable data skipping."""
        if batch_no and batch_no % BATCHES_PER_SNAPSHOT == 0:
            df = (
                self.read(batch_no - 1)
                .join(df, list(self.keys), "left_anti")
                .unionByName(df)
            )
        df.sortWithinPartitions(*self.keys).write.parquet(
            self._log.partition_path(batch_no), mode="overwrite"
        )

    def read(self, batch_no: int | None = None) -> DataFrame:
        """Read the table as of ``batch_no``, defaulting to the latest committed batch."""
        last_batch_no = self._last_whole_batch() if batch_no is None else batch_no
        versions_df = self._log.read(
            range(
                max(0, last_batch_no - last_batch_no % BATCHES_PER_SNAPSHOT),
                last_batch_no + 1,
            )
        )
        return deduplicate_by_order(versions_df, self.keys, [-F.col("batch_no")]).drop(
            "batch_no"
        )

    @property
    def _log(self) -> StreamTable:
        return self.stream.table(
            self.name, f"{self.schema}, batch_no bigint", "batch_no"
        )

    def _last_whole_batch(self) -> int:
        spark = self.stream.workspace.spark
        last_batch_no = max(
            (
                int(name.removeprefix("batch_no="))
                for name in list_subfolders(spark, self._log.path)
            ),
            default=0,
        )
        return (
            last_batch_no
            if path_exists(spark, f"{self._log.partition_path(last_batch_no)}/_SUCCESS")
            else last_batch_no - 1
        )
