"""Join strategies for skewed keys. Each returns the same rows as the equivalent plain join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from candlemill.workspace import materialise

LARGEST_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_BROADCAST_ROW = 64
ROWS_PER_TASK = 200_000
SAMPLES_PER_PARTITION = 200


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the left side's hot keys to spread them across tasks.

    A hot key's left rows are hashed by ``row_id`` into salt buckets of about ``rows_per_task`` rows, and its right
    rows are replicated to each bucket. Smaller keys are not replicated. Use a low ``rows_per_task`` for joins with
    high fan-out: adaptive query execution (AQE) only considers a task's input size and misses row explosion.
    """
    # Counts only set the number of salt buckets, so a sample is enough. Materialise it so both sides agree.
    sample_interval = max(1, rows_per_task // SAMPLES_PER_PARTITION)
    hot_keys, size_bytes = materialise_with_size(
        left.filter(F.pmod(F.hash(row_id), F.lit(sample_interval)) == 0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") * sample_interval / rows_per_task).alias("_shares"))
        .filter(F.col("_shares") > 1)
    )
    if not size_bytes:
        return left.join(right, list(keys), how)
    hot_keys = (
        F.broadcast(hot_keys) if size_bytes <= LARGEST_BROADCAST_BYTES else hot_keys
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    salted_left = left.join(hot_keys, list(keys), "left").withColumn(
        "_share", F.pmod(F.xxhash64(row_id), num_salts)
    )
    replicated_right = right.join(hot_keys, list(keys), "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: broadcasting the left side would join all of a key's salt buckets in a single task.
    return (
        salted_left.drop("_shares")
        .join(replicated_right.drop("_shares").hint("merge"), [*keys, "_share"], how)
        .drop("_share")
    )


def _estimate_size_bytes(df: DataFrame) -> Column:
    row_text = F.concat_ws("", *(df[name].cast("string") for name in df.columns))
    return F.coalesce(
        F.sum(F.octet_length(row_text) + BYTES_PER_BROADCAST_ROW), F.lit(0)
    ).alias("size")


def materialise_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a DataFrame and return it with its estimated size in bytes, observed during the write."""
    observation = Observation()
    return (
        materialise(df.observe(observation, _estimate_size_bytes(df))),
        observation.get["size"],
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialised DataFrame is small enough to broadcast, based on the measured size of its values."""
    return df.agg(_estimate_size_bytes(df)).first()[0] <= LARGEST_BROADCAST_BYTES


def broadcast_or_salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
) -> DataFrame:
    """Join raw rows to a materialised summary, using a broadcast join if it is small and a salted join otherwise."""
    if fits_broadcast(summary):
        return rows.join(F.broadcast(summary), list(keys), how)
    return salted_join(rows, summary, keys, how, row_id=row_id)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with skewed keys to a lookup that has at most one row per key, computing each side only once.

    AQE broadcasts the lookup if it is small at runtime, and otherwise splits skewed partitions across tasks, even
    when their rows are identical. Skew join optimisation requires both sides to come directly from a shuffle.
    The output of ``groupBy(keys)`` does not, so the rebalance hint adds a shuffle for the lookup.
    """
    return rows.join(lookup.hint("rebalance"), list(keys), how)
