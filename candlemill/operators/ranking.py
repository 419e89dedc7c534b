"""Row numbering and top-N selection without a single-partition sort of the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.workspace import materialise

# In Spark's top-k, every task keeps its first k rows and a single task merges them. This caps that task's input.
MAX_TOP_K_ROWS = 10_000_000


def rank_top_n(
    df: DataFrame, sort_keys: Sequence[str | Column], limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows by ascending keys, ranked from 1. Negate a key to sort it descending."""
    keyed_row = F.struct(
        F.struct(*sort_keys).alias("key"), F.struct(*df.columns).alias("row")
    )
    top_rows = (
        df.orderBy(*sort_keys)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(keyed_row)).alias("best"))
    )
    return top_rows.select(F.posexplode("best.row")).select(
        "col.*", (F.col("pos") + 1).alias(rank_column)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given order for each ``within`` group, scaling to groups of any size.

    A sort range-partitions the rows evenly, and each partition numbers its rows locally. Cumulative row counts
    then give each partition its offset. The sorted rows are materialised so that counts and row numbers refer to
    the same partitions even if executors are lost in between.
    """
    group_key = F.struct(*within) if within else F.lit(0)
    sorted_df = materialise(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_slice": F.struct(
                    group_key.alias("group"), F.spark_partition_id().alias("number")
                ),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = Window.partitionBy("_slice.group").orderBy("_slice.number")
    offsets = (
        sorted_df.groupBy("_slice")
        .agg(F.count("*").alias("rows"), F.max("_position").alias("last_position"))
        .select(
            "_slice",
            (F.sum("rows").over(cumulative_window) - F.col("last_position")).alias(
                "_offset"
            ),
        )
    )
    # Without groups there is one offset per shuffle partition. With groups, broadcasting depends on the materialised size.
    offsets = materialise(offsets) if within else F.broadcast(offsets)
    return sorted_df.join(offsets, "_slice").select(
        *df.columns, (F.col("_position") + F.col("_offset")).alias(name)
    )


def sort_and_limit(
    df: DataFrame, order_by: Sequence[str | Column], limit: int | None
) -> DataFrame:
    """Sort the rows and apply an optional limit, which may be arbitrarily large."""
    if limit is None:
        return df.orderBy(*order_by)
    if (
        limit * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= MAX_TOP_K_ROWS
    ):
        return df.orderBy(*order_by).limit(limit)
    return (
        with_row_number(df, order_by, "_row_no")
        .filter(F.col("_row_no") <= limit)
        .drop("_row_no")
        .orderBy(*order_by)
    )
