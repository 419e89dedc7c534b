"""Weighted rendezvous hashing of records into shards (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each record is assigned to the shard with the highest score ``weight / -ln(u)``, where ``u`` is a hash of the record's
key and the shard id. Shards receive records in proportion to their weights. Scores are independent of other shards, so
adding, removing or reweighting a shard only moves records into or out of that shard. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.frames import uniform
from candlemill.operators.ranking import with_row_number


def equal_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards ``0`` to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column | str, weights: Mapping[int, float]) -> Column:
    """Return the highest-scoring shard for the key, given weights by shard id. Null is treated as a regular key."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive and finite."
        )
    scores = F.zip_with(
        F.lit(list(weights)),
        F.lit([float(weight) for weight in weights.values()]),
        lambda shard, weight: F.struct(
            (weight / -F.ln(uniform(key, shard))).alias("bid"), shard.alias("shard")
        ),
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Mapping[int, float],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by a hash of the key, so each shard is shuffled deterministically. Records with the same key,
    including null, share a shard and take consecutive slots ordered by ``tie_breakers``. Numbering uses a range sort,
    so neither a shard nor a hot key has to fit in one task. Empty input gives an empty result.
    """
    # The trailing partition id lets the range sort split records that are otherwise tied.
    sort_key = F.struct(F.xxhash64(key), key, *tie_breakers, F.spark_partition_id())
    assigned = records.select(
        shard_for_key(key, weights).alias("shard"),
        sort_key.alias("order"),
        F.struct("*").alias("row"),
    )
    numbered = with_row_number(assigned, ["order"], "number", within=["shard"])
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def find_moved_records(
    records: DataFrame,
    key: str,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
) -> DataFrame:
    """Return records that change shard between two layouts, with ``from_shard`` and ``to_shard``. Needs no shuffle."""
    assigned = records.withColumns(
        {
            "from_shard": shard_for_key(key, old_weights),
            "to_shard": shard_for_key(key, new_weights),
        }
    )
    return assigned.filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as a new Parquet dataset partitioned by shard.

    Reading a shard's files in filename order yields its records in slot order.
    """
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
