"""Tests for rendezvous sharding: shard selection, weighting, minimal reassignment, slots and output files."""

from __future__ import annotations

import math
import struct
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candlemill.llm.sharding import (
    assign_shards,
    equal_weights,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.samples import make_edge_case_rows, uses_python_workers, table

SHARD_WEIGHTS = {0: 1, 3: 2.0, 7: 5.0}


def select_rendezvous_shard(key: int | None) -> int:
    seed = 42 if key is None else xxh64_intdigest(struct.pack("<q", key), 42)

    def score_shard(shard: int) -> float:
        return SHARD_WEIGHTS[shard] / -math.log(
            ((xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5) / 2**52
        )

    return max(SHARD_WEIGHTS, key=score_shard)


def test_shard_sizes_are_proportional_to_weights(spark):
    sharded_df = spark.range(8000).select("id", shard_for_key("id", SHARD_WEIGHTS))
    assert not uses_python_workers(sharded_df)
    shard_by_key = dict(sharded_df.collect())
    assert shard_by_key == {key: select_rendezvous_shard(key) for key in range(8000)}
    assert Counter(shard_by_key.values()) == pytest.approx(
        {0: 1000, 3: 2000, 7: 5000}, rel=0.1
    )


@pytest.mark.parametrize(
    ("after", "end", "share"),
    [
        (SHARD_WEIGHTS | {9: 2}, "to_shard = 9", 0.2),
        ({0: 1, 7: 5}, "from_shard = 3", 0.25),
        (SHARD_WEIGHTS | {0: 3}, "to_shard = 0", 0.175),
    ],
)
def test_resharding_only_moves_records_to_or_from_changed_shard(
    spark, after, end, share
):
    moved_df = find_moved_records(spark.range(8000), "id", SHARD_WEIGHTS, after)
    moved_count, all_involve_changed_shard = moved_df.agg(
        F.count("*"), F.min(F.expr(end))
    ).first()
    assert all_involve_changed_shard and moved_count == pytest.approx(
        8000 * share, rel=0.1
    )


def test_slots_are_contiguous_with_edge_cases_hot_key_and_column_name_collisions(spark):
    rows = [
        *make_edge_case_rows(),
        *[(5, "hot")] * 200,
        *((doc_id, "x") for doc_id in range(100)),
    ]
    input_df = table(spark, rows).withColumns(
        dict.fromkeys(["shard", "row", "order", "number", "_slice"], F.lit("own"))
    )
    sharded_rows = assign_shards(input_df, "doc_id", SHARD_WEIGHTS, ["text"]).collect()
    slots_by_shard = defaultdict(list)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    for row in sharded_rows:
        assert (row.shard, row.row, row.order, row.number, row._slice) == (
            select_rendezvous_shard(row.doc_id),
            *["own"] * 4,
        )
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_independent_of_input_partitioning_and_written_in_slot_order(
    spark, tmp_path
):
    sharded_df = assign_shards(
        spark.range(300, numPartitions=7), "id", equal_weights(3)
    )
    baseline_df = assign_shards(
        spark.range(300, numPartitions=1), "id", equal_weights(3)
    )
    assert sorted(sharded_df.collect()) == sorted(baseline_df.collect())
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_accepts_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(table(spark, []), "doc_id", SHARD_WEIGHTS).collect() == []
    for weights in ({}, {0: 0}, {0: math.nan}):
        with pytest.raises(ValueError):
            shard_for_key("id", weights)
