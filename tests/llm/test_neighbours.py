"""Test approximate nearest neighbour search against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm.neighbours import IndexConfig, IndexSegment, build_index, search
from tests.llm.samples import table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_saved_multi_segment_index_has_high_recall_and_exact_scores(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    build_index(vectors_df, IndexConfig(segment_values=12_000)).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert index_df.select("segment").distinct().count() == 3
    result_pdf = search(
        index_df, vectors_df.where("vec_id % 20 = 0"), 10, block_size=60
    ).toPandas()
    hits = 0
    for query_id, neighbours in result_pdf.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        assert (
            list(neighbours["rank"]) == list(range(1, 11))
            and neighbours["score"].is_monotonic_decreasing
        )
        assert list(neighbours["score"]) == pytest.approx(
            scores[neighbours["vec_id"]], rel=1e-12
        )
        hits += len(set(neighbours["vec_id"]) & set(np.argsort(-scores)[:10]))
    assert hits >= 0.9 * 150 * 10


def test_search_probes_few_leaves_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, 32)), 50, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    segment = IndexSegment.of(np.arange(5000), vectors, IndexConfig())
    assert segment.leaves_to_open * segment.forest.leaves.shape[2] < 0.1 * len(vectors)
    assert all(set(tree.ravel()) == set(range(5000)) for tree in segment.forest.leaves)


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    random_vectors = np.random.default_rng(0).uniform(-1, 1, (400, 3)).tolist()
    vectors_df = table(
        spark,
        [
            *enumerate(random_vectors, 1000),
            *((vec_id, [3.1, 0.7, 2.3]) for vec_id in range(300)),
        ],
        VECTORS_SCHEMA,
    )
    result_df = search(
        build_index(vectors_df, IndexConfig(segment_values=600)),
        vectors_df.where("vec_id = 2"),
        5,
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        *[(1, [1.0, 0.0])] * 2,
        (2, [-2.0, 1.0]),
        (2, [9.0, 9.0]),
        (3, [1e30, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["score", "segment", "dimensions"], F.lit("own"))
    )
    assert sorted(
        map(tuple, search(build_index(vectors_df), vectors_df, 20).collect())
    ) == [
        (1, 1, 3, 1e30),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -2e30),
        (3, 1, 1, 1e30),
        (3, 2, 2, -2e30),
    ]


def test_search_handles_empty_index_or_queries(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_vector_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        search(build_index(empty_df), single_vector_df, 3).collect()
        == search(build_index(single_vector_df), empty_df, 3).collect()
        == []
    )
