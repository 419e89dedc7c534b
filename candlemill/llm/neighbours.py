"""Approximate nearest neighbour search by inner product, over an index of any size.

Vectors are hash-partitioned by id into segments of bounded size, each with its own random-projection forest, so
duplicate vectors cannot skew a task. Every query block searches every segment, the candidates from the visited leaves
are reranked exactly, and the per-segment top-k results are merged.

The number of leaves to visit is calibrated per segment: a sample of its own vectors is checked against brute-force
search to find how many leaves are needed to reach the target recall.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.arrays import lengths_to_offsets, ranges
from candlemill.llm.forest import Forest
from candlemill.llm.frames import join_materialised
from candlemill.workspace import materialise

# Each segment is replicated to every query block, so blocks must be large enough to amortise that cost.
QUERIES_PER_BLOCK = 4096
# Segments are stored in small parts because Parquet is read in batches of thousands of rows.
PART_BYTES = 2**14


@dataclass(frozen=True)
class IndexConfig:
    """Index build parameters. A segment holds about ``segment_values`` vector components."""

    trees: int = 32
    segment_values: int = 2**21
    recall: float = 0.96
    recall_at: int = 20
    recall_probes: int = 128
    seed: int = 0


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> DataFrame:
    """Build an index of (``vec_id``, ``embedding``) rows as a materialised DataFrame that can be saved and reloaded.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite component. Duplicate
    ids keep the smallest vector. Vectors of different dimensions are indexed separately.
    """

    def build_segment(rows: pa.Table) -> pa.Table:
        segment = IndexSegment.of(
            rows["vec_id"].to_numpy(), _to_embedding_matrix(rows), config
        )
        serialised = segment.to_bytes(
            rows["embedding"].type.value_type.to_pandas_dtype()
        )
        parts = [
            serialised[start : start + PART_BYTES]
            for start in range(0, len(serialised), PART_BYTES)
        ]
        keys = {
            name: pa.repeat(rows[name][0], len(parts))
            for name in ("dimensions", "segment")
        }
        return pa.table({**keys, "part": range(len(parts)), "content": parts})

    segments = _partition_valid_vectors(
        vectors, "segment", F.lit(config.segment_values) / F.col("dimensions")
    )
    schema = "dimensions int, segment bigint, part bigint, content binary"
    return materialise(
        segments.groupBy("dimensions", "segment").applyInArrow(build_segment, schema)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_size: int = QUERIES_PER_BLOCK
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches found per query.

    Queries have the same schema and validation rules as the input of :func:`build_index`. Each query is searched
    against all vectors of the same dimension, excluding its own id, and returns fewer than ``k`` rows only if there
    are too few such vectors. Scores are exact double-precision inner products, with ties broken by the smaller id.
    The result is empty if either input is empty.
    """

    def search_segment(parts: pa.Table, block: pa.Table) -> pa.Table:
        segment = IndexSegment.from_bytes(
            b"".join(parts.sort_by("part")["content"].to_pylist())
        )
        query_ids = block["vec_id"].to_numpy()
        ids, scores = zip(
            *(
                segment.nearest(query, qid, k)
                for query, qid in zip(_to_embedding_matrix(block), query_ids)
            )
        )
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.table(
            {
                "query_id": repeated_query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    blocks = _partition_valid_vectors(queries, "block", F.lit(block_size))
    group_keys = ["dimensions", "segment", "block"]
    index_copies = join_materialised(
        index,
        materialise(blocks.select("dimensions", "block").distinct()),
        ["dimensions"],
    )
    query_copies = join_materialised(
        blocks,
        materialise(index.select("dimensions", "segment").distinct()),
        ["dimensions"],
    )
    cogrouped = index_copies.groupBy(*group_keys).cogroup(
        query_copies.toDF(*query_copies.columns).groupBy(*group_keys)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(
            search_segment, "query_id bigint, vec_id bigint, score double"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class IndexSegment:
    """Deduplicated vectors and their forest. Vector ``i`` has the ascending ids ``ids[bounds[i]:bounds[i + 1]]``."""

    vectors: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    leaves_to_open: int
    forest: Forest

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, config: IndexConfig
    ) -> IndexSegment:
        """Build the forest and calibrate the number of leaves to visit per search."""
        distinct, inverse, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        # An extra coordinate maps all points onto a sphere, where maximum inner product means minimum distance.
        scaled = distinct / np.abs(distinct).max()
        squared_norms = (scaled * scaled).sum(axis=1)
        points = np.column_stack(
            (scaled, np.sqrt(squared_norms.max() - squared_norms))
        ) / math.sqrt(squared_norms.max())
        rng = np.random.default_rng(config.seed)
        forest = Forest.grow(
            points.astype(np.float32), config.trees, math.isqrt(len(points)) + 1, rng
        )
        segment = cls(
            distinct,
            ids[np.lexsort((ids, inverse))],
            lengths_to_offsets(counts),
            1,
            forest,
        )
        probes = rng.permutation(len(distinct))[: config.recall_probes]
        leaf_counts = np.concatenate(
            [segment._leaves_until_found(probe, config.recall_at) for probe in probes]
        )
        return replace(
            segment,
            leaves_to_open=math.ceil(
                np.quantile(np.append(leaf_counts, 1), config.recall)
            ),
        )

    @classmethod
    def from_bytes(cls, serialised: bytes) -> IndexSegment:
        """Deserialise a segment written by :meth:`to_bytes`."""
        vectors, ids, bounds, leaves_to_open, *forest_arrays = np.load(
            io.BytesIO(serialised)
        ).values()
        return cls(
            vectors.astype(np.float64),
            ids,
            bounds,
            int(leaves_to_open),
            Forest(*forest_arrays),
        )

    def to_bytes(self, vector_dtype: np.dtype) -> bytes:
        """Serialise the segment in NumPy's ``.npz`` format, storing the vectors in their original dtype."""
        buffer = io.BytesIO()
        vectors = self.vectors.astype(vector_dtype)
        np.savez(
            buffer,
            vectors,
            self.ids,
            self.bounds,
            self.leaves_to_open,
            *vars(self.forest).values(),
        )
        return buffer.getvalue()

    def nearest(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates in the leaves nearest to the query."""
        is_candidate = np.zeros(len(self.vectors), bool)
        n_leaves = self.leaves_to_open
        while np.count_nonzero(is_candidate) < min(k + 1, len(self.vectors)):
            is_candidate[
                self.forest.points_of_leaves(_normalise_query(query), n_leaves)
            ] = True
            n_leaves *= 2
        candidates = np.flatnonzero(is_candidate)
        # Unlike a matrix product, vecdot scores equal vectors identically regardless of position, preserving ties.
        scores = np.vecdot(self.vectors[candidates], query)
        is_top = scores >= np.sort(scores)[-k - 1 :][0]
        id_counts = np.minimum(
            self.bounds[candidates[is_top] + 1] - self.bounds[candidates[is_top]], k + 1
        )
        ids = self.ids[ranges(self.bounds[candidates[is_top]], id_counts)]
        scores = np.repeat(scores[is_top], id_counts)
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != query_id][:k]
        return ids[order], scores[order]

    def _leaves_until_found(self, probe: int, k: int) -> np.ndarray:
        """Return the number of leaves a search must visit to find each true neighbour of the probe vector."""
        by_score = np.argsort(-(self.vectors @ self.vectors[probe]))
        true_neighbours = by_score[by_score != probe][:k]
        n_leaves = len(self.forest.leaves)
        while True:
            leaf_points = self.forest.points_of_leaves(
                _normalise_query(self.vectors[probe]), n_leaves
            )
            leaf_indices, positions = np.nonzero(np.isin(leaf_points, true_neighbours))
            retrieved, first_indices = np.unique(
                leaf_points[leaf_indices, positions], return_index=True
            )
            if len(retrieved) == len(true_neighbours):
                return leaf_indices[first_indices] + 1
            n_leaves *= 4


def _partition_valid_vectors(
    df: DataFrame, bucket_col: str, bucket_size: Column
) -> DataFrame:
    """Drop invalid rows, deduplicate by id, and add ``dimensions`` and the id's hash bucket as ``bucket_col``."""
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    valid_df = materialise(
        df.where(F.col("vec_id").isNotNull() & is_valid)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
        .withColumn("dimensions", F.size(vector))
    )
    bucket_counts = materialise(
        valid_df.groupBy("dimensions").agg(
            F.ceil(F.count("*") / bucket_size).alias("shares")
        )
    )
    return join_materialised(valid_df, bucket_counts, ["dimensions"]).withColumn(
        bucket_col, F.pmod(F.xxhash64("vec_id"), "shares")
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(rows.num_rows, -1)
    )


def _normalise_query(query: np.ndarray) -> np.ndarray:
    scaled = query / np.abs(query).max()
    return np.append(scaled / np.linalg.norm(scaled), 0).astype(np.float32)
