"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonring similarity search (Qin and Xiao 2018).

The 64 bits are split into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d`` bits, there is
a starting segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits. This is
used twice: the segments that must match in such a chain form the bucket keys for candidate generation, and the chain's
distance budgets prune candidates before the full Hamming distance is computed. Neither step causes false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candlemill.llm.arrays import ranges, iter_slices_by_size
from candlemill.llm.components import find_component_roots, compute_star_edges
from candlemill.llm.frames import (
    document_key,
    join_materialised,
    pack_rows_with_key,
    with_kernel_columns,
)
from candlemill.operators.joins import lookup_join
from candlemill.workspace import materialise

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

FINGERPRINTS_PER_BLOCK = 1024
PROBES_PER_BLOCK = 32
PAIRS_PER_BATCH = 2**19


@dataclass(frozen=True)
class Ring:
    """Pigeonring search parameters: the maximum Hamming distance, the number of segments and the chain length."""

    max_distance: int
    segments: int
    chain: int

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance < self.segments <= FINGERPRINT_BITS
            or not 0 < self.chain <= self.segments
        ):
            raise ValueError(
                "A ring needs more segments than bits may differ, and a chain that fits into it."
            )

    @classmethod
    def sized_for(cls, num_fingerprints: int, max_distance: int) -> Ring:
        """Return a ring with at least as many possible keys as fingerprints, so that random collisions are rare.

        The ring size does not affect which edges are found. More segments give longer keys, but also more of them.
        """
        num_matching = 3
        while (
            2 ** (FINGERPRINT_BITS * num_matching // (max_distance + num_matching))
            < num_fingerprints
        ):
            num_matching += 1
        segments = max_distance + num_matching
        chain_length = min(
            n
            for n in range(1, segments + 1)
            if n - n * max_distance // segments >= num_matching
        )
        return cls(max_distance, segments, chain_length)

    @property
    def budgets(self) -> list[int]:
        """The maximum number of differing bits in the first 1, 2, ... segments of a chain."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.chain + 1)
        ]

    @property
    def segment_masks(self) -> np.ndarray:
        """The bitmask of each segment."""
        bounds = [
            FINGERPRINT_BITS * i // self.segments for i in range(self.segments + 1)
        ]
        return np.array(
            [2**high - 2**low for low, high in pairwise(bounds)], np.uint64
        ).view(np.int64)

    def key_masks(self) -> list[int]:
        """Return masks of the matching bits for each chain start and each set of differing segments within budget."""
        budgets, masks = self.budgets, set()
        for start in range(self.segments):
            chain_masks = np.roll(self.segment_masks, -start)[: self.chain]
            for mismatches in combinations(range(self.chain), budgets[-1]):
                if all(
                    distance <= budgets[index]
                    for distance, index in enumerate(mismatches, 1)
                ):
                    masks.add(
                        int(np.bitwise_or.reduce(np.delete(chain_masks, mismatches)))
                    )
        return sorted(masks)

    def has_viable_chain(self, xor_values: np.ndarray) -> np.ndarray:
        """Return, for each XOR of two fingerprints, whether any chain stays within all of its distance budgets."""
        segment_distances = [
            np.bitwise_count((xor_values & mask).view(np.uint64))
            for mask in self.segment_masks
        ]
        any_viable = np.zeros(len(xor_values), bool)
        for start in range(self.segments):
            distance, is_viable = 0, True
            for step, budget in enumerate(self.budgets):
                distance = distance + segment_distances[(start + step) % self.segments]
                is_viable = is_viable & (distance <= budget)
            any_viable |= is_viable
        return any_viable


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in more than half of a text's XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle is treated as one shingle;
    a null or blank text has fingerprint zero.
    """
    return with_kernel_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        ["text"],
        "fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts are matched like any others. Duplicate rows are preserved. ``component_id`` is null only if
    every id in the group is null. Empty input produces empty output.
    """
    grouped = materialise(_assign_duplicate_groups(docs, shingle_words, max_distance))
    component_ids = grouped.groupBy("root").agg(
        F.min("document.doc_id").alias("component_id")
    )
    return lookup_join(grouped, component_ids, ["root"]).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group from :func:`find_near_duplicate_groups`."""
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document")
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance).groupBy("root")
    canonical_keys = materialise(
        groups.agg(F.min(sort_key)["document"].alias("document")).select("document")
    )
    return (
        pack_rows_with_key(docs)
        .dropDuplicates(["document"])
        .join(canonical_keys, "document")
        .select("row.*")
    )


def find_fingerprint_roots(
    fingerprints: DataFrame, ring: Ring, block_size: int = FINGERPRINTS_PER_BLOCK
) -> DataFrame:
    """Map each distinct non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its connected component.

    Buckets larger than ``block_size`` are split into blocks, which are first searched independently. This connects
    most of a dense group. Pairs within a bucket's largest component are then redundant, so only the outliers outside
    that component are compared with every block. The result is exact, but avoids quadratic cost for dense groups.
    """
    masks = F.lit(ring.key_masks()).cast("array<bigint>")
    bucketed = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    # Bucket sizes only determine the number of blocks, so a sample-based estimate is sufficient.
    sample_modulus = max(1, block_size // PROBES_PER_BLOCK)
    sample = bucketed.filter(F.pmod(F.hash("fingerprint"), F.lit(sample_modulus)) == 0)
    large_buckets = materialise(
        _count_blocks(sample, block_size / sample_modulus, "blocks").filter(
            F.col("blocks") > 1
        )
    )
    salted = join_materialised(bucketed, large_buckets, ["bucket"], "left").withColumn(
        "block", _block("blocks")
    )
    edges = _find_tile_edges(
        salted.withColumn("seeks", F.lit(True)), ["bucket", "block"], ring
    )
    roots = find_component_roots(edges).toDF("fingerprint", "root")
    if large_buckets.isEmpty():
        return roots
    outlier_edges = _find_outlier_edges(
        materialise(_with_roots(salted.dropna(), roots)), ring, block_size
    )
    return find_component_roots(outlier_edges.union(roots)).toDF("fingerprint", "root")


def _find_outlier_edges(members: DataFrame, ring: Ring, block_size: int) -> DataFrame:
    """Find edges between each large bucket's outliers and all its members, using one tile per pair of blocks."""
    component_sizes = members.groupBy("bucket", "root").count()
    largest_components = materialise(
        component_sizes.groupBy("bucket").agg(F.max_by("root", "count").alias("root"))
    )
    outliers = materialise(
        join_materialised(members, largest_components, ["bucket", "root"], "anti")
    )
    counts = materialise(_count_blocks(outliers, block_size, "stray_blocks"))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    queries = join_materialised(outliers, counts, ["bucket"]).withColumn(
        "stray_block", _block("stray_blocks")
    )
    targets = join_materialised(members, counts, ["bucket"]).withColumn(
        "stray_block", explode_blocks("stray_blocks")
    )
    tiled = queries.withColumn("block", explode_blocks("blocks")).withColumn(
        "seeks", F.lit(True)
    )
    tiled = tiled.unionByName(targets.withColumn("seeks", F.lit(False)))
    return _find_tile_edges(tiled, ["bucket", "block", "stray_block"], ring)


def _find_tile_edges(tiled: DataFrame, tile_keys: list[str], ring: Ring) -> DataFrame:
    """Return edges (``node``, ``smaller``) connecting each query (``seeks``) to its near-duplicates in the tile."""
    queries, targets = (
        F.collect_list(F.when(F.col("seeks") == flag, F.col("fingerprint")))
        for flag in (True, False)
    )
    # Most tiles have a single member, so partial aggregation before the shuffle would only add a sort.
    return (
        tiled.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.concat(queries, targets).alias("members"),
            F.size(queries).alias("seekers"),
        )
        .filter(F.size("members") > 1)
        .drop(*tile_keys)
        .mapInArrow(
            partial(_compute_edge_batches, ring=ring), "node bigint, smaller bigint"
        )
    )


def _count_blocks(df: DataFrame, rows_per_block: float, output_col: str) -> DataFrame:
    return df.groupBy("bucket").agg(
        F.ceil(F.count("*") / rows_per_block).alias(output_col)
    )


def _block(count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "fingerprint"), count_col)


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return join_materialised(df, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and ``root``, the representative fingerprint of its group."""
    hashed = materialise(
        with_fingerprints(docs.select(document_key(), "text"), shingle_words).drop(
            "text"
        )
    )
    distinct = materialise(hashed.select("fingerprint").distinct())
    return _with_roots(
        hashed,
        find_fingerprint_roots(
            distinct, Ring.sized_for(distinct.count(), max_distance)
        ),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return [np.packbits(majority_bits).view(np.int64)]


def _compute_edge_batches(
    batches: Iterator[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    """Filter candidate pairs by chain budgets, then by Hamming distance, and reduce the matches to star edges."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        next_idx = np.arange(1, len(members) + 1)
        position = ranges(0, sizes)
        n_pairs = (np.repeat(sizes, sizes) - position - 1) * (
            position < np.repeat(batch["seekers"].to_numpy(), sizes)
        )
        for chunk in iter_slices_by_size(n_pairs, PAIRS_PER_BATCH):
            left = np.repeat(members[chunk], n_pairs[chunk])
            right = members[ranges(next_idx[chunk], n_pairs[chunk])]
            is_viable = ring.has_viable_chain(left ^ right)
            left, right = left[is_viable], right[is_viable]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= ring.max_distance
            )
            yield pa.record_batch(
                list(compute_star_edges(left[is_match], right[is_match])),
                names=["node", "smaller"],
            )
