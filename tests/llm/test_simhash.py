"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candlemill.llm.components import find_component_roots
from candlemill.llm.simhash import (
    Ring,
    drop_near_duplicates,
    find_fingerprint_roots,
    find_near_duplicate_groups,
)
from candlemill.operators import joins
from tests.llm.samples import make_edge_case_rows, generate_text, table, words


def fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(tokens) - 3, 1) if tokens else 0)
    hashes = [
        xxh64_intdigest(" ".join(tokens[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_groups_brute_force(fingerprints, max_distance: int = 4) -> dict[int, set[int]]:
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def make_corpus() -> list[tuple]:
    base_words = words(1, 900)
    near_duplicates = [
        " ".join(base_words[: 900 - 12 * step] + words(2, 12 * step))
        for step in range(25)
    ]
    texts = [
        *near_duplicates,
        near_duplicates[3].upper().replace(" ", "\n "),
        *(generate_text(seed, 50) for seed in range(10, 40)),
    ]
    return [*enumerate(texts), *make_edge_case_rows(), (None, near_duplicates[0])]


@pytest.mark.parametrize("distance", range(7))
@pytest.mark.parametrize("fingerprints", [0, 10**9, 10**11])
def test_blocking_keys_and_chain_filter_have_no_false_negatives(distance, fingerprints):
    ring = Ring.sized_for(fingerprints, distance)
    segment_bits = [
        [bit for bit in range(64) if mask >> bit & 1]
        for mask in ring.segment_masks.tolist()
    ]
    flip_counts = map(
        Counter, combinations_with_replacement(range(ring.segments), distance)
    )
    flip_masks = [
        sum(
            1 << bit
            for segment, count in counts.items()
            for bit in segment_bits[segment][:count]
        )
        for counts in flip_counts
    ]
    xor_masks = np.array(flip_masks, np.uint64).view(np.int64)
    assert ring.has_viable_chain(xor_masks).all()
    assert ((xor_masks[:, None] & np.array(ring.key_masks())) == 0).any(axis=1).all()


def test_chain_filter_prunes_most_random_key_collisions():
    ring = Ring.sized_for(1000, 4)
    xor_masks = np.random.default_rng(0).integers(
        -(2**63), 2**63, (200, 1)
    ) & ~np.array(ring.key_masks())
    assert ring.has_viable_chain(xor_masks.ravel()).mean() < 0.05


def test_groups_match_brute_force(spark):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in make_corpus()]
    groups = find_groups_brute_force(fp for _, fp in rows)
    assert max(map(len, groups.values())) > 5

    def get_min_doc_id(fp):
        return min(
            (
                doc_id
                for doc_id, other_fp in rows
                if other_fp in groups[fp] and doc_id is not None
            ),
            default=None,
        )

    actual = find_near_duplicate_groups(table(spark, make_corpus())).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter((doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in rows)


@pytest.mark.parametrize("block_size", [3, 64])
def test_splitting_dense_group_into_blocks_preserves_connectivity(spark, block_size):
    rng = random.Random(0)
    fingerprints = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(range(30), rng.randint(0, 8)))
        for _ in range(700)
    }
    roots_df = find_fingerprint_roots(
        table(spark, zip(fingerprints), "fingerprint bigint"),
        Ring.sized_for(700, 4),
        block_size,
    )
    expected = {
        fp: min(group)
        for fp, group in find_groups_brute_force(fingerprints).items()
        if fp != min(group)
    }
    assert dict(roots_df.collect()) == expected


def test_connected_components_of_long_path_without_broadcast_joins(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "LARGEST_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    path = random.Random(0).sample(range(100), 100)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])] + [(201, 200)]
    roots_df = find_component_roots(table(spark, edges, "node bigint, smaller bigint"))
    assert dict(roots_df.collect()) == {**dict.fromkeys(range(1, 100), 0), 201: 200}


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 60)
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (None, "alone"),
        (9, None),
        (8, ""),
    ]
    docs_df = table(spark, rows).withColumns(
        dict.fromkeys(["fingerprint", "document", "row", "root"], F.lit("own"))
    )
    expected = [(3, text_a.upper()), (7, text_b), (None, "alone"), (8, "")]
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == Counter(
        (*row, *["own"] * 4) for row in expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
