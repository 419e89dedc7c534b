"""Test benchmark leak detection against a brute-force sliding-window scan."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import cache, reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candlemill.llm import decontamination
from candlemill.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from candlemill.operators import joins
from candlemill.workspace import materialise
from tests.compare import assert_same_rows
from tests.llm.samples import (
    make_edge_case_rows,
    generate_text,
    uses_python_workers,
    table,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_shingles(text: str | None) -> list[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]


@cache
def votes(shingle: tuple) -> np.ndarray:
    shingle_hash = reduce(
        lambda seed, word: xxh64_intdigest(word.encode(), seed), shingle, 42
    )
    return np.array([2 * (shingle_hash >> bit & 1) - 1 for bit in range(64)])


def find_leaks_brute_force(
    docs: list[tuple], items: list[tuple], config: MatchConfig
) -> list[tuple]:
    item_frequencies = Counter(
        shingle
        for text in {text for _, text in items}
        for shingle in set(extract_shingles(text))
    )

    def shingle_weight(shingle) -> int:
        return math.ceil(1000 / math.sqrt(item_frequencies[shingle] or 1))

    def compute_simhash(shingles: list) -> np.ndarray:
        return (
            sum(
                (
                    shingle_weight(shingle) * votes(shingle)
                    for shingle in shingles
                    if shingle in item_frequencies
                ),
                np.zeros(64),
            )
            > 0
        )

    def total_weight(shingle_counts: Counter) -> int:
        return sum(
            shingle_weight(shingle) * count for shingle, count in shingle_counts.items()
        )

    leaks = []
    for doc_id, text in set(docs):
        for item_id, item_shingles in (
            (item_id, extract_shingles(item_text))
            for item_id, item_text in set(items)
            if extract_shingles(item_text)
        ):
            doc_shingles, matches = extract_shingles(text), []
            for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
                window = doc_shingles[start : start + len(item_shingles)]
                similarity = total_weight(
                    Counter(window) & Counter(item_shingles)
                ) / total_weight(Counter(window) | Counter(item_shingles))
                if similarity >= config.min_similarity:
                    distance = int(
                        (
                            compute_simhash(window) != compute_simhash(item_shingles)
                        ).sum()
                    )
                    matches += [(start, len(window) + 4, distance, similarity)] * (
                        distance <= config.radius
                    )
            if matches:
                leaks.append(
                    (doc_id, item_id, *max(matches, key=lambda match: match[-1]))
                )
    return leaks


def sample() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    template = "which of the following is the right answer".split()
    items = [
        template + words(seed, count) for seed, count in enumerate([3, 12, 30, 30, 70])
    ]
    items += [words(9, 5), words(10, 6) * 4]
    docs = []
    for doc_id in range(70):
        leaked_words = list(items[doc_id % 7])[rng.choice([0, 0, 1, 3]) :]
        for _ in range(rng.choice([0, 0, 1, 2])):
            leaked_words[rng.randrange(len(leaked_words))] = "changed"
        prefix, suffix = (
            words(seed + doc_id, rng.choice([0, 15])) for seed in (100, 200)
        )
        docs.append(
            (
                doc_id,
                rng.choice([str, str.upper])(
                    rng.choice([" ", ",\n"]).join(prefix + leaked_words + suffix)
                ),
            )
        )
    items = [*enumerate(map(" ".join, items)), (20, None), (21, "too short to tell")]
    return [*docs, docs[0], (99, " ".join(template * 3)), *make_edge_case_rows()], [
        *items,
        items[1],
    ]


@pytest.mark.parametrize(
    ("matching", "broadcast_bytes"),
    [(MatchConfig(), 2**26), (MatchConfig(min_similarity=0.5, radius=7, blocks=4), -1)],
)
def test_find_leaks_matches_brute_force_scan(
    spark, monkeypatch, matching, broadcast_bytes
):
    def assert_native_and_materialise(df):
        assert not uses_python_workers(df)
        return materialise(df)

    monkeypatch.setattr(joins, "LARGEST_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "materialise", assert_native_and_materialise)
    docs, items = sample()
    expected = find_leaks_brute_force(docs, items, matching)
    assert len(expected) > 20 and min(leak[-1] for leak in expected) < 0.9
    leaks_df = assert_native_and_materialise(
        find_leaks(table(spark, docs), table(spark, items, ITEMS_SCHEMA), matching)
    )
    assert_same_rows(
        leaks_df.select("document.doc_id", *leaks_df.columns[1:]), expected
    )


def test_drops_only_contaminated_rows_with_long_documents_and_items(spark):
    short_text = generate_text(1, 20)
    long_words = words(2, 700)
    contaminated_rows = [
        (1, f"{generate_text(3, 100_000)} {short_text}"),
        (2, " ".join(long_words[200:500])),
        (None, short_text),
        (4, short_text),
    ]
    clean_rows = [
        (4, generate_text(4, 80)),
        (5, " ".join(long_words[:60])),
        *make_edge_case_rows(),
    ]
    docs_df = table(spark, contaminated_rows + clean_rows).withColumns(
        dict.fromkeys(["item_id", "document", "words"], F.lit("own"))
    )
    result_df = drop_contaminated(
        docs_df,
        table(spark, [(None, short_text), (2, " ".join(long_words))], ITEMS_SCHEMA),
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, "own", "own", "own") for row in clean_rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_leaks(table(spark, []), table(spark, rows, ITEMS_SCHEMA)).collect() == []
    )
    assert (
        drop_contaminated(table(spark, rows), table(spark, [], ITEMS_SCHEMA)).collect()
        == rows
    )
