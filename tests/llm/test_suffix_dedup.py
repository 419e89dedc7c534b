"""Test duplicate passage removal against a brute-force sliding-window scan."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlemill.llm.suffix_dedup import PassageConfig, remove_duplicate_spans
from tests.llm.samples import make_edge_case_rows, generate_text, table, words


def find_removed_positions_brute_force(
    rows: list[tuple], window_size: int
) -> dict[tuple, set[int]]:
    seen, removed_by_row = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        tokens, removed_by_row[row] = (row[1] or "").encode().split(), set()
        for start in range(len(tokens) - window_size + 1):
            if (window := tuple(tokens[start : start + window_size])) in seen:
                removed_by_row[row].update(range(start, start + window_size))
            seen.add(window)
    return removed_by_row


def assert_matches_brute_force(
    spark, rows: list[tuple], passages: PassageConfig
) -> None:
    removed_by_row = find_removed_positions_brute_force(rows, passages.min_words)
    assert any(removed_by_row.values())
    actual = remove_duplicate_spans(
        table(spark, rows).withColumn("original", F.col("text")), passages
    ).collect()
    assert Counter((row.doc_id, row.original) for row in actual) == Counter(rows)
    for row in actual:
        removed_positions = removed_by_row[row.doc_id, row.original]
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed_positions
        )
        assert row.removed_words == len(removed_positions)
        expected_words = [
            word
            for pos, word in enumerate((row.original or "").encode().split())
            if pos not in removed_positions
        ]
        assert (
            row.text.encode().split() == expected_words
            if removed_positions
            else row.text == row.original
        )


@pytest.mark.parametrize("share", [512, 3])
def test_removes_partially_duplicated_passages_with_edge_case_rows(
    spark, share, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(0)
    passages = [words(seed, 120) for seed in (1, 2, 3)]
    rows = []
    for doc_id in rng.sample(range(150), 150):
        start = rng.randint(0, 60)
        excerpt = rng.choice(passages)[
            start : start + rng.choice([49, 50, 51, 70, 120])
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *words(100 + doc_id, rng.randint(0, 40)),
                        *excerpt,
                        *words(400 + doc_id, 20),
                    ]
                ),
            )
        )
    assert_matches_brute_force(
        spark, rows + make_edge_case_rows(), PassageConfig(suffixes_per_share=share)
    )


@pytest.mark.parametrize(("length", "anchor"), [(9, 3), (8, 1), (7, 7)])
def test_removes_overlapping_matches_with_small_vocabulary(spark, length, anchor):
    rng = random.Random(length)
    texts = (
        " ".join(rng.choices(["a", "a\x01", "b"], [5, 1, 5], k=rng.randint(0, 60)))
        for _ in range(50)
    )
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        spark, rows, PassageConfig(length, anchor, suffixes_per_share=20)
    )


def test_removes_duplicate_span_at_end_of_long_document(spark):
    assert_matches_brute_force(
        spark,
        [
            (1, generate_text(1, 60)),
            (2, f"{generate_text(2, 250_000)} {generate_text(1, 60)}"),
        ],
        PassageConfig(),
    )


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, "p q r s"),
        (2, " é\n\np  q\tr s\nend "),
        (3, "start\np q r s\n"),
        (4, " p q r s "),
    ]
    docs_df = table(spark, rows).withColumns(
        dict.fromkeys(["spans", "document", "row", "removed_words"], F.lit("own"))
    )
    result_df = remove_duplicate_spans(docs_df, PassageConfig(4, 2)).select(
        "doc_id", "text", "removed_words", "spans", "document", "row"
    )
    expected = [(1, "p q r s", 0), (2, " é\n\nend ", 4), (3, "start", 4), (4, "", 4)]
    assert sorted(map(tuple, result_df.collect())) == [
        (*row, "own", "own", "own") for row in expected
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_spans(table(spark, [])).collect() == []
