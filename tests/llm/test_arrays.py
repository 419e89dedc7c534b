"""Test the vectorised batch helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm.arrays import TokenSpans, iter_slices_by_size
from candlemill.llm.components import compute_star_edges
from candlemill.llm.frames import with_kernel_columns
from candlemill.llm.trie import END, NONE, DoubleArrayTrie
from tests.llm.samples import table


@given(
    st.lists(st.none() | st.text("ab é\n\t\x00 ", max_size=40), min_size=2, max_size=6)
)
def test_token_spans_match_whitespace_split_and_hash_consistently(texts):
    tokens = TokenSpans.of(pa.array(texts, pa.string())[1:])
    actual = [
        tokens.data[start : start + length]
        for start, length in zip(tokens.starts, tokens.lengths)
    ]
    expected = [
        (row, word)
        for row, text in enumerate(texts[1:])
        for word in (text or "").encode().split()
    ]
    assert list(zip(tokens.owners(), actual)) == expected
    assert (
        len(set(actual))
        == len(set(tokens.hashes()))
        == len(set(zip(actual, tokens.hashes())))
    )


def test_slices_cover_all_items_and_isolate_oversized_ones():
    assert list(iter_slices_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@given(
    st.sets(st.text("ab\x00ÿ", min_size=1, max_size=4), max_size=30),
    st.text("ab\x00ÿc", min_size=1, max_size=20),
)
def test_trie_matches_brute_force_substring_search(keys, text):
    values = {key.encode(): index for index, key in enumerate(keys)}
    data = text.encode()
    matches = DoubleArrayTrie.of(values).matches(np.array([*data, END])[:, None])
    actual = {
        (start, length, value)
        for length, pair in enumerate(matches, 1)
        for start, value in zip(*pair)
    }
    occurrences = (
        (offset, key)
        for key in values
        for offset in range(len(data))
        if data.startswith(key, offset)
    )
    assert {match for match in actual if match[2] != NONE} == {
        (offset, len(key), values[key]) for offset, key in occurrences
    }


def test_star_edges_point_to_smallest_node_in_each_component():
    nodes, roots = compute_star_edges(
        np.array([9, 7, 5, -4, 20, 30]), np.array([7, 8, 8, 3, 20, 3])
    )
    assert dict(zip(nodes, roots)) == {7: 5, 8: 5, 9: 5, 3: -4, 30: -4}


def test_kernel_column_replaces_existing_column_and_is_evaluated_once(spark):
    input_df = table(
        spark, [("abc", "old", 1), (None, "old", 2)], "text string, N string, `a.b` int"
    )
    result_df = with_kernel_columns(
        input_df, lambda texts: [texts.is_null()], ["text"], "n boolean", chunk_bytes=1
    ).filter("NOT n")
    assert result_df.collect()[0].asDict() == {"text": "abc", "a.b": 1, "n": False}
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
