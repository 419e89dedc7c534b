"""Test language identification against reference profiles of unhashed character n-grams."""

from __future__ import annotations

from collections import Counter
from functools import reduce
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from candlemill.llm import language
from candlemill.llm.arrays import GOLDEN_GAMMA
from candlemill.llm.language import (
    fit_profiles,
    filter_identified_language,
    with_language,
)
from tests.llm.samples import SYLLABLES, make_edge_case_rows, generate_text, table

PROFILE_SIZE = 60
LABELLED_TEXTS = [
    (generate_text(seed, 200, lang), lang) for lang in SYLLABLES for seed in range(3)
]


def profile(text: str) -> dict[str, int]:
    padded_words = (
        f" {''.join(run)} "
        for is_letter, run in groupby(text.lower(), str.isalpha)
        if is_letter
    )
    ngram_counts = Counter(
        word[start : start + n]
        for word in padded_words
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    )
    del ngram_counts[" "]

    def sort_key(ngram: str) -> tuple[int, int]:
        return -ngram_counts[ngram], reduce(
            lambda acc, char: (acc + ord(char)) * int(GOLDEN_GAMMA) % 2**64, ngram, 0
        )

    return {
        ngram: rank
        for rank, ngram in enumerate(sorted(ngram_counts, key=sort_key)[:PROFILE_SIZE])
    }


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*LABELLED_TEXTS, (None, "xa"), ("unlabelled", None), ("123", "digits")]
    return fit_profiles(table(spark, rows, "text string, lang string"), PROFILE_SIZE)


def test_predicts_language_and_out_of_place_score_for_unseen_texts(spark, profiles):
    reference_profiles = {
        lang: profile(" ".join(text for text, label in LABELLED_TEXTS if label == lang))
        for lang in SYLLABLES
    }
    rows = [
        (lang, f"{generate_text(count, count, lang).title()}, 42!")
        for lang in SYLLABLES
        for count in (8, 50, 30_000)
    ]
    for row in with_language(
        table(spark, rows, "truth string, text string"), profiles
    ).collect():
        doc_profile, lang_profile = profile(row.text), reference_profiles[row.truth]
        distance = sum(
            abs(rank - lang_profile[ngram]) if ngram in lang_profile else PROFILE_SIZE
            for ngram, rank in doc_profile.items()
        )
        assert (row.lang_pred, row.score) == (
            row.truth,
            pytest.approx(1 - distance / PROFILE_SIZE / len(doc_profile)),
        )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = [*make_edge_case_rows(), (1, "́"), (2, "漢字")]
    predictions = with_language(
        table(spark, rows).withColumn("score", F.lit("own")), profiles
    ).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    for row in predictions:
        assert (
            (row.lang_pred in SYLLABLES)
            if any(map(str.isalpha, row.text or ""))
            else row.lang_pred == "und"
        )
        assert 0 <= row.score <= (row.lang_pred != "und")
    assert [row[-2:] for row in predictions if row.doc_id == 2] == [("xa", 0)]


def test_filter_drops_only_unknown_languages_and_texts_without_letters(spark, profiles):
    valid_rows = [
        (1, generate_text(5, 30, "xb")),
        (1, generate_text(5, 30, "xb")),
        (None, generate_text(6, 30, "xc")),
    ]
    docs_df = table(
        spark, [*valid_rows, (2, "漢字 漢字"), (3, "12 34"), (4, None)]
    ).withColumn("lang_pred", F.lit("own"))
    assert Counter(
        map(tuple, filter_identified_language(docs_df, profiles).collect())
    ) == Counter((*row, "own") for row in valid_rows)
    assert filter_identified_language(table(spark, []), profiles).collect() == []


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(spark):
    empty_profiles = fit_profiles(table(spark, [], "text string, lang string"))
    docs_df = table(spark, [(1, "word"), (2, "7")])
    assert [row[-2:] for row in with_language(docs_df, empty_profiles).collect()] == [
        ("und", 0)
    ] * 2
    assert filter_identified_language(docs_df, empty_profiles).collect() == [
        (1, "word")
    ]


def test_fit_profiles_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_profiles(table(spark, LABELLED_TEXTS, "text string, lang string"))
