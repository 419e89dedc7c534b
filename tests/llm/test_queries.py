"""Test the corpus jobs on the sample tables and the pipeline on synthetic cases."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlemill.cli import main
from candlemill.jobs import get_module_jobs
from candlemill.llm import queries
from candlemill.llm.pieces import PieceModel, with_decoded_text
from candlemill.sources.tables import table_path
from candlemill.workspace import materialise
from tests.llm.samples import generate_text, table
from tests.llm.test_simhash import fingerprint
from tests.llm.test_suffix_dedup import find_removed_positions_brute_force

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def sample(sample_dir: str, table_name: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(table_path(sample_dir, table_name))


def run_and_join_documents(spark, sample_dir: str, job) -> pd.DataFrame:
    result_pdf = job(spark, sample_dir).toPandas()
    docs_pdf = sample(sample_dir)
    assert sorted(result_pdf["doc_id"]) == sorted(docs_pdf["doc_id"])
    return docs_pdf.merge(result_pdf, on="doc_id", suffixes=("", "_out"))


def assign_hash_folds(pdf: pd.DataFrame, num_folds: int) -> pd.Series:
    return pdf["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds
    )


def test_resampling_prefers_high_quality_documents(spark, larger_sample_dir):
    pdf = run_and_join_documents(
        spark, larger_sample_dir, queries.importance_resampling
    )
    selection_rates = (
        pdf.merge(sample(larger_sample_dir, "labels"))
        .groupby("quality")["selected"]
        .mean()
    )
    assert selection_rates[0] < 0.3 and selection_rates[1] > 0.95


def test_shard_manifest_has_expected_sizes_checksums_and_assignments(spark, sample_dir):
    pdf = run_and_join_documents(spark, sample_dir, queries.rendezvous_shards)
    assert list(pdf["size"]) == [len(text.encode()) + 16 for text in pdf["text"]]
    assert list(pdf["text_crc32"]) == [
        zlib.crc32(text.encode()) for text in pdf["text"]
    ]
    assert pdf["shard"].between(0, 39).all() and set(
        pdf.query("shard != grown_shard")["grown_shard"]
    ) == {40}


def test_repeated_passages_match_brute_force(spark, sample_dir):
    pdf = run_and_join_documents(spark, sample_dir, queries.repeated_passages)
    docs = list(zip(pdf["doc_id"], pdf["text"]))
    removed_positions = find_removed_positions_brute_force(docs, 50)
    assert list(pdf["removed_words"]) == [len(removed_positions[doc]) for doc in docs]


def test_piece_encoding_round_trips_and_compresses_text(spark, sample_dir):
    pdf = run_and_join_documents(spark, sample_dir, queries.piece_encoding)
    assert pdf["round_trip"].all() and pdf["n_pieces"].sum() < pdf["n_chars"].sum() / 2


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    pdf = run_and_join_documents(spark, sample_dir, queries.language_model_scores)
    assert list(pdf["held_out"]) == list(assign_hash_folds(pdf, 10) == 0)
    assert list(pdf["n_tokens"]) == [
        len(text.encode().split()) + 1 for text in pdf["text"]
    ]
    assert set(pdf["train_tokens"]) == {pdf.query("not held_out")["n_tokens"].sum()}

    encoded_pdf = pdf.merge(
        queries.piece_encoding(spark, sample_dir).toPandas(), on="doc_id"
    )
    train_counts = Counter(
        np.concatenate(list(encoded_pdf.query("not held_out")["piece_ids"]))
    )
    held_out_pieces = np.concatenate(list(encoded_pdf.query("held_out")["piece_ids"]))
    unigram_score = sum(
        math.log10((train_counts[piece] + 1) / train_counts.total())
        for piece in held_out_pieces
    )
    assert 0.9 * unigram_score < pdf.query("held_out")["score"].sum() < 0


def test_nearest_neighbours_have_high_recall(spark, sample_dir):
    embeddings_pdf = sample(sample_dir, "embeddings")
    ids = embeddings_pdf["vec_id"].to_numpy()
    vectors = np.stack(embeddings_pdf["embedding"]).astype(float)
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    expected = {
        (ids[row], neighbour_id)
        for row in np.flatnonzero(ids % 20 == 0)
        for neighbour_id in ids[np.argsort(-scores[row])[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.find_nearest_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_language_identification_is_accurate_on_held_out_documents(spark, sample_dir):
    pdf = run_and_join_documents(spark, sample_dir, queries.language_identification)
    assert list(pdf["held_out"]) == list(assign_hash_folds(pdf, 3) == 1)
    assert pdf.query("held_out").eval("lang == lang_pred").mean() > 0.95


def test_near_duplicates_match_reference_fingerprints_and_group_identical_texts(
    spark, sample_dir
):
    pdf = run_and_join_documents(spark, sample_dir, queries.near_duplicates)
    assert list(pdf["fingerprint"]) == [
        f"{fingerprint(text):016x}" for text in pdf["text"]
    ]
    assert pdf.groupby("text")["component_id"].nunique().max() == 1


def test_benchmark_leaks_match_substring_search(spark, sample_dir):
    docs = sample(sample_dir).itertuples()
    items = list(sample(sample_dir, "benchmark").itertuples())
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text.lower() in doc.text.lower()
    }
    assert (
        expected
        and {
            row[:2] for row in queries.find_benchmark_leaks(spark, sample_dir).collect()
        }
        == expected
    )


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    path_args = ["--data", sample_dir, "--output", str(tmp_path)]
    main(
        ["rendezvous_shards", *path_args, "--shards", "3", "--save"],
        spark,
        get_module_jobs(queries),
    )
    assert set(
        pd.read_parquet(tmp_path / "results" / "rendezvous_shards")["shard"]
    ) == {0, 1, 2}


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    benchmark_df = table(
        spark, [(1, generate_text(50, 20))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(table_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_each_pipeline_stage_removes_expected_documents(spark, corpus_dir):
    passage = generate_text(60, 55)
    clean_texts = {
        1: generate_text(1, 200),
        2: f"{generate_text(2, 200)} {passage}",
        None: generate_text(3, 30_000),
    }
    dirty_texts = {
        10: None,
        11: "",
        12: "12 34",
        20: clean_texts[1].upper(),
        30: passage,
        31: f"{passage} {generate_text(31, 150)}",
        40: f"{generate_text(40, 90)} {generate_text(50, 20)}",
    }
    texts = [*clean_texts.items(), *dirty_texts.items(), (1, clean_texts[1])]
    rows = [
        (doc_id, text, None if doc_id == 2 else "xa", None, len(text or ""))
        for doc_id, text in texts
    ]
    colliding_columns = dict.fromkeys(
        [
            "score",
            "lang_pred",
            "fingerprint",
            "removed_words",
            "rest",
            "row",
            "document",
        ],
        "own",
    )
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(value) for name, value in colliding_columns.items()}
    )
    remaining_ids = Counter(doc_id for doc_id, _ in texts)
    expected_dtypes = docs_df.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12], [1, 20], [30], [40]]
    ):
        docs_df, remaining_ids = materialise(
            stage(spark, docs_df, corpus_dir)
        ), remaining_ids - Counter(removed_ids)
        assert (
            docs_df.dtypes == expected_dtypes
            and Counter(row.doc_id for row in docs_df.collect()) == remaining_ids
        )

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    decoded_rows = with_decoded_text(encoded_df, PieceModel.load()).collect()
    assert {row.doc_id: row.text for row in decoded_rows} == clean_texts | {
        31: generate_text(31, 150)
    }
    assert all(
        row.n_chars == len(row.text)
        and colliding_columns.items() <= row.asDict().items()
        for row in decoded_rows
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        table_path(corpus_dir, "documents")
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
