"""Five-stage pipeline that converts raw documents into SentencePiece token ids for training.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. All but the last
preserve the input columns. Nulls, duplicate rows and empty input are handled as documented by each operator, and
extra columns pass through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import decontamination, language, pieces, simhash, suffix_dedup
from candlemill.llm.queries import read_corpus_table
from candlemill.workspace import materialise


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the language profiles fitted on labelled documents."""
    return language.filter_identified_language(docs, language.fit_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate spans of 50+ words, update ``n_chars``, and drop documents left empty."""
    deduped_df = suffix_dedup.remove_duplicate_spans(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    is_unchanged = F.col("removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("rest.n_chars")).otherwise(F.length("text"))
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    filtered_df = deduped_df.filter(is_unchanged | (F.col("text") != ""))
    return filtered_df.select(
        *(
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``piece_ids``, a token count and a round-trip check flag."""
    encoded_df = pieces.with_piece_ids(docs, pieces.PieceModel.load())
    return encoded_df.drop("text").withColumn("n_pieces", F.array_size("piece_ids"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
