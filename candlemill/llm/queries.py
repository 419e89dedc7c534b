"""Jobs that run each corpus operator with its default parameters on the tables in a directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import (
    decontamination,
    importance,
    language,
    lm_scoring,
    neighbours,
    pieces,
    sharding,
    simhash,
    suffix_dedup,
    word_baseline,
)
from candlemill.llm.frames import in_fold, join_materialised
from candlemill.operators.joins import lookup_join
from candlemill.sources.tables import table_path
from candlemill.workspace import materialise

RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def importance_resampling(
    spark: SparkSession, data_dir: str, *, share: float | None = None
) -> DataFrame:
    """Compute each document's importance weight and draw, targeting documents labelled high-quality and non-toxic.

    ``share`` is the fraction of the corpus to select. It defaults to the fraction of high-quality labels.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    is_target = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    if share is None:
        share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    target = join_materialised(
        docs,
        materialise(labels.filter(is_target).select("doc_id").distinct()),
        ["doc_id"],
        "semi",
    )
    draws = importance.gumbel_top_k(
        docs, importance.fit_log_ratios(target, docs), round(share * docs.count())
    )
    return draws.select(
        "document.doc_id", "selected", "log_weight", "gumbel_key", "draw", "n_features"
    )


def rendezvous_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Build the corpus manifest for equally weighted shards, including each document's shard if one more is added.

    Null text is treated as empty, so its checksum is 0.
    """
    content = F.coalesce("text", F.lit(""))
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(
        materialise(records), "doc_id", sharding.equal_weights(shards), ["text_crc32"]
    )
    return assigned.withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.equal_weights(shards + 1)),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 50 or more words, keeping the first occurrence, and report what was removed."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_duplicate_spans(docs).select(
        "doc_id", "removed_words", "removed_spans", "text"
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Tokenise each document and return its piece ids, piece count and round-trip check."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = pieces.with_piece_ids(docs, pieces.PieceModel.load(model_path))
    return encoded.select(
        "doc_id", "piece_ids", F.array_size("piece_ids").alias("n_pieces"), "round_trip"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under the attention model (``score``) and a word-count baseline.

    Both models are trained without the tenth of the documents marked ``held_out``.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(10, 0).alias("held_out")
    )
    vocabulary = pieces.PieceModel.load(model_path)
    tokenised = materialise(lm_scoring.tokenise(docs, vocabulary))
    model = lm_scoring.fit_attention_model(
        tokenised.filter(~F.col("held_out")), vocabulary
    )
    baseline = word_baseline.compute_baseline_scores(
        docs, word_baseline.count_words(docs.filter(~F.col("held_out")))
    )
    return lookup_join(
        lm_scoring.with_model_score(tokenised, model), baseline, ["document"]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_pieces",
    )


def find_nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the third of the corpus marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(3, 1)
    )
    profiles = language.fit_profiles(docs.filter(~F.col("held_out")))
    return language.with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of a document and a benchmark item it contains, with the match position and similarity."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return (
        decontamination.find_leaks(docs, benchmark)
        .select("document.doc_id", "*")
        .drop("document")
    )
