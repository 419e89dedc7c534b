"""Train the attention model on a full corpus and score texts with it.

Training runs for one epoch. Documents are hash-partitioned into cycles, and each cycle into shards of bounded size.
Each shard trains its own copy of the current weights, and the copies are averaged (McMahan et al. 2017). Sharding
depends only on the data, so the model is independent of the cluster and failed tasks can safely be retried.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import build_binary_array, flatten_to_bytes
from candlemill.llm.attention import AttentionConfig, AttentionModel
from candlemill.llm.frames import (
    document_key,
    join_materialised,
    map_chunks,
    uniform,
    with_kernel_columns,
)
from candlemill.llm.pieces import ENCODING_CHUNK_BYTES, PieceModel
from candlemill.workspace import materialise

COUNTING_CHUNK_BYTES = 2**20
SCORING_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class TrainingConfig:
    """Training and sharding settings. A shard runs about ``steps_per_shard`` steps, so small corpora use small batches."""

    cycles: int = 4
    shard_tokens: int = 2**22
    steps_per_shard: int = 512
    learning_rate: float = 0.02
    seed: int = 0


def tokenise(docs: DataFrame, tokeniser: PieceModel) -> DataFrame:
    """Replace ``text`` with the ``document`` key and ``tokens``: ``n_pieces`` ids ending in EOS, packed as bytes.

    Null text is treated as empty. Materialise the result: each file is sorted by a random ``draw``, so each training
    cycle reads only its own range.
    """
    eos_id = len(tokeniser.scores)
    id_dtype = np.min_scalar_type(eos_id)

    def encode_texts(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        token_ids = tokeniser.encode(texts.fill_null(""))
        offsets = token_ids.offsets.to_numpy()
        ids_with_eos = np.insert(
            token_ids.values.to_numpy().astype(id_dtype), offsets[1:], eos_id
        )
        offsets_with_eos = offsets + np.arange(len(offsets))
        return [
            build_binary_array(ids_with_eos, offsets_with_eos * id_dtype.itemsize),
            np.diff(offsets_with_eos),
        ]

    keyed = docs.withColumn("document", document_key())
    encoded = with_kernel_columns(
        keyed,
        encode_texts,
        ["text"],
        "tokens binary, n_pieces bigint",
        ENCODING_CHUNK_BYTES,
    ).drop("text")
    return encoded.withColumn("draw", uniform("document")).sortWithinPartitions("draw")


def fit_attention_model(
    tokenised: DataFrame,
    tokeniser: PieceModel,
    model_config: AttentionConfig = AttentionConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train the model for one epoch over all rows. Empty input gives a uniform distribution over tokens."""
    counts = _count_token_ids(tokenised, len(tokeniser.scores) + 1)
    model = AttentionModel.untrained(counts, model_config, training.seed)
    shards = max(1, math.ceil(counts.sum() / training.cycles / training.shard_tokens))
    windows_per_step = (
        counts.sum()
        / training.cycles
        / shards
        / training.steps_per_shard
        / model_config.window
    )
    hot_docs = _find_hot_documents(tokenised, training.shard_tokens)
    for cycle in range(training.cycles):
        in_cycle = (F.col("draw") >= cycle / training.cycles) & (
            F.col("draw") < (cycle + 1) / training.cycles
        )
        model = _train_cycle(
            _assign_training_shards(tokenised.filter(in_cycle), hot_docs, shards),
            model,
            batch_tokens=model_config.window * max(1, math.ceil(windows_per_step)),
            learning_rate=training.learning_rate * (1 - cycle / training.cycles),
        )
    return model


def with_model_score(tokenised: DataFrame, model: AttentionModel) -> DataFrame:
    """Add each row's ``score``, the log10 probability of its full text including the EOS token."""
    id_dtype = np.min_scalar_type(len(model.row_of) - 1)

    def score(tokens: pa.Array) -> list[np.ndarray]:
        data, byte_offsets = flatten_to_bytes(tokens)
        token_offsets = byte_offsets // id_dtype.itemsize
        token_log_probs = model.log_probabilities(
            data.view(id_dtype), np.diff(token_offsets)
        )
        return [np.add.reduceat(token_log_probs, token_offsets[:-1]) / math.log(10)]

    return with_kernel_columns(
        tokenised, score, ["tokens"], "score double", SCORING_CHUNK_BYTES
    )


def _count_token_ids(tokenised: DataFrame, vocab_size: int) -> np.ndarray:
    def count_tokens(tokens: pa.Array) -> list[np.ndarray]:
        counts = np.bincount(
            flatten_to_bytes(tokens)[0].view(np.min_scalar_type(vocab_size - 1))
        )
        return [np.flatnonzero(counts), counts[counts > 0]]

    chunk_counts = map_chunks(
        tokenised.select("tokens"),
        count_tokens,
        "id int, count bigint",
        COUNTING_CHUNK_BYTES,
    )
    totals = chunk_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy(), vocab_size)


def _find_hot_documents(tokenised: DataFrame, shard_tokens: int) -> DataFrame:
    """Return a materialised table of duplicated documents whose copies total more than ``shard_tokens`` tokens."""
    sizes = tokenised.groupBy("document").agg(
        F.count("*").alias("repeats"), F.sum("n_pieces").alias("size")
    )
    return materialise(
        sizes.filter((F.col("repeats") > 1) & (F.col("size") > shard_tokens))
    )


def _assign_training_shards(
    tokenised: DataFrame, hot_docs: DataFrame, shards: int
) -> DataFrame:
    """Return each row's ``tokens``, ``shard`` and ``deal`` (its sort key within the shard).

    Only hot documents are salted, which spreads their duplicates across shards.
    """
    rows = tokenised.select(
        "document", "draw", "tokens", F.monotonically_increasing_id().alias("row")
    )
    shard_key = F.xxhash64("draw", F.when(F.col("repeats").isNotNull(), F.col("row")))
    flagged = join_materialised(rows, hot_docs, ["document"], "left")
    sharded = flagged.select(
        F.pmod(shard_key, F.lit(shards)).cast("int").alias("shard"),
        shard_key.alias("deal"),
        "tokens",
    )
    # Partition by id, since hash partitioning would give some tasks several shards and others none.
    return sharded.repartitionById(shards, "shard")


def _train_cycle(
    sharded: DataFrame, model: AttentionModel, batch_tokens: int, learning_rate: float
) -> AttentionModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        data, _ = flatten_to_bytes(shard.sort_by("deal")["tokens"].combine_chunks())
        ids = data.view(np.min_scalar_type(len(model.row_of) - 1))
        return pa.table(
            {
                "size": [len(ids)],
                "weights": [model.trained(ids, batch_tokens, learning_rate).weights],
            }
        )

    averaged = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "size bigint, weights array<float>")
        .select("size", F.posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(
            (F.sum(F.col("weight").cast("double") * F.col("size")) / F.sum("size"))
            .cast("float")
            .alias("weight")
        )
        .toArrow()
    )
    return (
        replace(model, weights=averaged.sort_by("place")["weight"].to_numpy())
        if averaged.num_rows
        else model
    )
