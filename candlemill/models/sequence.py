"""A linear model that predicts the next scaled close from the previous thirty, trained with several optimizers at once.

Each task runs mini-batch gradient descent for all optimizers on its shard of tickers, and parameters are averaged every
few epochs. Shards are hash-partitioned by ticker, so the models depend on the data and not on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.kernels import descent
from candlemill.operators.features import SEQUENCE_LENGTH

OPTIMIZERS = tuple(descent.UPDATE_RULES)
EPOCHS_PER_AVERAGE = 5
WINDOWS_PER_SHARD = 25_000
STEPS_PER_EPOCH = 32
MIN_BATCH_SIZE = 32


def split_series(scaled: DataFrame) -> DataFrame:
    """Collect ``dates`` and scaled ``closes`` arrays per ticker and split, a compact form of the sequence windows."""
    bars = F.sort_array(F.collect_list(F.struct("trade_date", "target")))
    return (
        scaled.groupBy("ticker", "split_name", "scale_min", "scale_range")
        .agg(bars.alias("bars"))
        .filter(F.array_size("bars") > SEQUENCE_LENGTH)
        .withColumns(
            {"dates": F.col("bars.trade_date"), "closes": F.col("bars.target")}
        )
        .drop("bars")
    )


@dataclass(frozen=True)
class BatchConfig:
    """Shard count and batch size for training. The defaults give about 25,000 windows per shard, 32 steps per epoch."""

    shards: int | None = None
    batch_size: int | None = None


@dataclass(frozen=True)
class SequenceModels:
    """Fitted weights per optimizer (bias last) and the mean training target, which is None without training data."""

    weights: Mapping[str, np.ndarray]
    mean_target: float | None

    @classmethod
    def fit(
        cls,
        series: DataFrame,
        optimizers: Sequence[str] = OPTIMIZERS,
        epochs: int = 50,
        batch_config: BatchConfig = BatchConfig(),
    ) -> SequenceModels:
        """Minimise the absolute error on the training windows of :func:`split_series`, starting from zero weights."""
        if unknown := set(optimizers) - set(OPTIMIZERS):
            raise ValueError(
                f"Unknown optimizer {', '.join(sorted(unknown))}; choose from {', '.join(OPTIMIZERS)}."
            )
        train = series.filter(F.col("split_name") == "train").select("ticker", "closes")
        target_closes = F.slice("closes", SEQUENCE_LENGTH + 1, F.array_size("closes"))
        targets = train.select(F.explode(target_closes).alias("target"))
        window_count, mean_target = targets.agg(F.count("*"), F.avg("target")).first()
        states = np.zeros((len(optimizers), 3, SEQUENCE_LENGTH + 1))
        if window_count:
            states = _run_epochs(
                train, window_count, states, list(optimizers), epochs, batch_config
            )
        return cls(dict(zip(optimizers, states[:, 0], strict=True)), mean_target)

    def predict(self, series: DataFrame) -> DataFrame:
        """Return each window's scaled ``target`` and one prediction column named after each optimizer."""
        metadata_ddl = series.drop("dates", "closes").schema.toDDL()
        scores_ddl = ", ".join(f"{name} double" for name in ("target", *self.weights))
        predict_fn = partial(descent.predict_series, models=dict(self.weights))
        return series.mapInArrow(
            predict_fn, f"{metadata_ddl}, trade_date date, {scores_ddl}"
        )


def _run_epochs(
    train: DataFrame,
    window_count: int,
    states: np.ndarray,
    optimizers: list[str],
    epochs: int,
    config: BatchConfig,
) -> np.ndarray:
    shard_count = config.shards or math.ceil(window_count / WINDOWS_PER_SHARD)
    batch_size = config.batch_size or max(
        window_count // (shard_count * STEPS_PER_EPOCH), MIN_BATCH_SIZE
    )
    steps_per_epoch = max(1, window_count // (shard_count * batch_size))
    sharded = train.withColumn(
        "shard", F.pmod(F.xxhash64("ticker"), F.lit(shard_count))
    )
    # Shards are small but CPU-intensive, so set the partition count explicitly instead of leaving it to AQE.
    shards = sharded.repartition(shard_count, "shard").groupBy("shard")

    def run_round(start_states: np.ndarray, epoch: int) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            round_epochs = min(EPOCHS_PER_AVERAGE, epochs - epoch)
            return descent.train_shard(
                shard,
                start_states,
                optimizers,
                round_epochs,
                epoch * steps_per_epoch,
                batch_size,
            )

        # Decimal addition is exact, so the mean does not depend on the order in which shards are aggregated.
        weighted_value = (F.col("value") * F.col("windows") / window_count).cast(
            "decimal(38,24)"
        )
        means = (
            shards.applyInArrow(train_shard, "windows bigint, learners array<double>")
            .select("windows", F.posexplode("learners").alias("place", "value"))
            .groupBy("place")
            .agg(F.sum(weighted_value).cast("double"))
        )
        return np.reshape(
            [mean for _, mean in sorted(means.collect())], start_states.shape
        )

    return reduce(run_round, range(0, epochs, EPOCHS_PER_AVERAGE), states)
