"""Jobs that build training data, evaluate baselines and forecast the next close."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.losses import mean_absolute_error
from candlemill.models.next_close import MAX_LOG_RETURN, NextCloseModel
from candlemill.models.sequence import (
    OPTIMIZERS,
    BatchConfig,
    SequenceModels,
    split_series,
)
from candlemill.operators import features
from candlemill.operators.bars import BAR_KEY_COLUMNS, clean_bars
from candlemill.operators.features import SEQUENCE_LENGTH
from candlemill.sources.tables import read_table
from candlemill.workspace import Workspace, materialise, materialize_parquet

START, END = date(2021, 3, 25), date(2022, 3, 23)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(read_table(spark, data_dir, "daily_bars"))


def lag_feature_table(
    spark: SparkSession, data_dir: str, *, start: date = START, end: date = END
) -> DataFrame:
    """Build examples with three lagged closes and a target, split chronologically into train, validation and test."""
    return features.build_lag_features(_bars(spark, data_dir), start, end)


def scaled_sequence_windows(
    spark: SparkSession, data_dir: str, *, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build min-max scaled input sequences with next-day targets and a chronological 70/30 train/test split."""
    return features.build_sequence_windows(
        features.min_max_scale_closes(_bars(spark, data_dir)), length
    )


def forecast_error_metrics(
    spark: SparkSession, data_dir: str, *, start: date = START, end: date = END
) -> DataFrame:
    """Compute error metrics for two baseline forecasts per ticker and split, as a benchmark for trained models."""
    forecasts = features.build_baseline_forecasts(
        lag_feature_table(spark, data_dir, start=start, end=end)
    )
    return features.score_forecasts(forecasts, "ticker", "split_name", "forecast_name")


def direction_cross_entropy(
    spark: SparkSession, data_dir: str, *, history: int = 30
) -> DataFrame:
    """Compute the cross-entropy of predicting each ticker's next price direction from recent direction frequencies."""
    return features.compute_direction_losses(_bars(spark, data_dir), history)


def next_close_forecast(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    start: date = START,
    end: date = END,
    largest_move: float = MAX_LOG_RETURN,
) -> DataFrame:
    """Fit a next-close model on three lagged closes, predict every example, and report error metrics per split."""
    workspace = workspace or Workspace.scratch(spark)
    lag_features = materialise(lag_feature_table(spark, data_dir, start=start, end=end))
    model = NextCloseModel.fit(lag_features, largest_move)
    forecasts = model.predict(lag_features)
    split_metrics = features.score_forecasts(forecasts, "split_name").collect()
    workspace.report(
        "next_close_forecast",
        model=vars(model),
        splits=[row.asDict() for row in sorted(split_metrics)],
    )
    return forecasts


def recursive_close_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START,
    end: date = END,
    largest_move: float = MAX_LOG_RETURN,
) -> DataFrame:
    """Recursively forecast each ticker's full validation and test period, using earlier predictions as inputs."""
    lag_features = materialise(lag_feature_table(spark, data_dir, start=start, end=end))
    return NextCloseModel.fit(lag_features, largest_move).predict_recursively(
        lag_features
    )


def optimizer_comparison(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    optimizers: Sequence[str] = OPTIMIZERS,
    epochs: int = 50,
    batching: BatchConfig = BatchConfig(),
) -> DataFrame:
    """Train the same sequence model with each optimizer and compare their mean absolute errors, in scaled units.

    The test predictions are written to ``optimizer_predictions`` as unscaled prices, with one column per optimizer.
    """
    workspace = workspace or Workspace.scratch(spark)
    series = materialise(
        split_series(features.min_max_scale_closes(_bars(spark, data_dir)))
    )
    models = SequenceModels.fit(series, optimizers, epochs, batching)
    is_test = F.col("split_name") == "test"

    price_columns = (
        features.inverse_scale(F.col(name)).alias(name)
        for name in ("target", *optimizers)
    )
    materialize_parquet(
        models.predict(series.filter(is_test)).select(*BAR_KEY_COLUMNS, *price_columns),
        workspace.path("optimizer_predictions"),
    )

    train_target = F.when(~is_test, F.col("target"))
    test_target = F.when(is_test, F.col("target"))

    def build_metrics(optimizer: str) -> Column:
        return F.struct(
            F.lit(optimizer).alias("optimizer"),
            F.count(train_target).alias("train_windows"),
            F.count(test_target).alias("test_windows"),
            mean_absolute_error(test_target, F.lit(models.mean_target)).alias(
                "baseline_mae"
            ),
            mean_absolute_error(train_target, F.col(optimizer)).alias("train_mae"),
            mean_absolute_error(test_target, F.col(optimizer)).alias("test_mae"),
        )

    return (
        models.predict(series)
        .agg(F.array(*map(build_metrics, optimizers)).alias("errors"))
        .select(F.inline("errors"))
    )
