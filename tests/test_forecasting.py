"""Tests for forecasting models: held-out accuracy, data leakage and agreement with reference calculations."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from candlemill.models.next_close import NextCloseModel
from candlemill.models.sequence import (
    OPTIMIZERS,
    BatchConfig,
    SequenceModels,
    split_series,
)
from candlemill.operators import features
from candlemill.plans import forecasting
from candlemill.sources.tables import SCHEMAS, create_dataframe
from tests.compare import assert_same_rows
from tests.made_up import append_rows, make_daily_bar_rows


def generate_trending_closes(seed: int, count: int = 300) -> np.ndarray:
    """Generate close prices whose log returns follow an AR(1) process with coefficient 0.6."""
    log_returns = np.random.default_rng(seed).normal(0, 0.01, count)
    for index in range(1, count):
        log_returns[index] += 0.6 * log_returns[index - 1]
    return 10.0**seed * np.exp(log_returns.cumsum())


def bars_of(spark, closes):
    return create_dataframe(spark, make_daily_bar_rows(closes), SCHEMAS["daily_bars"])


def make_lag_windows(spark, closes):
    return features.build_lag_features(
        bars_of(spark, closes), date(2000, 1, 1), date(2100, 1, 1)
    )


def relative_error(prediction_col):
    return F.abs(F.col(prediction_col) / F.col("target") - 1)


def test_model_recovers_shared_coefficients_across_price_scales(spark):
    model = NextCloseModel.fit(
        make_lag_windows(
            spark, {f"T{seed}": generate_trending_closes(seed) for seed in range(8)}
        )
    )
    assert (model.older_weight, model.newer_weight) == pytest.approx((0, 0.6), abs=0.08)


def test_held_out_closes_do_not_leak_into_model_or_recursive_forecast(spark):
    closes = generate_trending_closes(1, 103)
    altered_closes = np.concatenate([closes[:83], closes[83:][::-1] * 3])
    windows_df = make_lag_windows(spark, {"A": closes})
    altered_df = make_lag_windows(
        spark, {"A": altered_closes, "UNTRAINED": [1, 2, 3, 4]}
    )
    model = NextCloseModel.fit(windows_df)
    assert NextCloseModel.fit(altered_df) == model

    expected_closes = list(closes[80:83])
    for _ in range(20):
        older_return, newer_return = np.diff(np.log(expected_closes[-3:]))
        expected_closes.append(
            expected_closes[-1]
            * math.exp(
                model.older_weight * older_return + model.newer_weight * newer_return
            )
        )
    assert_same_rows(
        model.predict_recursively(altered_df).select("step_no", "predicted"),
        enumerate(expected_closes[3:], start=1),
    )


def test_forecasts_stay_finite_on_constant_and_extreme_prices(spark, tmp_path):
    for index, closes in enumerate([{"SAME": [2] * 40}, {"WILD": [1e-9, 1e9] * 20}]):
        input_dir = append_rows(
            tmp_path / str(index),
            "daily_bars",
            make_daily_bar_rows(closes, forecasting.START),
        )
        forecasts = forecasting.recursive_close_forecast(spark, input_dir).collect()
        assert forecasts and all(0 < row.predicted < math.inf for row in forecasts)


def test_forecast_error_is_within_tolerance_of_naive_baseline(
    spark, larger_sample_dir, workspace
):
    join_keys = ["ticker", "trade_date"]
    windows_df = forecasting.lag_feature_table(spark, larger_sample_dir)
    one_step_df = forecasting.next_close_forecast(spark, larger_sample_dir, workspace)
    test_df = one_step_df.join(windows_df.select(*join_keys, "lag_1"), join_keys).where(
        "split_name = 'test'"
    )
    model_error, naive_error = test_df.agg(
        F.avg(relative_error("predicted")), F.avg(relative_error("lag_1"))
    ).first()
    assert model_error < 1.1 * naive_error
    assert [
        split["split_name"]
        for split in workspace.reports["next_close_forecast"]["splits"]
    ] == [
        "test",
        "train",
        "validation",
    ]

    recursive_df = forecasting.recursive_close_forecast(spark, larger_sample_dir)
    train_df = windows_df.where("split_name = 'train'")
    comparison_df = recursive_df.join(
        train_df.groupBy("ticker").agg(F.max_by("target", "trade_date").alias("last")),
        "ticker",
    )
    model_error, naive_error = comparison_df.agg(
        F.median(relative_error("predicted")), F.median(relative_error("last"))
    ).first()
    assert model_error < 1.1 * naive_error
    assert (
        recursive_df.where("step_no = 1")
        .drop("step_no")
        .subtract(one_step_df)
        .isEmpty()
    )


def test_optimizers_beat_baseline_on_held_out_windows(spark, sample_dir, workspace):
    rows = forecasting.optimizer_comparison(spark, sample_dir, workspace).collect()
    windows_pdf = forecasting.scaled_sequence_windows(spark, sample_dir).toPandas()
    train_pdf, test_pdf = (
        windows_pdf[windows_pdf.split_name == name] for name in ("train", "test")
    )
    assert [row.optimizer for row in rows] == list(OPTIMIZERS)
    assert len({row.test_mae for row in rows}) == len(OPTIMIZERS)

    predictions_pdf = spark.read.parquet(
        workspace.path("optimizer_predictions")
    ).toPandas()
    predictions_pdf = predictions_pdf.merge(
        test_pdf.drop(columns="target"), on=["ticker", "trade_date"]
    )
    for row in rows:
        assert (
            (row.train_windows, row.test_windows)
            == (len(train_pdf), len(test_pdf))
            == (len(train_pdf), len(predictions_pdf))
        )
        assert row.baseline_mae == pytest.approx(
            (test_pdf.target - train_pdf.target.mean()).abs().mean()
        )
        errors = (
            predictions_pdf[row.optimizer] - predictions_pdf.target
        ) / predictions_pdf.scale_range
        assert row.test_mae == pytest.approx(errors.abs().mean())
        assert row.test_mae < row.baseline_mae / 2


def test_sequence_models_fit_on_train_split_only_and_predict_from_correct_window(spark):
    closes = generate_trending_closes(1, 200)
    scaled_df, altered_df = (
        features.min_max_scale_closes(
            bars_of(spark, {"A": series, "B": closes[:110], "SHORT": closes[:40]})
        )
        for series in (closes, np.concatenate([closes[:140], closes[140:] * 9]))
    )
    models, altered_models = (
        SequenceModels.fit(split_series(df), ["adam"], epochs=3)
        for df in (scaled_df, altered_df)
    )
    weights = models.weights["adam"]
    assert weights.any() and (weights == altered_models.weights["adam"]).all()

    expected = [
        (row.ticker, row.trade_date, float(np.dot([*row.features, 1], weights)))
        for row in features.build_sequence_windows(scaled_df).collect()
    ]
    assert_same_rows(
        models.predict(split_series(scaled_df)).select("ticker", "trade_date", "adam"),
        expected,
    )


def test_error_metrics_are_independent_of_parallelism_and_arrow_batch_size(
    spark, sample_dir, configure, monkeypatch
):
    def compute_metrics(cores: int, rows_per_batch: int) -> list:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        configure({"spark.sql.shuffle.partitions": cores})
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
        return forecasting.optimizer_comparison(
            spark, sample_dir, epochs=15, batching=BatchConfig(shards=3)
        ).collect()

    assert_same_rows(compute_metrics(1, 10_000), compute_metrics(7, 1))


def test_log_return_clipping_can_be_disabled(spark):
    windows_df = make_lag_windows(spark, {"DOUBLING": [2.0**day for day in range(500)]})
    for max_log_return, lower_bound, upper_bound in (
        (0.2, 1.15, 1.25),
        (math.inf, 1.9, 2),
    ):
        prediction = (
            NextCloseModel.fit(windows_df, max_log_return).predict(windows_df).first()
        )
        assert lower_bound < 2 * prediction.predicted / prediction.target < upper_bound
