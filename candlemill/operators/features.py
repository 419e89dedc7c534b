"""Build supervised learning datasets from clean bars, split them chronologically and evaluate simple baselines."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions import losses
from candlemill.operators.bars import BAR_KEY_COLUMNS
from candlemill.operators.series import (
    bar_no,
    date_ordered_window,
    lag_close,
    full_series_window,
)

LAGS = ("lag_3", "lag_2", "lag_1")
# Upper bound of each split, as a percentage of a ticker's rows. The remaining rows form the "test" split.
LAG_SPLITS = {"train": 80, "validation": 90}
SEQUENCE_SPLITS = {"train": 70}
SEQUENCE_LENGTH = 30
# Close price direction: down, unchanged or up.
NUM_DIRECTION_CLASSES = 3


def chronological_split(split_bounds: Mapping[str, int]) -> Column:
    """Return each row's split name, based on its chronological position within its ticker."""
    position = bar_no().cast("bigint")
    row_count = F.count("*").over(full_series_window())
    return F.coalesce(
        *(
            F.when(100 * position <= end_pct * row_count, name)
            for name, end_pct in split_bounds.items()
        ),
        F.lit("test"),
    )


def build_lag_features(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Return each close in the date range as ``target``, with three lagged closes that may predate ``start``."""
    day = F.col("trade_date")
    lags = {name: lag_close(len(LAGS) - index) for index, name in enumerate(LAGS)}
    return (
        bars.filter(day <= end)
        .withColumns(lags)
        .filter((day >= start) & F.col(LAGS[0]).isNotNull())
        .select(*BAR_KEY_COLUMNS, *LAGS, F.col("close_price").alias("target"))
        .withColumn("split_name", chronological_split(LAG_SPLITS))
    )


def min_max_scale_closes(bars: DataFrame) -> DataFrame:
    """Min-max scale closes into ``target``, fitted on each ticker's train split. Test values may be outside [0, 1]."""
    train_close = F.when(F.col("split_name") == "train", F.col("close_price"))
    train_min = F.min(train_close).over(full_series_window())
    train_max = F.max(train_close).over(full_series_window())
    return (
        bars.select(
            *BAR_KEY_COLUMNS,
            "close_price",
            chronological_split(SEQUENCE_SPLITS).alias("split_name"),
        )
        .withColumns(
            {
                "scale_min": train_min,
                "scale_range": F.when(
                    train_max > train_min, train_max - train_min
                ).otherwise(1.0),
            }
        )
        .withColumn(
            "target", (F.col("close_price") - F.col("scale_min")) / F.col("scale_range")
        )
    )


def inverse_scale(value: Column) -> Column:
    """Convert a min-max scaled value back to a price."""
    return value * F.col("scale_range") + F.col("scale_min")


def build_sequence_windows(
    scaled_bars: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Collect the scaled closes preceding each target as ``features``, oldest first. Windows never cross splits."""
    return (
        scaled_bars.withColumns(
            {
                "features": F.collect_list("target").over(
                    date_ordered_window().rowsBetween(-length, -1)
                ),
                "oldest_split": F.lag("split_name", length).over(date_ordered_window()),
            }
        )
        .filter(F.col("oldest_split") == F.col("split_name"))
        .select(
            *BAR_KEY_COLUMNS,
            "split_name",
            "features",
            "target",
            "scale_min",
            "scale_range",
        )
    )


def score_forecasts(forecasts: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean absolute and mean squared error of ``predicted`` against ``target`` for each group."""
    target = F.col("target")
    predicted = F.col("predicted")
    return forecasts.groupBy(*keys).agg(
        F.count("*").alias("window_count"),
        losses.mean_absolute_error(target, predicted).alias("mae"),
        losses.mean_squared_error(target, predicted).alias("mse"),
    )


def build_baseline_forecasts(lag_features: DataFrame) -> DataFrame:
    """Build two naive forecasts per lag window: the last close and the mean of the three lagged closes."""
    lag_3, lag_2, lag_1 = map(F.col, LAGS)
    baselines = {"last_close": lag_1, "mean_of_three": (lag_1 + lag_2 + lag_3) / 3}
    return lag_features.withColumns(baselines).unpivot(
        lag_features.columns, list(baselines), "forecast_name", "predicted"
    )


def compute_direction_losses(bars: DataFrame, lookback: int) -> DataFrame:
    """Compute per-ticker losses and accuracy for predicting the next price direction from rolling class counts."""
    label = F.col("label")

    def cumulative_count(class_index: int, offset: int) -> Column:
        return F.count_if(label == class_index).over(
            date_ordered_window().rowsBetween(Window.unboundedPreceding, -offset)
        )

    # Subtracting two cumulative counts keeps the cost independent of the lookback length.
    class_counts = {
        f"score_{index}": cumulative_count(index, 1)
        - cumulative_count(index, lookback + 1)
        for index in range(NUM_DIRECTION_CLASSES)
    }
    direction = (F.signum(F.col("close_price") - lag_close()) + 1).cast("int")
    scores = [F.col(name) for name in class_counts]
    return (
        bars.withColumns({"label": direction, "earlier_labels": bar_no() - 2})
        .withColumns(class_counts)
        .filter(F.col("earlier_labels") >= lookback)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("example_count"),
            losses.categorical_cross_entropy(
                losses.one_hot(label, NUM_DIRECTION_CLASSES), scores
            ).alias("categorical_loss"),
            losses.sparse_cross_entropy(label, scores).alias("sparse_loss"),
            losses.accuracy(label, scores).alias("accuracy"),
        )
    )
