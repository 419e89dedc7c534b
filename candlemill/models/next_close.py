"""Predict the next closing price from the previous three.

The model is a linear regression of the next log return on the previous two. Log returns are independent of price
level, so one model can be trained on all tickers and still give reasonable forecasts for those with a short history.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.bars import BAR_KEY_COLUMNS
from candlemill.operators.features import LAGS

# Default clipping threshold for log returns. Larger ones are stock splits or bad prints, and would dominate the loss.
MAX_LOG_RETURN = 0.2
# Ridge regularisation: shrink weights towards zero as if this many additional windows had shown no price change.
PRIOR_WINDOWS = 50
# Floating-point sums vary slightly with row order, so round the weights to make fits reproducible.
WEIGHT_DECIMALS = 9


def _clipped_log_return(
    close: Column, prev_close: Column, max_log_return: float
) -> Column:
    return F.greatest(
        F.least(F.ln(close) - F.ln(prev_close), F.lit(max_log_return)),
        F.lit(-max_log_return),
    )


@dataclass(frozen=True)
class NextCloseModel:
    """An autoregressive model with weights for the previous two log returns and a clipping threshold."""

    older_weight: float
    newer_weight: float
    largest_move: float = MAX_LOG_RETURN

    @classmethod
    def fit(
        cls, windows: DataFrame, max_log_return: float = MAX_LOG_RETURN
    ) -> NextCloseModel:
        """Fit a ridge regression on the training windows. One aggregation builds the normal equations at any scale."""
        lag3, lag2, lag1 = map(F.col, LAGS)
        log_returns = windows.filter(F.col("split_name") == "train").select(
            _clipped_log_return(lag2, lag3, max_log_return).alias("older"),
            _clipped_log_return(lag1, lag2, max_log_return).alias("newer"),
            _clipped_log_return(F.col("target"), lag1, max_log_return).alias("next"),
        )
        products = [
            [F.sum(F.col(a) * F.col(b)) for b in ("older", "newer", "next")]
            for a in ("older", "newer")
        ]
        count, *sums = log_returns.agg(
            F.count("*"), *(F.array(*row) for row in products)
        ).first()
        if not count:
            return cls(0.0, 0.0, max_log_return)
        gram = np.array(sums)[:, :2]
        moments = np.array(sums)[:, 2]
        ridge = np.diag(np.diag(gram)) * PRIOR_WINDOWS / count
        weights = np.linalg.lstsq(gram + ridge, moments, rcond=None)[0]
        return cls(*weights.round(WEIGHT_DECIMALS).tolist(), max_log_return)

    def next_close(self, lag3: Column, lag2: Column, lag1: Column) -> Column:
        """Predict the next close from the previous three, given oldest first."""
        older = _clipped_log_return(lag2, lag3, self.largest_move)
        newer = _clipped_log_return(lag1, lag2, self.largest_move)
        return lag1 * F.exp(self.older_weight * older + self.newer_weight * newer)

    def predict(self, windows: DataFrame) -> DataFrame:
        """Return each window's target and the one-step-ahead prediction from its three observed closes."""
        return windows.select(
            *BAR_KEY_COLUMNS,
            "split_name",
            "target",
            self.next_close(*map(F.col, LAGS)).alias("predicted"),
        )

    def predict_recursively(self, windows: DataFrame) -> DataFrame:
        """Forecast each ticker's held-out period from its last training closes, feeding predictions back as inputs."""
        is_train = F.col("split_name") == "train"
        horizon = F.col("ahead")
        held_out = F.when(
            ~is_train,
            F.struct(
                "trade_date", "split_name", "target", F.array(*LAGS).alias("inputs")
            ),
        )

        def append_forecast(closes: Column, _: Column) -> Column:
            return F.concat(
                closes,
                F.array(
                    self.next_close(
                        *(F.element_at(closes, index) for index in (-3, -2, -1))
                    )
                ),
            )

        forecasts = F.slice(
            F.aggregate(horizon, F.get(horizon, 0)["inputs"], append_forecast),
            len(LAGS) + 1,
            F.array_size(horizon),
        )
        return (
            windows.groupBy("ticker")
            .agg(
                F.bool_or(is_train).alias("is_trained"),
                F.sort_array(F.collect_list(held_out)).alias("ahead"),
            )
            .filter("is_trained")
            .select(
                "ticker",
                F.posexplode(F.arrays_zip(horizon, forecasts.alias("predicted"))).alias(
                    "position", "step"
                ),
            )
            .select(
                "ticker",
                "step.ahead.trade_date",
                (F.col("position") + 1).alias("step_no"),
                "step.ahead.split_name",
                "step.ahead.target",
                "step.predicted",
            )
        )
