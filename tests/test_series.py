"""Tests for moving averages and indicators against pandas, using series long enough to span many blocks."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from candlemill.operators.indicators import compute_exact_emas, with_indicators
from candlemill.operators.series import EmaSpec, with_iterated_ema, with_sma
from candlemill.sources.tables import SCHEMAS, create_dataframe
from tests.made_up import make_daily_bar_rows

CENTURY_PRICES = pd.Series(
    np.exp(np.random.default_rng(1).normal(0, 0.05, 25_000).cumsum())
)


def bars_of(spark, **closes):
    return create_dataframe(
        spark, make_daily_bar_rows(closes, date(1930, 1, 1)), SCHEMAS["daily_bars"]
    )


def collect_sorted_series(df, ticker="A"):
    return df.where(df.ticker == ticker).orderBy("trade_date").toPandas()


def test_exact_ema_matches_pandas_on_long_series(spark):
    periods = (2, 9, 200, 5000)
    actual = collect_sorted_series(
        compute_exact_emas(bars_of(spark, A=CENTURY_PRICES, B=[1, 2]), periods)
    )
    for period in periods:
        assert_allclose(
            actual[f"ema_{period}"],
            CENTURY_PRICES.ewm(span=period, adjust=False).mean(),
            rtol=1e-11,
        )


def test_oscillators_match_pandas_on_long_series(spark):
    actual = collect_sorted_series(with_indicators(bars_of(spark, A=CENTURY_PRICES)))

    def compute_ema(values, **ewm_kwargs):
        return values.ewm(**ewm_kwargs, adjust=False).mean()

    deltas = CENTURY_PRICES.diff().fillna(0)
    relative_strength = compute_ema(deltas.clip(lower=0), alpha=1 / 14) / compute_ema(
        -deltas.clip(upper=0), alpha=1 / 14
    )
    macd = (
        compute_ema(CENTURY_PRICES, span=12) - compute_ema(CENTURY_PRICES, span=26)
    )[25:]
    assert_allclose(
        actual.rsi[13:], (100 - 100 / (1 + relative_strength))[13:], rtol=1e-9
    )
    assert_allclose(
        actual.macd_signal[33:] / CENTURY_PRICES[33:],
        compute_ema(macd, span=9)[8:] / CENTURY_PRICES[33:],
        atol=1e-11,
    )
    assert [
        actual[name].first_valid_index()
        for name in ("rsi", "sma_20", "macd", "macd_signal")
    ] == [13, 19, 25, 33]


def test_ema_of_constant_price_is_exact(spark):
    actual = collect_sorted_series(
        compute_exact_emas(bars_of(spark, A=[0.1] * 4000), (9, 200))
    )
    assert set(actual.ema_9) == set(actual.ema_200) == {0.1}


def test_sma_retains_precision_after_extreme_outlier(spark):
    closes = [1.5, 1e18, *np.linspace(0.001, 0.002, 300)]
    periods = (3, 10, 37, 200)
    actual = collect_sorted_series(with_sma(bars_of(spark, A=closes), periods))
    for period in periods:
        expected = [
            np.mean(closes[max(0, end - period) : end])
            for end in range(1, len(closes) + 1)
        ]
        assert_allclose(actual[f"sma_{period}"], expected, rtol=1e-13)


@pytest.mark.parametrize("passes", [1, 5, 12])
def test_iterated_ema_matches_iterative_reference(spark, passes):
    closes = CENTURY_PRICES[:40]
    expected = closes.rolling(9, min_periods=1).mean()
    for _ in range(passes):
        expected = (0.2 * closes + 0.8 * expected.shift()).fillna(closes)
    actual = collect_sorted_series(
        with_iterated_ema(with_sma(bars_of(spark, A=closes), [9]), [9], passes)
    )
    assert_allclose(actual.ema_9, expected, rtol=1e-13)


def test_ema_spec_rejects_period_of_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        EmaSpec.of_close(1)
