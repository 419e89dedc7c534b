"""Technical indicators and returns for clean bars. Values are null where there is insufficient history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import calendar_features
from candlemill.functions.numbers import relative_change, change_pct
from candlemill.operators.bars import BAR_KEY_COLUMNS, PRICE_COLUMNS
from candlemill.operators.series import (
    EmaSpec,
    bar_no,
    date_ordered_window,
    lag_close,
    first_close,
    rolling_window,
    smoothing_factor,
    cumulative_window,
    with_ema,
    with_sma,
)

# Standard indicator parameters. Periods are measured in bars.
TREND_PERIOD = 20
RSI_PERIOD = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
BOLLINGER_NUM_STDDEV = 2


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add moving averages, Bollinger bands, momentum, RSI, MACD and calendar features using a single shuffle."""
    price_diff = F.col("move")
    smoothed = with_ema(
        _with_trend_indicators(bars),
        {
            "ema_20": EmaSpec.of_close(TREND_PERIOD),
            "fast": EmaSpec.of_close(MACD_FAST),
            "slow": EmaSpec.of_close(MACD_SLOW),
            "gain": EmaSpec(F.greatest(price_diff, F.lit(0.0)), 1 / RSI_PERIOD),
            "loss": EmaSpec(F.greatest(-price_diff, F.lit(0.0)), 1 / RSI_PERIOD),
        },
    )
    gain = F.col("gain")
    loss = F.col("loss")
    macd = F.col("macd")
    oscillators = smoothed.withColumns(
        {
            "rsi": _mask_warmup(
                RSI_PERIOD,
                F.when(loss > 0, 100 - 100 / (1 + gain / loss)).otherwise(100.0),
            ),
            "macd": _mask_warmup(MACD_SLOW, F.col("fast") - F.col("slow")),
        }
    ).drop("move", "fast", "slow", "gain", "loss")
    signal = _mask_warmup(MACD_SLOW + MACD_SIGNAL - 1, F.col("macd_signal"))
    return (
        with_ema(
            oscillators,
            {
                "macd_signal": EmaSpec(
                    macd, smoothing_factor(MACD_SIGNAL), start=MACD_SLOW
                )
            },
        )
        .withColumns(
            {
                "macd_signal": signal,
                "macd_histogram": macd - signal,
                **calendar_features(F.col("trade_date")),
            }
        )
        .drop("bar_no")
    )


def _mask_warmup(min_periods: int, value: Column) -> Column:
    return F.when(F.col("bar_no") >= min_periods, value)


def _with_trend_indicators(bars: DataFrame) -> DataFrame:
    """Add the 20-bar rolling indicators, plus the ``bar_no`` and ``move`` columns needed by the oscillators."""
    close = F.col("close_price")
    window = rolling_window(TREND_PERIOD)
    temp_cols = {
        "_mean": F.avg(close).over(window),
        "_deviation": F.stddev_pop(close).over(window),
        "_previous": lag_close(),
        "_period_ago": lag_close(TREND_PERIOD),
    }
    sma = _mask_warmup(TREND_PERIOD, F.col("_mean"))
    band_offset = BOLLINGER_NUM_STDDEV * F.col("_deviation")
    volume_sma = F.when(
        F.count("volume").over(window) == TREND_PERIOD, F.avg("volume").over(window)
    )
    return (
        bars.withColumns({"bar_no": bar_no(), "volume_sma_20": volume_sma, **temp_cols})
        .withColumns(
            {
                "sma_20": sma,
                "bb_upper": sma + band_offset,
                "bb_lower": sma - band_offset,
                "price_change": relative_change(close, F.col("_previous")),
                "price_change_20d": relative_change(close, F.col("_period_ago")),
                "move": close - F.col("_previous"),
            }
        )
        .drop(*temp_cols)
    )


def summarise_indicator_coverage(indicators: DataFrame) -> DataFrame:
    """Return each ticker's total row count, row counts after the SMA and RSI warm-up periods, and date range."""
    return indicators.groupBy("ticker").agg(
        F.count("*").alias("record_count"),
        F.count("sma_20").alias("rows_with_sma"),
        F.count("rsi").alias("rows_with_rsi"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def compute_exact_emas(bars: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Return each close with its fully recursive exponential moving averages, named ``ema_<period>``.

    Values are clamped to the running min and max close, so floating-point error can't shift a constant price's EMA.
    """
    ema_specs = {f"ema_{period}": EmaSpec.of_close(period) for period in periods}
    bounds = {
        "lowest": F.min("close_price").over(cumulative_window()),
        "highest": F.max("close_price").over(cumulative_window()),
    }
    return with_ema(bars.withColumns({"bar_no": bar_no(), **bounds}), ema_specs).select(
        *BAR_KEY_COLUMNS,
        "close_price",
        *(
            F.least(F.greatest(name, "lowest"), "highest").alias(name)
            for name in ema_specs
        ),
    )


def compute_ema_pass_errors(
    bars: DataFrame, periods: Sequence[int], num_passes: int
) -> DataFrame:
    """Compute the percentage error of the iterative EMA against the exact EMA after each pass.

    Both follow the same recurrence, so the residual after k passes is the initial residual, lagged by k bars, times
    ``(1 - alpha) ** k``. All periods and passes therefore need only one window and one aggregation.
    """
    window = date_ordered_window()
    exact_emas = with_ema(
        with_sma(bars.withColumn("bar_no", bar_no()), periods),
        {f"ema_{period}": EmaSpec.of_close(period) for period in periods},
    ).withColumns(
        {
            f"gap_{period}": F.col(f"sma_{period}") - F.col(f"ema_{period}")
            for period in periods
        }
    )

    def error_pct(period: int, pass_no: int) -> Column:
        residual = F.lag(f"gap_{period}", pass_no, 0.0).over(window)
        return (
            100
            * (1 - smoothing_factor(period)) ** pass_no
            * F.abs(residual)
            / F.col(f"ema_{period}")
        )

    param_grid = {
        f"error_{period}_{pass_no}": (period, pass_no)
        for period in periods
        for pass_no in range(num_passes + 1)
    }
    summaries = (
        F.struct(
            F.lit(period).alias("ema_period"),
            F.lit(pass_no).alias("pass_no"),
            F.count("*").alias("bar_count"),
            F.avg(name).alias("mean_error_pct"),
            F.max(name).alias("max_error_pct"),
        )
        for name, (period, pass_no) in param_grid.items()
    )
    errors = exact_emas.select(
        *(error_pct(*params).alias(name) for name, params in param_grid.items())
    )
    return errors.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def compute_return_history(bars: DataFrame) -> DataFrame:
    """Return bars with daily and cumulative percentage returns, and 20-bar moving averages with no warm-up period."""
    close = F.col("close_price")
    metrics = {
        "daily_return_pct": change_pct(close, lag_close()),
        "cumulative_return_pct": change_pct(close, first_close()),
        "sma_20": F.avg(close).over(rolling_window(TREND_PERIOD)),
        "bar_no": bar_no(),
    }
    bars_with_metrics = bars.select(
        *BAR_KEY_COLUMNS, *PRICE_COLUMNS, "volume"
    ).withColumns(metrics)
    return with_ema(bars_with_metrics, {"ema_20": EmaSpec.of_close(TREND_PERIOD)}).drop(
        "bar_no"
    )


def with_compounded_returns(bars: DataFrame) -> DataFrame:
    """Add daily and compounded returns as fractions. The product of daily growth factors is close / first close."""
    close = F.col("close_price")
    return bars.withColumns(
        {
            "daily_return": relative_change(close, lag_close()),
            "cumulative_return": relative_change(close, first_close()),
        }
    )
