"""Latest returns and moving averages per ticker, computed from segment summaries so updates avoid a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import change_pct
from candlemill.operators.indicators import TREND_PERIOD
from candlemill.operators.series import smoothing_factor

ALPHA = smoothing_factor(TREND_PERIOD)


def _last_closes(closes: Column) -> Column:
    return F.slice(
        closes,
        F.greatest(F.array_size(closes) - TREND_PERIOD + 1, F.lit(1)),
        TREND_PERIOD,
    )


def summarise_segments(bars: DataFrame, segment_column: str) -> DataFrame:
    """Pre-aggregate bars by ticker and time segment, such as a year, for :func:`compute_latest_metrics`.

    ``weighted_sum`` is the contribution of the segment's closes to the EMA at the end of the segment.
    """
    closes = F.sort_array(F.collect_list(F.struct("trade_date", "close_price")))[
        "close_price"
    ]
    return (
        bars.groupBy("ticker", segment_column)
        .agg(
            F.count("*").alias("bar_count"),
            F.max("trade_date").alias("last_date"),
            closes.alias("closes"),
        )
        .withColumns(
            {
                "first_close": F.get("closes", 0),
                "last_closes": _last_closes(F.col("closes")),
                "weighted_sum": F.aggregate(
                    "closes",
                    F.lit(0.0),
                    lambda ema, close: ALPHA * close + (1 - ALPHA) * ema,
                ),
            }
        )
        .drop("closes")
    )


def compute_latest_metrics(summaries: DataFrame) -> DataFrame:
    """Compute each ticker's metrics as of its latest bar by combining all of its segment summaries."""
    history = F.col("history")
    recent_closes = F.col("recent")
    first_close = F.get(history, 0)["first_close"]
    last_close = F.element_at(recent_closes, -1)
    recent_total = F.aggregate(
        recent_closes, F.lit(0.0), lambda total, close: total + close
    )
    segment = F.struct(
        "last_date", "bar_count", "first_close", "last_closes", "weighted_sum"
    )

    def update_ema(ema: Column, summary: Column) -> Column:
        return (
            ema * F.pow(F.lit(1 - ALPHA), summary["bar_count"])
            + summary["weighted_sum"]
        )

    return (
        summaries.groupBy("ticker")
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("bar_count").alias("bar_count"),
            F.sort_array(F.collect_list(segment)).alias("history"),
        )
        .withColumn("recent", _last_closes(F.flatten(history["last_closes"])))
        .select(
            "ticker",
            "last_date",
            last_close.alias("last_close"),
            "bar_count",
            change_pct(last_close, F.try_element_at(recent_closes, F.lit(-2))).alias(
                "daily_return_pct"
            ),
            change_pct(last_close, first_close).alias("cumulative_return_pct"),
            (recent_total / F.array_size(recent_closes)).alias("sma_20"),
            F.aggregate(history, first_close, update_ema).alias("ema_20"),
        )
    )
