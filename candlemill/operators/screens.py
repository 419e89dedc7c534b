"""Rankings and screens over cleaned stock or crypto bars. Callers select the period by filtering the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.aggregates import date_of_max, date_of_min
from candlemill.functions.numbers import (
    change_pct,
    round_for_comparison,
    finite_or_null,
)
from candlemill.operators.bars import (
    BAR_KEY_COLUMNS,
    PRICE_COLUMNS,
    deduplicate_by_order,
)
from candlemill.operators.ranking import with_row_number, rank_top_n
from candlemill.operators.series import first_close, with_changes

MOVE_COLUMNS = (*BAR_KEY_COLUMNS, "previous_close", "close_price", "change_pct")
# A close must exceed its average by this fraction of the close, so rounding error never flags a constant price.
AVERAGE_TOLERANCE = 1e-9


def compute_trading_profile(bars: DataFrame) -> DataFrame:
    """Compute each ticker's average close, average volume and highest-volume day."""
    return bars.groupBy("ticker").agg(
        F.count("*").alias("bar_count"),
        F.avg("close_price").alias("avg_close"),
        F.avg("volume").alias("avg_volume"),
        F.max("volume").alias("max_volume"),
        date_of_max("volume").alias("max_volume_date"),
    )


def compute_highs(bars: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's highest close, the date it first occurred, and the highest intraday price."""
    return bars.groupBy(*keys).agg(
        F.max("close_price").alias("highest_close"),
        date_of_max("close_price").alias("highest_close_date"),
        F.max(finite_or_null(F.col("high_price"))).alias("highest_price"),
    )


def compute_close_extremes(df: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's highest and lowest close, and the date each first occurred."""
    return df.groupBy(*keys).agg(
        F.max("close_price").alias("max_close"),
        date_of_max("close_price").alias("max_date"),
        F.min("close_price").alias("min_close"),
        date_of_min("close_price").alias("min_date"),
    )


def with_month(bars: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of the bar's month."""
    return bars.withColumn("month_start", F.trunc("trade_date", "month"))


def find_monthly_extreme_bars(bars: DataFrame) -> DataFrame:
    """Return the bars with each ticker's highest or lowest close of each month, ranked most recent first."""
    trade_date = F.col("trade_date")
    is_high = F.col("trade_date") == F.col("max_date")
    return (
        compute_close_extremes(with_month(bars), "ticker", "month_start")
        .withColumn(
            "trade_date", F.explode(F.array_distinct(F.array("max_date", "min_date")))
        )
        .select(
            *BAR_KEY_COLUMNS,
            "month_start",
            F.when(is_high, F.col("max_close"))
            .otherwise(F.col("min_close"))
            .alias("close_price"),
            is_high.alias("is_high"),
            (trade_date == F.col("min_date")).alias("is_low"),
            F.row_number()
            .over(Window.partitionBy("ticker").orderBy(trade_date.desc()))
            .alias("recency_rank"),
        )
    )


def find_top_tickers_by_mean_close(bars: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` tickers by mean close."""
    price_stats = bars.groupBy("ticker").agg(
        F.min("close_price").alias("min_price"),
        F.max("close_price").alias("max_price"),
        F.avg("close_price").alias("avg_price"),
        F.count("*").alias("days_traded"),
    )
    return rank_top_n(
        price_stats,
        [-round_for_comparison(F.col("avg_price")), "ticker"],
        limit,
        "price_rank",
    )


def find_highest_volume_bars(bars: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` bars by volume across all tickers."""
    bars_with_volume = bars.select(*BAR_KEY_COLUMNS, "volume", "close_price").dropna(
        subset="volume"
    )
    return rank_top_n(
        bars_with_volume,
        [-F.col("volume"), "trade_date", "ticker"],
        limit,
        "volume_rank",
    )


def get_latest_closes(bars: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recent closes across all tickers."""
    closes = bars.select("trade_date", "ticker", "close_price")
    return rank_top_n(closes, [-F.unix_date("trade_date"), "ticker"], limit, "row_no")


def find_highest_closes(bars: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` highest closes for each ticker."""
    rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("close_price"), "trade_date")
    )
    ranked = bars.select(
        "ticker", rank.alias("close_rank"), "trade_date", "close_price"
    )
    return ranked.filter(F.col("close_rank") <= limit)


def find_top_gainer_per_month(bars: DataFrame) -> DataFrame:
    """Return the ticker with the largest percentage gain from first to last close in each month."""
    start_close = F.min_by("close_price", "trade_date")
    end_close = F.max_by("close_price", "trade_date")
    gains = (
        with_month(bars)
        .groupBy("month_start", "ticker")
        .agg(
            start_close.alias("first_close"),
            end_close.alias("last_close"),
            F.count("*").alias("bars"),
        )
        .filter(F.col("bars") >= 2)
        .drop("bars")
        .withColumn("gain_pct", change_pct(F.col("last_close"), F.col("first_close")))
    )
    return deduplicate_by_order(gains, ["month_start"], [-F.col("gain_pct"), "ticker"])


def find_volume_outliers(bars: DataFrame, z_threshold: float) -> DataFrame:
    """Return bars whose volume is more than ``z_threshold`` standard deviations above the ticker's mean."""
    volume = F.col("volume")
    mean = F.col("avg_volume")
    stddev = F.col("volume_deviation")
    window = Window.partitionBy("ticker")
    return (
        bars.select(*BAR_KEY_COLUMNS, volume)
        .dropna(subset="volume")
        .withColumns(
            {
                "avg_volume": F.avg(volume).over(window),
                "volume_deviation": F.stddev_samp(volume).over(window),
            }
        )
        .filter((stddev > 0) & (volume > mean + z_threshold * stddev))
        .withColumn("z_score", (volume - mean) / stddev)
    )


def is_big_move(threshold_pct: float) -> Column:
    """Return whether a bar's absolute ``change_pct`` exceeds the threshold."""
    abs_change = F.abs("change_pct")
    # The floating-point comparison short-circuits, so most rows skip the slower exact decimal comparison.
    return (abs_change > threshold_pct) & (
        round_for_comparison(abs_change) > threshold_pct
    )


def find_big_moves(bars: DataFrame, threshold_pct: float) -> DataFrame:
    """Return bars whose close moved by more than the threshold in either direction."""
    return with_changes(bars).filter(is_big_move(threshold_pct)).select(*MOVE_COLUMNS)


def find_largest_drops(changes: DataFrame) -> DataFrame:
    """Return each ticker's largest drop between consecutive bars. Requires a ``change_pct`` column."""
    change = F.col("change_pct")
    candidates = changes.withColumn(
        "worst", F.min(change).over(Window.partitionBy("ticker"))
    ).filter((change < 0) & (change < F.col("worst") + 1e-6))
    return deduplicate_by_order(
        candidates.select(*MOVE_COLUMNS),
        ["ticker"],
        [round_for_comparison(change), "trade_date"],
    )


def rank_by_volatility(changes: DataFrame) -> DataFrame:
    """Rank tickers by the standard deviation of ``change_pct``, excluding those with fewer than two changes."""
    volatility = (
        changes.groupBy("ticker")
        .agg(
            F.count("change_pct").alias("change_count"),
            F.stddev_samp("change_pct").alias("volatility_pct"),
        )
        .filter(F.col("change_count") >= 2)
    )
    return with_row_number(
        volatility,
        [round_for_comparison(F.col("volatility_pct")).desc(), "ticker"],
        "volatility_rank",
    )


def find_most_volatile_weeks(changes: DataFrame) -> DataFrame:
    """Return each ticker's candles for the week (Monday to Sunday) with the highest ``change_pct`` volatility."""
    weeks = (
        changes.groupBy("ticker", F.trunc("trade_date", "week").alias("week_start"))
        .agg(
            F.stddev_samp("change_pct").alias("week_volatility"),
            F.collect_list(F.struct("trade_date", *PRICE_COLUMNS)).alias(
                "candles"
            ),  # At most seven per group.
        )
        .dropna(subset="week_volatility")
    )
    return (
        deduplicate_by_order(
            weeks,
            ["ticker"],
            [-round_for_comparison(F.col("week_volatility")), "week_start"],
        )
        .select("*", F.inline("candles"))
        .select(*BAR_KEY_COLUMNS, "week_start", "week_volatility", *PRICE_COLUMNS)
    )


def screen_above_average(bars: DataFrame, period: int) -> DataFrame:
    """Return tickers whose latest close is above ``avg_<period>``, the mean of their last ``period`` closes."""
    recency_rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    )
    close = F.col("last_close")
    mean = F.col(f"avg_{period}")
    return (
        bars.withColumn("age", recency_rank)
        .filter(F.col("age") <= period)
        .groupBy("ticker")
        .agg(
            F.max("trade_date").alias("last_date"),
            F.max_by("close_price", "trade_date").alias("last_close"),
            F.when(F.count("*") == period, F.avg("close_price")).alias(f"avg_{period}"),
        )
        .filter(close - mean > AVERAGE_TOLERANCE * close)
        .withColumn("premium_pct", change_pct(close, mean))
    )


def screen_rising_every_month(year_bars: DataFrame) -> DataFrame:
    """Return tickers that traded in all twelve months of a year with strictly increasing month-end closes."""
    closes = F.col("closes")
    january_close = F.get(closes, 0)
    december_close = F.get(closes, 11)
    return (
        year_bars.groupBy("ticker", F.month("trade_date").alias("month"))
        .agg(F.max_by("close_price", "trade_date").alias("month_end"))
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "month_end")))[
                "month_end"
            ].alias("closes")
        )
        .filter(
            (F.array_size(closes) == 12)
            & (closes == F.sort_array(F.array_distinct(closes)))
        )
        .select(
            "ticker",
            january_close.alias("january_close"),
            december_close.alias("december_close"),
            change_pct(december_close, january_close).alias("growth_pct"),
        )
    )


def build_chart_candles(bars: DataFrame) -> DataFrame:
    """Return candles with the cumulative return since each ticker's first bar, to compare tickers on one chart."""
    cumulative_return = change_pct(F.col("close_price"), first_close())
    return bars.select(
        *BAR_KEY_COLUMNS,
        *PRICE_COLUMNS,
        "volume",
        cumulative_return.alias("cumulative_return_pct"),
    )
