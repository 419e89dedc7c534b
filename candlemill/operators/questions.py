"""Answer common questions about tickers by joining the results of individual screens into one row per ticker."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators import screens
from candlemill.operators.market import MarketData
from candlemill.workspace import materialise

TOP_CLOSES = 5
OUTLIER_NUM_STDDEV = 2
BIG_STOCK_MOVE_PCT = 5
LIST_ANSWER_COLUMNS = ("top_closes", "unusual_days", "big_move_days")


def answer_questions(tickers: DataFrame, market: MarketData, year: int) -> DataFrame:
    """Return one row of screen results for each ticker in ``tickers``, which must be distinct.

    A ticker without bars gets a count of 0, empty arrays and nulls elsewhere. The year's bars are read from the table
    once, and each array holds at most one year of values.
    """

    def collect_dates(bars: DataFrame, output_column: str) -> DataFrame:
        return bars.groupBy("ticker").agg(
            F.sort_array(F.collect_list("trade_date")).alias(output_column)
        )

    changes = materialise(market.changes_of(year))
    top_closes = screens.find_highest_closes(market.last_month(), TOP_CLOSES)
    drops = screens.find_largest_drops(changes).select(
        "ticker", "trade_date", "change_pct"
    )
    results = [
        market.bars().groupBy("ticker").agg(F.min("sector").alias("sector")),
        screens.compute_trading_profile(changes).drop("max_volume"),
        top_closes.groupBy("ticker").agg(
            F.sort_array(F.collect_list("close_price"), asc=False).alias("top_closes")
        ),
        collect_dates(
            screens.find_volume_outliers(changes, OUTLIER_NUM_STDDEV), "unusual_days"
        ),
        collect_dates(
            changes.filter(screens.is_big_move(BIG_STOCK_MOVE_PCT)), "big_move_days"
        ),
        drops.toDF("ticker", "drop_date", "drop_pct"),
        screens.find_most_volatile_weeks(changes)
        .groupBy("ticker")
        .agg(F.min("week_start").alias("volatile_week")),
    ]
    joined = reduce(lambda acc, df: acc.join(df, "ticker", "left"), results, tickers)
    return joined.fillna({"bar_count": 0}).withColumns(
        {name: F.coalesce(name, F.array()) for name in LIST_ANSWER_COLUMNS}
    )
