"""Transform polled price API responses into ticks, messages, candles and each coin's latest state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import format_utc_timestamp
from candlemill.functions.text import empty_to_null
from candlemill.operators.ranking import with_row_number

_TICK_TYPE = "struct<polled_at: timestamp, tick_id: bigint, amount: string>"
SUMMARY_SCHEMA = (
    f"first_tick {_TICK_TYPE}, last_tick {_TICK_TYPE}, high_price double, low_price double, "
    "tick_count bigint, rejected_count bigint"
)

AMOUNT_PATTERN = r'"(\d+(?:\.\d+)?)"'
# Fast path: nearly all responses have exactly this format, which a regex parses ten times faster than a JSON parser.
STANDARD_REPLY_PATTERN = (
    rf'\A\{{"data":\{{"amount":{AMOUNT_PATTERN},"base":"\w*","currency":"\w*"\}}\}}\z'
)
# Spark's JSON parser is lenient by default. Parsing the amount as a variant distinguishes "1.5" from the number 1.5.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
WRAPPED_REPLY_SCHEMA = (
    "replies array<struct<data: struct<amount: variant>>>, complete boolean"
)


def parse_ticks(responses: DataFrame) -> DataFrame:
    """Parse each response into a tick with an upper-case coin and a string ``amount``.

    The amount is null unless the payload is JSON whose ``data.amount`` is a string holding a plain decimal number.
    """
    # The parser ignores trailing content. To detect it, wrap the payload in an array followed by a sentinel field.
    wrapped = F.when(
        F.isnull("usual"),
        F.concat(F.lit('{"replies":['), "payload", F.lit('],"complete":true}')),
    )
    is_single_value = F.col("complete") & (F.array_size("replies") == 1)
    amount_as_json = F.when(
        is_single_value, F.to_json(F.get("replies", 0)["data"]["amount"])
    )
    fallback = empty_to_null(
        F.regexp_extract(amount_as_json, rf"\A{AMOUNT_PATTERN}\z", 1)
    )
    # Generator functions prevent Spark from reparsing the payload for each field and each downstream filter.
    return (
        responses.withColumn(
            "usual",
            F.explode_outer(
                F.regexp_extract_all("payload", F.lit(STANDARD_REPLY_PATTERN))
            ),
        )
        .select(
            "*",
            F.inline(
                F.array(F.from_json(wrapped, WRAPPED_REPLY_SCHEMA, STRICT_JSON_OPTIONS))
            ),
        )
        .select(
            "tick_id",
            F.upper("coin").alias("coin"),
            "polled_at",
            F.coalesce("usual", fallback).alias("amount"),
        )
    )


def _format_message(polled_at: Column, amount: Column) -> Column:
    return F.concat(
        format_utc_timestamp(polled_at),
        F.lit(" "),
        "coin",
        F.lit(" price (USD): "),
        amount,
    )


def build_message_log(ticks: DataFrame) -> DataFrame:
    """Build one message per distinct priced tick, numbered per coin. Each coin's numbering is spread across tasks."""
    amount = F.col("amount")
    numbered = with_row_number(
        ticks.dropna(subset="amount").distinct(),
        ["polled_at", "tick_id"],
        "message_no",
        ["coin"],
    )
    return numbered.select(
        "tick_id",
        "coin",
        "polled_at",
        amount.cast("double").alias("price"),
        _format_message(F.col("polled_at"), amount).alias("message"),
        "message_no",
    )


def summarise_ticks(ticks: DataFrame, *keys: str) -> DataFrame:
    """Aggregate deduplicated ticks per group: first and last priced tick, price range, priced and rejected counts."""
    amount = F.col("amount")
    price = amount.cast("double")
    priced_tick = F.when(amount.isNotNull(), F.struct("polled_at", "tick_id", amount))
    return ticks.groupBy(*keys).agg(
        F.min(priced_tick).alias("first_tick"),
        F.max(priced_tick).alias("last_tick"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.count(amount).alias("tick_count"),
        F.count_if(amount.isNull()).alias("rejected_count"),
    )


def add_summaries(some: DataFrame, others: DataFrame) -> DataFrame:
    """Merge the summaries of two disjoint sets of ticks. Equivalent to summarising their union."""
    aggregations = {
        "first_tick": F.min,
        "last_tick": F.max,
        "high_price": F.max,
        "low_price": F.min,
        "tick_count": F.sum,
        "rejected_count": F.sum,
    }
    keys = [name for name in some.columns if name not in aggregations]
    return (
        some.unionByName(others)
        .groupBy(*keys)
        .agg(*(agg(name).alias(name) for name, agg in aggregations.items()))
    )


def candles(minute_summaries: DataFrame) -> DataFrame:
    """Build OHLC candles from summaries by coin and minute, skipping minutes with no priced ticks."""
    return minute_summaries.filter(F.col("tick_count") > 0).select(
        "coin",
        "minute_start",
        F.col("first_tick.amount").cast("double").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last_tick.amount").cast("double").alias("close_price"),
        "tick_count",
    )


def latest_prices(coin_summaries: DataFrame) -> DataFrame:
    """Return each coin's tick counts and the timestamp, price and message of its latest priced tick."""
    last_tick = F.col("last_tick")
    return coin_summaries.select(
        "coin",
        "tick_count",
        "rejected_count",
        last_tick["polled_at"].alias("last_polled_at"),
        last_tick["amount"].cast("double").alias("last_price"),
        _format_message(last_tick["polled_at"], last_tick["amount"]).alias("message"),
    )
