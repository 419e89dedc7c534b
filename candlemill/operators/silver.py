"""Silver layer: cleaned bars enriched with sector and moving averages, and their union with the legacy archive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import SECONDS_PER_DAY, utc_day
from candlemill.functions.numbers import DECIMAL_PATTERN, finite_or_null
from candlemill.operators.bars import (
    BAR_KEY_COLUMNS,
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
    deduplicate_by_order,
)
from candlemill.operators.day_masks import (
    MASK_KEY_COLUMNS,
    find_masks_with_duplicates,
    with_mask_no,
)
from candlemill.operators.instruments import with_sector
from candlemill.operators.joins import broadcast_or_salted_join
from candlemill.operators.series import with_iterated_ema, with_sma
from candlemill.workspace import materialise

SMA_PERIODS = (20, 50, 200)
EMA_PERIODS = (9, 20, 50, 200)
EMA_PASSES = 5

SILVER_VALUES = (*BAR_VALUE_COLUMNS, "capital_gains")

# Maps each union view column to its archive expression. These are SQL strings because a view is stored as SQL text.
ARCHIVE_TO_SILVER_MAPPING = {
    "ticker": "ticker",
    "trade_date": f"date_from_unix_date(int(floor(unix_seconds(bar_time) / {SECONDS_PER_DAY})))",
    **{name: name for name in (*PRICE_COLUMNS, "volume")},
    **{
        name: f"CASE WHEN {name} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({name} AS DOUBLE) END"
        for name in ("dividends", "stock_splits")
    },
    "sma_20": "double(NULL)",
    "ema_20": "double(NULL)",
    "sector": "sector",
}
ARCHIVE_SELECT = [
    f"{expression} AS {name}" for name, expression in ARCHIVE_TO_SILVER_MAPPING.items()
]


def bars_from_bronze(bronze: DataFrame, local_days: bool = False) -> DataFrame:
    """Deduplicate by ticker and UTC day (or ``local_day``), keeping the first valid row by file path and line."""
    valid_rows = bronze.dropna(subset=["ticker", "bar_time"]).filter(
        F.col("close_price") > 0
    )
    source_order = ["file_path", "line_no"]
    day = F.col("local_day") if local_days else utc_day(F.col("bar_time"))
    bars = valid_rows.select(
        "ticker", day.alias("trade_date"), *SILVER_VALUES, *source_order
    )
    return deduplicate_by_order(bars, BAR_KEY_COLUMNS, source_order).drop(*source_order)


def silver_bars(
    bars: DataFrame,
    instruments: DataFrame,
    sma_periods: Sequence[int] = SMA_PERIODS,
    ema_periods: Sequence[int] = EMA_PERIODS,
    tasks: int | None = None,
) -> DataFrame:
    """Enrich bars with sector, SMAs and five-pass EMAs. ``tasks`` is passed to the sector join."""
    with_averages = with_iterated_ema(
        with_sma(bars, sorted({*sma_periods, *ema_periods})), ema_periods, EMA_PASSES
    )
    ma_columns = [f"sma_{period}" for period in sma_periods] + [
        f"ema_{period}" for period in ema_periods
    ]
    return with_sector(with_averages, instruments, tasks).select(
        *BAR_KEY_COLUMNS, *SILVER_VALUES, "sector", *ma_columns
    )


def build_union_view_query(silver_table: str, archive_table: str) -> str:
    """Build a query that returns the distinct rows of both tables in a common schema.

    Silver rows are unique and have moving averages that archive rows lack, so only the archive needs a shuffle.
    """
    return (
        f"SELECT {', '.join(ARCHIVE_TO_SILVER_MAPPING)} FROM {silver_table} "
        f"UNION ALL SELECT DISTINCT {', '.join(ARCHIVE_SELECT)} FROM {archive_table}"
    )


def select_archive_records(archive: DataFrame) -> DataFrame:
    """Return the distinct archive rows in the union view's schema."""
    return archive.selectExpr(*ARCHIVE_SELECT).distinct()


def count_records_per_ticker(records: DataFrame) -> DataFrame:
    """Count ``records`` by sector and ticker."""
    return records.groupBy("sector", "ticker").agg(F.count("*").alias("records"))


def summarise_sectors(ticker_counts: DataFrame) -> DataFrame:
    """Roll up counts like those of :func:`count_records_per_ticker` to distinct tickers and records per sector."""
    return ticker_counts.groupBy("sector").agg(
        F.count_distinct("ticker").alias("unique_tickers"),
        F.sum("records").alias("total_records"),
    )


def summarise_freshness(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count the bars for each day and how many of them have a null sector."""
    return (
        with_sector(bars, instruments)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("sector").isNull()).alias("null_sector_count"),
        )
        .withColumn(
            "null_sector_pct", 100 * F.col("null_sector_count") / F.col("record_count")
        )
    )


def find_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Find (ticker, date) keys that were loaded more than once, and flag conflicting closes.

    Distinct counts multiply the shuffled rows, so the feed is first filtered to date ranges that contain duplicates.
    """
    duplicate_masks = materialise(find_masks_with_duplicates(feed))
    distinct_closes = F.count_distinct(finite_or_null(F.col("close_price")))
    return (
        broadcast_or_salted_join(
            with_mask_no(feed),
            duplicate_masks,
            MASK_KEY_COLUMNS,
            "left_semi",
            row_id="bar_id",
        )
        .groupBy(*BAR_KEY_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("fetch_id").alias("fetch_count"),
            distinct_closes.alias("distinct_closes"),
            (distinct_closes > 1).alias("has_conflict"),
            F.min("bar_id").alias("first_bar_id"),
            F.max("bar_id").alias("last_bar_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def merge_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str] = BAR_KEY_COLUMNS
) -> DataFrame:
    """Upsert ``changes`` into ``target``, setting each row's ``change_kind`` to updated, inserted or kept.

    ``changes`` is evaluated once and must have one row per key, which replaces all target rows with that key.
    Target rows with a null key column never match, so they bypass the join.
    """
    keys, has_key = list(keys), reduce(and_, map(F.isnotnull, keys))
    columns = [name for name in target.columns if name != "change_kind"]
    target_keys = target.select(*keys, F.lit("updated").alias("change_kind")).distinct()
    upserts = materialise(
        changes.select(*columns)
        .join(target_keys, keys, "left")
        .fillna({"change_kind": "inserted"})
    )
    updated_keys = upserts.filter(F.col("change_kind") == "updated").select(*keys)
    keyed_rows = target.filter(has_key).withColumn("row_id", F.xxhash64(*columns))
    unmatched = broadcast_or_salted_join(
        keyed_rows, updated_keys, keys, "left_anti", row_id="row_id"
    ).select(*columns)
    unchanged = unmatched.union(target.filter(~has_key).select(*columns))
    return unchanged.withColumn("change_kind", F.lit("kept")).unionByName(upserts)
