-- Clean bars with their position n, previous close and change in percent.
SELECT *, row_number() OVER series AS n, lag(close_price) OVER series AS previous_close,
    100 * (close_price / lag(close_price) OVER series - 1) AS change_pct
FROM {{clean_bars}}
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
