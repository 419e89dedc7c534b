WITH returns AS (
    SELECT ticker, trade_date, min(trade_date) OVER series AS start_date,
        close_price / lag(close_price) OVER series - 1 AS daily_return
    FROM {{clean_bars}} WHERE trade_date >= DATE '2020-01-01'
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
), path AS (
    SELECT *, product(1 + coalesce(daily_return, 0)) OVER (PARTITION BY ticker ORDER BY trade_date) AS investment_value
    FROM returns
)
SELECT *, min(investment_value) OVER (PARTITION BY ticker) AS minimum_value,
    max(investment_value) OVER (PARTITION BY ticker) AS maximum_value
FROM path
