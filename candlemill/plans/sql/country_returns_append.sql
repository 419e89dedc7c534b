SELECT * FROM (
    SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
        close_price / lag(close_price) OVER series - 1 AS daily_return,
        close_price / first(close_price) OVER series - 1 AS cumulative_return
    FROM {{clean_bars}}
    WHERE trade_date >= DATE '2024-04-01' AND ticker IN (
        SELECT symbol FROM instruments
        WHERE country IN ('United States', 'France', 'Germany', 'Australia', 'Canada', 'Brazil'))
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
)
WHERE NOT isnan(COLUMNS(* EXCLUDE (ticker, trade_date)))
