WITH path AS (
    SELECT ticker, trade_date, close_price / first(close_price) OVER series AS value,
        close_price / max(close_price) OVER series - 1 AS drawdown,
        close_price / lag(close_price) OVER series - 1 AS daily_return
    FROM {{clean_bars}} WHERE trade_date >= DATE '2020-01-01'
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT ticker, company_name, min(trade_date) AS start_date, max(trade_date) AS end_date,
    round(arg_max(value, trade_date), 2) AS final_value,
    round(min(value), 2) AS minimum_value,
    round(max(value), 2) AS maximum_value,
    round(100 * (arg_max(value, trade_date) - 1), 2) AS total_return_pct,
    round(100 * (max(value) / min(value) - 1), 2) AS range_pct,
    round(100 * min(drawdown), 2) AS max_drawdown_pct,
    round(100 * 252 * avg(daily_return), 2) AS annualized_return_pct,
    round(100 * sqrt(252) * stddev_samp(daily_return), 2) AS annualized_volatility_pct
FROM path LEFT JOIN {{ticker_details}} USING (ticker) GROUP BY ticker, company_name
