SELECT date_trunc('month', trade_date)::DATE AS month_start, ticker,
    arg_min(close_price, trade_date) AS first_close, arg_max(close_price, trade_date) AS last_close,
    100 * (last_close / first_close - 1) AS gain_pct
FROM {{clean_bars}} WHERE year(trade_date) = 2024 GROUP BY month_start, ticker HAVING count(*) >= 2
QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY gain_pct DESC, ticker) = 1
