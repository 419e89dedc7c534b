SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, max(close_price) AS highest_close,
    first(trade_date ORDER BY close_price DESC, trade_date) AS highest_close_date,
    max(high_price) FILTER (isfinite(high_price)) AS highest_price
FROM {{clean_coin_bars}} WHERE year(trade_date) = 2024 GROUP BY ticker, month_start
