SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC))::INT AS recency_rank
FROM (
    SELECT ticker, trade_date, date_trunc('month', trade_date)::DATE AS month_start, close_price,
        row_number() OVER (PARTITION BY ticker, month_start ORDER BY close_price DESC, trade_date) = 1 AS is_high,
        row_number() OVER (PARTITION BY ticker, month_start ORDER BY close_price, trade_date) = 1 AS is_low
    FROM {{clean_coin_bars}} WHERE trade_date >= DATE '2020-01-01'
)
WHERE is_high OR is_low
