SELECT month_start, CASE WHEN from_top = 1 THEN 'High' ELSE 'Low' END AS market_extreme, ticker, trade_date, close_price
FROM (
    SELECT *, date_trunc('month', trade_date)::DATE AS month_start,
        row_number() OVER (PARTITION BY month_start ORDER BY close_price DESC, ticker, trade_date) AS from_top,
        row_number() OVER (PARTITION BY month_start ORDER BY close_price, ticker, trade_date) AS from_bottom
    FROM {{clean_bars}} WHERE trade_date >= DATE '2020-01-01'
)
WHERE from_top = 1 OR from_bottom = 1
