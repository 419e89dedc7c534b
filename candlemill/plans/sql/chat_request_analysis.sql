WITH changes AS (
    SELECT request_id, trade_date, close_price,
        100 * (close_price / lag(close_price) OVER (PARTITION BY request_id ORDER BY trade_date) - 1) AS change_pct
    FROM {{chat_request_candles}}
)
SELECT request_id, ticker, start_date, end_date, count(close_price) AS bar_count, stddev_samp(change_pct) AS volatility,
    avg(close_price) AS average_price,
    max(close_price) AS max_price, first(trade_date ORDER BY close_price DESC, trade_date) AS max_date,
    min(close_price) AS min_price, first(trade_date ORDER BY close_price, trade_date) AS min_date
FROM {{chat_requests}} LEFT JOIN changes USING (request_id) GROUP BY ALL
