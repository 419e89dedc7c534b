SELECT request_id, trade_date, ticker, open_price, high_price, low_price, close_price,
    100 * (close_price / first(close_price) OVER (PARTITION BY request_id ORDER BY trade_date) - 1) AS cumulative_return_pct
FROM {{chat_requests}} JOIN {{clean_bars}} USING (ticker)
WHERE trade_date BETWEEN start_date AND end_date
