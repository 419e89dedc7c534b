-- Per coin and day, the first quote with a usable close.
SELECT * FROM crypto_bars
WHERE isfinite(close_price) AND close_price > 0
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY quote_id) = 1
