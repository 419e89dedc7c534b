-- Per ticker and day, the first row of the feed with a usable close.
SELECT * FROM daily_bars
WHERE isfinite(close_price) AND close_price > 0
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id) = 1
