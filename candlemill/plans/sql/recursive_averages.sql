-- Numbered bars with their exponential averages, computed one bar after the other.
WITH RECURSIVE bars AS MATERIALIZED {{numbered_bars}},
steps AS (
    SELECT ticker, n, close_price AS ema_9, close_price AS ema_12, close_price AS ema_20, close_price AS ema_26,
        close_price AS ema_50, close_price AS ema_200, 0::DOUBLE AS gain, 0::DOUBLE AS loss, 0::DOUBLE AS signal
    FROM bars WHERE n = 1
    UNION ALL
    SELECT * REPLACE (CASE WHEN n <= 26 THEN ema_12 - ema_26 ELSE 0.2 * (ema_12 - ema_26) + 0.8 * signal END AS signal)
    FROM (
        SELECT b.ticker, b.n,
            (2 * close_price + 8 * ema_9) / 10 AS ema_9,
            (2 * close_price + 11 * ema_12) / 13 AS ema_12,
            (2 * close_price + 19 * ema_20) / 21 AS ema_20,
            (2 * close_price + 25 * ema_26) / 27 AS ema_26,
            (2 * close_price + 49 * ema_50) / 51 AS ema_50,
            (2 * close_price + 199 * ema_200) / 201 AS ema_200,
            (greatest(close_price - previous_close, 0) + 13 * gain) / 14 AS gain,
            (greatest(previous_close - close_price, 0) + 13 * loss) / 14 AS loss,
            signal
        FROM steps s JOIN bars b ON b.ticker = s.ticker AND b.n = s.n + 1
    )
)
SELECT * FROM bars JOIN steps USING (ticker, n)
