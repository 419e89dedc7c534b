SELECT ticker, trade_date AS last_date, close_price AS last_close,
    avg(close_price) OVER (PARTITION BY ticker ORDER BY n ROWS 29 PRECEDING) AS avg_30,
    100 * (close_price / avg_30 - 1) AS premium_pct
FROM {{numbered_bars}}
QUALIFY n = max(n) OVER (PARTITION BY ticker) AND n >= 30 AND close_price - avg_30 > 1e-9 * close_price
