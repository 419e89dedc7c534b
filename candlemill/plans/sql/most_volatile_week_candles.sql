SELECT * FROM (
    SELECT ticker, trade_date, date_trunc('week', trade_date)::DATE AS week_start,
        stddev_samp(change_pct) OVER (PARTITION BY ticker, week_start) AS week_volatility,
        open_price, high_price, low_price, close_price
    FROM {{numbered_bars}} WHERE year(trade_date) = 2024
)
WHERE week_volatility IS NOT NULL
QUALIFY rank() OVER (PARTITION BY ticker ORDER BY round(week_volatility, 8) DESC, week_start) = 1
