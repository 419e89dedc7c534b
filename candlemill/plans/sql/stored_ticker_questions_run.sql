WITH named AS (SELECT DISTINCT symbol AS ticker FROM watch_lists WHERE symbol IS NOT NULL),
sectors AS (
    SELECT symbol AS ticker, min(sector) AS sector FROM instruments
    WHERE symbol IN (SELECT ticker FROM {{clean_bars}}) GROUP BY symbol
),
highest AS (SELECT ticker, list(close_price ORDER BY close_rank) AS closes FROM {{top_closes_last_month}} GROUP BY ALL),
unusual AS (SELECT ticker, list_sort(list(trade_date)) AS days FROM {{unusual_volume_days}} GROUP BY ALL),
moves AS (
    SELECT ticker, list_sort(list(trade_date)) AS days FROM {{big_price_moves}}
    WHERE asset_class = 'stock' AND year(trade_date) = 2024 GROUP BY ALL
),
weeks AS (SELECT DISTINCT ticker, week_start FROM {{most_volatile_week_candles}})
SELECT ticker, sector, coalesce(bar_count, 0) AS bar_count, avg_close, avg_volume, max_volume_date,
    coalesce(highest.closes, []) AS top_closes, coalesce(unusual.days, []) AS unusual_days,
    coalesce(moves.days, []) AS big_move_days, drops.trade_date AS drop_date, drops.change_pct AS drop_pct,
    week_start AS volatile_week
FROM named LEFT JOIN sectors USING (ticker) LEFT JOIN {{ticker_year_profile}} USING (ticker)
    LEFT JOIN highest USING (ticker) LEFT JOIN unusual USING (ticker) LEFT JOIN moves USING (ticker)
    LEFT JOIN {{biggest_daily_drop}} drops USING (ticker) LEFT JOIN weeks USING (ticker)
