SELECT ticker, trade_date, count(*) AS row_count, count(DISTINCT fetch_id) AS fetch_count,
    count(DISTINCT close_price) FILTER (isfinite(close_price)) AS distinct_closes,
    distinct_closes > 1 AS has_conflict, min(bar_id) AS first_bar_id, max(bar_id) AS last_bar_id
FROM daily_bars GROUP BY ticker, trade_date HAVING count(*) > 1
