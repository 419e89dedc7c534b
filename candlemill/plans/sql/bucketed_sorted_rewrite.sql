SELECT ticker, count(*) AS row_count, count(DISTINCT trade_date) AS distinct_days, count(DISTINCT fetch_id) AS fetch_count,
    min(trade_date) AS first_date, max(trade_date) AS last_date, sum(volume)::BIGINT AS total_volume
FROM daily_bars GROUP BY ticker
