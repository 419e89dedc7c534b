SELECT year(trade_date)::INT AS bar_year, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
    count(*) - count(close_price) AS null_closes, count(*) FILTER (isnan(close_price)) AS nan_closes,
    max(close_price) FILTER (isfinite(close_price)) AS max_close, sum(volume)::BIGINT AS total_volume
FROM daily_bars GROUP BY bar_year
