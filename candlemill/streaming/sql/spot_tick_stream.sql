SELECT coin, count(amount) AS tick_count, count(*) - count(amount) AS rejected_count,
    max(polled_at) FILTER (amount IS NOT NULL) AS last_polled_at,
    last(amount::DOUBLE ORDER BY polled_at, tick_id) FILTER (amount IS NOT NULL) AS last_price,
    last(message ORDER BY polled_at, tick_id) FILTER (amount IS NOT NULL) AS message
FROM {{parsed_ticks}} GROUP BY coin
