WITH one_row AS (SELECT 1), cells AS (
    SELECT 'daily_bars' AS table_name, 'trade_date' AS date_column, unnest([1, 2, 3]) AS position,
        unnest(['bar_id', 'open_price', 'high_price']) AS column_name, unnest([bar_id, open_price, high_price]) AS value
    FROM one_row LEFT JOIN daily_bars ON true
    UNION ALL SELECT 'archive_bars', 'bar_time', unnest([1, 2, 3]),
        unnest(['open_price', 'high_price', 'low_price']), unnest([open_price, high_price, low_price])
    FROM one_row LEFT JOIN archive_bars ON true
    UNION ALL SELECT 'crypto_bars', 'trade_date', unnest([1, 2, 3]),
        unnest(['quote_id', 'open_price', 'high_price']), unnest([quote_id, open_price, high_price])
    FROM one_row LEFT JOIN crypto_bars ON true
    UNION ALL SELECT 'spot_ticks', 'polled_at', 1, 'tick_id', tick_id
    FROM one_row LEFT JOIN spot_ticks ON true
    UNION ALL SELECT 'work_tickets', 'extracted_at', 1, 'ticket_id', ticket_id
    FROM one_row LEFT JOIN work_tickets ON true
), ranges AS (
    SELECT table_name, date_column, position, column_name, min(value) FILTER (isfinite(value)) AS min_value,
        max(value) FILTER (isfinite(value)) AS max_value, avg(value) FILTER (isfinite(value)) AS avg_value
    FROM cells GROUP BY ALL
), chosen AS (
    SELECT table_name, column_name AS bucket_column,
        least(greatest(floor((max_value - min_value) / 10000), 8), 32)::INT AS bucket_count
    FROM ranges WHERE max_value > min_value AND max_value - min_value < 1000000
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY position) = 1
)
SELECT table_name, column_name, min_value, max_value, avg_value,
    CASE WHEN bucket_column IS NULL THEN 'date_partition' ELSE 'bucket' END AS advice,
    coalesce(bucket_column, date_column) AS advised_column, bucket_count
FROM ranges LEFT JOIN chosen USING (table_name)
